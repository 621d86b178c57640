import random
import re

import pytest

from arbolake.llm.decontamination import drop_contaminated, find_contamination
from arbolake.llm.postings import build_index, find_phrases
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows_of

BENCHMARK_SCHEMA = "item_id bigint, text string"
PHRASES_SCHEMA = "phrase_id int, terms array<string>"
BENCHMARK_ITEM_WORDS = words("item", 30)


def terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def find_shortest_matches(tokens, phrase, slop):
    for start in (n for n, token in enumerate(tokens) if phrase and token == phrase[0]):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(tokens)) + 1
        ):
            token_iter = iter(tokens[start:end])
            if all(term in token_iter for term in phrase):
                yield start, end
                break


def find_contamination_brute_force(rows, items):
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = terms(text), set(), set()
        for item_id, item in items:
            item = terms(item)
            for offset in range(max(len(item) - 12, 1)):
                for start, end in find_shortest_matches(
                    tokens, item[offset : offset + 13], 0
                ):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(tokens), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 500), (1, 10**6), (3, 10**6)])
def test_phrase_search_matches_brute_force(spark, slop, block_bytes):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("aaaabbcde", k=n % 40))) for n in range(60)]
    phrases = [(n, rng.choices("aabcdez", k=n % 6)) for n in range(40)]
    index = build_index(make_df(spark, rows), segment_bytes=300)
    phrases_df = make_df(spark, [*phrases, phrases[1], (99, None)], PHRASES_SCHEMA)
    expected = [
        (doc_id, str(phrase_id), *match)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for match in find_shortest_matches(text.split(), phrase, slop)
    ]
    matches_df = find_phrases(index, phrases_df, slop, block_bytes)
    assert_same_rows(
        matches_df.select("doc_id", "phrase_id", "start", "end").collect(), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, " ".join(BENCHMARK_ITEM_WORDS[5:18])),
        (9, "Ça, VA?"),
        (2, None),
        (3, "?!"),
    ]
    items += [(None, "no id"), (4, "la " * 20), (4, "la " * 20)]
    rows = [
        (1, None),
        (2, ""),
        (3, "--".join(BENCHMARK_ITEM_WORDS).upper()),
        (4, " ".join(BENCHMARK_ITEM_WORDS[:12])),
    ]
    rows += [
        (5, "ça va"),
        (6, "Ça_va"),
        (6, "Ça_va"),
        (6, "x no id"),
        (None, "la " * 40),
    ]
    rows += [
        (7, "Ça"),
        (8, "va"),
        (9, f"{generate_text(9, 100_000)} {' '.join(BENCHMARK_ITEM_WORDS[10:])}"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'old' AS n_hit"
    )
    result_df = find_contamination(
        docs, with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    )
    assert_conflicting_columns_preserved(result_df.collect())
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(actual_df.collect(), find_contamination_brute_force(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    ngram = " ".join(BENCHMARK_ITEM_WORDS[:13])
    rows = [(n, f"{ngram} {generate_text(n, n)}") for n in (247, 248)] + [
        (1, None),
        (None, ngram),
    ]
    clean_df = drop_contaminated(
        make_df(spark, rows), make_df(spark, [(1, ngram)], BENCHMARK_SCHEMA)
    )
    assert rows_of(clean_df) == [rows[2], rows[1]]


def test_no_hits_for_empty_benchmark_or_corpus_without_words(spark):
    for text, items in [("some words", []), ("...", [(1, "some")])]:
        result_df = find_contamination(
            make_df(spark, [(1, text)]), make_df(spark, items, BENCHMARK_SCHEMA)
        )
        assert rows_of(result_df, "n_hit", "hit_spans", "contaminated") == [
            (0, [], False)
        ]
