import math
import random
from collections import Counter, defaultdict

import pytest

from arbolake.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

END_TOKEN = " "
RESULT_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceSuffixTree:
    """Reference implementation of the suffix tree model using dictionaries and recursion."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for depth in range(len(history) + 1):
                    self.followers[history[len(history) - depth :]][token] += 1
        candidates = [
            context
            for context, counts in self.followers.items()
            if context and counts.total() >= 10
        ]
        selected = [context for context in candidates if self.divergence(context) >= 3]
        self.retained = {
            context[start:] for context in selected for start in range(len(context))
        }

    @staticmethod
    def events(text):
        tokens = [END_TOKEN, *split(text), END_TOKEN]
        return [
            (tuple(tokens[max(n - 3, 0) : n]), tokens[n]) for n in range(1, len(tokens))
        ]

    def probability(self, context, token):
        counts = self.followers[context]
        if not context:
            return (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        if counts[token] >= 3:
            return (counts[token] - 0.9) / counts.total()
        return self.backoff(context) * self.probability(context[1:], token)

    def backoff(self, context):
        frequent_tokens = [
            token for token, count in self.followers[context].items() if count >= 3
        ]
        mass, parent_mass = (
            sum(self.probability(c, t) for t in frequent_tokens)
            for c in (context, context[1:])
        )
        return (1 - mass) / (1 - parent_mass)

    def divergence(self, context):
        counts = self.followers[context]

        def likelihood_ratio(token):
            if counts[token] - 1 < 3:
                return self.backoff(context)
            return (
                (counts[token] - 1.9)
                / counts.total()
                / self.probability(context[1:], token)
            )

        return sum(
            count * math.log(likelihood_ratio(token)) for token, count in counts.items()
        )

    def longest_suffix(self, history):
        is_state = history in self.retained or not history
        return history if is_state else self.longest_suffix(history[1:])

    def describe(self, text):
        events = Counter(
            (self.longest_suffix(history), token)
            for history, token in self.events(text)
        )
        return (
            events.total(),
            sum(n for (_, token), n in events.items() if token in self.followers[()]),
            sum(
                n * math.log10(self.probability((), token))
                for (_, token), n in events.items()
            ),
            sum(
                n * math.log10(self.probability(*event)) for event, n in events.items()
            ),
        )


def make_sentence(seed, n_phrases=12):
    """Mix random words with phrases whose last word takes 2-3 words of context to predict."""
    rng = random.Random(seed)
    phrases = ["A x b", "c x d", "e y z f", "g y z h"] * 5 + [
        f"w{n}" for n in range(30)
    ]
    return " ".join(rng.choices(phrases, k=n_phrases))


@pytest.fixture(scope="module")
def training():
    return [(n, make_sentence(n)) for n in range(120)] + [
        (0, make_sentence(0)),
        (None, None),
        (1, ""),
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(with_conflicting_columns(make_df(spark, training)))


@pytest.fixture(scope="module")
def plain(training):
    return ReferenceSuffixTree(text for _, text in training)


def test_retains_predictive_contexts(tree, plain):
    assert Counter(tree.contexts["depth"]) == Counter(map(len, plain.retained))
    assert {("a", "x"), ("e", "y", "z"), ("y", "z")} <= plain.retained
    assert ("a", "x", "b") not in plain.retained


def test_probabilities_sum_to_one_for_every_context(plain):
    vocabulary = [*plain.followers[()], "unseen"]
    for context in [(), *plain.retained]:
        assert sum(
            plain.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 1 << 20])
def test_scores_match_reference_implementation(spark, tree, plain, broadcast_bytes):
    rows = [(n, make_sentence(n)) for n in range(110, 140)] + [
        (1, None),
        (2, ""),
        (3, "a x UNSEEN d"),
    ]
    rows += [
        (4, "c x d"),
        (4, "c x d"),
        (4, "x"),
        (None, "b"),
        (5, make_sentence(5, 30_000)),
    ]
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    result = score_texts(docs, tree, broadcast_bytes)
    assert_conflicting_columns_preserved(result.collect())
    expected = [(doc_id, *plain.describe(text)) for doc_id, text in rows]
    assert_same_rows(result.select(*RESULT_COLUMNS).collect(), expected)


def test_outperforms_baseline_on_unseen_text_but_not_shuffled_text(
    spark, tree, huge_data_paths
):
    original = make_sentence("unseen", 200)
    shuffled = " ".join(
        random.Random(0).sample(original.split(), len(original.split()))
    )
    result = score_texts(make_df(spark, [(1, original), (2, shuffled)]), tree)
    (_, base, score), (_, shuffled_base, shuffled_score) = rows_of(
        result, "doc_id", *RESULT_COLUMNS[3:]
    )
    assert base == pytest.approx(shuffled_base)
    entropy = -200 * (0.4 * math.log10(0.1) + 0.6 * math.log10(0.02))
    assert shuffled_score < base < -1.25 * entropy < score


def test_tree_fitted_on_empty_corpus_scores_zero(spark):
    result = score_texts(
        make_df(spark, [(1, "a b")]), fit_suffix_tree(make_df(spark, []))
    )
    assert rows_of(result, *RESULT_COLUMNS) == [(1, 3, 0, 0.0, 0.0)]
