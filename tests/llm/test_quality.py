import numpy as np
import pyarrow as pa
import pytest

from arbolake.llm.additive_model import fit_additive_model
from arbolake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from arbolake.llm.quality_features import FEATURE_NAMES, extract_text_features
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_sample_text(doc_id):
    """Generate prose for even ids and one of three kinds of low-quality text for odd ids."""
    tokens = words(doc_id, 30 + doc_id % 90)
    low_quality = [
        tokens[:1] * len(tokens),
        [f"{w.upper()}!!" for w in tokens],
        [f"{w}###" for w in tokens],
    ]
    return " ".join(low_quality[doc_id % 3] if doc_id % 2 else tokens) + "."


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(
        spark, [(n, make_sample_text(n)) for n in range(200)] + [(0, None), (None, "x")]
    )
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (2, 1),
        (4, None),
        (None, 0),
        (999, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_features_match_hand_computed_values():
    texts = pa.array(["other words\n", "Go go on.\n\ngo go on.\n#1", "", None])
    _, features, empty_features, null_features = extract_text_features(texts)
    expected = {
        "n_words": 7,
        "upper_case_share": 1 / 23,
        "symbol_share": 1 / 23,
        "mean_word_length": 16 / 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "doubled_word_share": 2 / 7,
        "distinct_triple_share": 4 / 5,
        "words_per_line": 7 / 3,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any() and not null_features.any()
    assert not extract_text_features(pa.array([None], pa.string())).any()


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], n_pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.93
    assert (
        held_out_accuracy(fit_additive_model(features[:3000], labels[:3000], n_pairs=0))
        < 0.6
    )


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs = make_df(spark, [(n, make_sample_text(n)) for n in range(1000, 1100)])
    assert rows_of(drop_low_quality(docs, model), "doc_id") == [
        (n,) for n in range(1000, 1100, 2)
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 200_000)),
        (4, "a b"),
        (4, "a b"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    result = score_quality(docs, model)
    actual = result.collect()
    assert_conflicting_columns_preserved(actual)
    null_score, empty_score, _, *duplicate_scores = scores = [
        row.score for row in actual
    ]
    assert (
        null_score == empty_score
        and len(set(duplicate_scores)) == 1
        and all(0 <= score <= 1 for score in scores)
    )
    assert "Exchange" not in get_physical_plan(result)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert rows_of(score_quality(docs, model), "score") == [(0.5,), (0.5,)]


def test_training_sample_respects_max_examples_with_duplicate_ids(spark):
    docs = make_df(spark, [(n % 2, generate_text(n, 10)) for n in range(100)])
    model = fit_quality_model(
        docs, make_df(spark, [(0, 1), (1, 1)], LABELS_SCHEMA), max_examples=9
    )
    assert model.intercept == pytest.approx(np.log(9.5 / 0.5))
