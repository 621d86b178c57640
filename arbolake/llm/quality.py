"""Document quality scoring with an additive model trained on labelled documents.

Scoring runs in a single pass with no shuffle. The model is a few kilobytes of lookup tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from arbolake.llm import ragged
from arbolake.llm.additive_model import AdditiveModel, fit_additive_model
from arbolake.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    select_columns,
    map_blocks,
    prepare_workers,
)
from arbolake.llm.quality_features import FEATURE_NAMES, extract_text_features

MIN_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train a model on labelled documents to predict the probability that a text is high quality.

    Args:
        labels: Rows of `doc_id` and `quality` (1 for good, 0 for bad). Rows with a null in either
            column are ignored, and multiple labels for one ID are averaged. If there are no usable
            labels, the model scores every text 0.5.
        max_examples: Maximum number of training documents, sampled by a hash of their ID. Limits
            both the broadcast labels and the feature rows collected to the driver.
    """
    sampled_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "label", "text")
    )
    # Apply the limit again because duplicate IDs can fan out the join.
    training_table = (
        map_blocks(
            examples,
            _extract_features,
            "draw bigint, label double, features array<float>",
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    features, _ = ragged.from_lists(training_table["features"])
    return fit_additive_model(
        features.reshape(-1, len(FEATURE_NAMES)), training_table["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a quality `score` column in [0, 1]. Null text is scored as an empty string.

    The score depends only on the text, so duplicate rows and identical texts get the same score.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows with a quality score of at least `min_score`."""
    return docs.where(_score_column(docs, model) >= min_score)


def _extract_features(block: pa.RecordBatch) -> Columns:
    offsets = np.arange(len(block) + 1) * len(FEATURE_NAMES)
    features = ragged.to_lists(extract_text_features(block["text"]).ravel(), offsets)
    return select_columns(block, ["draw", "label"]) | {"features": features}


def _score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in ragged.iter_chunks(ragged.get_lengths(texts), BLOCK_BYTES):
            scores[chunk] = model.probabilities(extract_text_features(texts[chunk]))
        return pa.array(scores)

    prepare_workers(docs.sparkSession)
    return predict_quality(docs["text"])
