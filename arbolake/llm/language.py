"""Identify the language of web pages by combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | URL)

The text model is trained on labelled documents. The other factors are estimated from the pages
themselves, using the text prediction as a soft label, so the declared language gets little weight
in a corpus where every template declares English. The URL prior is smoothed hierarchically: all
pages, top-level domain, domain, host. Only grouped sums are shuffled, never HTML.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    substring_index,
    transform,
    when,
    zip_with,
)

from arbolake.llm import markup, ragged
from arbolake.llm.blocks import (
    Columns,
    select_columns,
    map_blocks,
    map_partitions,
    split_batches,
)
from arbolake.llm.spans import let
from arbolake.llm.steps import materialize
from arbolake.llm.words import split_words
from arbolake.operators.joins import shuffle_lookup_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_GRAM_BYTES = 4
_BUCKET_BITS = 16
# Smoothing pseudocount: n-grams from the pooled distribution added to each language's counts.
_POOLED_GRAMS = 10_000
# Weight of the parent level's prior, in pages, relative to the pages observed at the child level.
_PRIOR_PAGES = 10.0
# Prior probability that a page's declared language is correct.
_DECLARATION_TRUST = 0.9
# Fraction of each URL prior that is spread uniformly, so that no language is ruled out.
_OPEN_SHARE = 0.001


@dataclass(frozen=True)
class LanguageIdModel:
    """Per-language log-likelihoods for each hash bucket of byte 4-grams."""

    languages: list[str]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of log-likelihoods with one row per text and one column per language.

        Each byte appears in four n-grams, so scores are scaled to count it once.
        """
        buckets, offsets = _hash_ngrams(texts)
        totals = [
            ragged.reduce(np.add, row[buckets], offsets, np.float64)
            for row in self.weights
        ]
        return np.column_stack(totals) / _GRAM_BYTES


def fit_language_id_model(docs: DataFrame) -> LanguageIdModel:
    """Fit an n-gram model on texts with a non-null `lang`. If there are none, it only predicts "und"."""
    labelled = docs.where("lang IS NOT NULL").select("lang", "text")
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]
    table = (
        map_partitions(labelled, _count_ngrams, "lang string, bucket int, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    language_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[language_indices, table["bucket"].to_numpy()] = table["count"].to_numpy()
    pooled = counts.sum(axis=0) + 1
    counts += _POOLED_GRAMS * pooled / pooled.sum()
    return LanguageIdModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True), dtype="f4")
    )


def identify_languages(pages: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict the most probable language for each row of `page_id`, `url` and `html`.

    Missing signals are skipped: a page with no text, declared language or usable URL gets the most
    common language. Ties go to the language that sorts first. Every row counts as a page regardless
    of its id, and other columns are ignored.

    Returns:
        `page_id`, `url`, `language` and its `probability`, followed by the underlying signals:
        `text_language` (null if the text has no letters), `declared_language` and `host`.
    """
    n_languages = len(model.languages)
    labels = lit(model.languages)
    signals = materialize(_extract_language_signals(pages, model))
    enriched = signals
    for level in ["declared", "suffix", "domain", "host"]:
        votes = signals.groupBy(level).agg(
            _sum_votes(n_languages).alias(f"{level}_votes")
        )
        enriched = shuffle_lookup_join(
            enriched, materialize(votes), [level], "left", "row"
        )
    global_votes = lit(signals.agg(_sum_votes(n_languages)).first()[0])

    log_prior = zip_with(
        _address_prior(global_votes, n_languages),
        _declaration_likelihood(global_votes, model.languages),
        lambda url_prior, declaration_likelihood: log(
            url_prior * declaration_likelihood
        ),
    )
    posterior = _softmax(
        zip_with(
            "text_evidence",
            log_prior,
            lambda text_score, prior_score: text_score + prior_score,
        )
    )
    return enriched.withColumn("posterior", posterior).select(
        "page_id",
        "url",
        _argmax_label(labels, col("posterior")).alias("language"),
        array_max("posterior").alias("probability"),
        when(col("has_text"), _argmax_label(labels, col("votes"))).alias(
            "text_language"
        ),
        col("declared").alias("declared_language"),
        "host",
    )


def _extract_language_signals(pages: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Extract each page's signals and drop its HTML. `votes` holds text-only language probabilities."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    parsed = pages.select(
        col("page_id").cast("bigint"),
        "url",
        markup.declared_language(col("html")).alias("declared"),
        markup.extract_main_text(col("html")).alias("text"),
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = broadcast_model.value.log_likelihoods(batch["text"])
        score_lists = ragged.to_lists(
            scores.ravel(), np.arange(len(batch) + 1) * scores.shape[1]
        )
        passthrough_columns = select_columns(batch, ["page_id", "url", "declared"])
        return passthrough_columns | {
            "text_evidence": score_lists,
            "has_text": scores.any(axis=1),
        }

    schema = "page_id bigint, url string, declared string, text_evidence array<double>, has_text boolean"
    host = markup.extract_host(col("url"))
    weight = col("has_text").cast("double")
    return map_blocks(parsed, score_batch, schema).withColumns(
        {
            "row": monotonically_increasing_id(),
            "host": host,
            "domain": substring_index(host, ".", -2),
            "suffix": substring_index(host, ".", -1),
            "votes": transform(
                _softmax(col("text_evidence")), lambda vote: vote * weight
            ),
        }
    )


def _address_prior(global_votes: Column, n_languages: int) -> Column:
    """Estimate P(language | URL). Each level excludes its child's pages to avoid double counting."""
    levels = [
        global_votes,
        *map(col, ["suffix_votes", "domain_votes", "host_votes", "votes"]),
    ]
    levels = [coalesce(votes, "votes") for votes in levels]
    prior = array_repeat(lit(1 / n_languages), n_languages)
    for parent, child in zip(levels, levels[1:]):
        smoothed = zip_with(
            _subtract_votes(parent, child), prior, lambda n, p: n + _PRIOR_PAGES * p
        )
        prior = _normalize(smoothed)
    return transform(prior, lambda p: (1 - _OPEN_SHARE) * p + _OPEN_SHARE / n_languages)


def _declaration_likelihood(global_votes: Column, languages: list[str]) -> Column:
    """Return the leave-one-out estimate of P(declared | language), or 1 if nothing is declared."""

    def smooth_count(count: Column, index: Column) -> Column:
        matches_declared = lit(languages)[index] == col("declared")
        error_rate = (1 - _DECLARATION_TRUST) / len(languages)
        return count + _PRIOR_PAGES * when(
            matches_declared, _DECLARATION_TRUST
        ).otherwise(error_rate)

    declared_counts = transform(
        _subtract_votes(col("declared_votes"), col("votes")), smooth_count
    )
    likelihoods = zip_with(
        declared_counts,
        _subtract_votes(global_votes, col("votes")),
        lambda count, total: count / (total + _PRIOR_PAGES),
    )
    return coalesce(likelihoods, array_repeat(lit(1.0), len(languages)))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every byte n-gram in the texts' words, and the per-text offsets."""
    words = split_words(texts, _NOT_LETTERS)
    keep_mask = words.data != ord(" ")
    keep_mask[words.ends] = True
    padded = b"".join([b" ", words.data[keep_mask], b" " * _GRAM_BYTES])
    text_offsets = ragged.lengths_to_offsets(words.ends - words.starts + 1)[
        words.offsets
    ]
    counts = np.maximum(np.diff(text_offsets) + 2 - _GRAM_BYTES, 0)
    ngrams = np.ndarray(len(padded) - _GRAM_BYTES, "<u4", padded, strides=(1,))
    buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets[
        ragged.concat_ranges(text_offsets[:-1], counts)
    ], ragged.lengths_to_offsets(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            buckets, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            totals[language] += np.bincount(buckets, minlength=1 << _BUCKET_BITS)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield {
            "lang": [language] * len(buckets),
            "bucket": buckets,
            "count": counts[buckets],
        }


def _sum_votes(n_languages: int) -> Column:
    sums = (F.sum(col("votes")[index]) for index in range(n_languages))
    return array(*(coalesce(total, lit(0.0)) for total in sums))


def _subtract_votes(votes: Column, excluded_votes: Column) -> Column:
    return zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(log_weights: Column) -> Column:
    def exponentiate(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )

    return _normalize(let(log_weights, exponentiate))


def _argmax_label(labels: Column, scores: Column) -> Column:
    return element_at(labels, array_position(scores, array_max(scores)).cast("int"))
