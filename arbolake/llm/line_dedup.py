"""Deleting runs of lines that an earlier place in the corpus already holds, found by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) picks the line with the smallest hash from every
window of `min_lines` lines. Equal windows pick the same line, so every repeated run shares a
fingerprint with its original, and only fingerprints need to be joined. Built-in expressions do all
the work, and texts are shuffled once, to meet their deletions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from arbolake.llm.documents import DOC_KEY, annotate, get_distinct_texts
from arbolake.llm.spans import collect_spans, let, map_gaps, total_length
from arbolake.llm.steps import Step, steps, materialize
from arbolake.operators.joins import shuffle_lookup_join

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Delete every run of `min_lines` or more lines that also starts at an earlier place.

    The earlier place may be in the same document, and the first occurrence of a line always stays.
    Lines end at LF and are compared by a 64-bit hash, without surrounding white space. Blank lines
    neither count nor interrupt a run, and those inside a deleted run go with it. A null text stays
    null. Repeated rows are one document and do not delete each other; a null `doc_id` comes last.

    Returns:
        `docs` with the remaining `text`, the `removed_lines` as spans of line numbers from 0, and
        their total `n_removed_lines`.
    """
    runs = col("spans")
    return annotate(
        docs,
        _find_repeated_runs(docs, min_lines),
        text=_remove_line_runs(runs),
        removed_lines=coalesce(runs, array()),
        n_removed_lines=total_length(runs),
    )


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """`remove_repeated_lines` as a filter: adds no columns and drops texts that end up blank."""
    runs = _find_repeated_runs(docs, min_lines)
    return annotate(docs, runs, text=_remove_line_runs(col("spans"))).where(
        r"text RLIKE '\\S'"
    )


def _find_repeated_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    # Windows of one line alone would leave the blank lines inside a longer run.
    windows = [1, 2] if min_lines == 1 else [min_lines]
    with steps(docs.sparkSession) as step:
        texts = get_distinct_texts(docs, step)
        repeats = [_find_repeated_windows(texts, window, step) for window in windows]
        return materialize(
            collect_spans(reduce(DataFrame.unionByName, repeats), DOC_KEY)
        )


def _find_repeated_windows(texts: DataFrame, window: int, step: Step) -> DataFrame:
    fingerprints = step(winnow(texts, window))
    shared = step(
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matches = shuffle_lookup_join(
        fingerprints, shared, ["fingerprint"], "inner", "digest"
    )
    # Each place is compared with the first that extends alike, not with all others.
    extended = step(_extend_matches(matches, window))
    place = struct(*DOC_KEY, "start")
    firsts = step(
        extended.groupBy("run")
        .agg(F.min(place).alias("first"), count("*").alias("count"))
        .where("count > 1")
    )
    repeats = shuffle_lookup_join(extended, firsts, ["run"], "inner", "digest")
    return repeats.where(place > col("first"))


def winnow(texts: DataFrame, window: int) -> DataFrame:
    """One row for each line that has the smallest hash in a window of non-blank lines.

    Returns:
        The `KEY`, the line's hash as `fingerprint`, and as `context` the number and hash of the
        lines on both sides of it, as far as the windows reach that picked it.
    """

    def fingerprints(lines: Column) -> Column:
        def pick(start: Column) -> Column:
            hashes = F.slice(lines, start + 1, window).getField("hash")
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def describe(picks: Column, line: Column, start: Column) -> Column:
            n_windows = size(
                F.filter(F.slice(picks, start + 1, window), lambda p: p == line)
            )
            fingerprint = struct(
                lines[line].getField("hash").alias("fingerprint"),
                F.slice(lines, start + 1, n_windows + window - 1).alias("context"),
            )
            return when(~get(picks, start - 1).eqNullSafe(line), fingerprint)

        starts = when(size(lines) >= window, sequence(lit(0), size(lines) - window))
        return let(
            transform(starts, pick),
            lambda picks: array_compact(
                transform(picks, lambda line, start: describe(picks, line, start))
            ),
        )

    return texts.select(*DOC_KEY, inline(let(_hash_lines(), fingerprints)))


def _hash_lines() -> Column:
    def describe(line: Column, number: Column) -> Column:
        content = btrim(line, lit(_WHITESPACE))
        hashed = struct(number.alias("number"), xxhash64(content).alias("hash"))
        return when(content != "", hashed)

    return array_compact(transform(split("text", "\n"), describe))


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Every extension of a fingerprint to the left and right that makes a whole window.

    A longer match is a chain of such extensions, which overlap and are merged afterwards.
    """
    firsts = sequence(lit(1), size("context") - window + 1)
    extensions = transform(firsts, lambda first: F.slice("context", first, window))
    lines = col("lines")
    return matches.select(*DOC_KEY, explode(extensions).alias("lines")).select(
        *DOC_KEY,
        xxhash64("lines.hash").alias("run"),
        lines[0].getField("number").alias("start"),
        (lines[window - 1].getField("number") + 1).alias("end"),
    )


def _remove_line_runs(runs: Column) -> Column:
    def join_gaps(lines: Column) -> Column:
        gaps = map_gaps(
            runs, size(lines), lambda first, length: F.slice(lines, first, length)
        )
        return array_join(flatten(gaps), "\n")

    return when(runs.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_gaps)
    )
