"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from arbolake.llm.steps import Step
from arbolake.operators.joins import shuffle_lookup_join


def connected_components(edges: DataFrame, step: Step) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a representative `root` of its component.

    Each iteration relabels every node with the minimum of itself and its neighbours. Nodes are
    ordered by hash, so even a chain of ascending ids shrinks by a constant factor per iteration.
    """
    edges, mappings = step(edges.select("a", "b")), []
    while not mappings or not edges.isEmpty():
        min_endpoint = least(
            *(
                struct(xxhash64(endpoint), col(endpoint).alias("node"))
                for endpoint in "ab"
            )
        )
        mapping = step(
            edges.select(
                explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
            )
            .groupBy("node")
            .agg(F.min("lower").getField("node").alias("root"))
        )
        mappings.append(mapping)
        edges = step(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping, "b"), "b", mapping, "a")
            .where("a != b")
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )

    roots = mappings.pop()
    while mappings:
        roots = step(_relabel_nodes(mappings.pop(), "root", roots, "node"))
    return roots


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, salt_column: str
) -> DataFrame:
    """Relabel the nodes in `column` using `mapping`, leaving unmapped nodes unchanged."""
    joined = shuffle_lookup_join(
        df, mapping.toDF(column, "_moved"), [column], "left", salt_column
    )
    return joined.withColumn(column, coalesce("_moved", column)).select(*df.columns)
