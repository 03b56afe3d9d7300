"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node reachable over the (``low``, ``high``) edges.

    Each iteration points every node at its smallest neighbour, compresses paths by pointer jumping and contracts the
    graph, so the iteration count is logarithmic in component size. Both sides of every join are materialized, which
    lets adaptive query execution split skewed partitions and limits recomputation after executor loss to one step.
    """
    components = edges.limit(0).select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        components = stored(
            replace_with_roots(components, "root", roots).unionByName(roots), "roots"
        )
        edges = _canonicalize_edges(
            replace_with_roots(replace_with_roots(edges, "low", roots), "high", roots)
        )
    return components


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes missing from ``roots`` unchanged."""
    joined = df.join(
        roots.select(F.col("node").alias(column), F.col("root").alias("_root")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    )
    return stored(ordered.where(F.col("low") < F.col("high")).distinct(), "links")


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents = stored(parents, "hooks")
    while True:
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        compressed = parents.join(grandparents, "root", "left").select(
            "node",
            F.coalesce("above", "root").alias("root"),
            F.col("above").isNotNull().alias("moved"),
        )
        parents = stored(compressed, "hooks")
        if parents.where("moved").isEmpty():
            return parents.drop("moved")
