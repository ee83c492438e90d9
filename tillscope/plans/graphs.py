"""Helpers for graphs stored as edge DataFrames with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    source, target = F.col("source"), F.col("target")
    reverse_edge = F.struct(target.alias("source"), source.alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(
        F.inline(F.array(F.struct(source, target), reverse_edge)), *other_cols
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their ``label``. Unlabeled nodes are left unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(df.columns)
