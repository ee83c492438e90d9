"""Determine which lines load, as if each were inserted individually in sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.ingest.status import Status, status_label
from tillscope.model import TABLES, Table
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.together import union_all
from tillscope.sources.dataset import Dataset


def _key_owners(lines: DataFrame, table: Table, data: Dataset) -> DataFrame:
    """Return each post-load key, whether it is already ``stored``, and its first valid line."""
    existing_keys = data[table.name].select(F.col(table.key).alias("key_value"))
    valid_lines = lines.filter(F.col("key_value").isNotNull() & ~F.col("orphan"))
    return (
        valid_lines.select("key_value", "line_id")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("key_value")
        .agg(
            F.max(F.col("line_id").isNull()).alias("stored"),
            F.min("line_id").alias("owner"),
        )
    )


def decide_lines(inspected: DataFrame, data: Dataset) -> DataFrame:
    """Add each line's load ``status``, validating against the existing tables.

    A rejected line does not reserve its key, so each key belongs to the first valid line whose
    parent exists. Each table is joined only to its own parent, which lets Spark broadcast the
    small product table when joining the much larger receipt lines.
    """
    owners: dict[str, DataFrame] = {}
    status_dfs = [
        inspected.filter(~F.col("table_name").isin(list(TABLES))).withColumn(
            "status", F.col("own_status")
        )
    ]
    for table in TABLES.values():
        lines = inspected.filter(F.col("table_name") == table.name)
        is_orphan = is_duplicate = F.lit(False)
        if table.parent:
            parent_keys = owners[table.parent.name].select(
                F.col("key_value").alias("parent_key"), F.lit(True).alias("has_parent")
            )
            lines = lines.join(parent_keys, "parent_key", "left")
            is_orphan = F.col("parent_key").isNotNull() & F.col("has_parent").isNull()
        lines = lines.withColumn("orphan", is_orphan)
        if table.keyed:
            owners[table.name] = prepare_skew_join(_key_owners(lines, table, data))
            lines = lines.join(owners[table.name], "key_value", "left")
            is_duplicate = F.col("stored") | (F.col("owner") < F.col("line_id"))
        status = F.least(
            F.col("own_status"),
            F.when(is_duplicate, Status.DUPLICATE_KEY.code),
            F.when(F.col("orphan"), Status.MISSING_PARENT.code),
        )
        status_dfs.append(lines.select(*inspected.columns, status.alias("status")))
    return union_all(status_dfs).withColumn("status", status_label(F.col("status")))
