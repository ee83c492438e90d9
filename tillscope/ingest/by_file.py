"""Determine which files load, as if each were appended atomically in sequence.

Whether a file loads depends on which earlier files did: they may have inserted one of its keys or
a parent key it references. Lines are first aggregated into *links* between files. Keys contained
in the same set of files behave identically and form one *bundle*; a link records that a file
contains a bundle or references it as parent keys. File statuses are then resolved from the links
alone, one level of the table hierarchy at a time: by aggregation for files without key conflicts,
and otherwise by a sequential scan of each conflict group on an executor. The number of Spark
passes is independent of the length of any dependency chain.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.ingest import validation
from tillscope.ingest.status import Status, status_label
from tillscope.plans.components import connected_components
from tillscope.plans.lineage import ScratchTables, materialize
from tillscope.sources.dataset import Dataset
from tillscope.sources.delimited import natural_sort_key

FILE_COLUMNS = ["table_name", "file_id"]
KEY_COLUMNS = ["key_table", "key_value"]


def file_links(inspected: DataFrame, data: Dataset) -> DataFrame:
    """Build each file's links, with the ``own_status`` it has independently of other files.

    A link with a null ``bundle`` only carries that status. A bundle contained in multiple files
    is marked ``contested``.
    """

    def build_key_ref(table: Column, key: str, holds_key: bool) -> Column:
        return F.struct(
            table.alias("key_table"),
            F.col(key).alias("key_value"),
            F.lit(holds_key).alias("holds"),
        )

    holds_key = F.col("holds")
    is_stored = F.col("stored")
    line_key_refs = F.array(
        build_key_ref(F.col("table_name"), "key_value", True),
        build_key_ref(validation.line_parent_table(), "parent_key", False),
    )
    file_key_refs = (
        inspected.select(*FILE_COLUMNS, "own_status", F.inline(line_key_refs))
        .groupBy(*FILE_COLUMNS, *KEY_COLUMNS, "holds")
        .agg(F.min("own_status").alias("own_status"), F.count("*").alias("lines"))
        .join(
            validation.stored_keys(data, validation.KEYED_TABLES).withColumn(
                "stored", F.lit(True)
            ),
            KEY_COLUMNS,
            "left",
        )
    )

    # A key has at most one row per file here. Its bundle is a 128-bit hash of the set of files
    # that contain it.
    has_key = F.col("key_value").isNotNull()
    key_window = Window.partitionBy(KEY_COLUMNS)
    digest = [
        F.zeroifnull(
            F.bit_xor(F.when(holds_key, F.xxhash64(F.lit(half), *FILE_COLUMNS))).over(
                key_window
            )
        ).alias(half)
        for half in ("high", "low")
    ]
    is_duplicate = holds_key & has_key & (is_stored | (F.col("lines") > 1))
    own_status = F.least("own_status", F.when(is_duplicate, Status.DUPLICATE_KEY.code))
    return (
        file_key_refs.withColumn(
            "bundle", F.when(has_key & is_stored.isNull(), F.struct(*digest))
        )
        .withColumn(
            "contested",
            F.col("bundle").isNotNull() & (F.count_if(holds_key).over(key_window) > 1),
        )
        .groupBy(*FILE_COLUMNS, "holds", "bundle", "contested")
        .agg(F.min(own_status).alias("own_status"))
    )


def _resolve_file_statuses(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve each file's status, given the load order (``taker``) of each bundle's owning file."""
    holds_key = F.col("holds")
    already_loaded = F.coalesce(F.col("taker") < F.col("turn"), F.lit(False))
    status = F.least(
        F.col("own_status"),
        F.when(holds_key & already_loaded, Status.DUPLICATE_KEY.code),
        F.when(
            F.col("bundle").isNotNull() & ~holds_key & ~already_loaded,
            Status.MISSING_PARENT.code,
        ),
    )
    return (
        links.join(owners, "bundle", "left")
        .groupBy(FILE_COLUMNS)
        .agg(F.min(status).alias("status"))
    )


def _find_conflict_groups(links: DataFrame) -> DataFrame:
    """Map the ``node`` of each file with key conflicts to its connected component's ``label``."""
    conflicts = links.filter(F.col("holds") & F.col("contested"))
    min_nodes = conflicts.groupBy("bundle").agg(F.min("node").alias("target"))
    return connected_components(
        conflicts.withColumnRenamed("node", "source").join(min_nodes, "bundle")
    )


def _find_rejected_files(rivals: pa.Table) -> pa.Table:
    """Return the otherwise valid files that contain a bundle loaded by an earlier file."""
    sort_keys = [
        tuple(load_order.values()) for load_order in rivals["turn"].to_pylist()
    ]
    loaded_bundles = set()
    is_rejected = [False] * len(sort_keys)
    for file_index in sorted(range(len(sort_keys)), key=sort_keys.__getitem__):
        bundles = {
            tuple(bundle.values()) for bundle in rivals["bundles"][file_index].as_py()
        }
        is_rejected[file_index] = not loaded_bundles.isdisjoint(bundles)
        if not is_rejected[file_index]:
            loaded_bundles |= bundles
    return rivals.select(["turn"]).filter(is_rejected)


def _get_granted_claims(claims: DataFrame, conflict_groups: DataFrame) -> DataFrame:
    """Return the bundle claims of files that are not rejected for a key conflict."""
    rejected_files = (
        claims.filter("contested")
        .groupBy("node", "turn")
        .agg(F.collect_list("bundle").alias("bundles"))
        .join(conflict_groups, "node")
        .groupBy("label")
        .applyInArrow(_find_rejected_files, claims.select("turn").schema)
    )
    return claims.join(rejected_files, "turn", "left_anti")


def decide_files(
    inspected: DataFrame, data: Dataset, parents_first: bool = True
) -> DataFrame:
    """Add each file's load ``status`` to its lines, validating against the existing tables.

    Files load in ascending ``file_id`` order, using natural sort order for names. With
    ``parents_first``, all of a table's files load after those of its parent table.
    """
    file_id, depth = F.col("file_id"), F.col("depth")
    sort_by_name = dict(inspected.dtypes)["file_id"] == "string"
    load_order = F.struct(
        (depth if parents_first else F.lit(0)).alias("wave"),
        (natural_sort_key(file_id) if sort_by_name else file_id).alias("rank"),
        *FILE_COLUMNS,
    )
    has_new_keys = F.col("holds") & F.col("bundle").isNotNull()
    with ScratchTables() as scratch:
        links = scratch.table(
            file_links(inspected, data)
            .withColumn("depth", validation.per_table(lambda table: F.lit(table.depth)))
            .withColumns({"turn": load_order, "node": F.xxhash64(*FILE_COLUMNS)})
        )
        depths, conflict_depths = (
            links.filter(has_new_keys)
            .agg(F.collect_set(depth), F.collect_set(F.when(F.col("contested"), depth)))
            .head()
        )
        conflict_groups = _find_conflict_groups(links) if conflict_depths else None
        owners = links.select("bundle", F.col("turn").alias("taker")).limit(0)
        for level in sorted(depths):
            level_links = links.filter(depth == level)
            valid_files = _resolve_file_statuses(level_links, owners).filter(
                F.col("status") == Status.LOADED.code
            )
            claims = level_links.filter(has_new_keys).join(
                valid_files, FILE_COLUMNS, "left_semi"
            )
            if level in conflict_depths:
                claims = _get_granted_claims(claims, conflict_groups)
            owners = scratch.replace(
                owners, owners.union(claims.select("bundle", "turn"))
            )
        statuses = materialize(_resolve_file_statuses(links, owners))
    return inspected.join(statuses, FILE_COLUMNS).withColumn(
        "status", status_label(F.col("status"))
    )
