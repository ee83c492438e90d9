"""Reuse one shuffle across transformations on the same key, handling hot keys separately."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.lineage import materialize_in_buckets

Step = Callable[[DataFrame], DataFrame]

# Target row count per sort or aggregation task, regardless of table size.
TASK_ROWS = 300_000


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, or more if ``row_count`` requires it.

    An explicit count also stops Spark from coalescing partitions by compressed size, which is a
    small fraction of the memory needed to aggregate and sort them.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(row_count / TASK_ROWS)
    )


@dataclass(frozen=True, eq=False)
class Split:
    """A DataFrame split into two parts with disjoint keys to isolate skew.

    ``ordinary`` is partitioned by the key, so aggregations and windows that include the key need
    no further shuffle. ``busy`` holds the hot keys, whose rows stay spread across partitions and
    are shuffled for each transformation.
    """

    ordinary: DataFrame
    busy: DataFrame
    key: str
    partitions: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, hot_keys: DataFrame, estimated_rows: int
    ) -> "Split":
        """Split ``df`` on ``hot_keys``, which are broadcast and only affect performance."""
        broadcast_keys = F.broadcast(hot_keys.select(key))
        num_partitions = partitions_for(df.sparkSession, estimated_rows)
        ordinary = df.join(broadcast_keys, key, "left_anti").repartition(
            num_partitions, key
        )
        return cls(
            ordinary, df.join(broadcast_keys, key, "left_semi"), key, num_partitions
        )

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.ordinary, self.busy))

    def each(self, step: Step, hot_key_step: Step | None = None) -> "Split":
        """Transform both parts, using ``hot_key_step`` for the hot keys if given.

        A step must only combine rows that share a key.
        """
        return replace(
            self, ordinary=step(self.ordinary), busy=(hot_key_step or step)(self.busy)
        )

    def union(self) -> DataFrame:
        """Union both parts into one DataFrame."""
        return self.ordinary.unionByName(self.busy)

    def stored(self, *sort_cols: str) -> "Split":
        """Materialize both parts in one pass, preserving their partitioning.

        Each key's rows are sorted by ``sort_cols``.
        """
        flagged = self.each(
            lambda df: df.withColumn("_busy", F.lit(False)),
            lambda df: df.withColumn("_busy", F.lit(True)),
        )
        bucketed, unbucketed = materialize_in_buckets(
            flagged.union(), self.key, self.partitions, sort_cols
        )
        is_hot = F.col("_busy")
        return replace(
            self,
            ordinary=bucketed.filter(~is_hot).drop("_busy"),
            busy=unbucketed.filter(is_hot).drop("_busy"),
        )
