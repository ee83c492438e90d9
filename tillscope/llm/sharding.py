"""Sharding by weighted rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only
on the key, the shard ID and the shard's weight. As a result, adding a shard moves records only into
it, removing a shard moves only its records, and changing a weight moves records only to or from
that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.plans.ranking import with_row_number

# Either a count of equally weighted shards numbered from 0, or a mapping of shard ID to weight.
ShardSpec = int | Mapping[int, float]


def _weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    return {shard: weight for shard, weight in weights.items() if weight}


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for ``key``, selected with probability proportional to its weight.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    treated like any other key. Ties go to the higher shard ID.
    """
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard["number"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-shard["weight"] / F.log(uniform)).alias("bid"),
            shard["number"].alias("shard"),
        )

    shard_structs = [
        F.struct(F.lit(shard_id).alias("number"), F.lit(float(weight)).alias("weight"))
        for shard_id, weight in _weights(shards).items()
    ]
    return F.array_max(F.transform(F.array(*shard_structs), score_shard))["shard"]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return each row as a ``record`` struct with its ``shard`` and its ``slot`` in that shard.

    Slots are consecutive from 0 and ordered by key hash, which gives a deterministic pseudorandom
    order. Rows with equal keys get adjacent slots in the same shard. All columns pass through a
    sort, so drop any unneeded ones first.
    """
    sharded = records.select(
        F.struct("*").alias("record"),
        shard_for_key(F.col(key), shards).alias("shard"),
        F.xxhash64(F.col(key).cast("string")).alias("draw"),
        F.col(key).alias("key"),
    )
    return with_row_number(sharded, "shard", ["draw", "key"], "slot").select(
        "record", "shard", "slot"
    )


def find_shard_moves(
    records: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: str = "doc_id",
) -> DataFrame:
    """Return the ``key``, ``old_shard`` and ``new_shard`` of each row moved by resharding."""
    old, new = (
        shard_for_key(F.col(key), shards) for shards in (old_shards, new_shards)
    )
    sharded = records.select(
        F.col(key).alias("key"), old.alias("old_shard"), new.alias("new_shard")
    )
    return sharded.filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(
    records: DataFrame, path: str, shards: ShardSpec, key: str = "doc_id"
) -> None:
    """Write the records as Parquet to ``<path>/shard=<number>``, without a shuffle.

    Any existing ``shard`` column is replaced. ``path`` must not exist yet.
    """
    sharded = records.withColumn("shard", shard_for_key(F.col(key), shards))
    sharded.write.partitionBy("shard").parquet(path)
