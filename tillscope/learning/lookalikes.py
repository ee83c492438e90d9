"""Approximate k-nearest-neighbour search for customers by cosine similarity of product groups.

Each customer is assigned to a few *cells* (candidate buckets). The entries are sorted by cell and
split into fixed-size blocks, and each block is searched with one matrix multiplication that keeps
only the top matches. The cost per customer is constant, even if a third of them share one profile.

The initial cells correspond to k-means centroids (``landmark`` in the data), with the entries of a
cell sorted by their nearest centroids. Later iterations use NN-Descent (Dong, Charikar and Li,
2011): each customer defines a cell containing their current neighbours and reverse neighbours. The
number of cells therefore scales with the customers, and neighbours of neighbours become candidates.
The search iterates until an audit against exact results for a sample meets the quality target.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.arrays import top_k_indices, flatten, search_sorted
from tillscope.plans.graphs import symmetrize_edges
from tillscope.plans.lineage import ScratchTables, materialize, staged
from tillscope.sources.dataset import create_empty_df

# Centroids only initialise the search, so a capped number is enough for any dataset size.
MAX_LANDMARKS = 2_048
SAMPLES_PER_CENTROID = 8
CUSTOMERS_PER_CENTROID = 64
CELLS_PER_PROFILE = 6
BLOCKS_PER_PARTITION = 256

# A match passes the audit if its similarity is within this tolerance of the exact k-th neighbour's.
SIMILARITY_TOLERANCE = 0.01
AUDIT_SAMPLE_SIZE = 256

# Candidates kept per requested match, and consecutive iterations allowed without improvement.
BREADTH, PATIENCE = 3, 3

MATCH_SCHEMA = "customer_id bigint, similar_customer_id bigint, similarity double"


@dataclass(frozen=True)
class _Profiles:
    """Customer profiles as L2-normalised vectors with one dimension per entry in ``groups``."""

    ids: np.ndarray
    groups: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, groups: np.ndarray | None = None) -> "_Profiles":
        """Build profiles from a batch. If ``groups`` is given, others only affect the norm."""
        group_ids, row_idx = flatten(batch["groups"])
        counts = flatten(batch["counts"])[0].astype(np.float64)
        weights = counts / np.sqrt(np.bincount(row_idx, counts**2))[row_idx]
        groups = np.unique(group_ids) if groups is None else groups
        col_idx, is_known = search_sorted(groups, group_ids)
        vectors = np.zeros((len(batch), len(groups)))
        vectors[row_idx[is_known], col_idx[is_known]] = weights[is_known]
        return cls(batch["customer_id"].to_numpy(), groups, vectors)

    def best_among(self, candidates: "_Profiles", matches: int) -> pa.RecordBatch:
        similarities = self.vectors @ candidates.vectors.T
        similarities[self.ids[:, None] == candidates.ids] = -np.inf
        row_idx, col_idx = top_k_indices(similarities, matches)
        return pa.record_batch(
            {
                "customer_id": self.ids[row_idx],
                "similar_customer_id": candidates.ids[col_idx],
                "similarity": similarities[row_idx, col_idx].round(12),
            }
        )


def _sample_profiles(profiles: DataFrame, size: int, seed: int) -> _Profiles:
    sample = (
        profiles.orderBy(F.xxhash64(F.lit(seed), "customer_id")).limit(size).toArrow()
    )
    return _Profiles.of(pa.concat_batches(sample.to_batches()))


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with two iterations of spherical k-means, initialised from the sample."""
    centroids = sample[:count]
    for _ in range(2):
        nearest = np.concatenate(
            [
                (chunk @ centroids.T).argmax(1)
                for chunk in np.array_split(sample, SAMPLES_PER_CENTROID)
            ]
        )
        centroids = centroids * 1e-3
        np.add.at(centroids, nearest, sample)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ``size`` consecutive rows. The last block also includes the remainder."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _assign_centroid_cells(
    profiles: DataFrame, total: int, block: int, seed: int
) -> DataFrame:
    """Assign each profile to one ``cell`` for each of its nearest centroids."""
    num_centroids = min(total // CUSTOMERS_PER_CENTROID + 1, MAX_LANDMARKS)
    sample = _sample_profiles(profiles, num_centroids * SAMPLES_PER_CENTROID, seed)
    groups = sample.groups
    centroids = _fit_centroids(sample.vectors, num_centroids)
    num_nearest = min(CELLS_PER_PROFILE, num_centroids)

    def add_nearest_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, block):
            similarities = _Profiles.of(batch, groups).vectors @ centroids.T
            row_idx, nearest = top_k_indices(similarities, num_nearest)
            nearest = nearest[
                np.lexsort((nearest, -similarities[row_idx, nearest], row_idx))
            ]
            offsets = np.arange(len(batch) + 1) * num_nearest
            yield batch.append_column(
                "nearest", pa.ListArray.from_arrays(offsets, nearest)
            )

    return (
        profiles.mapInArrow(
            add_nearest_centroids, f"{profiles.schema.toDDL()}, nearest array<bigint>"
        )
        .withColumn("landmark", F.explode("nearest"))
        .select(*profiles.columns, F.struct("landmark", "nearest").alias("cell"))
    )


def _assign_neighbour_cells(profiles: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Assign each profile to the ``cell`` of each of its neighbours and reverse neighbours."""
    edges = neighbours.select("customer_id", "similar_customer_id", "similarity")
    edges = symmetrize_edges(edges.toDF("source", "target", "similarity"))
    cells = edges.select(
        F.col("source").alias("customer_id"), F.struct("target", "similarity")
    )
    return profiles.join(cells.toDF("customer_id", "cell").distinct(), "customer_id")


def _find_candidates(entries: DataFrame, matches: int, block: int) -> DataFrame:
    """Sort the materialised entries by cell and find candidate matches within each block."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, block):
            _, unique_idx = np.unique(batch["customer_id"], return_index=True)
            block_profiles = _Profiles.of(batch.take(unique_idx))
            yield block_profiles.best_among(block_profiles, matches)

    # Use several blocks per partition so that no partition is too small for a customer's matches.
    num_blocks = entries.count() // block
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_blocks // BLOCKS_PER_PARTITION, min(num_blocks // 4, parallelism), 1
    )
    return (
        entries.repartitionByRange(num_partitions, "cell", "customer_id")
        .sortWithinPartitions("cell", "customer_id")
        .drop("cell")
        .mapInArrow(match_blocks, MATCH_SCHEMA)
    )


def _keep_top_matches(candidates: DataFrame, matches: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy(
        F.desc("similarity"), "similar_customer_id"
    )
    return (
        candidates.repartition("customer_id")
        .groupBy("customer_id", "similar_customer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("match_rank", F.row_number().over(window))
        .filter(F.col("match_rank") <= matches)
        .select("customer_id", "match_rank", "similar_customer_id", "similarity")
    )


def _exact_knn_thresholds(profiles: DataFrame, matches: int) -> DataFrame:
    """Compute the exact k-th neighbour similarity for a fixed-size customer sample in one scan."""
    audit_sample = _sample_profiles(profiles, AUDIT_SAMPLE_SIZE, seed=-1)

    def match_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield audit_sample.best_among(
                _Profiles.of(batch, audit_sample.groups), matches
            )

    window = Window.partitionBy("customer_id").orderBy(F.desc("similarity"))
    return (
        profiles.mapInArrow(match_sample, MATCH_SCHEMA)
        .withColumn("match_rank", F.row_number().over(window))
        .filter(F.col("match_rank") <= matches)
        .groupBy("customer_id")
        .agg(F.min("similarity").alias("threshold"))
    )


def _run_nn_descent(
    profiles: DataFrame, matches: int, quality: float, block: int
) -> DataFrame:
    """Run NN-Descent until the audit passes, using new centroids after a stalled iteration."""
    total = profiles.count()
    num_candidates = BREADTH * matches
    neighbours = _keep_top_matches(
        create_empty_df(profiles.sparkSession, MATCH_SCHEMA), num_candidates
    )
    if total < 2:
        return neighbours
    is_hit = (F.col("similarity") >= F.col("threshold") - SIMILARITY_TOLERANCE).cast(
        "int"
    )
    with ScratchTables() as scratch:
        thresholds = scratch.table(_exact_knn_thresholds(profiles, matches))
        prev_recall, num_stalled = -1.0, 0
        for seed in itertools.count():
            use_centroids = num_stalled or not seed
            entries = scratch.table(
                _assign_centroid_cells(profiles, total, block, seed)
                if use_centroids
                else _assign_neighbour_cells(profiles, neighbours)
            )
            candidates = _find_candidates(entries, num_candidates, block).unionByName(
                neighbours.drop("match_rank")
            )
            neighbours = scratch.replace(
                neighbours, _keep_top_matches(candidates, num_candidates)
            )
            scratch.release(entries)
            top_matches = neighbours.filter(F.col("match_rank") <= matches)
            recall = (
                top_matches.join(thresholds, "customer_id").agg(F.avg(is_hit)).head()[0]
            )
            if recall >= quality:
                return materialize(top_matches)
            prev_recall, num_stalled = recall, (
                0 if recall > prev_recall else num_stalled + 1
            )
            if num_stalled > PATIENCE:
                raise RuntimeError(f"only {recall:.0%} of the audited matches are good")


def lookalike_customers(
    periods: DataFrame, matches: int = 5, quality: float = 0.9, block: int = 1_024
) -> DataFrame:
    """Return ``matches`` lookalikes for each customer in the periods view, with exact similarities.

    ``quality`` is the minimum recall: the fraction of audited matches that must reach the exact
    k-th neighbour's similarity, within ``SIMILARITY_TOLERANCE``. Raises ``RuntimeError`` if the
    search stalls below it.
    """
    profiles = (
        periods.groupBy("customer_id")
        .agg(F.collect_list(F.struct("group_id", "group_purchase")).alias("mix"))
        .select(
            "customer_id",
            F.col("mix.group_id").alias("groups"),
            F.col("mix.group_purchase").alias("counts"),
        )
    )
    with staged(profiles) as staged_profiles:
        return _run_nn_descent(staged_profiles, matches, quality, block)
