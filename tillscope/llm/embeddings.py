"""Find near-duplicate vectors using randomly rotated binary codes with correction factors.

Identical vectors are deduplicated. Each distinct vector is assigned a code, a factor and a few
cells. The total cell count grows with the table to keep cell size constant. Cells are processed in
tiles of bounded size, where similarity estimates and confidence bounds select the candidate pairs
to recompute exactly. A tile returns one row per vector rather than per pair, so the output stays
linear even for a large cluster of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.quantization import Cells, Quantizer, unit_rows
from tillscope.llm.words import to_list_array
from tillscope.plans.components import connected_components, find_component_roots
from tillscope.plans.graphs import relabel_nodes
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import ScratchTables, materialize

ENCODE_BATCH_SIZE = 2048
RECOMPUTE_BATCH_VALUES = 1 << 18


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. Vectors link only if their similarity is at least ``cosine``.

    A pair exactly at the threshold shares a cell with probability ``recall``; closer pairs do so
    more often. The confidence bound has a false negative rate of at most ``miss``. There is one
    cell per ``vectors_per_cell`` vectors, and a tile holds two blocks of about ``block_size`` each.
    """

    cosine: float = 0.9
    recall: float = 0.999
    miss: float = 1e-6
    vectors_per_cell: int = 128
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1 and 0 < self.miss < 1):
            raise ValueError("cosine, recall and miss must lie between 0 and 1")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _encode(
    quantizer: Quantizer, cells: Cells, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dimensions):
            same_dim_rows = batch.filter(pc.equal(dimensions, dim))
            for start in range(0, same_dim_rows.num_rows, ENCODE_BATCH_SIZE):
                rows = same_dim_rows.slice(start, ENCODE_BATCH_SIZE)
                unit_vectors = unit_rows(_to_matrix(rows["vector"]))
                (codes, factors), cell_ids = quantizer.encode(unit_vectors), cells.of(
                    unit_vectors
                )
                offsets = np.arange(0, cell_ids.size + 1, cell_ids.shape[1])
                yield (
                    rows.append_column("code", pa.array(map(bytes, codes), pa.binary()))
                    .append_column("factor", pa.array(factors))
                    .append_column("cells", to_list_array(cell_ids.ravel(), offsets))
                )


def _shares_lower_cell(
    cells: np.ndarray, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether each pair also shares a lower-numbered cell, where it is counted instead."""
    pair_cells = np.sort(np.hstack([cells[left], cells[right]]), axis=1)
    return ((pair_cells[:, 1:] == pair_cells[:, :-1]) & (pair_cells[:, 1:] < cell)).any(
        axis=1
    )


def _link_tile(quantizer: Quantizer, search: SearchConfig, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and component root within the tile."""
    tile = tile.sort_by([("block", "ascending"), ("leader", "ascending")])
    ids, copy_counts, factors, blocks = (
        tile[name].to_numpy() for name in ("leader", "copies", "factor", "block")
    )
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low", "high")
    )
    unit_vectors = unit_rows(_to_matrix(tile["vector"]))
    cells = _to_matrix(tile["cells"])
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    left_end = np.count_nonzero(blocks == low_block)
    right_start = np.searchsorted(blocks, high_block)
    candidate_mask = quantizer.may_reach(
        codes[:left_end],
        factors[:left_end],
        unit_vectors[right_start:],
        search.cosine,
        search.miss,
    )

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    pairs = np.flatnonzero(
        np.triu(candidate_mask, 1) if low_block == high_block else candidate_mask
    )
    batch_size = max(RECOMPUTE_BATCH_VALUES // unit_vectors.shape[1], 1)
    for start in range(0, len(pairs), batch_size):
        left, right = np.divmod(
            pairs[start : start + batch_size], candidate_mask.shape[1]
        )
        is_new_pair = ~_shares_lower_cell(cells, cell, left, right + right_start)
        left = left[is_new_pair]
        right = right[is_new_pair] + right_start
        is_match = (
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
            >= search.cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = find_component_roots(len(ids), roots[left], roots[right])[roots]
    return pa.table({"source": ids, "target": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Assign vectors to tiles by replicating each one per block in each of its cells."""
    cell_key = ["dimensions", "cell"]
    block = F.col("block")
    other_block = F.col("other")
    cell_assignments = encoded.withColumn("cell", F.explode("cells"))
    oversized_cells = (
        cell_assignments.groupBy(cell_key)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block_count = F.coalesce("blocks", F.lit(1))
    return (
        cell_assignments.join(prepare_skew_join(oversized_cells), cell_key, "left")
        .withColumn("block", F.pmod(F.xxhash64("leader"), block_count))
        .withColumn("other", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other directly linked rows, including identical vectors and duplicate
    rows. Each connected component is labeled with its lowest id, which is the one kept. A row has
    no links if its id is null, or if its vector is null, empty or zero, or has a null or non-finite
    element. Vectors of different dimensions never link.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    vec_id = F.col("vec_id").cast("long")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        vec_id.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    fingerprint = F.when(
        is_valid, F.struct(*[F.xxhash64(F.lit(salt), vector) for salt in range(2)])
    )
    vectors = embeddings.select(vec_id, fingerprint, vector).toDF(
        "vec_id", "identity", "vector"
    )
    quantizer = Quantizer(search.seed)

    with ScratchTables() as scratch:
        distinct_vectors = scratch.table(
            vectors.filter(F.col("identity").isNotNull())
            .groupBy("identity", "vector", F.size("vector").alias("dimensions"))
            .agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
        )
        cell_count = distinct_vectors.count() // search.vectors_per_cell
        cells = Cells.plan(cell_count, search.cosine, search.recall, search.seed)
        encode = partial(_encode, quantizer, cells)
        unencoded = distinct_vectors.drop("identity")
        schema = f"{unencoded.schema.toDDL()}, code binary, factor float, cells array<bigint>"
        edges = scratch.table(
            _assign_tiles(
                scratch.table(unencoded.mapInArrow(encode, schema)), search.block_size
            )
            .groupBy("dimensions", "cell", "low", "high")
            .applyInArrow(
                lambda tile: _link_tile(quantizer, search, tile),
                "source bigint, target bigint, links bigint",
            )
        )
        link_counts = edges.groupBy(F.col("source").alias("leader")).agg(
            F.sum("links").alias("links")
        )
        representatives = distinct_vectors.join(link_counts, "leader", "left").select(
            "identity",
            "leader",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        components = relabel_nodes(
            representatives, "leader", connected_components(edges)
        )
        component_id = F.coalesce("leader", "vec_id")
        return materialize(
            vectors.join(components, "identity", "left").select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
