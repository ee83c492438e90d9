"""Compute word shingles and find those that occur in more than one document.

Most shingles in a corpus occur once and cannot produce a match. Finding the shared ones is the only
step of a similarity join that shuffles every shingle, so shingles are packed into about nine bytes
each.
"""

from functools import partial
from itertools import count, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm import words
from tillscope.llm.corpus import BLOCK_CHARACTERS, map_texts

BUCKET_SHINGLES = 1_000_000
PACK_BLOCK_CHARACTERS = 32 * BLOCK_CHARACTERS
TEXT_BATCH_SIZE = 48
PACKED_SCHEMA = "bucket int, doc_ids array<bigint>, counts array<int>, shingles binary"
# The lowest bit of a shingle hash is reserved to flag shingles already known to be shared.
SHARED_FLAG = np.uint64(1)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    codes, offsets = words.to_code_points(texts)
    is_whitespace = (codes == words.SPACE) | (
        codes - np.uint32(ord("\t")) <= ord("\r") - ord("\t")
    )
    lowercased = codes | (codes - np.uint32(ord("A")) < 26) * np.uint32(32)
    hashes, bounds = words.Words.split(lowercased, ~is_whitespace, offsets)
    windows = words.rolling_hashes(hashes, width)
    sets = []
    for start, end in pairwise(bounds.tolist()):
        if end - start >= width:
            shingles = windows[start : end - width + 1]
        else:
            shingles = words.rolling_hashes(hashes[start:end], max(end - start, 1))
        shingles = np.sort(shingles & ~SHARED_FLAG)
        sets.append(shingles[_run_start_mask(shingles)])
    return sets


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def _duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _summarize(width: int, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    sets = shingle_sets(texts, width)
    sizes = pa.array(map(len, sets), pa.int64())
    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )
    return pa.record_batch({"doc_id": ids, "size": sizes, "fingerprint": fingerprints})


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle set ``size`` and a ``fingerprint`` shared by equal sets."""
    schema = "doc_id bigint, size bigint, fingerprint binary"
    return map_texts(docs, partial(_summarize, width), schema)


def _pack_by_bucket(
    buckets: int, partition_keys: np.ndarray, doc_ids: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, with run-length encoded document IDs."""
    bucket = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, doc_ids, shingles = bucket[order], doc_ids[order], shingles[order]
    run_starts = np.flatnonzero(_run_start_mask(bucket, doc_ids))
    counts = np.diff(run_starts, append=len(bucket)).astype(np.int32)
    bounds = np.append(np.flatnonzero(_run_start_mask(bucket)), len(bucket))
    run_bounds = np.searchsorted(run_starts, bounds)
    packed = [shingles[start:end].tobytes() for start, end in pairwise(bounds)]
    return pa.record_batch(
        {
            "bucket": bucket[bounds[:-1]].astype(np.int32),
            "doc_ids": words.to_list_array(doc_ids[run_starts], run_bounds),
            "counts": words.to_list_array(counts, run_bounds),
            "shingles": pa.array(packed, pa.binary()),
        }
    )


def _unpack_shingles(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("doc_ids", "counts")
    )
    shingles = np.frombuffer(b"".join(parcels["shingles"].to_pylist()), np.uint64)
    return np.repeat(ids, counts), shingles


def _pack_shingles(
    width: int, buckets: int, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    """Pack the shingles of a block of documents, bucketed by shingle hash.

    When a shingle repeats within the block, only one occurrence is bucketed by its hash. The rest
    are already known to be shared and are bucketed by document ID instead. This avoids bucket skew
    even when a passage appears in a third of the corpus.
    """
    sets = [
        shingle_set
        for start in range(0, len(texts), TEXT_BATCH_SIZE)
        for shingle_set in shingle_sets(texts[start : start + TEXT_BATCH_SIZE], width)
    ]
    shingles = np.concatenate(sets)
    doc_ids = np.repeat(ids.to_numpy(), [len(shingle_set) for shingle_set in sets])
    order = np.argsort(shingles)
    is_run_start = _run_start_mask(shingles[order])
    partition_keys = shingles.view(np.int64) >> 1
    partition_keys[order[~is_run_start]] = doc_ids[order[~is_run_start]]
    shingles[order[_duplicate_mask(is_run_start)]] |= SHARED_FLAG
    return _pack_by_bucket(buckets, partition_keys, doc_ids, shingles)


def _filter_shared_shingles(buckets: int, parcels: pa.Table) -> pa.Table:
    """Keep a bucket's shingles that occur in multiple documents, rebucketed by document ID."""
    doc_ids, shingles = _unpack_shingles(parcels)
    shared = (shingles & SHARED_FLAG).astype(bool)
    shingles = shingles & ~SHARED_FLAG
    order = np.argsort(shingles)
    shared[order[_duplicate_mask(_run_start_mask(shingles[order]))]] = True
    return pa.table(
        _pack_by_bucket(buckets, doc_ids[shared], doc_ids[shared], shingles[shared])
    )


def _attach_shingles(wanted: pa.Table, parcels: pa.Table) -> pa.Table:
    """Add a column of distinct ``shingles`` to one bucket of ``wanted`` documents."""
    wanted = wanted.drop_columns("bucket").sort_by("doc_id")
    target_ids, (doc_ids, shingles) = wanted["doc_id"].to_numpy(), _unpack_shingles(
        parcels
    )
    order = np.lexsort((shingles, doc_ids))
    doc_ids = doc_ids[order]
    shingles = shingles[order]
    keep_mask = _run_start_mask(doc_ids, shingles) & np.isin(doc_ids, target_ids)
    offsets = np.append(0, np.searchsorted(doc_ids[keep_mask], target_ids, "right"))
    return wanted.append_column(
        "shingles", words.to_list_array(shingles[keep_mask], offsets)
    )


def _next_prime(start: int) -> int:
    return next(
        n for n in count(start) if all(n % factor for factor in range(2, isqrt(n) + 1))
    )


def with_shared_shingles(
    wanted: DataFrame, docs: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Add to each row of ``wanted`` the ``shingles`` it shares with other documents in ``docs``.

    ``doc_id`` must be unique in ``wanted``. ``n_shingles`` is the number of shingles in the corpus.
    It determines the bucket count, so that each task handles about ``BUCKET_SHINGLES`` at any
    corpus size. The bucket count is prime so that strided IDs are distributed evenly.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    buckets = _next_prime(n_shingles // BUCKET_SHINGLES + 4 * parallelism)
    # Bucket assignment depends on block contents, so sort to keep task retries deterministic.
    docs = docs.sortWithinPartitions("doc_id")
    shared = (
        map_texts(
            docs,
            partial(_pack_shingles, width, buckets),
            PACKED_SCHEMA,
            PACK_BLOCK_CHARACTERS,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _filter_shared_shingles(buckets, parcels), PACKED_SCHEMA
        )
    )
    return (
        wanted.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .cogroup(shared.groupBy("bucket"))
        .applyInArrow(
            _attach_shingles, f"{wanted.schema.toDDL()}, shingles array<bigint>"
        )
    )
