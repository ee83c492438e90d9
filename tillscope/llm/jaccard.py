"""Exact Jaccard similarity join on word-shingle sets, using a size-aware heavy-light strategy.

1. Deduplicate identical sets and drop shingles that occur in only one set. Those shingles still
   count towards the set's size, but can never contribute to an overlap.
2. Sort each set by ascending shingle frequency. Two similar sets must share two shingles within a
   short prefix, called the set's *signature* (prefix filtering).
3. Generate candidates. Small signatures enumerate their two-element subsets and join on them. Large
   signatures scan the inverted lists of their shingles and count co-occurrences per pair. The size
   boundary between the two is chosen to minimize the measured cost (after Deng, Tao and Li,
   "Overlap set similarity joins with theoretical guarantees", 2018).
4. Prune candidates with length, positional and bitmap filters, then verify them on the full sets.

The filters produce no false negatives. Shingles are compared by 63-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.corpus import drop_rejected
from tillscope.llm.shingles import summarize_shingle_sets, with_shared_shingles
from tillscope.plans.components import connected_components
from tillscope.plans.graphs import relabel_nodes
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import ScratchTables, materialize

SUBSET_SIZE = 2
# The cost model considers boundaries up to this signature size, which has about 500 subsets.
LARGEST_BOUNDARY = 32
BITMAP_WORDS = 16
BITMAP_COLUMNS = [f"bits{word}" for word in range(BITMAP_WORDS)]
BUCKET_KEY = ["is_subset", "key"]
PAIR_KEY = ["a_doc_id", "b_doc_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the inclusive Jaccard threshold as a ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        # Above 50%, distinct sets that meet the threshold share at least SUBSET_SIZE shingles.
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 51 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of ``size`` shingles needs to meet the threshold."""
        return F.ceil(size * self.percent / 100)

    def allows(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether two sets that share ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def _group_identical_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each document's set ``size`` and ``leader`` (lowest id with the same non-empty set)."""
    summaries = scratch.table(summarize_shingle_sets(docs, similarity.width))
    duplicate_groups = (
        summaries.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    leader = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    members = summaries.join(prepare_skew_join(duplicate_groups), "fingerprint", "left")
    return scratch.replace(
        summaries, members.select("doc_id", "size", leader.alias("leader"))
    )


def _linkable_sets(
    docs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return leaders with enough shared ``shingles`` to match, with their ``signature`` and bitmap."""
    size, shingle = F.col("size"), F.col("shingle")
    overlap_slack = F.size("shingles") - similarity.least_overlap(size)
    total_shingles = members.agg(F.sum(size)).head()[0] or 0
    leaders = (
        members.filter(F.col("doc_id") == F.col("leader"))
        .select("doc_id", "size")
        .distinct()
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    candidate_sets = scratch.table(
        with_shared_shingles(
            leaders, docs_with_id, similarity.width, total_shingles
        ).filter(overlap_slack >= 0)
    )

    postings = candidate_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy(shingle).count().filter(F.col("count") > 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _bits(shingle, 8, 64).cast("int")
    )
    bitmap = [
        F.bit_or(
            F.when(_bits(shingle, 16, BITMAP_WORDS) == word, bit_mask).otherwise(0)
        ).alias(name)
        for word, name in enumerate(BITMAP_COLUMNS)
    ]
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", shingle)))[
        "shingle"
    ]
    return scratch.replace(
        candidate_sets,
        postings.join(prepare_skew_join(frequencies), "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(shingles_by_frequency.alias("shingles"), *bitmap)
        .filter(overlap_slack >= 0)
        .withColumn(
            "signature",
            F.slice("shingles", 1, (overlap_slack + SUBSET_SIZE).cast("int")),
        )
        .withColumn("shared", F.size("shingles").cast("long")),
    )


def _bits(value: Column, shift: int, choices: int) -> Column:
    return F.shiftright(value, shift).bitwiseAND(choices - 1)


def choose_boundary(sets: DataFrame) -> int:
    """Return the largest ``signature`` size that should enumerate subsets instead of scanning.

    A scan costs the total length of the signature's inverted lists. Enumeration costs the total
    size of its subsets' buckets, which is measured on pairs of adjacent shingles and extrapolated
    to all subsets. Enumeration is cheaper when frequent shingles rarely co-occur; scanning is
    cheaper among near duplicates.
    """
    signature = F.col("signature")
    length = F.col("length")
    bucket_size = F.col("holders")
    next_shingle = F.get(signature, F.col("pos") + 1)
    adjacent_pair_hash = F.when(
        next_shingle.isNotNull(), F.xxhash64("col", next_shingle)
    )
    probes = sets.select(signature, F.posexplode(signature)).select(
        F.least(F.size(signature), F.lit(LARGEST_BOUNDARY + 1)).alias("length"),
        F.stack(
            F.lit(2), F.lit(False), F.col("col"), F.lit(True), adjacent_pair_hash
        ).alias(*BUCKET_KEY),
    )
    cost_saving = (
        F.col("count")
        * bucket_size
        * F.when(F.col("is_subset"), -length / 2).otherwise(1)
    )
    savings_by_size = dict(
        probes.filter(F.col("key").isNotNull())
        .groupBy(*BUCKET_KEY, length)
        .count()
        .groupBy(BUCKET_KEY)
        .agg(
            F.sum("count").alias("holders"),
            F.collect_list(F.struct(length, "count")).alias("by"),
        )
        .select("is_subset", bucket_size, F.inline("by"))
        .groupBy(length)
        .agg(F.sum(cost_saving))
        .collect()
    )
    cumulative_savings = list(
        accumulate(savings_by_size.get(size, 0) for size in range(LARGEST_BOUNDARY + 1))
    )
    return cumulative_savings.index(max(cumulative_savings))


def _build_index_entries(sets: DataFrame, boundary: int) -> DataFrame:
    """Build one row per set and bucket: inverted lists, plus subsets for small signatures.

    ``reach`` is an upper bound on the overlap of any pair whose first two common shingles include
    the bucket's shingles.
    """
    signature = F.col("signature")
    shared_count = F.col("shared")
    is_small = F.size(signature) <= boundary

    def make_entry(is_subset: bool, key: Column, max_overlap: Column) -> Column:
        return F.struct(
            F.lit(is_subset).alias("is_subset"),
            key.alias("key"),
            max_overlap.alias("reach"),
        )

    def make_subset_entries(first: Column, pos: Column) -> Column:
        suffix = F.slice(signature, pos + 2, F.size(signature))
        return F.transform(
            suffix,
            lambda second, offset: make_entry(
                True, F.xxhash64(first, second), shared_count - pos - offset
            ),
        )

    postings = F.transform(
        signature,
        lambda shingle, pos: make_entry(False, shingle, shared_count - pos + 1),
    )
    subsets = F.flatten(F.transform(signature, make_subset_entries))
    buckets = F.when(is_small, F.concat(postings, subsets)).otherwise(postings)
    return sets.select(
        "doc_id",
        "size",
        "shared",
        *BITMAP_COLUMNS,
        is_small.alias("small"),
        F.inline(buckets),
    )


def _prefix_columns(
    df: DataFrame, prefix: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"{prefix}_{name}" for name in df.columns]
    )


def _passes_overlap_filter(
    similarity: SimilarityConfig, *overlap_bounds: Column
) -> Column:
    """Check whether the count and bitmap upper bounds on a pair's overlap meet the threshold.

    Each bit that differs between the bitmaps implies a shingle present in only one of the sets.
    """
    xor_words = [
        F.col(f"a_{word}").bitwiseXOR(F.col(f"b_{word}")) for word in BITMAP_COLUMNS
    ]
    hamming_distance = reduce(add, map(F.bit_count, xor_words))
    bitmap_bound = (F.col("a_shared") + F.col("b_shared") - hamming_distance) / 2
    sizes = F.col("a_size"), F.col("b_size")
    count_bound = F.least("a_shared", "b_shared", *overlap_bounds)
    return similarity.allows(count_bound, *sizes) & similarity.allows(
        bitmap_bound, *sizes
    )


def _can_be_smaller(similarity: SimilarityConfig) -> Column:
    """Check whether an entry's overlap bound allows it to be the smaller set of a similar pair.

    Every similar pair needs one such entry. Texts that merely share a long passage have none.
    """
    return similarity.allows(F.col("reach"), F.col("size"), F.col("size"))


def _find_candidate_pairs(
    probes: DataFrame,
    entries: DataFrame,
    pair_filter: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return pairs passing ``pair_filter`` that share a subset or two scanned inverted lists."""
    is_subset_or_scan = F.col("is_subset") | ~(F.col("a_small") & F.col("b_small"))
    # Extend the join key so that two entries never match if both can only be the larger set.
    join_keys = [*BUCKET_KEY, "probe_is_able"]
    can_be_smaller = _can_be_smaller(similarity)
    entries = entries.withColumn(
        join_keys[-1],
        F.explode(F.array_distinct(F.array(F.lit(True), ~can_be_smaller))),
    )
    return (
        _prefix_columns(
            probes.withColumn(join_keys[-1], can_be_smaller), "a", join_keys
        )
        .join(_prefix_columns(entries, "b", join_keys), join_keys)
        .filter(
            pair_filter
            & is_subset_or_scan
            & _passes_overlap_filter(similarity, F.col("a_reach"), F.col("b_reach"))
        )
        .groupBy(
            F.least(*PAIR_KEY).alias(PAIR_KEY[0]),
            F.greatest(*PAIR_KEY).alias(PAIR_KEY[1]),
        )
        .agg(
            F.sum(F.when(F.col("is_subset"), SUBSET_SIZE).otherwise(1)).alias("common")
        )
        .filter(F.col("common") >= SUBSET_SIZE)
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    full_sets = sets.select("doc_id", "size", "shingles")
    overlap = F.col("overlap")
    sizes = (F.col("a_size"), F.col("b_size"))
    return (
        candidates.select(PAIR_KEY)
        .join(_prefix_columns(full_sets, "a"), "a_doc_id")
        .join(_prefix_columns(full_sets, "b"), "b_doc_id")
        .withColumn(
            "overlap",
            F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long"),
        )
        .filter(similarity.allows(overlap, *sizes))
        .select(
            F.least(*PAIR_KEY).alias("source"),
            F.greatest(*PAIR_KEY).alias("target"),
            (overlap / (sizes[0] + sizes[1] - overlap)).alias("similarity"),
        )
    )


def _spanning_links(
    sets: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return edges that give the full join's connected components without enumerating all pairs.

    Each member of a bucket is first compared with the pivot, the bucket's most representative set,
    which connects a cluster of near duplicates in linear time. Only members outside the pivot's
    component then scan the bucket, and only for matches outside their own component.
    """
    pivot_id = F.min_by(
        "doc_id", F.struct(F.col("size") - F.col("shared"), "reach", "doc_id")
    )
    pivots = (
        entries.groupBy(BUCKET_KEY)
        .agg(
            pivot_id.alias("pivot"),
            F.count("*").alias("holders"),
            F.min(F.when(_can_be_smaller(similarity), F.col("size"))).alias("smallest"),
        )
        .filter(F.col("holders") > 1)
    )
    entries = scratch.table(
        entries.join(prepare_skew_join(pivots), BUCKET_KEY)
        .filter(similarity.allows(F.col("reach"), F.col("size"), F.col("smallest")))
        .drop(*BITMAP_COLUMNS, "holders", "smallest")
    )
    sketches = sets.select("doc_id", "size", "shared", *BITMAP_COLUMNS)
    pivot_pairs = (
        entries.select(
            F.col("doc_id").alias("a_doc_id"), F.col("pivot").alias("b_doc_id")
        )
        .filter(F.col("a_doc_id") != F.col("b_doc_id"))
        .distinct()
        .join(_prefix_columns(sketches, "a"), "a_doc_id")
        .join(_prefix_columns(sketches, "b"), "b_doc_id")
        .filter(_passes_overlap_filter(similarity))
    )
    pivot_edges = scratch.table(_verified(pivot_pairs, sets, similarity))

    labels = connected_components(pivot_edges)
    sketches = relabel_nodes(
        sketches.withColumn("component", F.col("doc_id")), "component", labels
    )
    outside_pivot_component = F.col("component") != F.col("pivot")
    entries = relabel_nodes(entries, "pivot", labels).join(
        sketches.drop("size", "shared"), "doc_id"
    )
    unmatched_entries = scratch.table(entries.filter(outside_pivot_component))
    buckets_to_scan = prepare_skew_join(unmatched_entries.select(BUCKET_KEY).distinct())
    entries_to_scan = entries.join(buckets_to_scan, BUCKET_KEY, "left_semi")
    is_canonical_order = (F.col("b_component") == F.col("b_pivot")) | (
        F.col("a_doc_id") < F.col("b_doc_id")
    )
    pair_filter = is_canonical_order & (F.col("a_component") != F.col("b_component"))
    remaining_pairs = _find_candidate_pairs(
        unmatched_entries, entries_to_scan, pair_filter, similarity
    )
    return pivot_edges.unionByName(_verified(remaining_pairs, sets, similarity))


def _build_index(
    docs: DataFrame,
    similarity: SimilarityConfig,
    boundary: int | None,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    members = _group_identical_sets(docs, similarity, scratch)
    sets = _linkable_sets(docs, members, similarity, scratch)
    return (
        members,
        sets,
        _build_index_entries(
            sets, choose_boundary(sets) if boundary is None else boundary
        ),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets, and map each document to its set's leader.

    Returns ``source``, ``target`` and ``similarity`` for pairs of leaders, and ``doc_id``, ``size``
    and ``leader`` for all documents. A cluster of near duplicates has quadratically many pairs; use
    ``near_duplicate_classes`` if only the clusters are needed. ``boundary`` overrides the
    cost-based choice.
    """
    with ScratchTables() as scratch:
        members, sets, entries = _build_index(docs, similarity, boundary, scratch)
        pairs = _find_candidate_pairs(
            entries, entries, F.col("a_doc_id") < F.col("b_doc_id"), similarity
        )
        return materialize(_verified(pairs, sets, similarity)), materialize(members)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Clustering is transitive, and ``component_id`` is the lowest id in the connected component.
    A text without words matches nothing, not even another such text. ``boundary`` overrides the
    cost-based choice and does not affect the result.
    """
    with ScratchTables() as scratch:
        members, sets, entries = _build_index(docs, similarity, boundary, scratch)
        labels = connected_components(
            _spanning_links(sets, entries, similarity, scratch)
        )
        clusters = relabel_nodes(members, "leader", labels)
        return materialize(clusters.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate the corpus, keeping the lowest ``doc_id`` in each near-duplicate cluster."""
    clusters = near_duplicate_classes(docs, similarity)
    return drop_rejected(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )
