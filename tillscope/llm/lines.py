"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` tokens from each.
Each line emits the hashes of its deletion variants, lines are joined on those hashes, the edit
distance is verified on the actual tokens, and only the first occurrence is kept. Only built-in
Spark functions are used.

Four lossless optimizations limit the cost. Exact duplicates are removed first, so even a line
shared by a third of the corpus emits its variants once. Since ``k`` edits leave one of ``k + 1``
segments intact, lines that share no segment with another line are pruned. So are lines whose
signature differs too much from that of every line they share a segment with. Finally, the first
and last edits are only tried where a line diverges from a candidate with the same prefix or suffix.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.corpus import once, select_texts, join_decisions
from tillscope.plans.joins import split_by_key_bitmap, prepare_skew_join
from tillscope.plans.lineage import ScratchTables, materialize
from tillscope.sources.delimited import evaluate_once

WORDS, CHARACTERS = "words", "characters"
POSITION_COLUMNS = ["doc_id", "line_no"]
HASH_COLUMNS = ["high", "low"]
# Larger lengths are rounded down to a multiple of this, so similar lengths segment the same way.
LENGTH_STEP = 16
# Below this length, segment spans are computed once per length instead of once per line.
PRECOMPUTED_LENGTHS = 1024
# Maximum lines per segment for pairwise signature comparison; larger groups all emit variants.
COMPARED_LINES = 64
COMMON_BLOCK_KEY = 0
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class EditThreshold:
    """Edit distance threshold for treating two lines as duplicates.

    Lines are tokenized by ``unit``: words separated by spaces and tabs, or characters. Identical
    token sequences always match. Others match within ``edits`` insertions, deletions or
    substitutions if both have at least ``min_length`` tokens; otherwise all short lines would match.
    Each edit beyond two multiplies a line's variant count by up to its token count.
    """

    edits: int = 2
    unit: str = WORDS
    min_length: int = 6

    def __post_init__(self) -> None:
        if (
            self.unit not in (WORDS, CHARACTERS)
            or not 0 <= self.edits < self.min_length
        ):
            raise ValueError(
                "lines of words or characters must be longer than the number of edits"
            )

    def plain(self, line: Column) -> Column:
        """Normalize a line's whitespace. The other methods expect normalized input."""
        if self.unit == CHARACTERS:
            return F.rtrim(line, F.lit("\r \t"))
        irregular = line.contains("\t") | line.contains("\r") | line.contains("  ")
        return F.trim(
            F.when(irregular, F.regexp_replace(line, "[ \t\r]+", " ")).otherwise(line)
        )

    def tokens(self, line: Column) -> Column:
        return F.split(line, "" if self.unit == CHARACTERS else " ")

    def size(self, line: Column) -> Column:
        """Count the tokens in a non-blank line."""
        if self.unit == CHARACTERS:
            return F.length(line)
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1

    def first(self, line: Column, count: Column) -> Column:
        """Return the text of the first ``count`` tokens."""
        if self.unit == CHARACTERS:
            return F.left(line, count)
        return F.call_function("substring_index", line, F.lit(" "), count)

    def last(self, line: Column, count: Column) -> Column:
        """Return the text of the last ``count`` tokens."""
        if self.unit == CHARACTERS:
            return F.substr(line, -count)
        return F.call_function("substring_index", line, F.lit(" "), -count)


def _segment_spans(size: Column, max_edits: int) -> Column:
    """Return (start, width, rounded length, index) for each segment of a line of ``size`` tokens.

    The shorter of two lines is split into ``max_edits + 1`` segments. Some segment ``i`` is intact
    with at most ``i`` edits before it and ``max_edits - i`` after it, which bounds its position in
    the longer line. The last segment absorbs the remainder and is keyed by its suffix.
    """
    num_segments, spans = max_edits + 1, []
    for length_diff in range(num_segments):
        length = size - length_diff
        rounded = F.when(length < LENGTH_STEP, length).otherwise(
            length - length % LENGTH_STEP
        )
        for index in range(num_segments):
            start, end = (
                (rounded * i / num_segments).cast("int") for i in (index, index + 1)
            )
            width = end - start
            start = length - width if index == max_edits else start
            spans += [
                F.array(start + shift + 1, width, rounded, F.lit(index))
                for shift in range(-index, index + 1)
                if abs(shift - length_diff) <= max_edits - index
            ]
    return F.array_distinct(F.array(*spans))


def _line_occurrences(docs: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return the position, 128-bit hash and segment keys of every non-blank line.

    Two lines within the threshold share at least one segment key. Segments are extracted as
    substrings, which is much cheaper than building a token array for every line.
    """
    line, size = F.col("line"), F.col("size")
    spans = _segment_spans(size, threshold.edits)
    span_lookup = (
        docs.sparkSession.range(PRECOMPUTED_LENGTHS, numPartitions=1)
        .select(F.col("id").cast("int").alias("size"))
        .withColumn("spans", spans)
    )

    def hash_segment(span: Column) -> Column:
        start, width, length, index = (span[n] for n in range(4))
        segment = (
            F.when(index == 0, threshold.first(line, width))
            .when(index == threshold.edits, threshold.last(line, width))
            .otherwise(threshold.last(threshold.first(line, start + width - 1), width))
        )
        return F.xxhash64(length, index, segment)

    # Unrolling this per span would generate a method too large for the JVM to compile.
    segment_keys = F.transform(F.coalesce("spans", spans), hash_segment)
    raw_lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    lines = evaluate_once(raw_lines, line=threshold.plain(F.col("raw"))).filter(
        line != ""
    )
    return (
        evaluate_once(lines, size=threshold.size(line))
        .join(F.broadcast(span_lookup), "size", "left")
        .select(
            *POSITION_COLUMNS,
            *[F.xxhash64(F.lit(name), line).alias(name) for name in HASH_COLUMNS],
            F.when(size >= threshold.min_length, segment_keys).alias("segments"),
        )
    )


def _filter_shared_keys(
    df: DataFrame,
    key: str,
    scratch: ScratchTables,
    id_cols: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one distinct value of ``id_cols``."""
    id_hash = F.xxhash64(*id_cols)
    key_flags = df.groupBy(key).agg((F.min(id_hash) < F.max(id_hash)).alias("several"))
    shared_keys = scratch.table(key_flags.filter("several").select(key))
    candidates, _ = split_by_key_bitmap(df, shared_keys, key)
    return candidates.join(shared_keys, key, "left_semi")


def _group_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def _signature(tokens: Column) -> Column:
    """Compute a 64-bit signature in which each token toggles the bit it hashes to."""

    def toggle_bit(acc: Column, token: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(token).bitwiseAND(63)
        )
        return acc.bitwiseXOR(bit)

    return F.aggregate(tokens, F.lit(0).cast("long"), toggle_bit)


def _fetch_lines(
    docs: DataFrame, line_nos: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Fetch the normalized text, size and signature of the lines listed in a materialized table."""
    line = F.col("line")
    joined, line_nos_col = join_decisions(docs, line_nos, F.size("line_nos") + 1)
    return (
        joined.filter(F.col(line_nos_col).isNotNull())
        .select("doc_id", line_nos_col, F.split("text", "\n").alias("lines"))
        .select("doc_id", "lines", F.explode(line_nos_col).alias("line_no"))
        .select(
            *POSITION_COLUMNS,
            threshold.plain(F.get("lines", F.col("line_no"))).alias("line"),
        )
        .distinct()
        .withColumns(
            {
                "size": threshold.size(line),
                "signature": _signature(threshold.tokens(line)),
            }
        )
    )


def _assign_block_keys(
    segments: DataFrame, lines: DataFrame, max_edits: int, scratch: ScratchTables
) -> DataFrame:
    """Assign blocking keys (``circles``) to candidate lines so that matching lines share a block.

    An edit flips at most two signature bits, or one if it changes the size. Two lines that share a
    segment and pass this filter are blocked on their lowest shared segment key. Lines with a
    segment too frequent for pairwise comparison are all assigned ``COMMON_BLOCK_KEY``.
    """
    counts = segments.groupBy("segment").count()
    hot_keys = scratch.table(
        counts.filter(F.col("count") > COMPARED_LINES).select("segment")
    )
    own, other = F.col("own"), F.col("other")
    member = F.struct(F.struct(*POSITION_COLUMNS).alias("place"), "size", "signature")
    hamming_distance = F.bit_count(own["signature"].bitwiseXOR(other["signature"]))
    pair_blocks = (
        segments.join(hot_keys, "segment", "left_anti")
        .join(lines, POSITION_COLUMNS)
        .repartition("segment")
        .groupBy("segment")
        .agg(F.collect_list(member).alias("members"))
        .withColumn("own", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .filter(hamming_distance + F.abs(own["size"] - other["size"]) <= 2 * max_edits)
        .select("segment", own["place"].alias("own"), other["place"].alias("other"))
        .filter(own != other)
        .groupBy(own, other)
        .agg(F.min("segment").alias("circle"))
        .select("own.*", "circle")
    )
    common_block = segments.join(hot_keys, "segment", "left_semi").select(
        *POSITION_COLUMNS, F.lit(COMMON_BLOCK_KEY)
    )
    return (
        pair_blocks.union(common_block)
        .groupBy(POSITION_COLUMNS)
        .agg(F.collect_set("circle").alias("circles"))
    )


def _find_candidates(
    docs: DataFrame,
    segments: DataFrame,
    threshold: EditThreshold,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``tokens`` and blocking keys (``circles``) for lines in ``segments`` that may match."""
    line_nos = scratch.table(_group_by_document(segments))
    lines = scratch.replace(line_nos, _fetch_lines(docs, line_nos, threshold))
    blocks = _assign_block_keys(segments, lines, threshold.edits, scratch)
    tokens = threshold.tokens(F.col("line")).alias("tokens")
    return scratch.replace(
        lines,
        lines.join(blocks, POSITION_COLUMNS).select(
            *POSITION_COLUMNS, tokens, "circles"
        ),
    )


def _remove_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at ``positions``, in time linear in the size of both arrays."""

    def select_remaining(array: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions)
        return F.transform(remaining, lambda position: F.get(array, position))

    return F.when(F.size(positions) == 0, items).otherwise(
        once(items, select_remaining)
    )


def _find_branch_points(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Find where each line diverges from others with its prefix (``heads``) or suffix (``tails``).

    Lines are only compared within a block: a prefix or suffix hash is the cumulative XOR of its
    (block, position, token) hashes. Both ends are padded with an empty token, so a line also
    diverges from one that simply ends. The empty prefix and suffix, shared by all, are excluded.

    ``rare_heads`` and ``rare_tails`` list the branch points (``at``) where the line's token is not
    the most frequent one (``usual``). Each at least halves the number of lines still sharing the
    prefix or suffix, so there are few. Every line gets a row, including its token ``hashes``.
    """
    position, token, length, block = map(F.col, ("place", "token", "length", "circle"))
    # Keep each small block in one task so shared contexts are aggregated before the shuffle.
    partition_key = F.when(
        block == COMMON_BLOCK_KEY, F.xxhash64(*POSITION_COLUMNS)
    ).otherwise(block)
    line_window = Window.partitionBy("bundle", *POSITION_COLUMNS, block).orderBy(
        position
    )
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward, backward = (
        F.xxhash64(block, pos, token) for pos in (position, position - length - 2)
    )
    prefix_hash = F.bit_xor(forward).over(running_window).bitwiseXOR(forward)
    suffix_hash = (
        F.bit_xor(backward)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(backward).over(running_window))
    )
    head = F.when(position > 1, F.col("before"))
    tail = F.when(position < length, F.col("after"))
    stacked = F.stack(F.lit(2), F.lit(True), head, F.lit(False), tail).alias(
        "is_head", "context"
    )
    padded = F.posexplode(F.concat(F.array(F.lit("")), "tokens", F.array(F.lit(""))))
    contexts = (
        lines.select(*POSITION_COLUMNS, "tokens", F.explode("circles").alias("circle"))
        .withColumns({"bundle": partition_key, "length": F.size("tokens")})
        .repartition("bundle")
        .select(
            "bundle", *POSITION_COLUMNS, block, length, padded.alias("place", "token")
        )
        .withColumn("token", F.xxhash64(token))
        .withColumns({"before": prefix_hash, "after": suffix_hash})
        .select(*POSITION_COLUMNS, position, token, stacked)
        .filter(F.col("context").isNotNull())
    )
    branches = scratch.table(
        _filter_shared_keys(contexts, "context", scratch, ["token"])
    )
    token_counts = branches.groupBy("context", token).count()
    top_tokens = token_counts.groupBy("context").agg(
        F.max(F.struct("count", token))["token"].alias("usual")
    )
    index = (position - 1).alias("at")
    is_rare = token != F.col("usual")
    sides = {"heads": F.col("is_head"), "tails": ~F.col("is_head")}
    branch_exprs = {name: F.when(side, index) for name, side in sides.items()} | {
        f"rare_{name}": F.when(side & is_rare, F.struct(index, "usual"))
        for name, side in sides.items()
    }
    branch_points = (
        branches.join(prepare_skew_join(top_tokens), "context")
        .groupBy(POSITION_COLUMNS)
        .agg(*[F.collect_set(expr).alias(name) for name, expr in branch_exprs.items()])
    )
    hashed = lines.select(
        *POSITION_COLUMNS,
        F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"),
    )
    return scratch.replace(
        branches, hashed.join(branch_points, POSITION_COLUMNS, "left")
    )


def _deletion_variants(branch_points: DataFrame, max_edits: int) -> DataFrame:
    """Generate a ``variant`` hash for each viable set of up to ``max_edits`` ``deleted`` positions.

    After stripping two lines' common prefix and then their common suffix, the remainder starts with
    an edit at a head branch point and ends with one at a tail branch point. If one remainder is
    empty, the other line deletes a contiguous run instead. Only the middle edits can be anywhere.

    Near duplicates branch almost everywhere. With two edits, a line therefore skips pairs of branch
    points where it has the most frequent token; its candidate matches request the pairs they need.
    """
    deleted, hashes, chosen = map(F.col, ("deleted", "hashes", "chosen"))
    length = F.size(hashes)
    empty_array = F.array().cast("array<int>")
    last_deleted = F.coalesce(F.array_max(deleted), F.lit(-1))
    heads = F.array_append(F.coalesce("heads", empty_array), 0)
    run_end = F.when(F.size(deleted) == max_edits - 1, last_deleted + 1)
    tail_branches = F.col("tails")
    if max_edits == 2:
        is_frequent_head = (last_deleted > 0) & ~F.array_contains(
            "rare_heads.at", last_deleted
        )
        tail_branches = F.when(is_frequent_head, F.col("rare_tails.at")).otherwise(
            tail_branches
        )
    tails = F.array_union(
        F.coalesce(tail_branches, empty_array), F.array(length - 1, run_end)
    )
    middle_positions = [F.sequence(F.lit(0), length - 1)] * (max_edits - 2)

    df = branch_points.withColumn("deleted", empty_array)
    for positions in [heads, *middle_positions, tails][:max_edits]:
        next_deleted = F.when(chosen < 0, deleted).otherwise(
            F.array_append(deleted, chosen)
        )
        df = (
            df.withColumn("chosen", F.explode(F.array_append(positions, -1)))
            .filter((chosen < 0) | (chosen > last_deleted) & (chosen < length))
            .withColumn("deleted", next_deleted)
        )
    bounds = [
        F.lit(-1),
        *[F.coalesce(F.get(deleted, n), length) for n in range(max_edits)],
        length,
    ]
    slices = [
        F.slice(hashes, a + 2, F.greatest(b - a - 1, F.lit(0)))
        for a, b in pairwise(bounds)
    ]
    variants = df.select(
        *POSITION_COLUMNS, F.xxhash64(F.concat(*slices)).alias("variant"), deleted
    )
    return (
        variants.unionByName(_requested_variants(branch_points))
        if max_edits == 2
        else variants
    )


def _requested_variants(branch_points: DataFrame) -> DataFrame:
    """Generate matchable variants that delete the most frequent token at a head and a tail branch.

    The matching line has a rare token at both branch points, so it can reconstruct the target line
    by substituting or inserting the most frequent token at each.
    """
    hashes, head, tail, start, end = map(
        F.col, ("hashes", "head", "tail", "start", "end")
    )
    prefix = F.slice(hashes, 1, head["at"])
    middle = F.slice(hashes, start + 1, end - start)
    suffix = F.slice(hashes, tail["at"] + 2, F.size(hashes))
    reconstructed = F.concat(
        prefix, F.array(head["usual"]), middle, F.array(tail["usual"]), suffix
    )
    requests = (
        branch_points.withColumn("head", F.explode("rare_heads"))
        .withColumn("tail", F.explode("rare_tails"))
        .withColumn("start", F.explode(F.array(head["at"], head["at"] + 1)))
        .withColumn("end", F.explode(F.array(tail["at"], tail["at"] + 1)))
        .filter(start < end)
        .select(
            F.xxhash64(reconstructed).alias("whole"),
            F.xxhash64(F.concat(prefix, middle, suffix)).alias("variant"),
            F.array(head["at"], head["at"] + 1 + end - start).alias("deleted"),
        )
    )
    line_hashes = branch_points.select(
        *POSITION_COLUMNS, F.xxhash64(hashes).alias("whole")
    )
    return line_hashes.join(requests.distinct(), "whole").drop("whole")


def _gap_positions(deleted: Column) -> Column:
    """Map each deleted position to the index of its gap in the variant."""
    return F.transform(deleted, lambda position, i: position - i)


def _edits_between(left_deleted: Column, right_deleted: Column) -> Column:
    """Count edits via a shared variant; two deletions at the same gap count as one substitution."""

    def enumerate_gaps(gaps: Column) -> Column:
        return F.transform(
            gaps, lambda gap, i: F.array(gap, i - F.array_position(gaps, gap))
        )

    return F.size(
        F.array_union(
            enumerate_gaps(_gap_positions(left_deleted)),
            enumerate_gaps(_gap_positions(right_deleted)),
        )
    )


def _subsets(items: Column) -> Column:
    def extend_subsets(acc: Column, item: Column) -> Column:
        return F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, item))
        )

    return F.aggregate(
        items, F.array(F.array()).cast("array<array<int>>"), extend_subsets
    )


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, scratch: ScratchTables
) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` of an earlier line.

    Lines that produce a variant with the same substituted gaps and the same number of extra
    deletions are interchangeable, so only the earliest is joined. This keeps the cost linear however
    many lines share a variant. Each line is then verified against its earliest match.
    """
    tokens = F.col("tokens")
    deleted = F.col("deleted")
    first = F.col("first")
    branch_points = _find_branch_points(lines, scratch)
    variants = scratch.replace(
        branch_points, _deletion_variants(branch_points, max_edits)
    )
    keyed_variants = (
        scratch.replace(variants, _filter_shared_keys(variants, "variant", scratch))
        .withColumn("substituted", F.explode(_subsets(_gap_positions(deleted))))
        .withColumn("key", F.xxhash64("variant", "substituted"))
    )
    extra_deletions = (F.size(deleted) - F.size("substituted")).alias("further")
    earliest = keyed_variants.groupBy("key", extra_deletions).agg(
        F.min(F.struct(*POSITION_COLUMNS, deleted)).alias("first")
    )
    first_position = first.dropFields("deleted")
    matches = (
        keyed_variants.join(earliest, "key")
        .filter(
            (F.size(deleted) + F.col("further") <= max_edits)
            & (first_position < F.struct(*POSITION_COLUMNS))
        )
        .groupBy(POSITION_COLUMNS)
        .agg(F.min(F.struct(first, deleted)).alias("match"))
        .select(*POSITION_COLUMNS, "match.*")
        .withColumn("first_place", first_position)
    )
    token_lookup = lines.select(
        F.struct(*POSITION_COLUMNS).alias("first_place"), tokens.alias("first_tokens")
    )
    return (
        matches.join(lines, POSITION_COLUMNS)
        .join(token_lookup, "first_place")
        .filter(
            _remove_positions(tokens, deleted)
            == _remove_positions(F.col("first_tokens"), first["deleted"])
        )
        .filter(_edits_between(deleted, first["deleted"]) <= max_edits)
        .select(POSITION_COLUMNS)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each materialized step, unless already configured."""
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def find_duplicate_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return the zero-based ``line_nos`` of duplicate lines for each document that has any.

    A line is a duplicate if it matches an earlier one, ordered by ``doc_id`` and then line number.
    The earlier line may itself be a duplicate. Blank lines are ignored.
    """
    docs = select_texts(docs).filter(F.col("doc_id").isNotNull())
    with _eager_shuffle_cleanup(docs.sparkSession), ScratchTables() as scratch:
        occurrences = scratch.table(_line_occurrences(docs, threshold))
        first_occurrences = scratch.table(
            occurrences.groupBy(HASH_COLUMNS)
            .agg(
                F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
                F.count("*").alias("copies"),
            )
            .filter(F.col("copies") > 1)
        )
        line_cols = [*POSITION_COLUMNS, *HASH_COLUMNS]
        exact_duplicates = scratch.replace(
            first_occurrences,
            occurrences.join(first_occurrences, HASH_COLUMNS)
            .filter(F.struct(*POSITION_COLUMNS) != F.col("first"))
            .select(line_cols),
        )
        duplicates = exact_duplicates.select(POSITION_COLUMNS)
        if threshold.edits:
            keys = occurrences.select(
                *line_cols, F.explode("segments").alias("segment")
            )
            shared = _filter_shared_keys(keys, "segment", scratch, HASH_COLUMNS).join(
                exact_duplicates, line_cols, "left_anti"
            )
            segments = scratch.replace(
                occurrences, shared.select(*POSITION_COLUMNS, "segment")
            )
            candidates = _find_candidates(docs, segments, threshold, scratch)
            duplicates = duplicates.unionByName(
                _find_near_duplicates(candidates, threshold.edits, scratch)
            )
        return materialize(_group_by_document(duplicates))


def drop_duplicate_lines(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from each ``text``, keeping all columns.

    Texts without duplicates, including nulls, are unchanged. If ``keep_emptied`` is false,
    documents whose non-blank lines were all duplicates are dropped.
    """
    df, line_nos_col = join_decisions(
        docs, find_duplicate_lines(docs, threshold), F.size("line_nos") + 1
    )
    is_unchanged = F.col(line_nos_col).isNull()
    deduped_text = F.array_join(
        _remove_positions(F.split("text", "\n"), F.col(line_nos_col)), "\n"
    )
    df = df.withColumn(
        "text", F.when(is_unchanged, F.col("text")).otherwise(deduped_text)
    )
    if not keep_emptied:
        df = df.filter(is_unchanged | F.col("text").rlike("[^ \t\r\n]"))
    return df.drop(line_nos_col)
