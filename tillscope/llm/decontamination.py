"""Detect benchmark items in a corpus with greedy string tiling, even if their text is reordered.

1. A *seed* is an n-gram of ``min_tile`` tokens. One pass over the corpus extracts each document's
   *excerpt*: the tokens covered by seeds that pass a fixed-size Bloom filter of the benchmark.
   Every tile lies within the excerpt, so the full texts are never shuffled.
2. Excerpts and items are joined on seed, which gives an upper bound on each pair's item coverage.
3. Pairs with a high enough bound are tiled, then filtered on their actual coverage.

Only the Bloom filter is broadcast, so the benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from unicodedata import category, east_asian_width, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm import words
from tillscope.llm.corpus import map_texts, select_texts, drop_rejected
from tillscope.llm.tiling import greedy_tiles
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import ScratchTables, materialize

# Bloom filter size in 64-bit words (8 MB). Each seed sets three bits in one word.
BLOOM_FILTER_WORDS = 1 << 20
WORD_SHIFT, BIT_SHIFTS = 40, (16, 22, 28)
# A seed found in more items than this is treated as template text, such as question boilerplate.
TEMPLATE_ITEM_THRESHOLD = 8
SEEDED_SCHEMA = "doc_id bigint, tokens array<bigint>, seeds array<bigint>"
TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
TILED_SCHEMA = (
    "doc_id bigint, item_key binary, item_tokens int,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if tiles of at least ``min_tile`` tokens cover ``percent`` of it.

    The threshold is low enough to detect a question without its answer. To prevent one common
    phrase from matching a short item, the tiles must also cover ``min_covered`` tokens, or the
    whole item if it is shorter.
    """

    min_tile: int = 5
    percent: int = 25
    min_covered: int = 10

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the tile length must be positive, and the percentage from 1 to 100"
            )

    def met(self, covered_count: Column, item_size: Column) -> Column:
        """Check whether ``covered_count`` out of ``item_size`` tokens meets both thresholds."""
        meets_minimum = covered_count >= F.least(F.lit(self.min_covered), item_size)
        return meets_minimum & (100 * covered_count >= self.percent * item_size)


def _encode_character(character: str) -> int:
    """Return twice the lowercase code point, plus 1 for a standalone token; 0 for a separator."""
    if not character.isalnum() and category(character)[0] != "M":
        return 0
    normalized = normalize("NFKC", character)[0].lower()[0]
    return 2 * ord(normalized) + (east_asian_width(normalized) == "W")


@cache
def _token_table() -> np.ndarray:
    return words.build_character_table(_encode_character)


def _tokenize(table: np.ndarray, texts: list[str]) -> words.Words:
    """Split texts into lowercase alphanumeric tokens, with one token per East Asian character."""
    codes, offsets = words.to_code_points(texts)
    codes = table.take(codes, mode="clip")
    standalone_indices = np.flatnonzero(codes & 1)
    if len(standalone_indices):
        breaks = np.union1d(standalone_indices, standalone_indices + 1)
        codes = np.insert(codes, breaks, 0)
        offsets = offsets + np.searchsorted(breaks, offsets)
    return words.Words.split(codes, codes > 0, offsets)


def _seed_items(
    table: np.ndarray, width: int, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    tokens = _tokenize(table, texts)
    seeds, starts = tokens.ngrams(width)
    seeds = words.to_list_array(seeds, np.searchsorted(starts, tokens.offsets))
    return pa.record_batch(
        {"doc_id": ids, "tokens": words.to_list_array(*tokens), "seeds": seeds}
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seed, one = F.col("seed"), F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in BIT_SHIFTS
    ]
    nonzero_words = (
        items.select(F.explode("seeds").alias("seed"))
        .withColumn("bit", F.explode(F.array(*bit_positions)))
        .groupBy(
            F.shiftright(seed, WORD_SHIFT)
            .bitwiseAND(BLOOM_FILTER_WORDS - 1)
            .alias("word")
        )
        .agg(F.bit_or(F.call_function("shiftleft", one, F.col("bit"))).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _extract_excerpts(
    table: np.ndarray, bloom: np.ndarray, width: int, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    """Return the tokens covered by Bloom filter hits and their positions, delimiting runs by 0."""
    tokens = _tokenize(table, texts)
    seeds, starts = tokens.ngrams(width)
    seeds = seeds.view(np.int64)
    for shift in BIT_SHIFTS:
        word = bloom[(seeds >> WORD_SHIFT) & (BLOOM_FILTER_WORDS - 1)]
        bit = (seeds >> shift) & 63
        is_hit = ((word >> bit) & 1).astype(bool)
        seeds, starts = seeds[is_hit], starts[is_hit]

    token_indices = np.unique(starts[:, None] + np.arange(width))
    breaks = np.flatnonzero(np.diff(token_indices) > 1) + 1
    hashes = np.insert(tokens.hashes[token_indices], breaks, 0)
    token_indices = np.insert(token_indices, breaks, token_indices[breaks - 1])
    excerpt_offsets = np.searchsorted(token_indices, tokens.offsets)
    positions = token_indices - np.repeat(tokens.offsets[:-1], np.diff(excerpt_offsets))
    excerpts = {
        "doc_id": ids,
        "tokens": words.to_list_array(hashes, excerpt_offsets),
        "seeds": words.to_list_array(seeds, np.searchsorted(starts, tokens.offsets)),
        "positions": words.to_list_array(positions.astype(np.int32), excerpt_offsets),
    }
    return pa.record_batch(excerpts).filter(np.diff(excerpt_offsets) > 0)


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document-item pairs whose shared seeds could meet the coverage threshold.

    Template seeds would cause a many-to-many join explosion. If they cannot meet an item's
    threshold on their own, they are excluded from the join and assumed to match.
    """
    seed_positions = F.sequence("start", F.col("start") + rule.min_tile - 1)
    seeds = items.select(
        "item_key",
        F.size("tokens").alias("size"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    template_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    seeds = seeds.join(prepare_skew_join(template_seeds), "seed", "left")
    covered_count = F.size(F.array_distinct(F.flatten(F.collect_set(seed_positions))))
    template_coverage = (
        seeds.filter(F.col("count").isNotNull())
        .groupBy("item_key", "size")
        .agg(covered_count.alias("credit"))
        .filter(~rule.met(F.col("credit"), F.col("size")))
    )
    probe_seeds = seeds.join(template_coverage, ["item_key", "size"], "left").filter(
        F.col("count").isNull() | F.col("credit").isNull()
    )
    return (
        excerpts.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(probe_seeds, "seed")
        .groupBy("doc_id", "item_key", "size")
        .agg((covered_count + F.zeroifnull(F.max("credit"))).alias("bound"))
        .filter(rule.met(F.col("bound"), F.col("size")))
        .select("doc_id", "item_key")
    )


def _tile_pairs(
    min_tile: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        tilings = []
        for row in zip(pairs["item"], pairs["tokens"], pairs["positions"]):
            item, excerpt, positions = (column.values.to_numpy() for column in row)
            tiles = greedy_tiles(item, excerpt, min_tile)
            tilings.append(
                sorted(
                    (start, positions[excerpt_start], length)
                    for start, excerpt_start, length in tiles
                )
            )
        keys = pairs.select(["doc_id", "item_key", "item_tokens"])
        yield keys.append_column("tiles", pa.array(tilings, pa.list_(TILE_TYPE)))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, whose starts are zero-based
    token offsets. Items with identical tokens are reported once, under their lowest id. Null items,
    items shorter than one tile and empty documents never match. Duplicate rows are reported once.
    """
    table, width = _token_table(), rule.min_tile
    tokenized_items = map_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        partial(_seed_items, table, width),
        SEEDED_SCHEMA,
    )
    item_key = F.unhex(F.md5(F.array_join("tokens", " ")))
    with ScratchTables() as scratch:
        items = scratch.table(
            tokenized_items.groupBy("tokens", "seeds")
            .agg(F.min("doc_id").alias("item_id"))
            .withColumn("item_key", item_key)
        )
        extract = partial(_extract_excerpts, table, _build_bloom_filter(items), width)
        excerpts = scratch.table(
            map_texts(docs, extract, f"{SEEDED_SCHEMA}, positions array<int>")
        )
        covered_count = F.aggregate(
            "tiles.length", F.lit(0), lambda total, length: total + length
        )
        return materialize(
            _find_candidate_pairs(excerpts, items, rule)
            .join(items.select("item_key", F.col("tokens").alias("item")), "item_key")
            .join(excerpts.drop("seeds").dropDuplicates(["doc_id"]), "doc_id")
            .withColumn("item_tokens", F.size("item"))
            .mapInArrow(partial(_tile_pairs, width), TILED_SCHEMA)
            .filter(rule.met(covered_count, F.col("item_tokens")))
            .join(items.select("item_key", "item_id"), "item_key")
            .select(
                "doc_id",
                "item_id",
                (covered_count / F.col("item_tokens")).alias("coverage"),
                "tiles",
            )
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched ``item_ids`` and maximum ``coverage``."""
    matches_by_doc = (
        benchmark_matches(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.collect_list("item_id").alias("item_ids"),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        select_texts(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            F.zeroifnull("coverage").alias("coverage"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove the documents that match a benchmark item, keeping all columns."""
    return drop_rejected(docs, benchmark_matches(docs, benchmark, rule))
