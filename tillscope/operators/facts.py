"""Sales fact tables that all scores are derived from.

A *sales line* is a receipt line joined to its receipt, customer, product group and store listing.
A *purchase* is all the sales lines of one receipt in one product group.
A *pair* is a customer and a product group.

Throughout the library, a parameter named ``lines`` takes the result of ``merged_lines``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.exact import amount_ratio, subtract_cost
from tillscope.functions.times import timestamp_lit, whole_days_between
from tillscope.model import AMOUNT_SUM
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.split import TASK_ROWS, Split, partitions_for
from tillscope.sources.dataset import Dataset

LISTING_KEY = ["transaction_store_id", "sku_id"]
PAIR_KEY = ["customer_id", "group_id"]
PURCHASE_KEY = ["customer_id", "transaction_id", "transaction_datetime", "group_id"]
MONEY_SUMS = ["group_cost", "group_summ", "group_summ_paid"]
MARGIN_SUMS = ("group_cost", "group_summ_paid")

# Skew threshold: a customer with more rows than this is not processed in a single task.
BUSY_ROWS = 10_000
# A receipt counts as one row towards the skew threshold, unless it has more lines than this.
LONG_RECEIPT_LINES = 1_000
# Number of hash buckets (pages) per store price list, so that a lookup scans only one bucket.
PRICE_LIST_PAGES = 64

SALES_LINE_COLUMNS = [
    "customer_id",
    "transaction_id",
    "transaction_datetime",
    "transaction_store_id",
    "transaction_summ",
    "group_id",
    "group_name",
    "sku_summ_paid",
    "sku_summ",
    "sku_discount",
    "sku_id",
    "sku_retail_price",
    "sku_purchase_price",
    "sku_amount",
    "analysis_formation",
]


@dataclass(frozen=True)
class RecentMoney:
    """A subset of ``MONEY_SUMS``, starting from the date ``days`` before the analysis time."""

    sums: tuple[str, ...]
    days: int

    def covers(self, other: "RecentMoney") -> bool:
        return set(other.sums) <= set(self.sums) and other.days <= self.days


def is_recent(as_of: datetime | None, days: int) -> Column:
    """Return whether a receipt falls on or after the date ``days`` before ``as_of``."""
    return F.col("transaction_datetime").cast("date") >= F.date_sub(
        timestamp_lit(as_of).cast("date"), days
    )


def customer_receipts(dataset: Dataset) -> DataFrame:
    """Add the cardholder's ``customer_id`` to receipts, dropping those with unknown cards."""
    return dataset["card_transactions"].join(dataset["cards"], "customer_card_id")


def _receipt_lines(dataset: Dataset) -> DataFrame:
    """Join receipt lines to their receipt and card, ahead of the join with the listings.

    Cards are resolved per receipt and products per listing, so the lines, by far the largest
    table, take part in only two joins. Spark picks broadcasts by size and splits hot keys.
    """
    member_cards = dataset["cards"].join(
        dataset["personal_data"], "customer_id", "left_semi"
    )
    receipts = dataset["card_transactions"].join(member_cards, "customer_card_id")
    return dataset["checks"].join(receipts, "transaction_id")


def _join_price_lists(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ``lines.join(listings, LISTING_KEY)``, shuffling the lines by store only.

    This avoids a sort and keeps a receipt's lines contiguous, so their shared values compress well.
    A store's listings are packed into one row, bounded by the catalogue size. Each column has its
    own array of hash buckets, so Spark can prune the columns that a query does not use.
    """
    store_key = "transaction_store_id"
    bucket = F.pmod(F.hash("sku_id"), F.lit(PRICE_LIST_PAGES))
    value_cols = [name for name in listings.columns if name not in LISTING_KEY]

    def to_bucket_array(name: str) -> Column:
        bucket_map = F.col(name)
        return F.transform(
            F.sequence(F.lit(0), F.lit(PRICE_LIST_PAGES - 1)), lambda i: bucket_map[i]
        )

    price_lists = (
        listings.groupBy(LISTING_KEY)
        .agg(
            F.count("*").cast("int").alias("entries"),
            *[F.collect_list(F.struct(name))[name].alias(name) for name in value_cols],
        )
        .groupBy(store_key, bucket.alias("page"))
        .agg(
            F.collect_list("sku_id").alias("listed"),
            *[F.collect_list(name).alias(name) for name in ("entries", *value_cols)],
        )
        .groupBy(store_key)
        .agg(
            *[
                F.map_from_entries(F.collect_list(F.struct("page", name))).alias(name)
                for name in ("listed", "entries", *value_cols)
            ]
        )
        .withColumns(
            {name: to_bucket_array(name) for name in ("listed", "entries", *value_cols)}
        )
    )
    sku_index = (
        F.array_position(F.col("listed")[bucket], F.col("sku_id")).cast("int") - 1
    )
    matches = F.posexplode(
        F.array_repeat(sku_index, F.get(F.col("entries")[bucket], sku_index))
    )
    return (
        lines.join(prepare_skew_join(price_lists).hint("shuffle_hash"), store_key)
        .select("*", matches.alias("entry", "place"))
        .select(
            *lines.columns,
            *[
                F.col(name)[bucket][F.col("place")][F.col("entry")].alias(name)
                for name in value_cols
            ],
        )
    )


def _join_product_groups(listings: DataFrame, dataset: Dataset) -> DataFrame:
    products = dataset["sku"].select("sku_id", "group_id")
    return listings.join(products, "sku_id").join(dataset["groups_sku"], "group_id")


def sales_lines(dataset: Dataset) -> DataFrame:
    """Build the denormalized sales fact table, which is empty without an analysis time.

    Lines with an unmatched foreign key are dropped, and a product listed twice in a store counts
    twice. Product returns and purchases after the analysis time are kept.
    """
    return (
        _receipt_lines(dataset)
        .join(_join_product_groups(dataset["stores"], dataset), LISTING_KEY)
        .withColumn("analysis_formation", timestamp_lit(dataset.analysis_time))
        .filter(F.col("analysis_formation").isNotNull())
        .select(SALES_LINE_COLUMNS)
    )


def _aggregate_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*LISTING_KEY, "group_id").agg(
        F.count("*").alias("line_count"),
        # Limit the precision so that multiplying by a quantity keeps all eight decimal places.
        F.sum("sku_purchase_price").cast("decimal(19,4)").alias("unit_costs"),
        F.max(margin_rate()).alias("best_margin_rate"),
    )


def _with_discounts(checks: DataFrame) -> DataFrame:
    """Add the discount rate and sign used in scoring, so that the amount columns can be pruned."""
    discount = F.col("sku_discount")
    sign = F.when(discount > 0, 1).when(discount == 0, 0).otherwise(-1)
    return checks.withColumns(
        {"granted_rate": F.when(discount > 0, discount_rate()), "discount_sign": sign}
    )


def _with_line_sums(lines: DataFrame) -> DataFrame:
    line_count = F.col("line_count")

    def scale_by_count(name: str) -> Column:
        return F.when(line_count == 1, F.col(name)).otherwise(
            (F.col(name) * line_count).cast(AMOUNT_SUM)
        )

    return lines.withColumns(
        {
            "line_value": scale_by_count("sku_summ"),
            "line_paid": scale_by_count("sku_summ_paid"),
            "line_discount": scale_by_count("sku_discount"),
            "line_cost": F.col("sku_amount") * F.col("unit_costs"),
        }
    )


def merged_lines(dataset: Dataset, need_analysis_time: bool = True) -> DataFrame:
    """Return the sales lines used by all scores, with one row per receipt line.

    Duplicate listings are aggregated before the join to avoid fan-out. ``line_count`` is the
    number of sales lines that a row represents, and the other ``line_`` columns hold their sums.
    """
    dataset = dataset.replace(checks=_with_discounts(dataset["checks"]))
    listings = _aggregate_listings(_join_product_groups(dataset["stores"], dataset))
    lines = _with_line_sums(_receipt_lines(dataset).join(listings, LISTING_KEY))
    return (
        lines.limit(0)
        if need_analysis_time and dataset.analysis_time is None
        else lines
    )


def _find_skewed_customers(weighted_rows: DataFrame) -> DataFrame:
    totals = weighted_rows.groupBy("customer_id").agg(F.sum("weight").alias("weight"))
    return totals.filter(F.col("weight") > BUSY_ROWS)


def customer_lines(
    dataset: Dataset, need_analysis_time: bool = True, money_days: int | None = None
) -> Split:
    """Return the merged lines, partitioned by customer except for skewed customers.

    If ``money_days`` is set, amounts are null for lines older than that many days.
    """

    def mask_old_amounts(df: DataFrame, *amount_cols: str) -> DataFrame:
        if money_days is None:
            return df
        recent = is_recent(dataset.analysis_time, money_days)
        return df.withColumns(
            {name: F.when(recent, F.col(name)) for name in amount_cols}
        )

    weight = F.col("weight")
    receipt_sizes = (
        dataset["checks"].groupBy("transaction_id").agg(F.count("*").alias("weight"))
    )
    total_lines, max_lines = receipt_sizes.agg(
        F.zeroifnull(F.sum(weight)), F.zeroifnull(F.max(weight))
    ).head()
    long_receipts = receipt_sizes.filter(weight > LONG_RECEIPT_LINES)
    if max_lines <= LONG_RECEIPT_LINES:
        long_receipts = long_receipts.limit(0)
    card_weights = (
        dataset["card_transactions"]
        .join(F.broadcast(long_receipts), "transaction_id", "left")
        .groupBy("customer_card_id")
        .agg(F.sum(F.coalesce(weight, F.lit(1))).alias("weight"))
        .join(dataset["cards"], "customer_card_id")
    )
    checks = _with_discounts(dataset["checks"])
    # An explicit repartition would prevent Spark from splitting a receipt too large for one task.
    if max_lines <= TASK_ROWS:
        checks = checks.repartition(
            partitions_for(checks.sparkSession, total_lines), "transaction_id"
        )
    lines = _receipt_lines(dataset.replace(checks=checks))
    lines = mask_old_amounts(
        lines, "sku_amount", "sku_summ", "sku_summ_paid", "sku_discount"
    )
    listings = _join_product_groups(dataset["stores"], dataset).repartition(
        "transaction_store_id"
    )
    lines = mask_old_amounts(
        _join_price_lists(lines, _aggregate_listings(listings)), "unit_costs"
    )
    if need_analysis_time and dataset.analysis_time is None:
        lines = lines.limit(0)
    return Split.of(
        lines, "customer_id", _find_skewed_customers(card_weights), total_lines
    ).each(_with_line_sums)


def partition_by_customer(df: DataFrame) -> Split:
    """Partition stored rows by customer, except for skewed customers."""
    skewed_customers = _find_skewed_customers(df.withColumn("weight", F.lit(1)))
    return Split.of(df, "customer_id", skewed_customers, df.count())


def purchase_margin() -> Column:
    """Return a purchase's margin: the amount paid minus the cost."""
    return subtract_cost(F.col("group_summ_paid"), F.col("group_cost"))


def total_margin() -> Column:
    """Return an aggregate expression for the total margin of merged lines."""
    return subtract_cost(F.sum("line_paid"), F.sum("line_cost"))


def margin_rate() -> Column:
    """Return a listing's margin as a share of its retail price, or null if that price is zero."""
    retail_price = F.col("sku_retail_price")
    return amount_ratio(retail_price - F.col("sku_purchase_price"), retail_price)


def discount_rate() -> Column:
    """Return a receipt line's discount as a share of its value, or null if that value is zero."""
    return amount_ratio(F.col("sku_discount"), F.col("sku_summ"))


def discount_measures() -> list[Column]:
    """Return aggregate expressions that summarize the discounts of merged lines.

    ``regular_lines`` counts the lines without a surcharge (a negative discount).
    """
    discount_sign = F.col("discount_sign")
    line_count = F.col("line_count")
    return [
        F.min("granted_rate").alias("least_discount"),
        F.sum(F.when(discount_sign > 0, line_count).otherwise(0)).alias(
            "discounted_lines"
        ),
        F.sum(F.when(discount_sign >= 0, line_count).otherwise(0)).alias(
            "regular_lines"
        ),
    ]


def purchases(lines: DataFrame) -> DataFrame:
    """Aggregate merged lines per receipt and product group, with all measures needed downstream.

    Spark prunes the measures that a query does not use.
    """
    return lines.groupBy(PURCHASE_KEY).agg(
        F.sum("line_cost").alias("group_cost"),
        F.sum("line_value").cast(AMOUNT_SUM).alias("group_summ"),
        F.sum("line_paid").cast(AMOUNT_SUM).alias("group_summ_paid"),
        F.max("transaction_store_id").alias("transaction_store_id"),
        F.max("transaction_summ").alias("transaction_summ"),
        F.sum("line_count").alias("line_count"),
        F.max("best_margin_rate").alias("best_margin_rate"),
        *discount_measures(),
    )


def select_sums(purchases: Split, *sum_cols: str) -> Split:
    """Drop the ``MONEY_SUMS`` columns that are not in ``sum_cols``."""
    unused_cols = [name for name in MONEY_SUMS if name not in sum_cols]
    return purchases.each(lambda df: df.drop(*unused_cols))


def sort_for_storage(purchases: Split) -> DataFrame:
    """Union the purchases and sort each partition by customer and receipt to aid compression."""
    return purchases.union().sortWithinPartitions("customer_id", "transaction_id")


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Return the cost, list value and amount paid per receipt and product group."""
    return purchases.select(*PURCHASE_KEY, *MONEY_SUMS)


def partial_pair_totals(purchases: DataFrame) -> DataFrame:
    """Convert each purchase to a single-purchase partial aggregate for its pair."""
    txn_time = F.col("transaction_datetime")
    return purchases.withColumns(
        {"first_purchase": txn_time, "last_purchase": txn_time, "purchases": F.lit(1)}
    )


def merge_pair_totals(parts: DataFrame) -> DataFrame:
    """Combine partial totals into one row per pair."""
    return parts.groupBy(PAIR_KEY).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("purchases"),
        F.min("least_discount").alias("least_discount"),
        F.sum("discounted_lines").alias("discounted_lines"),
        F.sum("regular_lines").alias("regular_lines"),
    )


def pair_totals(purchases: DataFrame) -> DataFrame:
    """Return each pair's first and last purchase times, purchase count and discount measures."""
    return merge_pair_totals(partial_pair_totals(purchases))


def active_days() -> Column:
    """Return the number of whole days from a pair's first purchase to its last, plus one."""
    return whole_days_between(F.col("first_purchase"), F.col("last_purchase")) + 1


def has_regular_line() -> Column:
    """Return whether a pair has a line without a surcharge, which is required for scoring."""
    return F.col("regular_lines") > 0


def minimum_discount() -> Column:
    """Return a pair's minimum positive discount as a share of line value, or 0 if it has none."""
    return F.coalesce("least_discount", F.lit(0.0))


def _span_columns() -> list[Column]:
    return [
        F.col("first_purchase").alias("first_group_purchase_date"),
        F.col("last_purchase").alias("last_group_purchase_date"),
        F.col("purchases").alias("group_purchase"),
        (active_days() / F.col("purchases")).alias("group_frequency"),
    ]


def purchase_span(totals: DataFrame) -> DataFrame:
    """Return each pair's first and last purchase times, purchase count and days per purchase."""
    return totals.select(*PAIR_KEY, *_span_columns())


def min_discount(lines: DataFrame) -> DataFrame:
    """Return the minimum discount per customer and product group."""
    return (
        lines.groupBy(PAIR_KEY)
        .agg(*discount_measures())
        .filter(has_regular_line())
        .select(*PAIR_KEY, minimum_discount().alias("group_min_discount"))
    )


def periods(totals: DataFrame) -> DataFrame:
    """Return the purchase span and minimum discount of each pair, from ``pair_totals``."""
    return totals.filter(has_regular_line()).select(
        *PAIR_KEY, *_span_columns(), minimum_discount().alias("group_min_discount")
    )
