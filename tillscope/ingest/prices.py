"""Price history, and margins restated at the cost in effect at each purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import subtract_cost
from tillscope.functions.times import month_start
from tillscope.ingest import changes
from tillscope.ingest.upserts import get_highest_priced_listings
from tillscope.model import PRODUCT_SUM, STORES, TIME
from tillscope.operators.facts import LISTING_KEY
from tillscope.plans.joins import prepare_skew_join

HISTORY_SCHEMA = (
    f"{STORES.schema}, valid_from {TIME}, valid_until {TIME}, source_line_id bigint"
)


def price_history(stores: DataFrame, inbox: DataFrame, sku: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of purchase and retail prices per store and product.

    Each version is valid over ``[valid_from, valid_until)``; a null bound is open-ended. A change
    takes effect when its file arrives, and the highest ``line_id`` breaks ties. The listing in
    ``stores`` applies before the first change.
    """
    incoming = changes.usable(changes.price_lines(inbox, sku))
    versions = changes.first_per_key(
        incoming, [*LISTING_KEY, "received_at"], F.desc("line_id")
    )
    version_window = Window.partitionBy(LISTING_KEY).orderBy("valid_from")
    return (
        versions.withColumnsRenamed(
            {"received_at": "valid_from", "line_id": "source_line_id"}
        )
        .unionByName(get_highest_priced_listings(stores), allowMissingColumns=True)
        .withColumn("valid_until", F.lead("valid_from").over(version_window))
    )


def restated_margins(
    receipts: DataFrame, checks: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the margin per store and month at both historical and current costs.

    Lines with no cost at transaction time are counted as unpriced and excluded from both margins.
    """
    time = F.col("transaction_datetime")
    cost = F.col("sku_purchase_price")
    latest_first = Window.partitionBy(LISTING_KEY).orderBy(
        F.desc_nulls_last("source_line_id")
    )
    prices = history.withColumn("current_cost", F.first(cost).over(latest_first)).alias(
        "price"
    )
    lines = checks.join(receipts, "transaction_id").alias("line")
    join_conditions = [
        *[F.col(f"line.{name}") == F.col(f"price.{name}") for name in LISTING_KEY],
        F.coalesce(F.col("valid_from") <= time, F.lit(True)),
        F.coalesce(time < F.col("valid_until"), F.lit(True)),
    ]
    total_paid = F.sum(F.when(cost.isNotNull(), F.col("sku_summ_paid")))

    def compute_margin(unit_cost: Column) -> Column:
        total_cost = F.sum(F.col("sku_amount") * unit_cost)
        return F.zeroifnull(subtract_cost(total_paid, total_cost)).cast(PRODUCT_SUM)

    return (
        lines.join(prepare_skew_join(prices), join_conditions, "left")
        .groupBy("line.transaction_store_id", month_start(time).alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(cost.isNull()).alias("unpriced_lines"),
            compute_margin(cost).alias("historic_margin"),
            compute_margin(F.col("current_cost")).alias("current_margin"),
        )
    )
