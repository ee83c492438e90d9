"""Audits of data quality issues that constraints do not catch, and their impact on sales figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.model import AMOUNT_SUM, CHECKS, RECEIPTS
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import materialize
from tillscope.sources.dataset import Dataset


def dropped_lines_audit(data: Dataset) -> DataFrame:
    """Summarise, per product, the receipt lines that the sales view drops, duplicates or keeps.

    Lines are aggregated by store and product right after the join to receipts, so the
    catalogue and the listings are joined only to the aggregated rows.
    """
    customer_cards = data["cards"].join(
        data["personal_data"], "customer_id", "left_semi"
    )
    receipts = (
        data["card_transactions"]
        .join(customer_cards, "customer_card_id", "left")
        .withColumn("has_customer", F.col("customer_id").isNotNull())
    )
    skus_with_group = data["sku"].join(data["groups_sku"], "group_id", "left_semi")
    listing_counts = data["stores"].groupBy("transaction_store_id", "sku_id").count()
    outcome = (
        F.when(F.col("has_customer").isNull(), "no_receipt")
        .when(~F.col("has_customer"), "no_customer")
        .when(F.col("group_id").isNull(), "no_group")
        .when(F.col("count").isNull(), "no_listing")
        .when(F.col("count") > 1, "multiplied")
        .otherwise("kept")
    )
    return (
        data["checks"]
        .join(receipts, "transaction_id", "left")
        .groupBy("sku_id", "transaction_store_id", "has_customer")
        .agg(F.count("*").alias("lines"), F.sum("sku_summ_paid").alias("paid"))
        .join(skus_with_group, "sku_id", "left")
        .join(listing_counts, ["transaction_store_id", "sku_id"], "left")
        .groupBy("sku_id", outcome.alias("outcome"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("paid").cast(AMOUNT_SUM).alias("paid_total"),
        )
    )


def receipt_reconciliation(receipts: DataFrame, checks: DataFrame) -> DataFrame:
    """Find receipts without lines, orphaned lines, and totals that differ from their line sum."""
    line_totals = checks.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"), F.sum("sku_summ").alias("lines_total")
    )
    problem = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("transaction_summ").isNull(), "no_receipt")
        .when(F.col("transaction_summ") != F.col("lines_total"), "total_differs")
    )
    return (
        receipts.join(line_totals, "transaction_id", "full")
        .select(
            "transaction_id",
            problem.alias("problem"),
            "transaction_summ",
            F.zeroifnull("line_count").alias("line_count"),
            "lines_total",
        )
        .filter(F.col("problem").isNotNull())
    )


def double_booked_receipts(receipts: DataFrame, checks: DataFrame) -> DataFrame:
    """Find duplicate receipts: same card, store, time, total and lines as one with a lower id.

    Lines are compared only for receipts with duplicate headers. The comparison uses a 120-bit
    sum of SHA-256 digests, which is order-independent, accounts for repeated lines, and avoids
    collecting a receipt's lines into one partition.
    """
    header_cols = [name for name in RECEIPTS.columns if name != "transaction_id"]
    duplicate_headers = receipts.groupBy(header_cols).count().filter(F.col("count") > 1)
    candidates = materialize(
        receipts.join(prepare_skew_join(duplicate_headers), header_cols, "left_semi")
    )

    line_cols = [name for name in CHECKS.columns if name != "transaction_id"]
    hash_sums = {
        name: F.sum(
            F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20,0)")
        )
        for name, start in (("high", 1), ("low", 16))
    }
    fingerprints = (
        checks.join(candidates, "transaction_id", "left_semi")
        .withColumn("digest", F.sha2(F.concat_ws("|", *line_cols), 256))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("line_count"),
            *[expr.alias(name) for name, expr in hash_sums.items()]
        )
    )
    fingerprinted = materialize(
        candidates.join(fingerprints, "transaction_id", "left").fillna(
            0, ["line_count", *hash_sums]
        )
    )

    dedup_key = [*header_cols, "line_count", *hash_sums]
    originals = fingerprinted.groupBy(dedup_key).agg(
        F.min("transaction_id").alias("original_transaction_id")
    )
    return (
        fingerprinted.join(prepare_skew_join(originals), dedup_key)
        .filter(F.col("transaction_id") != F.col("original_transaction_id"))
        .select("transaction_id", "original_transaction_id", "line_count")
    )
