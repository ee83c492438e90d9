"""Query plan tests for column pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope import Analytics, Dataset, session
from tillscope.cli import get_builtin_jobs
from tillscope.operators import audits
from tillscope.queries import views

# Jobs that build a single lazy plan, so explain() shows all of their work.
SINGLE_PLAN_JOBS = [
    "sales_lines",
    "periods_view",
    "groups_view",
    "recent_stores",
    "purchase_intervals",
    "group_margin_by_period",
    "offer_reward",
    "check_target_by_quantity",
    "visit_offers",
    "cross_sell_offers",
    "check_foreign_keys",
    "customer_monthly_churn",
    "trailing_customer_spend",
    "margin_rollup",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to suit the test data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, small, plan_of, name
):
    plan = plan_of(get_builtin_jobs()[name](spark, small))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|SinglePartition", plan
    )


def test_unused_columns_are_pruned(spark, small, plan_of):
    plan = plan_of(views.periods_view(spark, small), "formatted")
    read_cols = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert "sku_discount" in read_cols
    assert not read_cols & {
        "sku_amount",
        "transaction_summ",
        "sku_retail_price",
        "customer_name",
    }


def test_latest_lines_limit_is_pushed_below_shuffle(spark, small, plan_of):
    targets_df = Analytics(Dataset.from_parquet(spark, small)).check_target_by_quantity(
        80, 1
    )
    assert re.search(r"WindowGroupLimit .* 79, Partial", plan_of(targets_df))


def test_short_period_broadcasts_receipts(spark, medium, plan_of):
    margins_df = Analytics(Dataset.from_parquet(spark, medium)).group_margin(
        "period", 7
    )
    margins_df.collect()
    assert re.search(r"BroadcastHashJoin \[transaction_id", plan_of(margins_df))


def test_sales_join_splits_skewed_card_and_receipt_partitions(
    spark, medium, plan_of, as_on_a_cluster
):
    data = Dataset.from_parquet(spark, medium)
    receipt = data["card_transactions"].head()

    def add_skew(table: str, key: str) -> DataFrame:
        is_hot = F.pmod(F.hash(*data[table].columns), F.lit(3)) == 0
        skewed_key = F.when(is_hot, receipt[key]).otherwise(F.col(key))
        return data[table].withColumn(key, skewed_key).repartition(8)

    skewed_data = data.replace(
        card_transactions=add_skew("card_transactions", "customer_card_id"),
        checks=add_skew("checks", "transaction_id"),
    )
    periods_df = Analytics(skewed_data).periods_view()
    periods_df.collect()
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)", plan_of(periods_df))
    assert {"customer_card_id", "transaction_id"} <= set(skew_join_keys)


def test_heavily_duplicated_receipt_triggers_skew_join(spark, plan_of, as_on_a_cluster):
    receipts_df = spark.range(9000, numPartitions=8).selectExpr(
        "id AS transaction_id",
        "if(id < 3000, 0, id div 2) AS customer_card_id",
        "1.0 AS transaction_summ",
        "timestamp_ntz'2022-01-01' AS transaction_datetime",
        "1 AS transaction_store_id",
    )
    duplicates_df = audits.double_booked_receipts(
        receipts_df, Dataset.from_frames(spark, {})["checks"]
    )
    assert len(duplicates_df.collect()) == 2999 + 3000
    assert "skew=true" in plan_of(duplicates_df)


def test_configure_preserves_user_settings(spark, settings):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({conf_key: "false"})
    assert session.configure(spark).conf.get(conf_key) == "false"
    spark.conf.unset(conf_key)
    assert session.configure(spark).conf.get(conf_key) == "true"
