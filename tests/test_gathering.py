"""Tests that purchases are shuffled by customer once, into bounded partitions that are reused."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.building import DatasetBuilder
from tests.comparing import assert_same_rows
from tests.shuffles import NO_AUTOMATIC_BROADCASTS, shuffle_sizes
from tillscope import Analytics, Dataset
from tillscope.cli import get_builtin_jobs
from tillscope.operators import facts
from tillscope.operators.facts import MARGIN_SUMS, RecentMoney


@pytest.fixture
def long_shuffles(spark, medium, settings):
    """Return a function that counts a job's shuffles larger than a fraction of the receipt lines.

    Five are required: lines by receipt, store and customer, and receipts by card and ID.
    """
    settings(NO_AUTOMATIC_BROADCASTS)
    line_count = Dataset.from_parquet(spark, medium)["checks"].count()

    def count_large_shuffles(job_name: str, min_fraction: float = 0.18) -> int:
        sizes = shuffle_sizes(lambda: get_builtin_jobs()[job_name](spark, medium))
        return sum(size > line_count * min_fraction for size in sizes)

    return count_large_shuffles


@pytest.fixture
def chain(spark) -> Analytics:
    """Build analytics for two customers with purchases before and after the 30-day cutoff."""
    builder = (
        DatasetBuilder("2022-06-01")
        .sell(2, "2022-01-01")
        .sell(2, "2022-05-20", product=2, discount=20)
    )
    for time in ("2022-05-01 23:59:59", "2022-05-02", "2022-06-01", "2022-06-02"):
        builder.sell(1, time, discount=10)
    return builder.analytics(spark)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_stored_recent_sums_are_used_only_for_covered_periods(
    spark, chain, monkeypatch
):
    monkeypatch.setattr(facts, "BUSY_ROWS", 3)
    stored = chain.stored(RecentMoney(MARGIN_SUMS, days=30))
    assert_same_rows(stored.group_margin("period", 30), [(1, 1, 160), (2, 2, 70)])
    assert_same_rows(stored.group_margin("period", 31), [(1, 1, 240), (2, 2, 70)])
    assert not set(facts.MONEY_SUMS) & set(stored.purchases.columns)
    assert not spark.catalog.listTables(pattern="tillscope_buckets_*")


def test_multiple_campaigns_do_not_reshuffle_stored_receipts(long_shuffles):
    assert long_shuffles("check_offers_calls") == 5


def test_cost_estimate_partitions_purchases_by_customer_once(long_shuffles):
    # Without broadcasts, joining the past year's purchases to group names adds one shuffle.
    assert long_shuffles("reward_cost_estimate") == 6


def test_purchases_before_lookback_window_have_null_amounts(chain):
    purchases = chain.recent_purchases(RecentMoney(("group_summ",), days=30)).union()
    assert_same_rows(
        purchases.filter("customer_id = 2").select(
            "group_id", "line_count", "group_summ"
        ),
        [(1, 1, None), (2, 1, 100)],
    )


def test_contact_list_does_not_reshuffle_stored_purchases(long_shuffles):
    assert long_shuffles("campaign_contact_list") == 5


def test_stored_scores_preserve_all_pairs_in_periods_view(chain):
    assert chain.with_stored_scores().periods_view().count() == 3


def test_partition_count_scales_with_line_count(chain, settings, monkeypatch, capsys):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr("tillscope.plans.split.TASK_ROWS", 2)
    plan = get_query_plan(chain.pairs, capsys)
    repartitions = re.findall(
        r"hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert set(repartitions) == {("transaction_id", "3"), ("customer_id", "3")}


def test_price_list_join_avoids_extra_shuffle_by_store_and_sku(chain, capsys):
    plan = get_query_plan(chain.groups_view(), capsys)
    assert not re.search(r"hashpartitioning\(transaction_store_id#\w+, sku_id", plan)


def test_check_offers_do_not_reshuffle_stored_receipts(long_shuffles):
    assert long_shuffles("check_offers_by_quantity") == 5


def test_rewards_prune_line_amounts_before_shuffling(chain, capsys):
    plan = get_query_plan(chain.reward(4, 80, 50), capsys)
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert "sku_id#" in exchange_inputs and not re.search(
        "sku_summ|sku_discount", exchange_inputs
    )


def test_partition_count_scales_with_stored_purchase_count(
    chain, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr("tillscope.plans.split.TASK_ROWS", 2)
    assert (
        facts.partition_by_customer(chain.purchases).ordinary.rdd.getNumPartitions()
        == 3
    )
    assert_same_rows(
        chain.pairs.filter("gaps > 0").select("gaps", "deviation"), [(3, 148)]
    )


def test_control_group_does_not_reshuffle_stored_purchases(long_shuffles):
    assert long_shuffles("campaign_control_group") == 5
