"""Tests that jobs limit their shuffle volume and that shuffle optimizations preserve results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import DatasetBuilder, dataset, make_dataframe, make_inbox
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.shuffles import NO_AUTOMATIC_BROADCASTS, shuffle_sizes
from tillscope import Analytics, Dataset
from tillscope.cli import get_builtin_jobs
from tillscope.ingest.refresh import Delivery, StoredOffers
from tillscope.ingest.warehouse import Warehouse
from tillscope.operators import facts, groups
from tillscope.plans import joins
from tillscope.queries.standard import CAMPAIGNS
from tillscope.sources.delimited import split_inbox_lines


@pytest.fixture
def passes(spark, medium, settings):
    """Measure the total rows in a job's large shuffles, as a multiple of the receipt line count."""
    settings(NO_AUTOMATIC_BROADCASTS)
    line_count = Dataset.from_parquet(spark, medium)["checks"].count()

    def measure(job) -> float:
        run_job = get_builtin_jobs().get(job, job)
        sizes = shuffle_sizes(lambda: run_job(spark, medium))
        assert max(sizes) >= line_count
        return sum(size for size in sizes if size > line_count / 2) / line_count

    return measure


def test_offers_refresh_joins_existing_lines_once(passes):
    assert passes("offers_refresh") < 5


@pytest.mark.parametrize("busy_rows", [0, 8])
@pytest.mark.parametrize(
    "name", ["groups_view", "visit_offers", "check_offers_by_quantity"]
)
def test_skew_threshold_does_not_affect_results(
    spark, awkward, monkeypatch, name, busy_rows
):
    monkeypatch.setattr(facts, "BUSY_ROWS", busy_rows)
    assert assert_matches_reference_sql(
        get_builtin_jobs()[name](spark, awkward), awkward, name
    )


def test_many_receipts_or_one_large_receipt_mark_customer_as_skewed(spark, monkeypatch):
    monkeypatch.setattr(facts, "BUSY_ROWS", 4)
    monkeypatch.setattr(facts, "LONG_RECEIPT_LINES", 3)
    builder = (
        DatasetBuilder().sell(1, "2022-01-01", lines=3).sell(2, "2022-01-01", lines=5)
    )
    for day in range(1, 6):
        builder.sell(3, f"2022-01-0{day}")
    split_dfs = builder.analytics(spark).customer_lines
    assert [{row.customer_id for row in df.collect()} for df in split_dfs] == [
        {1},
        {2, 3},
    ]


def test_offers_refresh_reflects_price_changes(spark, awkward, tmp_path):
    data = Dataset.from_parquet(spark, awkward)
    offers = StoredOffers(spark, str(tmp_path), CAMPAIGNS).seed(data)
    zero_margin_data = data.replace(
        stores=data["stores"].withColumn(
            "sku_retail_price", F.col("sku_purchase_price")
        )
    )
    empty_delivery = Delivery(
        "night",
        make_dataframe(spark, "card_transactions", []),
        make_dataframe(spark, "checks", []),
    )
    offers.refresh(zero_margin_data, empty_delivery, data.analysis_time)
    assert not offers.read().filter("outcome = 'withdrawn'").isEmpty()
    assert_same_rows(
        offers.table.read(),
        Analytics(zero_margin_data)
        .all_offers(CAMPAIGNS)
        .select(offers.table.schema.names),
    )


def test_history_refresh_does_not_shuffle_unaffected_rows(passes):
    assert passes("purchase_history_refresh") < 3.5


@pytest.mark.parametrize("words", [1, 1_000_000])
def test_bitmap_split_preserves_all_rows_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", words)
    df = spark.createDataFrame(
        [(key,) for key in [None, 7, *range(-200, 200)]], "key long"
    )
    keys_df = df.filter("key % 7 = 0").select(F.col("key").cast("int"))
    candidates_df, unmatched_df = joins.split_by_key_bitmap(df, keys_df, "key")
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert not unmatched_df.isEmpty() and unmatched_df.join(keys_df, "key").isEmpty()


def test_import_retry_does_not_shuffle_file_lines(spark, settings, tmp_path):
    files = [
        ("groups_sku", ["1;Tea"]),
        ("checks", [f"{n};10;1;5;5;0" for n in range(500)]),
    ]
    lines_df = split_inbox_lines(make_inbox(spark, *files))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_files(lines_df)
    settings(NO_AUTOMATIC_BROADCASTS)
    pending_df = warehouse._not_yet_loaded(lines_df)
    assert sum(shuffle_sizes(lambda: pending_df)) < 10 and pending_df.count() == 500


def test_multiple_campaigns_sort_stored_purchases_in_one_shuffle(passes):
    assert passes("check_offers_calls") < 4


def test_cost_estimate_sorts_stored_purchases_in_one_shuffle(passes):
    assert passes("reward_cost_estimate") < 4


def test_contact_list_sorts_stored_purchases_in_one_shuffle(passes):
    assert passes("campaign_contact_list") < 4


@pytest.fixture
def round_the_clock(spark) -> Analytics:
    """Return analytics for one customer who makes a purchase every 15 minutes for three days."""
    builder = DatasetBuilder()
    for i in range(3 * 96):
        builder.sell(1, datetime(2022, 1, 1) + timedelta(minutes=15 * i))
    return Analytics(dataset(spark, **builder.tables()))


def test_skewed_customer_is_aggregated_to_one_row_per_day_and_group(round_the_clock):
    daily_df = groups._daily_cells(round_the_clock.purchases, [])
    assert_same_rows(
        daily_df.select("opens_at", "closes_at"), [(1, 96), (97, 192), (193, 288)]
    )


def test_affinity_uses_one_shuffle_after_joins(passes):
    assert passes("group_affinity_index") < 3.5


def test_rollup_counts_receipts_and_customers_in_one_shuffle(passes):
    assert passes("margin_rollup") < 4


def test_rollup_combines_skewed_and_non_skewed_customers(spark, awkward, monkeypatch):
    monkeypatch.setattr(facts, "BUSY_ROWS", 8)
    rollup_df = get_builtin_jobs()["margin_rollup"](spark, awkward)
    assert assert_matches_reference_sql(rollup_df, awkward, "margin_rollup")


def test_groups_view_uses_one_shuffle_after_joins(passes):
    assert passes("groups_view") < 3.5


def test_check_offers_sort_stored_purchases_in_one_shuffle(passes):
    assert passes("check_offers_by_quantity") < 4


def test_stability_uses_one_shuffle_after_joins(passes):
    assert passes("group_stability_index") < 3.5


def test_skewed_customer_intervals_are_counted_within_and_across_days(
    round_the_clock, monkeypatch
):
    monkeypatch.setattr(facts, "BUSY_ROWS", 100)
    assert round_the_clock.customer_lines.ordinary.isEmpty()
    assert_same_rows(
        round_the_clock.pairs.select("gaps", "deviation"), [(287, 287 * 3)]
    )


def test_control_group_sorts_stored_purchases_in_one_shuffle(passes):
    assert passes("campaign_control_group") < 4
