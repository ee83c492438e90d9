"""Boundary and edge case tests for scores and offers."""

from datetime import datetime, timedelta

import pytest

from tests.building import DatasetBuilder
from tests.comparing import assert_same_rows
from tillscope import Analytics, Dataset
from tillscope.operators import customers, lifecycle, targets
from tillscope.operators.facts import customer_receipts

START = datetime(2022, 1, 1)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def by_customer(df, column: str) -> dict:
    return dict(df.select("customer_id", column).collect())


def test_average_check_segment_breaks_ties_by_customer_id(spark):
    builder = DatasetBuilder()
    for customer_id, total in enumerate(
        [900, 800, 800, 700, 600, 500, 400, 400] + [100] * 12
    ):
        builder.sell(customer_id, day(0), total=total)
    segments = by_customer(
        builder.analytics(spark).customers_view(), "customer_average_check_segment"
    )
    assert [segments[n] for n in range(20)] == ["High"] * 2 + ["Medium"] * 5 + [
        "Low"
    ] * 13


def test_frequency_segment_uses_whole_days_while_frequency_is_fractional(spark):
    builder = DatasetBuilder()
    for customer_id, span_days in [(1, 1.9), (2, 1.1), (3, 8)]:
        builder.sell(customer_id, day(0)).sell(customer_id, day(span_days))
    customers_df = builder.analytics(spark).customers_view()
    assert_same_rows(
        customers_df.select(
            "customer_id", "customer_frequency", "customer_frequency_segment"
        ),
        [(1, 0.95, "Occasionally"), (2, 0.55, "Rarely"), (3, 4.0, "Rarely")],
    )


def test_churn_segment_upper_bounds_are_inclusive(spark):
    builder = DatasetBuilder(day(100))
    epsilon = timedelta(microseconds=1)
    for customer_id, last_visit in enumerate(
        [day(98), day(98) - epsilon, day(95), day(95) - epsilon]
    ):
        builder.sell(customer_id, last_visit - timedelta(days=3)).sell(
            customer_id, last_visit, lines=2
        )
    segments = by_customer(
        builder.analytics(spark).customers_view(), "customer_churn_segment"
    )
    assert segments == {0: "Low", 1: "Medium", 2: "Medium", 3: "High"}


def test_customer_with_only_future_purchases_is_ranked_but_not_returned(spark):
    builder = (
        DatasetBuilder(day(10))
        .sell(1, day(11), total=900)
        .sell(2, day(10), total=500)
        .sell(3, day(1))
    )
    segments = by_customer(
        builder.analytics(spark).customers_view(), "customer_average_check_segment"
    )
    assert segments == {2: "Low", 3: "Low"}


def test_store_metrics_handle_tied_timestamps(spark):
    builder = DatasetBuilder().sell(1, day(0), store=1)
    builder.sell(1, day(5), store=9, lines=3).sell(1, day(5), store=4)
    analytics = builder.analytics(spark)
    assert by_customer(analytics.customers_view(), "customer_primary_store") == {1: 4}
    assert_same_rows(customers.recent_stores(analytics.sales), [(1, 9, 3), (1, 4, 1)])
    assert customers.single_store_customers(analytics.sales).isEmpty()


def test_periods_view_excludes_pairs_with_only_negative_discounts(spark):
    builder = (
        DatasetBuilder()
        .sell(1, day(0), discount=-1)
        .sell(2, day(0), discount=-1)
        .sell(2, day(1))
    )
    assert by_customer(builder.analytics(spark).periods_view(), "group_purchase") == {
        2: 2
    }


def test_scoring_requires_two_timestamps_a_discount_and_a_purchase_by_analysis_date(
    spark,
):
    builder = DatasetBuilder(day(10))
    histories = [(10, 13, 5), (1, 1, 5), (1, 2, 0), (11, 12, 5)]
    for customer_id, (first_day, last_day, discount) in enumerate(histories):
        builder.sell(customer_id, day(first_day), discount=discount, lines=3).sell(
            customer_id, day(last_day)
        )
    groups_df = builder.analytics(spark).groups_view()
    assert_same_rows(
        groups_df.select(
            "customer_id", "group_churn_rate", "group_discount_share", "group_margin"
        ),
        [(0, -1.5, 1.5, 255)],
    )


def test_discount_is_rounded_before_bucketing_for_rewards_but_not_cross_sell(spark):
    builder = DatasetBuilder(day(2))
    for customer_id, discount in enumerate(["0.4", "5", "5.4", "5.5", "55"]):
        builder.sell(customer_id, day(0), discount=discount).sell(customer_id, day(2))
    analytics = builder.analytics(spark)
    depth_col = "offer_discount_depth"
    assert by_customer(analytics.reward(1, 100, 100), depth_col) == {
        1: 5,
        2: 5,
        3: 10,
        4: 55,
    }
    assert by_customer(analytics.cross_sell_groups(1, 1, 1), depth_col) == {
        0: 5,
        1: 5,
        2: 10,
        3: 10,
        4: 55,
    }


def test_reward_limits_are_exclusive_and_cross_sell_limits_are_inclusive(spark):
    # The churn rate is 2, the discount share is 50% and the stability index is 0.8.
    analytics = (
        DatasetBuilder(day(19))
        .sell(1, day(0), discount=5)
        .sell(1, day(9))
        .analytics(spark)
    )
    analytics = analytics.stored(pairs=True)
    assert analytics.reward(2.1, 51, 100).count() == 1
    assert (
        analytics.reward(2, 51, 100).count()
        == analytics.reward(2.1, 50, 100).count()
        == 0
    )
    assert analytics.cross_sell_groups(1, 2, 0.8).count() == 1
    assert analytics.cross_sell_groups(1, 2, 0.7999).count() == 0


def test_reward_includes_all_groups_tied_on_affinity(spark):
    builder = DatasetBuilder(day(6))
    for sku_id in (1, 2, 3):
        builder.sell(1, day(2 * sku_id - 1), sku_id, discount=10).sell(
            1, day(2 * sku_id), sku_id
        )
    analytics = builder.analytics(
        spark, groups_sku=[(1, "Tea"), (2, "Tea"), (3, "Tea ")]
    )
    assert_same_rows(analytics.reward(9, 100, 100), [(1, "Tea", 10), (1, "Tea ", 10)])


def test_cross_sell_does_not_fall_back_when_top_group_is_ineligible(spark):
    builder = DatasetBuilder(day(100)).sell(1, day(0), 1, discount=5).sell(1, day(1), 1)
    analytics = (
        builder.sell(1, day(98), 2, discount=5).sell(1, day(99), 2).analytics(spark)
    )
    assert analytics.cross_sell_offers(1, 2, 1, 100, 100).isEmpty()
    assert_same_rows(
        analytics.cross_sell_offers(2, 2, 1, 100, 100), [(1, "Product 2", 5)]
    )


@pytest.mark.parametrize(
    "replaced, lines",
    [
        ({"sku": [(1, "Loose", None)]}, 0),
        ({"stores": [(None, 1, 10, 100)]}, 0),
        ({"stores": [(1, 1, 10, 100)] * 2}, 2),
        ({"personal_data": []}, 0),
        ({"date_of_analysis_formation": []}, 0),
        ({"date_of_analysis_formation": [(None,)]}, 0),
        ({"date_of_analysis_formation": [(day(1),), (None,), (day(2),)]}, 1),
    ],
)
def test_sales_lines_with_missing_or_duplicate_reference_data(spark, replaced, lines):
    assert (
        DatasetBuilder()
        .sell(1, day(0))
        .analytics(spark, **replaced)
        .sales_lines()
        .count()
        == lines
    )


def test_receipts_with_identical_timestamps_are_all_counted(spark):
    builder = (
        DatasetBuilder(day(3))
        .sell(1, day(0), discount=5)
        .sell(1, day(1), product=2)
        .sell(1, day(3))
    )
    for _ in range(3000):
        builder.sell(1, day(1))
    analytics = builder.analytics(spark)
    avg_interval = 4 / 3002
    assert_same_rows(
        analytics.groups_view().select("group_affinity_index", "group_stability_index"),
        [(3002 / 3003, (1.5 - avg_interval) / avg_interval)],
    )
    trailing_df = lifecycle.trailing_customer_spend(customer_receipts(analytics.data))
    assert_same_rows(
        trailing_df.groupBy("prior_receipts").count(), [(0, 1), (1, 3001), (3002, 1)]
    )


def test_latest_lines_match_with_and_without_rank_pushdown(spark, awkward, settings):
    analytics = Analytics(Dataset.from_parquet(spark, awkward))
    expected = analytics.check_target_by_quantity(12, 1).collect()
    settings({targets.RANK_PUSHDOWN_CONF: 1})
    assert_same_rows(analytics.check_target_by_quantity(12, 1), expected)
