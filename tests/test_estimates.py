"""Tests that approximate aggregates and random sampling stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.building import DatasetBuilder, make_dataframe
from tests.comparing import assert_same_rows, connect, run_reference_sql
from tillscope.operators import sketches
from tillscope.operators.campaigns import assign_control_group
from tillscope.queries import campaigns, reports
from tillscope.queries.definitions import get_sql_definition


@pytest.fixture(params=["large", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, tables):
    exact = connect(tables).execute("""
        SELECT transaction_store_id, date_trunc('month', transaction_datetime)::DATE AS month,
               count(*), count(DISTINCT customer_id)
        FROM card_transactions JOIN cards USING (customer_card_id)
        GROUP BY CUBE (transaction_store_id, month)
    """)
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = reports.approx_active_customers(spark, tables).collect()
    assert len(estimates) == len(expected)
    for grain, store, month, receipts, customers in estimates:
        dimensions = [
            name
            for name, value in [("store", store), ("month", month)]
            if value is not None
        ]
        assert grain == ("_".join(dimensions) or "total")
        assert receipts == expected[store, month][0]
        assert (
            abs(customers - expected[store, month][1])
            <= 0.03 * expected[store, month][1] + 1
        )


def test_check_quantiles(spark, tables):
    exact = connect(tables).execute("""
        SELECT transaction_store_id, year(transaction_datetime), list_sort(list(transaction_summ))
        FROM card_transactions WHERE transaction_summ > 0 GROUP BY ALL
    """)
    expected = {(store, year): totals for store, year, totals in exact.fetchall()}
    estimates = reports.approx_check_quantiles(spark, tables).collect()
    assert len(estimates) == len(expected)
    for store, year, count, *quantiles in estimates:
        totals = expected[store, year]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for percent, value in zip(sketches.CHECK_PERCENTILES, quantiles):
            low_rank = bisect_left(totals, value)
            high_rank = bisect_right(totals, value)
            assert low_rank < high_rank
            assert (
                low_rank - 1 - count / 200
                <= count * percent / 100
                <= high_rank + 1 + count / 200
            )


def test_check_quantiles_return_input_values_beyond_double_precision(spark):
    close_totals = [
        Decimal("99999999999999.9999") - Decimal(n).scaleb(-4)
        for n in range(99, -1, -1)
    ]
    totals = [
        (1, Decimal("1234567890123.4567")),
        *[(2, total) for total in close_totals],
    ]
    rows = [
        (n, 1, total, "2022-01-01", store) for n, (store, total) in enumerate(totals)
    ]
    assert_same_rows(
        sketches.check_quantiles(make_dataframe(spark, "card_transactions", rows)),
        [
            (1, 2022, 1, *[totals[0][1]] * 4),
            (
                2,
                2022,
                100,
                *[close_totals[percent - 1] for percent in sketches.CHECK_PERCENTILES],
            ),
        ],
    )


def test_customer_bands(spark, large):
    estimates = reports.approx_customer_bands(spark, large)
    averages = estimates.select("customer_id", "customer_average_check")
    assert_same_rows(averages, run_reference_sql(large, "customer_average_check"))
    for band in ("customer_average_check_segment", "customer_frequency_segment"):
        expected = dict(run_reference_sql(large, band))
        estimated = dict(estimates.select("customer_id", band).collect())
        mismatches = [
            customer
            for customer in expected
            if estimated[customer] != expected[customer]
        ]
        assert len(mismatches) <= 0.01 * len(expected)


def test_customers_with_equal_scores_share_an_estimated_band(spark):
    builder = DatasetBuilder("2022-01-01")
    for customer, total in enumerate(
        [900, 800, 800, 700, 600, 500, 400, 400, 0] + [-100] * 11
    ):
        builder.sell(customer, "2022-06-01", total=total)
    bands = (
        sketches.customer_bands(builder.analytics(spark).sales)
        .orderBy("customer_id")
        .collect()
    )
    assert [row[2] for row in bands] == ["High"] * 3 + ["Medium"] * 5 + ["Low"] * 12
    assert {row[3] for row in bands} == {"Often"}


def test_group_overlap(spark, awkward):
    sql = f"SELECT group_id, customer_id FROM ({get_sql_definition('sales_lines')}) WHERE sku_amount > 0"
    buyers = defaultdict(set)
    for group, customer in connect(awkward).execute(sql).fetchall():
        buyers[group].add(customer)
    assert_same_rows(
        reports.approx_group_overlap(spark, awkward),
        [
            (a, b, len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
            for a, b in combinations(sorted(buyers), 2)
        ],
    )


def test_group_overlap_error_is_bounded_in_estimation_mode(spark):
    num_customers = 600_000
    lines = (
        spark.range(num_customers)
        .toDF("customer_id")
        .withColumn("group_id", F.explode(F.lit([1, 2, 3, 1000])))
        .filter("customer_id % group_id = 0")
        .withColumn("sku_amount", F.lit(1))
    )
    for a, b, approx_union, approx_intersection in sketches.group_overlap(
        lines
    ).collect():
        intersection = num_customers // math.lcm(a, b)
        union = num_customers // a + num_customers // b - intersection
        assert 0 <= approx_intersection <= approx_union
        assert (
            max(abs(approx_union - union), abs(approx_intersection - intersection))
            <= 0.03 * union
        )


def test_control_group_samples_ten_percent_of_each_segment(spark, medium):
    assignments = campaigns.campaign_control_group(spark, medium).collect()
    segments = dict(run_reference_sql(medium, "customer_segment"))
    rewarded = {customer for customer, *_ in run_reference_sql(medium, "offer_reward")}
    assert_same_rows(
        [row[:2] for row in assignments], [(key, segments[key]) for key in rewarded]
    )
    sizes = Counter(row.customer_segment for row in assignments)
    control_sizes = Counter(
        row.customer_segment for row in assignments if row.in_control
    )
    assert control_sizes == {
        segment: math.ceil(size / 10) for segment, size in sizes.items()
    }


def test_control_group_is_deterministic_and_unbiased_by_id(spark):
    customers = spark.range(4000).selectExpr(
        "id customer_id", "int(id % 3) customer_segment"
    )

    def get_control_ids(df):
        return {
            row.customer_id
            for row in assign_control_group(df, df).filter("in_control").collect()
        }

    control_ids = get_control_ids(customers)
    assert control_ids == get_control_ids(
        customers.orderBy(F.desc("customer_id")).repartition(3)
    )
    assert (
        0.42
        < sum(customer < 2000 for customer in control_ids) / len(control_ids)
        < 0.58
    )
