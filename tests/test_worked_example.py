"""Tests of scores and offers against hand-calculated results for four receipts."""

from datetime import datetime

import pytest

from tests.building import dataset
from tests.comparing import assert_same_rows
from tillscope import Analytics, Dataset
from tillscope.model import TABLES
from tillscope.operators import groups

LIMITS = {"max_churn": 4, "max_discount_share": 80, "margin_share": 50}


@pytest.fixture(scope="module")
def chain(spark):
    data = dataset(
        spark,
        # The personal data is synthetic.
        personal_data=[
            (n, "Ann", "Lee", f"a{n}@shop.test", f"+7000000000{n}") for n in (1, 2, 3)
        ],
        cards=[(1, 1), (2, 1), (3, 2)],
        groups_sku=[(1, "Tea"), (2, "Bread")],
        sku=[(10, "Green", 1), (11, "Black", 1), (20, "Rye", 2)],
        stores=[(1, 10, 60, 100), (1, 11, 150, 200), (1, 20, 40, 50), (2, 10, 50, 100)],
        card_transactions=[
            (1, 1, 350, "2022-01-01 12:00", 1),
            (2, 2, 100, "2022-01-11 00:00", 1),
            (3, 1, 200, "2022-01-26 12:00", 2),
            (4, 3, 50, "2022-01-05 00:00", 1),
        ],
        checks=[
            (1, 10, 1, 100, 88, 12),
            (1, 11, 1, 200, 160, 40),
            (1, 20, 1, 50, 50, 0),
            (2, 10, 1, 100, 100, 0),
            (3, 10, 2, 200, 200, 0),
            (4, 20, 1, 50, 45, 5),
        ],
        date_of_analysis_formation=[("2022-01-31",)],
    )
    return Analytics(data).stored(pairs=True)


def test_purchase_history(chain):
    tea_df = chain.purchase_history().filter("group_id = 1")
    assert_same_rows(
        tea_df.select("transaction_id", "group_cost", "group_summ", "group_summ_paid"),
        [(1, 210, 300, 248), (2, 60, 100, 100), (3, 100, 200, 200)],
    )


def test_periods(chain):
    jan_1 = datetime(2022, 1, 1, 12)
    jan_5 = datetime(2022, 1, 5)
    assert_same_rows(
        chain.periods_view(),
        [
            (1, 1, jan_1, datetime(2022, 1, 26, 12), 3, 26 / 3, 0.12),
            (1, 2, jan_1, jan_1, 1, 1.0, 0.0),
            (2, 2, jan_5, jan_5, 1, 1.0, 0.1),
        ],
    )


def test_customers(chain):
    assert_same_rows(
        chain.customers_view(),
        [
            (1, 270.0, "Low", 5.0, "Rarely", 4.5, 0.9, "Low", 1, 2),
            (2, 50.0, "Low", 0.0, "Rarely", 26.0, None, "High", 3, 1),
        ],
    )


def test_groups(chain):
    scores = (3 / 4, 6 / 13, 5 / 13, 178, 2 / 3, 0.12, 548 / 600)
    assert_same_rows(chain.groups_view(), [(1, 1, *scores)])


def test_purchase_intervals(chain):
    assert_same_rows(
        groups.purchase_intervals(chain.lines).select("interval_days"), [(9,), (15,)]
    )


@pytest.mark.parametrize(
    "call, expected",
    [
        (("period", 20), [(1, 1, 140)]),
        (("period", 19), [(1, 1, 100)]),
        (("quantity", 2), [(1, 1, 140)]),
        (("quantity", 0), []),
        ((), [(1, 1, 178), (1, 2, 10), (2, 2, 5)]),
        (("quantity",), [(1, 1, 178), (1, 2, 10), (2, 2, 5)]),
        (("weekly", 3), []),
    ],
)
def test_group_margin(chain, call, expected):
    assert_same_rows(chain.group_margin(*call), expected)


def test_group_margin_uses_same_cutoff_when_count_exceeds_top_rows_limit(
    chain, monkeypatch
):
    monkeypatch.setattr(groups, "TOP_ROWS_LIMIT", 1)
    assert_same_rows(chain.group_margin("quantity", 4), [(1, 1, 178), (2, 2, 5)])


@pytest.mark.parametrize(
    "margin_share, expected",
    [(50, [(1, "Tea", 15)]), (30.01, [(1, "Tea", 15)]), (30, []), (0, [])],
)
def test_reward_discount_is_strictly_below_margin_share_limit(
    chain, margin_share, expected
):
    assert_same_rows(chain.reward(4, 80, margin_share), expected)


@pytest.mark.parametrize(
    "call, target",
    [
        ({}, 351.0),
        ({"start": "2.1.2022 0:00:00"}, 195.0),
        ({"start": "11.01.2022", "end": "11.01.2022"}, 130.0),
        ({"start": "2022-01-20", "end": "2022-01-02"}, 455.0),
        ({"start": "1990-01-01", "end": "1991-01-01"}, 351.0),
        ({"start": "2022-02-01"}, None),
        ({"method": 2, "count": 3}, 195.0),
        ({"method": 2, "count": 5000}, 351.0),
        ({"method": 2}, 325.0),
        ({"method": 2, "count": -1}, 325.0),
        ({"method": 2, "count": 1}, None),
        ({"method": 2, "count": 0}, None),
        ({"method": 3}, None),
    ],
)
def test_check_offers(chain, call, target):
    offers_df = chain.check_offers(coefficient=1.3, **call, **LIMITS)
    assert_same_rows(offers_df, [(1, "Tea", target, 15)] if target else [])


@pytest.mark.parametrize(
    "end, visits",
    [("13.02.2022 12:00:00", 3), ("18.02.2022 12:00:00", 5), ("19.01.2022 12:00", -1)],
)
def test_visit_count_rounds_half_to_even(chain, end, visits):
    offers_df = chain.visit_offers("01.02.2022", end, 1, **LIMITS)
    assert_same_rows(offers_df.drop("start_date", "end_date"), [(1, visits, "Tea", 15)])


@pytest.mark.parametrize(
    "sku_share, margin_share, product",
    [
        (80, 100, "Green"),
        (50, 100, "Black"),
        (30, 100, None),
        (80, 3750, "Green"),
        (80, 3751, "Black"),
    ],
)
def test_cross_sell_offers(chain, sku_share, margin_share, product):
    offers_df = chain.cross_sell_offers(1, 2, 0.7, sku_share, margin_share)
    assert_same_rows(offers_df, [(1, product, 15)] if product else [])


def test_loads_tables_from_catalog(spark, chain):
    for table_name in TABLES:
        chain.data[table_name].createOrReplaceGlobalTempView(table_name)
    catalog_analytics = Analytics(Dataset.from_catalog(spark, "global_temp"))
    assert_same_rows(catalog_analytics.purchase_history(), chain.purchase_history())


def test_registered_tables_and_views_are_queryable_with_sql(spark, chain):
    chain.register_all()
    query = """
        SELECT customer_name, group_name, customer_segment, group_purchase,
               (SELECT count(*) FROM sales_lines), (SELECT count(*) FROM purchase_history)
        FROM groups_view
        JOIN periods_view USING (customer_id, group_id)
        JOIN customers_view USING (customer_id)
        JOIN personal_data USING (customer_id)
        JOIN groups_sku USING (group_id)
    """
    assert_same_rows(spark.sql(query), [("Ann", "Tea", 1, 3, 6, 5)])
