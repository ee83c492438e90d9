"""Boundary value tests that compare built-in jobs with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import product

import pytest

from tests.building import DatasetBuilder, make_inbox_rows, write_tables
from tests.comparing import assert_same_rows
from tillscope.cli import get_builtin_jobs

JUNE, JULY, AUGUST = (date(2022, month, 1) for month in (6, 7, 8))
A_YEAR_AGO = date(2021, 8, 15)
REPORT_MONTHS = [date(2021 + month // 12, month % 12 + 1, 1) for month in range(7, 20)]

# Customer 1 buys weekly up to the analysis time, then has two transactions with no line items at
# a campaign's exact start and end. Customer 2 has a discount equal to half the margin on half of
# their purchases. Customer 3 has one purchase, exactly a year before the analysis time.
REGULAR_CUSTOMER_TABLES = (
    DatasetBuilder("2022-08-15")
    .sell(1, "2022-07-25", discount=10)
    .sell(1, "2022-08-01")
    .sell(1, "2022-08-08")
    .sell(1, "2022-08-15", total=300)
    .sell(1, "2022-08-16", lines=0)
    .sell(1, "2022-08-23", lines=0)
    .sell(2, "2022-06-01", 2, total=200, store=2, cost=60, discount=20)
    .sell(2, "2022-07-01", 2, total=200, store=2, cost=60)
    .sell(3, "2021-08-15", total=50)
    .tables()
)
STORE_MONTHS = [
    (REPORT_MONTHS[0], 1, 100, 0, 90, 1, 1),
    (JUNE, 2, 80, 20, 20, 1, 1),
    (AUGUST, 1, 300, 0, 270, 3, 1),
    (JULY, 1, 90, 10, 80, 1, 1),
    (JULY, 2, 100, 0, 40, 1, 1),
]
REGULAR_CUSTOMER_EXPECTED = {
    "reward_candidates": [(1, "Group 1", 1.0, 10)],
    "reward_limit_sweep": [
        (
            *limits,
            *(
                (2, 2, 15.0)
                if limits in [(4, 80, 100), (4, 100, 100)]
                else (1, 1, 10.0)
            ),
        )
        for limits in product((1, 2, 4), (50, 80, 100), (25, 50, 100))
    ],
    "reward_cost_estimate": [("Group 1", 10, 1, 400, 40, 320)],
    "check_offers_calls": [
        *[
            (call, 1, "Group 1", 150.0, 10)
            for call in ("defaults", "reversed", "early")
        ],
        ("no_count", 1, "Group 1", 500 / 3, 10),
        ("latest", 1, "Group 1", 390.0, 10),
        ("latest", 2, "Group 2", 260.0, 20),
    ],
    "visit_offer_progress": [(1, 2, 2, datetime(2022, 8, 23))],
    "cross_sell_in_primary_store": [(1, 1, 1, 1, 90, 10)],
    "customer_rfm_scores": [
        (1, 0, 4, 600, 5, 5, 5),
        (2, 45, 2, 400, 4, 4, 4),
        (3, 365, 1, 50, 2, 2, 2),
    ],
    "customer_monthly_churn": [
        (1, AUGUST, 1, 7.0, None, "High"),
        (2, JULY, 1, 30.0, None, "High"),
        (2, AUGUST, 2, 31.0, 62 / 30, "Medium"),
        *[
            (3, month, 1, float((month - A_YEAR_AGO).days), None, "High")
            for month in REPORT_MONTHS[1:]
        ],
    ],
    "segment_migration": [(0, 1, 1, 0.5), (0, 11, 1, 0.5), (3, 6, 1, 1.0)],
    "repurchase_reminders": [(1, 1, date(2022, 8, 15), 7, date(2022, 8, 22))],
    "cohort_retention": [
        (JULY, 0, 1, 1, 100, 1.0),
        (JULY, 1, 1, 1, 500, 1.0),
        (JUNE, 0, 1, 1, 200, 1.0),
        (JUNE, 1, 1, 1, 200, 1.0),
        (JUNE, 2, 1, 0, 0, 0.0),
        (REPORT_MONTHS[0], 0, 1, 1, 50, 1.0),
        *[
            (REPORT_MONTHS[0], month_offset, 1, 0, 0, 0.0)
            for month_offset in range(1, 13)
        ],
    ],
    "segment_summary": [
        (1, 1, 1, 0.5, 150.0, 390, 350),
        (1, 6, 1, 0.5, 50.0, 100, 90),
        (2, 11, 1, 1.0, 200.0, 180, 60),
    ],
    "segment_top_skus": [(1, 1, 1, 1, 1.5), (6, 1, 1, 1, 1.5), (11, 1, 2, 1, 3.0)],
    "margin_rollup": [
        *[
            ("group", month, store, store, *totals)
            for month, store, *totals in STORE_MONTHS
        ],
        *[
            ("store", month, store, None, *totals)
            for month, store, *totals in STORE_MONTHS
        ],
        *[
            ("month", month, None, None, *totals)
            for month, _, *totals in STORE_MONTHS[:3]
        ],
        ("month", JULY, None, None, 190, 10, 120, 2, 2),
        ("total", None, None, None, 670, 30, 500, 7, 3),
    ],
}

# Margins of 80, 15, 5 and 0, so each ABC class starts exactly at its threshold.
ASSORTMENT = DatasetBuilder()
for number, cost in enumerate([20, 85, 95, 100], 1):
    ASSORTMENT.sell(1, "2022-01-01", number, cost=cost)
ASSORTMENT_EXPECTED = {
    "sku_abc_classes": [
        (1, 1, 80, "A"),
        (1, 2, 15, "B"),
        (1, 3, 5, "C"),
        (1, 4, 0, "loss"),
    ]
}

OCTOBER = "2022-10-01"
TRIAL = ("2022-01-01", "2022-01-08")
DIRTY_TABLES = DatasetBuilder().sell(1, "2022-01-01").tables() | {
    "sku": [(1, "Twice", 1), (2, "Nowhere", 1), (3, "Loose", None), (4, "Once", 1)],
    "stores": [
        (1, 1, 10, 20),
        (1, 1, 50, 55),
        (None, 2, 9, 7),
        (1, 3, 4, 4),
        (1, 4, 1, 3),
        (1, None, 0, 99),
    ],
    "card_transactions": [
        (1, 1, 400, "2022-09-30", 1),
        (2, 9, 1, OCTOBER, 1),
        (3, 1, 0, OCTOBER, 1),
    ],
    "checks": [
        *[(1, sku, 1, 100, 100, 0) for sku in (1, 2, 3, 4)],
        (2, 4, 3, 100, 50, 50),
        (7, 4, 9, 100, 101, -1),
    ],
    "import_lines": make_inbox_rows(
        ("sku", ["004;\\N;\\N", "5;;8", "5;NULL;9", "\\N;too few"]),
        ("groups_sku", ["9;\\N"]),
        ("stores", ["1;4;7;9", "1;4;2;9", "\\N;6;1;1"]),
    ),
    "past_offers": [
        (n, n // 4, 1, 1, discount, *TRIAL)
        for n, discount in enumerate([0, 0, 5, 5, 10])
    ],
    "offer_sales": [
        (2, TRIAL[0], 1, 6, 5),
        (2, TRIAL[1], 1, 6, 5),
        (3, "2022-01-08 00:00:01", 1, 6, 5),
        (0, TRIAL[0], -1, -7, -7),
        (None, TRIAL[0], 1, 6, 5),
    ],
}
DIRTY_EXPECTED = {
    "check_not_null": [(1, "sku", "sku_name"), (5, "groups_sku", "group_name")],
    "check_primary_keys": [("sku", 4, 1, 1, 1), ("sku", 5, 0, 2, 2)],
    "check_foreign_keys": [(2, "sku", "group_id", 8), (8, "stores", "sku_id", 6)],
    "sku_max_margin": [(1, 10), (2, -2), (3, 0), (4, 2)],
    "sku_group_share": [(1, 1, 2, 2 / 3), (2, 1, 0, 0.0), (4, 1, 1, 1 / 3)],
    "dropped_lines_audit": [
        (1, "multiplied", 1, 100),
        (2, "no_listing", 1, 100),
        (3, "no_group", 1, 100),
        (4, "kept", 1, 100),
        (4, "no_customer", 1, 50),
        (4, "no_receipt", 1, 101),
    ],
    "receipt_reconciliation": [
        (2, "total_differs", 1, 1, 100),
        (3, "no_lines", 0, 0, None),
        (7, "no_receipt", None, 1, 100),
    ],
    "discount_response": [(1, 4, 0.125, 4.0, 1.0)],
    "price_history_margin": [
        (1, date(2022, 9, 1), 4, 1, 245, 244),
        (1, date(2022, 10, 1), 1, 0, 44, 44),
    ],
    "campaign_effect": [
        (0, 5, 2, 2, 0.5, 0.0, 7.0, 5.0),
        (1, 10, 1, 0, 0.0, None, None, None),
    ],
}

CASES = [
    (REGULAR_CUSTOMER_TABLES, REGULAR_CUSTOMER_EXPECTED),
    (ASSORTMENT.tables(), ASSORTMENT_EXPECTED),
    (DIRTY_TABLES, DIRTY_EXPECTED),
]
EXPECTED = REGULAR_CUSTOMER_EXPECTED | ASSORTMENT_EXPECTED | DIRTY_EXPECTED


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because query planning dominates runtime."""

    def run_job(name, data_dir):
        return get_builtin_jobs()[name](spark, data_dir).collect()

    pool, futures = ThreadPoolExecutor(5), {}
    for tables, expected in CASES:
        data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
        futures |= {name: pool.submit(run_job, name, data_dir) for name in expected}
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
