"""Tests for upserts and incremental refreshes: out-of-order batches, replays and interruptions."""

from datetime import datetime

import pytest

from tests.building import (
    DatasetBuilder,
    dataset,
    make_dataframe,
    make_inbox,
    read_tables,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import Stopped, run_until_interrupted, run_with_restarts
from tillscope import Analytics, Dataset
from tillscope.ingest.refresh import Delivery, StoredHistory, StoredSegments
from tillscope.ingest.upserts import CustomerRegister, PriceList
from tillscope.queries import loading
from tillscope.sources.dataset import read_inbox

OUT_OF_ORDER_REPLAY_FILTERS = ["line_id >= 300", "line_id < 300", "line_id % 2 = 0"]


def test_price_upsert_handles_out_of_order_batches(spark, awkward, tmp_path):
    data = Dataset.from_parquet(spark, awkward)
    inbox_df = read_inbox(spark, awkward)
    prices = PriceList(spark, str(tmp_path)).seed(data["stores"])
    for batch_filter in OUT_OF_ORDER_REPLAY_FILTERS:
        prices.apply(inbox_df.filter(batch_filter), data["sku"])
    assert_same_rows(prices.read(), run_reference_sql(awkward, "price_listing_upsert"))


def test_customer_upsert_handles_out_of_order_batches(spark, awkward, tmp_path):
    data = Dataset.from_parquet(spark, awkward)
    inbox_df = read_inbox(spark, awkward)
    customers = CustomerRegister(spark, str(tmp_path)).seed(data["personal_data"])
    for batch_filter in OUT_OF_ORDER_REPLAY_FILTERS:
        customers.apply(inbox_df.filter(batch_filter))
    assert_same_rows(
        customers.read(), run_reference_sql(awkward, "personal_data_upsert")
    )


def test_invalid_prices_are_quarantined_exactly_once_after_interruption(
    spark, tmp_path
):
    inbox_df = make_inbox(
        spark, ("stores", ["1;1;5;9", "1;1;5", "1;1;x;9", "\\N;1;5;9", "1;2;5;9"])
    )
    data = dataset(spark, sku=[(1, "Green", None)])
    prices = PriceList(spark, str(tmp_path)).seed(data["stores"])
    with pytest.raises(Stopped):
        run_until_interrupted(lambda: prices.apply(inbox_df, data["sku"]), writes=1)
    for _ in range(2):
        prices.apply(inbox_df, data["sku"])
    assert (
        len(prices.records.batch_names()) == 2
        and len(prices.quarantine.batch_names()) == 1
    )
    assert_same_rows(prices.read(), [(1, 1, 5, 9, 1)])
    assert_same_rows(
        prices.quarantine.read().select("raw_line", "reason"),
        [
            ("1;1;5", "field_count"),
            ("1;1;x;9", "bad_value"),
            ("\\N;1;5;9", "not_null"),
            ("1;2;5;9", "unknown_sku"),
        ],
    )


def test_later_invalid_record_does_not_supersede_valid_record(spark, tmp_path):
    # The personal data is synthetic.
    contact = ("Lee", "lee@shop.test", "+70000000000")
    existing_df = make_dataframe(
        spark, "personal_data", [(1, "Ann", *contact), (2, "Bo", *contact)]
    )
    raw_lines = [
        ";".join([prefix, *contact]) for prefix in ("1;Anna", "1;anne", "2;Bob", "2;Bo")
    ]
    customers = CustomerRegister(spark, str(tmp_path)).seed(existing_df)
    customers.apply(make_inbox(spark, ("personal_data", raw_lines)))
    assert_same_rows(
        customers.read(),
        [(1, "Anna", *contact, "updated"), (2, "Bo", *contact, "unchanged")],
    )
    assert_same_rows(
        customers.quarantine.read().select("line_id", "reason"), [(2, "name_case")]
    )


def with_pending_sales(data_dir: str) -> dict[str, list[tuple]]:
    tables = read_tables(data_dir)
    receipts = run_reference_sql(data_dir, "stream_import_receipts")
    tables["card_transactions"] += [row[:-1] for row in receipts]
    tables["checks"] += [row[1:] for row in run_reference_sql(data_dir, "import_table")]
    return tables


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_history_refresh_matches_full_rebuild(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    storage_dir = str(tmp_path / "store")
    before = {row[:4]: row for row in run_reference_sql(data_dir, "purchase_history")}
    after = run_reference_sql(
        write_tables(tmp_path, with_pending_sales(data_dir)), "purchase_history"
    )
    outcomes = [
        {None: "inserted", row: "unchanged"}.get(before.get(row[:4]), "updated")
        for row in after
    ]
    assert len(set(outcomes)) == 3

    refreshed_df = run_with_restarts(
        lambda: loading.purchase_history_refresh(spark, data_dir, storage_dir)
    )
    assert_same_rows(
        refreshed_df, [(*row, outcome) for row, outcome in zip(after, outcomes)]
    )
    assert (
        StoredHistory(spark, storage_dir).table.read_batch("inbox").count()
        < len(after) / 4
    )


@pytest.mark.parametrize("dates", [None, [(None,)], [(datetime(2024, 1, 1),)]])
def test_segments_refresh_matches_full_rebuild(spark, awkward_rows, dates, tmp_path):
    overrides = {"date_of_analysis_formation": dates} if dates else {}
    data_dir = write_tables(tmp_path / "before", awkward_rows | overrides)
    previous_segments = dict(run_reference_sql(data_dir, "customer_segment"))
    updated_tables = with_pending_sales(data_dir) | {
        "date_of_analysis_formation": [("2023-01-01",)]
    }
    expected = run_reference_sql(
        write_tables(tmp_path / "after", updated_tables), "customers_view"
    )

    storage_dir = str(tmp_path / "store")
    refreshed_df = run_with_restarts(
        lambda: loading.customers_view_refresh(spark, data_dir, storage_dir), 3
    )
    assert_same_rows(
        refreshed_df, [(*row, previous_segments.get(row[0])) for row in expected]
    )


def test_segments_match_full_rebuild_after_each_delivery(spark, tmp_path):
    builder = DatasetBuilder("2022-01-10")
    for customer_id, month_day in [
        (1, "01-01"),
        (1, "03-01"),
        (2, "01-20"),
        (1, "02-01"),
        (3, "01-05"),
    ]:
        builder.sell(customer_id, f"2022-{month_day}", total=100 * customer_id)
    data = dataset(
        spark, **builder.tables() | {"card_transactions": builder.receipts[:3]}
    )
    segments = StoredSegments(spark, str(tmp_path)).seed(data)

    for receipt, as_of in zip(builder.receipts[3:], ["2022-01-25", "2022-02-15"]):
        new_receipts_df = make_dataframe(spark, "card_transactions", [receipt])
        delivery = Delivery(as_of, new_receipts_df, make_dataframe(spark, "checks", []))
        segments.refresh(data, delivery, as_of)
        data = delivery.added_to(data).replace(
            date_of_analysis_formation=make_dataframe(
                spark, "date_of_analysis_formation", [(as_of,)]
            )
        )
        assert_same_rows(
            segments.read().drop("previous_segment"), Analytics(data).customers_view()
        )
