"""Tests that streaming matches batch results regardless of micro-batching, order and restarts."""

import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DatasetBuilder,
    make_arrow_table,
    dataset,
    make_dataframe,
    make_inbox,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import run_with_restarts
from tillscope import Analytics, Dataset
from tillscope.model import CHECKS, INBOX, RECEIPTS
from tillscope.queries import standard
from tillscope.sources.stored import SHELF_IDS
from tillscope.streaming.customers import (
    CheckOfferHitsJob,
    CustomerActivityJob,
    ShoppingVisitsJob,
)
from tillscope.streaming.history import (
    PurchaseHistoryJob,
    PeriodsJob,
    union_receipts_and_lines,
)
from tillscope.streaming.job import read_stream
from tillscope.streaming.receipts import DailyRevenueJob, ReceiptImportJob

NUM_PARTS = 3


def write_part(base_dir, table, part_index: int, rows: list[tuple]) -> None:
    path = base_dir / f"{table.name}.parquet" / f"{part_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table.name, rows), path)
    os.utime(path, (0, 1_700_000_000 + part_index))


@pytest.fixture(scope="module")
def stream_of(spark, awkward_rows, tmp_path_factory):
    """Return a function that streams a table's rows in random order over several micro-batches."""
    source_dir = tmp_path_factory.mktemp("arrivals")
    rng = Random(0)
    for table in (CHECKS, RECEIPTS, INBOX):
        rows = rng.sample(awkward_rows[table.name], len(awkward_rows[table.name]))
        for part_index in range(NUM_PARTS):
            write_part(source_dir, table, part_index, rows[part_index::NUM_PARTS])
    return lambda table: read_stream(
        spark, str(source_dir), table, maxFilesPerTrigger="1"
    )


@pytest.fixture
def data(spark, awkward):
    return Dataset.from_parquet(spark, awkward)


@pytest.fixture
def assert_defined(awkward):
    def assert_matches_reference(job, stream_df, query_name):
        result_df = run_with_restarts(lambda: job.catch_up(stream_df))
        assert_same_rows(result_df, run_reference_sql(awkward, query_name))

    return assert_matches_reference


def test_receipt_import(spark, tmp_path, data, stream_of, assert_defined):
    job = ReceiptImportJob(spark, str(tmp_path), data["card_transactions"])
    assert_defined(job, stream_of(INBOX), "stream_import_receipts")
    assert len(job.receipts.batch_names()) == NUM_PARTS


def test_daily_revenue(spark, tmp_path, data, stream_of, assert_defined):
    job = DailyRevenueJob(spark, str(tmp_path), data["card_transactions"])
    assert_defined(job, stream_of(INBOX), "stream_store_daily_takings")


def test_purchase_history(spark, tmp_path, data, stream_of, assert_defined):
    stream_df = union_receipts_and_lines(stream_of(RECEIPTS), stream_of(CHECKS))
    assert_defined(
        PurchaseHistoryJob(spark, str(tmp_path), data), stream_df, "purchase_history"
    )


def test_periods(spark, tmp_path, data, stream_of, assert_defined):
    assert_defined(
        PeriodsJob(spark, str(tmp_path), data), stream_of(CHECKS), "periods_view"
    )


def test_customer_activity(spark, tmp_path, data, stream_of, assert_defined):
    job = CustomerActivityJob(spark, str(tmp_path), data["cards"])
    assert_defined(job, stream_of(RECEIPTS), "stream_customer_activity")


def test_shopping_visits(spark, tmp_path, data, stream_of, assert_defined):
    job = ShoppingVisitsJob(spark, str(tmp_path), data["cards"])
    assert_defined(job, stream_of(RECEIPTS), "stream_shopping_visits")


def test_offer_hits(spark, tmp_path, data, stream_of, assert_defined):
    campaign = standard.CHECK_BY_PERIOD
    offers_df = Analytics(data).check_offer_details(campaign)
    job = CheckOfferHitsJob(
        spark,
        str(tmp_path),
        data["cards"],
        offers_df,
        campaign.coefficient,
        data.analysis_time,
    )
    assert_defined(job, stream_of(RECEIPTS), "stream_check_offer_hits")


def test_receipt_equal_to_target_counts_as_hit(spark, tmp_path):
    # In double precision, 1.1 * 100 is slightly greater than 110.
    offers_df = spark.sql(
        "SELECT 1L customer_id, 1.1D * 100 required_check_measure, 300.0 check_total, 3L line_count"
    )
    cards_df = make_dataframe(spark, "cards", [(1, 1)])
    job = CheckOfferHitsJob(
        spark, str(tmp_path), cards_df, offers_df, 1.1, datetime(2022, 1, 1)
    )
    receipts = [(1, 1, "109.9999", "2022-01-02", 1), (2, 1, 110, "2022-01-03", 1)]
    job.apply("only", make_dataframe(spark, "card_transactions", receipts))
    assert_same_rows(job.result(), [(1, 110.0, 1, 2, datetime(2022, 1, 3))])


def test_late_file_after_restart_merges_two_visits(spark, tmp_path):
    def run_job():
        job = ShoppingVisitsJob(
            spark, str(tmp_path / "job"), make_dataframe(spark, "cards", [(1, 1)])
        )
        return job.catch_up(read_stream(spark, str(tmp_path), RECEIPTS))

    visit_start = datetime(2022, 1, 1, 10)
    visit_end = datetime(2022, 1, 1, 11)
    write_part(
        tmp_path, RECEIPTS, 0, [(1, 1, 10, visit_start, 7), (2, 1, 20, visit_end, 7)]
    )
    assert run_job().count() == 2
    write_part(tmp_path, RECEIPTS, 1, [(3, 1, 5, "2022-01-01 10:30", 7)])
    assert_same_rows(run_job(), [(1, 7, visit_start, visit_end, 3, 35)])


def test_late_original_replaces_resent_receipt_in_daily_revenue(spark, tmp_path):
    raw_lines = [
        "1;1;10;28.9.2022 23:59:59;7",
        "1;1;99;30.9.2022 0:00:00;8",
        "2;1;5;soon;7",
    ]
    inbox_df = make_inbox(
        spark, ("card_transactions", [*raw_lines, "3;1;5;30.9.2022 0:00:00;8"])
    )
    loaded_df = dataset(spark, card_transactions=[(3, 1, 5, "2022-09-30", 8)])[
        "card_transactions"
    ]
    job = DailyRevenueJob(spark, str(tmp_path), loaded_df)
    job.apply("resend", inbox_df.filter("line_id > 1"))
    job.apply("original", inbox_df.filter("line_id = 1"))
    assert_same_rows(job.result(), [(7, datetime(2022, 9, 28).date(), 1, 10, 1)])
    assert_same_rows(
        job.quarantine.read().select("line_id", "reason"),
        [(3, "bad_value"), (4, "already_loaded")],
    )


def test_micro_batch_reads_only_affected_receipt_partitions(spark, tmp_path):
    def make_batch(receipt_ids: list[int], line_receipt_ids: list[int]):
        return union_receipts_and_lines(
            make_dataframe(
                spark,
                RECEIPTS.name,
                [(n, 1, 100, "2022-01-01", 1) for n in receipt_ids],
            ),
            make_dataframe(
                spark, CHECKS.name, [(n, 1, 1, 100, 100, 0) for n in line_receipt_ids]
            ),
        )

    job = PurchaseHistoryJob(
        spark,
        str(tmp_path),
        dataset(spark, **DatasetBuilder().sell(1, "2022-01-01").tables()),
    )
    initial_ids = [
        partition * SHELF_IDS + offset
        for partition in range(6)
        for offset in range(0, 1000, 2)
    ]
    job.apply(
        "old", make_batch(initial_ids, [*initial_ids, *[n + 1 for n in initial_ids]])
    )
    parquet_files = tmp_path.rglob("*.parquet")
    unaffected_files = {
        file: file.read_bytes() for file in parquet_files if "shelf=0" not in file.parts
    }
    assert len(unaffected_files) > 10
    # Deliberately corrupt these files so that reading any of them would fail.
    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    job.apply("late", make_batch(receipt_ids=[1], line_receipt_ids=[2]))
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    result_df = (
        job.result().filter("transaction_id < 4").select("transaction_id", "group_summ")
    )
    assert_same_rows(result_df, [(0, 100), (1, 100), (2, 200)])
    job.early_lines.compact()
    assert job.early_lines.read().count() == len(initial_ids) - 1
