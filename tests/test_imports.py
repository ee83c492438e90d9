"""Tests that imports match a sequential reference load, including after interruptions."""

import os
from unittest.mock import patch

import pytest

from tests.building import (
    dataset,
    make_dataframe,
    make_inbox,
    make_inbox_rows,
    read_tables,
)
from tests.comparing import assert_same_rows
from tests.one_by_one import ReferenceDatabase
from tests.stopping import Stopped, run_until_interrupted, run_with_restarts
from tillscope import Warehouse
from tillscope.ingest.by_file import decide_files
from tillscope.ingest.inbox import ingest_files
from tillscope.ingest.status import validate_lines
from tillscope.model import GROUPS
from tillscope.plans import lineage
from tillscope.queries import loading
from tillscope.sources.dataset import read_inbox
from tillscope.sources.delimited import read_lines, split_inbox_lines

STATUSES = {"malformed", "invalid_value", "duplicate_key", "missing_parent", "loaded"}


def assert_same_tables(warehouse: Warehouse, reference_db: ReferenceDatabase) -> None:
    for name, table in warehouse.tables.items():
        assert_same_rows(table.read(), reference_db.rows[name])


def file_statuses(lines, data):
    statuses = decide_files(validate_lines(split_inbox_lines(lines)), data)
    counts = statuses.groupBy("table_name", "file_id", "status").count()
    return counts.select("table_name", "file_id", "count", "status")


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_file_import_matches_sequential_reference(spark, tables, request, tmp_path):
    input_dir = request.getfixturevalue(tables)
    rows = read_tables(input_dir)
    reference_db = ReferenceDatabase(rows)
    expected = reference_db.import_files(rows["import_lines"])
    assert {status for *_, status in expected} == STATUSES

    report = run_with_restarts(
        lambda: loading.import_dataset(spark, input_dir, str(tmp_path)), 3
    )
    assert_same_rows(report, expected)
    assert_same_tables(Warehouse(spark, str(tmp_path)), reference_db)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_line_import_matches_sequential_reference(spark, tables, request, tmp_path):
    input_dir = request.getfixturevalue(tables)
    rows = read_tables(input_dir)
    reference_db = ReferenceDatabase(rows)
    expected = reference_db.import_lines(rows["import_lines"])
    assert {status for *_, status in expected} == STATUSES

    output_dir = str(tmp_path)
    statuses = run_with_restarts(
        lambda: loading.import_with_quarantine(spark, input_dir, output_dir), 5
    )
    assert_same_rows(statuses, expected)
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_tables(warehouse, reference_db)
    raw_lines = {line[0]: line[-1] for line in rows["import_lines"]}
    assert_same_rows(
        warehouse.quarantine.read().select("line_id", "raw_line", "status"),
        [
            (line, raw_lines[line], status)
            for line, _, status in expected
            if status != "loaded"
        ],
    )


def test_pass_count_is_independent_of_overlapping_file_count(spark):
    pass_counts = []
    for num_files in (4, 200):
        rows = make_inbox_rows(
            *[("groups_sku", [f"{n};A", f"{n + 1};B"]) for n in range(num_files)]
        )
        with patch.object(
            lineage, "_write_and_read", wraps=lineage._write_and_read
        ) as write_spy:
            statuses = file_statuses(
                make_dataframe(spark, "import_lines", rows), dataset(spark)
            )
        pass_counts.append(write_spy.call_count)
        actual = [row.status for row in statuses.orderBy("file_id").collect()]
        assert actual == ["loaded", "duplicate_key"] * (num_files // 2)
    assert pass_counts[0] == pass_counts[1]


def test_rejected_file_can_be_retried_and_loads_once_despite_mtime_change(
    spark, tmp_path
):
    (checks_path := tmp_path / "checks.tsv").write_text("1\t10\t1\t5\t5\t0\n")
    (sku_path := tmp_path / "sku.tsv").write_text("10\tGreen\t\\N\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        warehouse.import_table("checks", str(checks_path)).head().status
        == "missing_parent"
    )
    warehouse.import_table("sku", str(sku_path))
    for mtime in (2_000_000_000, 2_100_000_000):
        report = warehouse.import_table("checks", str(checks_path))
        os.utime(checks_path, (0, mtime))
    assert_same_rows(report.select("status"), [("loaded",)] * 2)
    assert warehouse.dataset()["checks"].count() == 1


def test_files_load_in_numeric_order_and_bare_cr_is_not_a_line_break(spark, tmp_path):
    contents = {
        "2.tsv": "1\tFirst\n",
        "10.tsv": "1\tSecond\n",
        "11.tsv": "2\tA\r3\tB\r\n4\tC\r\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    report = Warehouse(spark, f"{tmp_path}/store").import_table(
        "groups_sku", f"{tmp_path}/*.tsv"
    )
    assert {row.file_id.rpartition("/")[2]: row[2:] for row in report.collect()} == {
        "2.tsv": (1, "loaded"),
        "10.tsv": (1, "duplicate_key"),
        "11.tsv": (2, "malformed"),
    }
    crlf_lines = read_lines(spark, GROUPS, f"{tmp_path}/11.tsv", line_end="\r\n")
    assert crlf_lines.tail(1)[0].fields == ["4", "C"]


def test_interrupted_import_is_recovered_by_a_different_import(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = split_inbox_lines(
        make_inbox(spark, ("groups_sku", ["1;Tea"]), ("sku", ["10;Green;1"]))
    )
    with pytest.raises(Stopped):
        run_until_interrupted(
            lambda: warehouse.import_files(lines.filter("file_id = 1")), writes=1
        )
    warehouse.import_files(lines.filter("file_id = 2"))
    assert_same_rows(warehouse.dataset()["groups_sku"], [(1, "Tea")])
    assert_same_rows(warehouse.dataset()["sku"], [(10, "Green", 1)])


def test_malformed_file_is_rejected_entirely_and_loads_after_fix(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("1,Чай\n2,Tea\\, green")
    (input_dir / "b.csv").write_text("3,Rye\nfour,Oat\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    report = warehouse.import_table("Groups_SKU", str(input_dir), ",")
    assert_same_rows(
        report.select("line_count", "status"), [(2, "loaded"), (2, "malformed")]
    )
    assert_same_rows(warehouse.dataset()["groups_sku"], [(1, "Чай"), (2, "Tea, green")])

    (input_dir / "b.csv").write_text("3,Rye\n4,Oat\n")
    os.utime(input_dir / "b.csv", (0, 2_000_000_000))
    warehouse.import_table("groups_sku", str(input_dir), ",")
    assert_same_rows(
        warehouse.dataset()["groups_sku"].select("group_id"), [(1,), (2,), (3,), (4,)]
    )


def test_ingest_files_preserves_line_order_across_input_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 300})
    long_file = [f"{number};1" for number in range(200)]
    short_file = ["7;1\r", "", "7;1"]
    (tmp_path / "a.csv").write_text("\n".join(long_file))
    (tmp_path / "b.csv").write_text("\n".join(short_file) + "\n")
    for pattern in ("*.csv", "b.csv"):
        ingest_files(
            spark, str(tmp_path), "cards", f"{tmp_path}/{pattern}", ";", "1.10.2022"
        )
    expected = make_inbox_rows(
        ("cards", long_file), ("cards", short_file), ("cards", short_file)
    )
    assert_same_rows(read_inbox(spark, str(tmp_path)), expected)


def test_import_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        Warehouse(spark, str(tmp_path)).import_table("vouchers", str(tmp_path))
