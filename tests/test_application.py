"""End-to-end tests for exports, the application and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.building import dataset
from tests.comparing import assert_same_rows, run_reference_sql
from tillscope import cli
from tillscope.queries import campaigns, standard

# Input files formatted like a database dump. All personal data is synthetic.
INPUT_FILES = {
    "Personal_Data_June.tsv": "1\tАнна\tлис\tanna@shop.test\t+70000000001",
    "Cards_June.tsv": "1\t1\n",
    "Cards.tsv": "7\t7\n",
    "Groups_SKU_June.tsv": "1\tЧай\n",
    "SKU_June.tsv": "1\tGreen\t1\n2\tBlack\t1\n",
    "Stores_June.tsv": "1\t1\t10.0000000000001\t100\n1\t2\t50\t100\n",
    "Transactions_June.tsv": "1\t1\t100\t01.06.2022 9:00:00\t1\n2\t1\t300\t3.06.2022 9:00:00\t1\n",
    "Checks_June.tsv": "1\t1\t1\t100\t90\t10\n2\t1\t1\t100\t100\t0\nx\t1\t1\t100\t100\t0\n",
    "Date_Of_Analysis_Formation.tsv": "04.06.2022 0:00:00",
}


@pytest.fixture
def delivery(tmp_path) -> Path:
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for name, text in INPUT_FILES.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    return input_dir


def test_contact_list_export_has_one_line_per_customer(spark, awkward, tmp_path):
    contacts = campaigns.campaign_contact_list(spark, awkward, str(tmp_path))
    path = f"{tmp_path}/contact_list.tsv"
    lines = [row.value.split("\t") for row in spark.read.text(path).collect()]
    assert {len(fields) for fields in lines} == {len(contacts.columns)}
    assert_same_rows(
        contacts.select("customer_id"), [(int(fields[0]),) for fields in lines]
    )


def test_cli_import_sql_and_export(spark, delivery, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "saved")
    cli.main(
        ["--save", output_path, "import", str(delivery), warehouse, "--suffix", "_June"]
    )
    rejected = spark.read.parquet(output_path).filter("status <> 'loaded'")
    assert dict(rejected.select("table_name", "status").collect()) == {
        "personal_data": "invalid_value",
        "cards": "missing_parent",
        "card_transactions": "missing_parent",
        "checks": "malformed",
    }
    cli.main(["sql", warehouse, "SELECT max(sku_name) FROM sku"])
    assert "Green" in capsys.readouterr().out
    cli.main(
        [
            "export",
            warehouse,
            str(tmp_path / "sku"),
            "--table",
            "sku",
            "--separator",
            ";",
        ]
    )
    assert_same_rows(
        spark.read.text(str(tmp_path / "sku")), [("1;Green;1",), ("2;Black;1",)]
    )


def test_cli_generates_offers(spark, delivery, tmp_path, capsys):
    cli.main(["offers", str(delivery), str(tmp_path / "out"), "--suffix", "_June"])
    assert "|Чай    |260.0 |10" in capsys.readouterr().out


def test_sample_tables_have_no_constraint_violations(spark, small, tmp_path):
    cli.main(["--save", str(tmp_path / "report"), "validate", small])
    assert spark.read.parquet(str(tmp_path / "report")).isEmpty()


def test_cli_lists_and_runs_jobs(spark, small, capsys):
    cli.main(["list"])
    assert "sku_max_margin" in capsys.readouterr().out
    cli.main(["run", "sku_max_margin", small])
    assert "|sku_id|sku_max_margin|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--state"):
        cli.main(["run", "import_dataset", small])


def test_cli_sql_queries_named_function_call(spark, small, tmp_path):
    output_path = str(tmp_path / "saved")
    call_args = ["--call", "year", "group_margin", "count=365"]
    cli.main(["--save", output_path, "sql", small, "SELECT * FROM year", *call_args])
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_sql(small, "group_margin_by_period"),
    )


def test_cli_calls_function_with_parameters(spark, small, tmp_path):
    output_path = str(tmp_path / "saved")
    parameters = ["1.1.2022", "2022-09-01", "coefficient=1.3"]
    cli.main(
        ["--save", output_path, "call", small, "check_target_by_period", *parameters]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_sql(small, "check_target_by_period"),
    )


def test_reads_campaign_config_from_file(tmp_path):
    path = tmp_path / "campaigns.json"
    path.write_text(
        json.dumps({"check": {"method": 2, "count": 5, "coefficient": 1.1}})
    )
    config = cli.read_campaigns(str(path))
    assert (config.check.count, str(config.check.coefficient)) == (5, "1.1")
    assert config.visit == standard.VISITS
