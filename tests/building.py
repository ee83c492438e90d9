"""Helpers for building test tables and DataFrames from Python rows."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillscope import Analytics, Dataset
from tillscope.model import (
    AMOUNT,
    ID,
    INBOX,
    OFFER_SALES,
    PAST_OFFERS,
    PERCENT,
    TABLES,
    TEXT,
    TIME,
)

ALL_TABLES = TABLES | {table.name: table for table in (INBOX, PAST_OFFERS, OFFER_SALES)}
ARROW_TYPES = {
    ID: pa.int64(),
    PERCENT: pa.int32(),
    AMOUNT: pa.decimal128(18, 4),
    TIME: pa.timestamp("us"),
    TEXT: pa.string(),
}


def _typed(value: object, field_type: str) -> object:
    if value is not None and field_type == AMOUNT:
        return Decimal(str(value))
    if isinstance(value, str) and field_type == TIME:
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table. Amounts may be numbers or strings; timestamps may be ISO strings."""
    return pa.table(
        {
            field.name: pa.array(
                [_typed(row[i], field.type) for row in rows], ARROW_TYPES[field.type]
            )
            for i, field in enumerate(ALL_TABLES[name].fields)
        }
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), ALL_TABLES[name].schema)


def dataset(spark: SparkSession, **tables: list[tuple]) -> Dataset:
    return Dataset.from_frames(
        spark, {n: make_dataframe(spark, n, rows) for n, rows in tables.items()}
    )


def make_inbox_rows(*files: tuple[str, list[str]], separator: str = ";") -> list[tuple]:
    """Build inbox rows from one ``(table_name, lines)`` pair per file. IDs start at 1."""
    lines = [
        (n, table, text) for n, (table, texts) in enumerate(files, 1) for text in texts
    ]
    return [
        (line_id, file_id, table, separator, datetime(2022, 10, 1), text)
        for line_id, (file_id, table, text) in enumerate(lines, 1)
    ]


def make_inbox(
    spark: SparkSession, *files: tuple[str, list[str]], separator: str = ";"
) -> DataFrame:
    return make_dataframe(
        spark, INBOX.name, make_inbox_rows(*files, separator=separator)
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``<table>.parquet``. Omitted tables are written with no rows."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[tuple]]:
    return {
        name: [
            tuple(row.values())
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        ]
        for name in ALL_TABLES
    }


class DatasetBuilder:
    """Build a consistent dataset one receipt at a time. Group ``n`` contains only product ``n``."""

    def __init__(self, analysis_time: str = "2022-06-01"):
        self.analysis_time = analysis_time
        self.receipts = []
        self.checks = []
        self.listings = {}

    def sell(
        self,
        customer,
        time,
        product=1,
        total=100,
        discount=0,
        lines=1,
        store=1,
        cost=10,
    ):
        """Add a receipt with identical line items, each worth 100 before discount."""
        receipt_id = len(self.receipts) + 1
        self.receipts.append((receipt_id, customer, total, time, store))
        paid_amount = 100 - Decimal(str(discount))
        self.checks += [(receipt_id, product, 1, 100, paid_amount, discount)] * lines
        self.listings[store, product] = (store, product, cost, 100)
        return self

    def tables(self) -> dict[str, list[tuple]]:
        customers = sorted({receipt[1] for receipt in self.receipts})
        products = sorted({product for _, product in self.listings})
        return {
            # The contact details are synthetic test data.
            "personal_data": [
                (c, "Ann", "Lee", "a@shop.test", "+70000000000") for c in customers
            ],
            "cards": [(customer, customer) for customer in customers],
            "groups_sku": [(product, f"Group {product}") for product in products],
            "sku": [(product, f"Product {product}", product) for product in products],
            "stores": list(self.listings.values()),
            "card_transactions": self.receipts,
            "checks": self.checks,
            "date_of_analysis_formation": [(self.analysis_time,)],
        }

    def analytics(self, spark: SparkSession, **overrides: list[tuple]) -> Analytics:
        return Analytics(dataset(spark, **self.tables() | overrides))
