"""Import, export, upsert and refresh jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.ingest import export, prices
from tillscope.ingest.inbox import get_import_name
from tillscope.ingest.refresh import (
    Delivery,
    StoredHistory,
    StoredOffers,
    StoredSegments,
)
from tillscope.ingest.retries import import_with_retries
from tillscope.ingest.upserts import CustomerRegister, PriceList
from tillscope.ingest.warehouse import Warehouse
from tillscope.model import CHECKS, ID, INBOX, RECEIPTS, SKU
from tillscope.plans.together import union_all
from tillscope.queries.standard import CAMPAIGNS, REFRESH_TIME, resolve_output_folder
from tillscope.sources.dataset import Dataset, parquet_path, read_inbox
from tillscope.sources.delimited import TAB, split_inbox_lines
from tillscope.sources.stored import StoredTable


def import_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append pending receipt line files to the stored ``checks`` table and return the new rows.

    A file with any invalid line is rejected entirely and listed in the warehouse's report.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    warehouse.seed(Dataset.from_parquet(spark, folder), [CHECKS.name, SKU.name])
    warehouse.import_table(CHECKS.name, parquet_path(folder, INBOX), separator=None)
    return warehouse.imported_rows(CHECKS.name)


def import_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import each pending file atomically and return the status of every file."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    warehouse.seed(Dataset.from_parquet(spark, folder))
    lines = split_inbox_lines(read_inbox(spark, folder))
    report = warehouse.import_files(lines, get_import_name(spark, folder))
    return report.withColumn("file_id", F.col("file_id").cast(ID))


def import_with_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import valid inbox lines, quarantine invalid ones and return the status of every line."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    warehouse.seed(Dataset.from_parquet(spark, folder))
    return warehouse.import_lines(split_inbox_lines(read_inbox(spark, folder)))


def import_retry_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import files in arrival order, retry rejected files and keep an export up to date."""
    output = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, output).seed(Dataset.from_parquet(spark, folder))
    lines = split_inbox_lines(read_inbox(spark, folder))
    report = import_with_retries(
        warehouse, lines, f"{output}/export", get_import_name(spark, folder)
    )
    return report.withColumn("file_id", F.col("file_id").cast(ID))


def export_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the receipts as TSV and return the lines read back from the files."""
    path = f"{resolve_output_folder(spark, output)}/{RECEIPTS.name}.tsv"
    export.export_table(Dataset.from_parquet(spark, folder), RECEIPTS.name, path, TAB)
    return spark.read.text(path).select(
        F.substring_index("value", TAB, 1).cast(ID).alias("transaction_id"),
        F.col("value").alias("text_line"),
    )


def export_dataset(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all tables as TSV and CSV, read them back and return their control totals."""
    output = resolve_output_folder(spark, output)
    export.export_dataset(spark, Dataset.from_parquet(spark, folder), output)
    totals = union_all(
        export.control_totals(
            export.read_export(spark, output, extension=extension)
        ).withColumn("extension", F.lit(extension))
        for extension in export.EXTENSIONS
    )
    return totals.select(
        "table_name",
        "extension",
        "row_count",
        "null_fields",
        "text_chars",
        "decimal_total",
    )


def price_listing_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert pending prices into the listings and return one price per store and product."""
    data = Dataset.from_parquet(spark, folder)
    listings = PriceList(spark, resolve_output_folder(spark, output)).seed(
        data["stores"]
    )
    return listings.apply(read_inbox(spark, folder), data["sku"]).read()


def personal_data_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert valid pending customer records and return all customers with their upsert status."""
    data = Dataset.from_parquet(spark, folder)
    customers = CustomerRegister(spark, resolve_output_folder(spark, output)).seed(
        data["personal_data"]
    )
    return customers.apply(read_inbox(spark, folder)).read()


def purchase_history_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the purchase history, then refresh the receipts affected by the inbox lines."""
    data = Dataset.from_parquet(spark, folder)
    history = StoredHistory(spark, resolve_output_folder(spark, output)).seed(data)
    batch = Delivery.from_inbox("inbox", read_inbox(spark, folder), data)
    return history.refresh(data, batch).read()


def customers_view_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the customers view, then rescore it with pending sales as of the start of 2023."""
    data = Dataset.from_parquet(spark, folder)
    segments = StoredSegments(spark, resolve_output_folder(spark, output)).seed(data)
    batch = Delivery.from_inbox("inbox", read_inbox(spark, folder), data)
    return segments.refresh(data, batch, REFRESH_TIME).read()


def offers_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store all offers, then refresh them with pending sales as of the start of 2023."""
    data = Dataset.from_parquet(spark, folder)
    offers = StoredOffers(spark, resolve_output_folder(spark, output), CAMPAIGNS).seed(
        data
    )
    batch = Delivery.from_inbox("inbox", read_inbox(spark, folder), data)
    return offers.refresh(data, batch, REFRESH_TIME).read()


def price_history_margin(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the price history and return monthly store margins at historical and current costs."""
    data = Dataset.from_parquet(spark, folder)
    inbox = read_inbox(spark, folder)
    path = f"{resolve_output_folder(spark, output)}/price_history"
    history = StoredTable(spark, path, prices.HISTORY_SCHEMA)
    history.replace(
        history.next_name(), prices.price_history(data["stores"], inbox, data["sku"])
    )
    sales = Delivery.from_inbox("inbox", inbox, data).added_to(data)
    return prices.restated_margins(
        sales[RECEIPTS.name], sales[CHECKS.name], history.read()
    )
