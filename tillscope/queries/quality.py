"""Data quality jobs that validate inbox lines and audit the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.ingest import constraints, validation
from tillscope.operators import audits
from tillscope.sources.dataset import Dataset, read_inbox


def check_line_format(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox lines that cannot be parsed with their table's schema."""
    return validation.check_line_format(read_inbox(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in inbox lines."""
    return validation.check_not_null(read_inbox(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary keys that would be duplicated if all inbox lines were appended."""
    data = Dataset.from_parquet(spark, folder)
    return validation.check_primary_keys(read_inbox(spark, folder), data)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find inbox lines that reference an unknown customer, card, group or product."""
    data = Dataset.from_parquet(spark, folder)
    return validation.check_foreign_keys(read_inbox(spark, folder), data)


def check_name_case(spark: SparkSession, folder: str) -> DataFrame:
    """Find names and surnames in the inbox that are not in title case."""
    return validation.check_name_case(read_inbox(spark, folder))


def check_email(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer records in the inbox with a malformed email address."""
    return validation.check_email(read_inbox(spark, folder))


def check_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer records in the inbox with a malformed phone number."""
    return validation.check_phone(read_inbox(spark, folder))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Find text values in the inbox that exceed 255 characters."""
    return validation.check_length(read_inbox(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find all constraint violations in the loaded tables. An empty result means they are valid."""
    return constraints.constraint_violations(Dataset.from_parquet(spark, folder))


def dropped_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report receipt lines dropped or duplicated by the sales view, with amounts, per product."""
    return audits.dropped_lines_audit(Dataset.from_parquet(spark, folder))


def receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find receipts that do not reconcile with their line items."""
    data = Dataset.from_parquet(spark, folder)
    return audits.receipt_reconciliation(data["card_transactions"], data["checks"])


def check_duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate purchases recorded under different receipt ids."""
    data = Dataset.from_parquet(spark, folder)
    return audits.double_booked_receipts(data["card_transactions"], data["checks"])
