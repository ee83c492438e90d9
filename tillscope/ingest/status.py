"""Import statuses for incoming lines and files."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.ingest import validation


class Status(IntEnum):
    """Import statuses in order of precedence: if several apply, the lowest value is reported."""

    MALFORMED = 0
    INVALID_VALUE = 1
    DUPLICATE_KEY = 2
    MISSING_PARENT = 3
    LOADED = 4

    @property
    def label(self) -> str:
        return self.name.lower()

    @property
    def code(self) -> Column:
        return F.lit(self.value)


def status_label(code: Column) -> Column:
    """Map a status code to the label used in reports."""
    return F.get(F.lit([status.label for status in Status]), code)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add row-level validation results to split lines.

    ``own_status`` is the status before primary and foreign key checks. ``key_value`` and
    ``parent_key`` are populated only for valid lines.
    """
    violates_rule = validation.per_table(validation.first_broken_rule).isNotNull()
    own_status = (
        F.when(F.col("format_error").isNotNull(), Status.MALFORMED.code)
        .when(violates_rule, Status.INVALID_VALUE.code)
        .otherwise(Status.LOADED.code)
    )
    is_valid = F.col("own_status") == Status.LOADED.code
    return (
        validation.with_format_errors(lines)
        .withColumn("own_status", own_status)
        .select(
            "table_name",
            "file_id",
            "line_id",
            "raw_line",
            "fields",
            "own_status",
            F.when(is_valid, validation.line_key()).alias("key_value"),
            F.when(is_valid, validation.line_parent_key()).alias("parent_key"),
        )
    )
