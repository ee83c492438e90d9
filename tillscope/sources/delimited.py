"""Read and write headerless delimited text, mapping fields to table columns by position.

Spark's CSV source cannot distinguish an empty string from null, accepts numbers such as ``1e3``
and supports only one timestamp format. Lines are therefore read as text and split with built-in
expressions.

Each line becomes a row with ``table_name``, ``file_id``, ``raw_line`` and ``fields`` columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import fields
from tillscope.model import ALIASES, TABLES, Table
from tillscope.session import configure
from tillscope.sources import files

TAB, LINE_FEED = "\t", "\n"
NAME_DIGITS = 20


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown would inline the expressions into every filter that references them, but
    it cannot do so through a generator.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def split_inbox_lines(inbox: DataFrame, *tables: Table) -> DataFrame:
    """Split each inbox line on its own separator, filtering to ``tables`` if given."""
    if tables:
        inbox = inbox.filter(F.col("table_name").isin([table.name for table in tables]))
    return evaluate_once(
        inbox, fields=fields.split_plain(F.col("raw_line"), F.col("field_separator"))
    )


def natural_sort_key(file_name: Column) -> Column:
    """Build a file name sort key that compares numbers by value, so 2 precedes 10."""
    padded = F.regexp_replace(file_name, "[0-9]+", "0" * NAME_DIGITS + "$0")
    return F.regexp_replace(padded, f"0*([0-9]{{{NAME_DIGITS},}})", "$1")


def read_lines(
    spark: SparkSession,
    table: Table,
    path: str,
    separator: str = TAB,
    line_end: str = LINE_FEED,
) -> DataFrame:
    """Read a text file or folder and split each line into fields, decoding backslash escapes.

    ``line_end`` is the only line terminator. The file path is used as the ``file_id``.
    """
    text_df = configure(spark).read.text(path, lineSep=line_end)
    lines = text_df.select(
        F.lit(table.name).alias("table_name"),
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("value").alias("raw_line"),
    )
    split_fields = fields.split_escaped(
        F.col("raw_line"), fields.validate_separator(separator)
    )
    return evaluate_once(lines, fields=split_fields)


def field_text(table: Table, column: str) -> Column:
    """Return the raw string value of ``column`` from the ``fields`` array."""
    return F.get("fields", table.columns.index(column))


def typed_columns(table: Table) -> list[Column]:
    """Cast split fields to the table's column types. The lines must be well formed."""
    return [
        fields.cast_field(field_text(table, field.name), field.type).alias(field.name)
        for field in table.fields
    ]


def parse(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns to split lines, and a ``format_error`` for malformed ones.

    Fields that fail to parse become null.
    """
    raw_values = {name: field_text(table, name) for name in table.columns}
    parsed_values = {
        f.name: fields.parse_field(raw_values[f.name], f.type) for f in table.fields
    }
    parse_failures = [
        F.col(name).isNull() & raw.isNotNull() for name, raw in raw_values.items()
    ]
    format_error = F.coalesce(
        F.when(F.size("fields") != len(table.fields), "field_count"),
        *[F.when(condition, "bad_value") for condition in parse_failures],
    )
    return evaluate_once(lines, **parsed_values).withColumn(
        "format_error", format_error
    )


def read_table(
    spark: SparkSession, table: Table, path: str, separator: str = TAB
) -> DataFrame:
    """Read delimited text as a typed table. A malformed line fails the job that reads it."""
    message = F.format_string(
        f"malformed {table.name} line (%s) in %s", "format_error", "file_id"
    )
    is_valid = F.when(F.col("format_error").isNull(), True).otherwise(
        F.raise_error(message)
    )
    parsed_df = parse(read_lines(spark, table, path, separator), table)
    return parsed_df.filter(is_valid).select(table.columns)


def write_table(df: DataFrame, path: str, separator: str = TAB) -> None:
    """Write a flat DataFrame to the new folder ``path`` as text that round-trips losslessly."""
    separator = fields.validate_separator(separator)
    formatted = [
        fields.format_field(F.col(name), dtype, separator) for name, dtype in df.dtypes
    ]
    df.select(F.concat_ws(separator, *formatted)).write.text(path)


def locate_tables(
    spark: SparkSession, folder: str, extension: str = "tsv", suffix: str = ""
) -> dict[str, str]:
    """Find each table's file or folder by matching ``<table><suffix>.<extension>``, ignoring case.

    Falls back to the name without the suffix if a table has no match.
    """
    by_name = {
        path.rpartition("/")[2].lower(): path for path in files.find(spark, folder, "*")
    }
    table_paths = {}
    for candidate_suffix in ("", suffix):
        for name in (*ALIASES, *TABLES):
            if path := by_name.get(f"{name}{candidate_suffix}.{extension}".lower()):
                table_paths[ALIASES.get(name, name)] = path
    if missing := [name for name in TABLES if name not in table_paths]:
        raise FileNotFoundError(
            f"{folder} has no .{extension} file for {', '.join(missing)}"
        )
    return table_paths
