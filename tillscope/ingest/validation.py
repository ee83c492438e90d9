"""Reports on schema and constraint violations in incoming text lines.

Each report scans the inbox once, regardless of the number of tables. Only well-formed lines are
checked against the constraints.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions import fields
from tillscope.functions.rules import BREAKS, MAX_TEXT_LENGTH
from tillscope.model import ID, PERSONAL_DATA, TABLES, Table
from tillscope.plans.together import union_all
from tillscope.sources.dataset import Dataset
from tillscope.sources.delimited import evaluate_once, field_text, split_inbox_lines

KEYED_TABLES = [table for table in TABLES.values() if table.keyed]
CHILD_TABLES = [table for table in TABLES.values() if table.parent]
PARENT_TABLES = [
    table
    for table in KEYED_TABLES
    if any(child.parent == table for child in CHILD_TABLES)
]


def per_table(
    build_expr: Callable[[Table], Column], tables: Iterable[Table] | None = None
) -> Column:
    """Build a CASE expression on ``table_name`` with one branch per table; null for any other."""
    table_name = F.col("table_name")
    first, *others = TABLES.values() if tables is None else tables
    case_expr = F.when(table_name == first.name, build_expr(first))
    for table in others:
        case_expr = case_expr.when(table_name == table.name, build_expr(table))
    return case_expr


def with_format_errors(lines: DataFrame) -> DataFrame:
    """Add ``format_error`` to split lines, and ``bad_column`` where a value cannot be parsed."""

    def is_unparseable(text: Column, field_type: Column) -> Column:
        return text.isNotNull() & F.coalesce(
            *[
                F.when(
                    field_type == type_name,
                    fields.parse_field(text, type_name).isNull(),
                )
                for type_name in fields.PATTERNS
            ]
        )

    types = per_table(lambda table: F.lit(table.types))
    names = per_table(lambda table: F.lit(table.columns))
    all_valid = per_table(
        lambda table: fields.passes_fast_validation(F.col("fields"), table.types)
    )
    first_invalid_position = F.when(all_valid, 0).otherwise(
        F.array_position(F.zip_with("fields", types, is_unparseable), True).cast("int")
    )
    expected_field_count = per_table(lambda table: F.lit(len(table.fields)))
    error = (
        F.when(F.col("_width").isNull(), "unknown_table")
        .when(F.size("fields") != F.col("_width"), "field_count")
        .when(F.col("_first_bad") > 0, "bad_value")
    )
    bad_column = F.when(
        F.col("format_error") == "bad_value", F.get(names, F.col("_first_bad") - 1)
    )
    return (
        evaluate_once(
            lines, _first_bad=first_invalid_position, _width=expected_field_count
        )
        .withColumn("format_error", error)
        .withColumn("bad_column", bad_column)
        .drop("_first_bad", "_width")
    )


def _get_well_formed_lines(inbox: DataFrame, *tables: Table) -> DataFrame:
    return with_format_errors(split_inbox_lines(inbox, *tables)).filter(
        F.col("format_error").isNull()
    )


def first_broken_rule(table: Table) -> Column:
    """Return the name of the first value rule that a split line of ``table`` violates, or null."""
    return F.coalesce(
        *[
            F.when(BREAKS[rule](field_text(table, field.name)), rule)
            for field in table.fields
            for rule in field.rules
        ],
        F.lit(None).cast("string"),
    )


def line_key() -> Column:
    """Extract the primary key from a split line; null if its table has none."""
    return per_table(lambda table: field_text(table, table.key), KEYED_TABLES).try_cast(
        ID
    )


def line_parent_table() -> Column:
    """Return the name of the table referenced by a line's foreign key."""
    return per_table(lambda table: F.lit(table.parent.name), CHILD_TABLES)


def line_parent_key() -> Column:
    """Extract the foreign key from a split line; null if its table has none."""
    return per_table(
        lambda table: field_text(table, table.foreign_key), CHILD_TABLES
    ).try_cast(ID)


def stored_keys(data: Dataset, tables: Iterable[Table]) -> DataFrame:
    """Return the tables' existing primary keys as ``key_table`` and ``key_value``."""
    return union_all(
        data[table.name].select(
            F.lit(table.name).alias("key_table"), F.col(table.key).alias("key_value")
        )
        for table in tables
    )


def _find_rule_violations(inbox: DataFrame, rule: str) -> DataFrame:
    """Return a row with the ``bad_value`` per well-formed line and column violating ``rule``."""
    tables = [
        table for table in TABLES.values() if any(rule in f.rules for f in table.fields)
    ]

    def get_values_to_check(table: Table) -> Column:
        return F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    field_text(table, field.name).alias("bad_value"),
                )
                for field in table.fields
                if rule in field.rules
            ]
        )

    return (
        _get_well_formed_lines(inbox, *tables)
        .select("*", F.inline(per_table(get_values_to_check, tables)))
        .filter(BREAKS[rule](F.col("bad_value")))
    )


def _customer_id() -> Column:
    return field_text(PERSONAL_DATA, "customer_id").try_cast(ID).alias("customer_id")


def check_line_format(inbox: DataFrame) -> DataFrame:
    """Lines for an unknown table, with too few or too many fields, or with an unreadable one."""
    return (
        with_format_errors(split_inbox_lines(inbox))
        .filter(F.col("format_error").isNotNull())
        .select(
            "line_id",
            "table_name",
            F.col("format_error").alias("reason"),
            F.col("bad_column").alias("column_name"),
        )
    )


def check_not_null(inbox: DataFrame) -> DataFrame:
    """Report nulls in required columns. An empty string does not count as null."""
    candidates = inbox.filter(F.col("raw_line").contains(fields.NULL_FIELD))
    return _find_rule_violations(candidates, "not_null").select(
        "line_id", "table_name", "column_name"
    )


def check_length(inbox: DataFrame) -> DataFrame:
    """Report text values that are too long for their column, with their length in code points."""
    candidates = inbox.filter(F.octet_length("raw_line") > MAX_TEXT_LENGTH)
    return _find_rule_violations(candidates, "length").select(
        "line_id",
        "table_name",
        "column_name",
        F.char_length("bad_value").alias("char_count"),
    )


def check_name_case(inbox: DataFrame) -> DataFrame:
    """Report names and surnames not in title case. Hyphens and apostrophes start a new word."""
    return _find_rule_violations(inbox, "name_case").select(
        "line_id", _customer_id(), "column_name", "bad_value"
    )


def check_email(inbox: DataFrame) -> DataFrame:
    """Report customer lines with a malformed email address."""
    return _find_rule_violations(inbox, "email").select(
        "line_id", _customer_id(), "bad_value"
    )


def check_phone(inbox: DataFrame) -> DataFrame:
    """Report customer lines whose phone number is not ``+7`` followed by ten digits."""
    return _find_rule_violations(inbox, "phone").select(
        "line_id", _customer_id(), "bad_value"
    )


def check_primary_keys(inbox: DataFrame, data: Dataset) -> DataFrame:
    """Report primary keys that would be duplicated if every line were appended."""
    incoming = _get_well_formed_lines(inbox, *KEYED_TABLES).select(
        F.col("table_name").alias("key_table"), line_key().alias("key_value"), "line_id"
    )
    return (
        incoming.unionByName(stored_keys(data, KEYED_TABLES), allowMissingColumns=True)
        .filter(F.col("key_value").isNotNull())
        .groupBy(F.col("key_table").alias("table_name"), "key_value")
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("loaded_rows"),
            F.count("line_id").alias("incoming_lines"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("loaded_rows") + F.col("incoming_lines") > 1)
    )


def check_foreign_keys(inbox: DataFrame, data: Dataset) -> DataFrame:
    """Report lines whose foreign key matches neither a stored nor an incoming parent row."""
    incoming = _get_well_formed_lines(inbox, *PARENT_TABLES).select(
        F.col("table_name").alias("key_table"), line_key().alias("key_value")
    )
    parent_keys = stored_keys(data, PARENT_TABLES).unionByName(incoming.distinct())
    return (
        _get_well_formed_lines(inbox, *CHILD_TABLES)
        .withColumns({"key_table": line_parent_table(), "key_value": line_parent_key()})
        .filter(F.col("key_value").isNotNull())
        .join(parent_keys, ["key_table", "key_value"], "left_anti")
        .select(
            "line_id",
            "table_name",
            per_table(lambda table: F.lit(table.foreign_key), CHILD_TABLES).alias(
                "column_name"
            ),
            F.col("key_value").alias("missing_id"),
        )
    )
