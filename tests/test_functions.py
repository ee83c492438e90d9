"""Tests for exact arithmetic, datetime parameters and the delimited text format."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_dataframe, make_inbox
from tests.comparing import assert_same_rows
from tillscope.functions import exact, fields
from tillscope.functions.times import (
    timestamp_lit,
    seconds_between,
    to_datetime,
    whole_days_between,
)
from tillscope.ingest.validation import check_line_format
from tillscope.model import AMOUNT, ID, SKU, TIME
from tillscope.sources import delimited

UNIT = Decimal("0.0001")


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(list(map(list, zip(*rows))), names)
    return [
        row[0]
        for row in spark.createDataFrame(table, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("steps", [20, 200, Fraction(61, 2), Fraction(1, 5), 0])
def test_floor_and_ceil_steps_are_exact_at_and_near_boundaries(spark, steps):
    rng = Random(0)
    denominators = [
        12_200 * rng.randrange(1, 10**digits)
        for digits in range(1, 9)
        for _ in range(20)
    ]
    pairs = [
        (whole * rng.randrange(-grid, grid) // grid + offset, whole)
        for whole in denominators
        for grid in (200, 61)
        for offset in (-1, 0, 1)
    ]
    large_factors = [rng.randrange(10**14, 4 * 10**15) for _ in range(200)]
    pairs += [(factor * rng.randrange(200), factor * 200) for factor in large_factors]
    ratio = exact.amount_ratio(F.col("part"), F.col("whole"))
    results = evaluate(
        spark,
        f"part {AMOUNT}, whole {AMOUNT}",
        [(part * UNIT, whole * UNIT) for part, whole in pairs],
        F.array(exact.floor_steps(ratio, steps), exact.ceil_steps(ratio, steps)),
    )
    scaled = [Fraction(part, whole) * steps for part, whole in pairs]
    assert results == [[math.floor(value), math.ceil(value)] for value in scaled]


def test_sortable_ratio_orders_values_beyond_double_precision(spark):
    total = Decimal(7 * 10**21)
    line_count = 21 * 10**8
    rows = [(Decimal(10**13), 3), (total, line_count), (total + UNIT, line_count)]
    ratio = exact.sortable_ratio(F.col("total"), F.col("lines"))
    first, same, greater = evaluate(
        spark, "total decimal(38,4), lines bigint", rows, ratio
    )
    assert first == same < greater


def test_quotients_round_half_to_even(spark):
    rows = [
        (Decimal(num), Decimal(denom)) for num in range(-13, 14) for denom in (2, 3, 4)
    ]
    quotient = exact.divide_half_even(F.col("top"), F.col("bottom"))
    results = evaluate(spark, "top decimal(33,6), bottom decimal(18,6)", rows, quotient)
    assert results == [round(Fraction(num) / Fraction(denom)) for num, denom in rows]


@pytest.mark.parametrize(
    "value",
    [
        "7.3.2022",
        "07.03.2022 0:00:00",
        "2022-03-07",
        "2022-03-07 00:00",
        date(2022, 3, 7),
    ],
)
def test_to_datetime_parses_supported_formats(value):
    assert to_datetime(value) == datetime(2022, 3, 7)


@pytest.mark.parametrize("value", ["31.02.2022", "soon", "2022-03-07 00:00+03:00"])
def test_to_datetime_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        to_datetime(value)


def test_days_are_24_hours_regardless_of_calendar_and_time_zone(spark):
    start = timestamp_lit("2022-03-11 23:00")
    end = timestamp_lit("2022-03-13 2:30:00.5")
    durations = spark.range(1).select(
        whole_days_between(start, end),
        whole_days_between(end, start),
        seconds_between(start, end),
    )
    assert_same_rows(durations, [(1, -1, Decimal("99000.5"))])


@pytest.mark.parametrize(
    "field_type, readable, unreadable",
    [
        (
            ID,
            {"007": 7, "-0": 0, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)},
            ["", "-", "+1", " 1", "1\n", "1.0", "1e3", "٣", str(2**63)],
        ),
        (
            AMOUNT,
            {
                "1": Decimal(1),
                "0.00005": UNIT,
                "-0.00005": -UNIT,
                "0.00004" + "9" * 200: Decimal(0),
                "0" * 50 + "2.5": Decimal("2.5"),
                "99999999999999.99994": Decimal("99999999999999.9999"),
            },
            [
                "",
                ".5",
                "5.",
                "1,5",
                "1e2",
                "NaN",
                "1\r",
                "99999999999999.99995",
                "9" * 60,
            ],
        ),
        (
            TIME,
            {
                "29.2.2020 0:00:00": datetime(2020, 2, 29),
                "2022-03-13 2:30:00.25": datetime(2022, 3, 13, 2, 30, 0, 250_000),
                "10.10.1582 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
            },
            [
                "29.2.2021 0:00:00",
                "2022-3-1 0:00:00",
                "1.1.22 0:00:00",
                "1.1.0000 0:00:00",
                "1.13.2022 0:00:00",
                "2022-01-01",
                "2022-01-01T10:00:00",
                "2022-01-01 24:00:00",
                "2022-01-01 10:00:60",
                "2022-01-01 10:00:00.1234567",
                "2022-01-01 10:00:00Z",
            ],
        ),
    ],
)
def test_parse_field(spark, field_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    parsed = fields.parse_field(F.col("text"), field_type)
    results = evaluate(spark, "text string", [(text,) for text in expected], parsed)
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize(
    "separator", ["|", ".", "\\", "$", "x", "§", "🧃", "::", "\\E"]
)
def test_inbox_separators_are_literal(spark, separator):
    lines = make_inbox(
        spark,
        ("cards", [f"1{separator}2", "1;2", f"1{separator}"]),
        separator=separator,
    )
    assert_same_rows(
        check_line_format(lines),
        [(2, "cards", "field_count", None), (3, "cards", "bad_value", "customer_id")],
    )


def test_empty_separator_does_not_split_lines(spark):
    lines = make_inbox(
        spark, ("cards", ["12"]), ("date_of_analysis_formation", ["\\N"]), separator=""
    )
    assert_same_rows(check_line_format(lines), [(1, "cards", "field_count", None)])


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    names=st.lists(
        st.text("\\Ntn0134,;|§\t\n\r\b\f\v\0\"' é🧃", max_size=8),
        min_size=40,
        max_size=60,
    ),
    separator=st.sampled_from("\t,;|§"),
)
def test_export_and_import_round_trip_arbitrary_text(
    spark, tmp_path_factory, names, separator
):
    edge_cases = ["", "\\N", "\\\\N", "\\134", "\\054", "\\011", f"\\{separator}", None]
    rows = [(sku_id, name, None) for sku_id, name in enumerate(names + edge_cases)]
    path = str(tmp_path_factory.mktemp("text") / "sku")
    delimited.write_table(make_dataframe(spark, "sku", rows), path, separator)
    assert_same_rows(delimited.read_table(spark, SKU, path, separator), rows)


def test_strict_read_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "sku.tsv").write_text("1\tTea\t1\nx\tRye\t1\n")
    with pytest.raises(Exception, match="malformed sku line .bad_value."):
        delimited.read_table(spark, SKU, str(tmp_path / "sku.tsv")).select(
            "sku_name"
        ).collect()


@pytest.mark.parametrize("separator", ["", ",,", "\\", "\n", ".", "N", "7", " "])
def test_ambiguous_separators_are_rejected(separator):
    with pytest.raises(ValueError):
        fields.validate_separator(separator)
