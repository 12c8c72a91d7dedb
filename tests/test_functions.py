from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import dates
from starloom.functions.cells import parse_cell, split_cells, unwrap_cell
from starloom.functions.domains import cast_to_declared_type
from starloom.functions.missing import is_missing
from starloom.functions.money import round_to_cents
from starloom.functions.text import fingerprint, rtrim_to_null
from tests.support import at, day, make_df


def assert_expression_cases(spark, data_type, expression, cases):
    """Check ``expression`` against (input, expected) pairs, with each input supplied in the ``value`` column."""
    df = make_df(
        spark,
        f"number int, value {data_type}",
        [(index, value) for index, (value, _) in enumerate(cases)],
    )
    results = dict(df.select("number", expression).collect())
    assert [(value, results[index]) for index, (value, _) in enumerate(cases)] == cases


def test_rtrim_to_null_removes_only_trailing_spaces(spark):
    cases = [
        (" a  ", " a"),
        ("a\t", "a\t"),
        ("a\xa0", "a\xa0"),
        ("  ", None),
        ("", None),
        (None, None),
    ]
    assert_expression_cases(spark, "string", rtrim_to_null("value"), cases)


def test_round_to_cents_rounds_half_away_from_zero_and_nulls_invalid_values(spark):
    valid_cases = [
        (4.98999977, "4.99"),
        (0.125, "0.13"),
        (-0.125, "-0.13"),
        (99999999.994, "99999999.99"),
    ]
    invalid_cases = [
        (value, None) for value in (99999999.996, float("nan"), float("-inf"), 1e300)
    ]
    assert_expression_cases(
        spark,
        "double",
        round_to_cents("value"),
        [(value, Decimal(rounded)) for value, rounded in valid_cases] + invalid_cases,
    )


def test_lines_split_at_commas_outside_quotes(spark):
    cases = [
        ('1,"4,99", x ', ["1", "4,99", "x"]),
        ('" a ",""', ["a", ""]),
        (",,", ["", "", ""]),
        ('"open,end', ['"open', "end"]),
        ('"' + "a," * 50_000 + '",b', ["a," * 50_000, "b"]),
    ]
    assert_expression_cases(
        spark, "string", F.transform(split_cells(F.col("value")), unwrap_cell), cases
    )


# The malformed cells below are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            schemas.ID,
            {"7.0": 7, "-007": -7, "16777217.0": 2**24 + 1},
            ["7.00", "+7", "1e3", "1" * 19, "٧", "7\n"],
        ),
        (
            schemas.MONEY,
            {"-1.005": Decimal("-1.01"), "3": Decimal(3)},
            ["4,99", ".5", "5.", "NaN", "100000000"],
        ),
        (
            schemas.TIMESTAMP_NTZ,
            {"2007-03-11 02:30:00.000001": at("2007-03-11 02:30:00.000001")},
            [
                "2007-02-30 10:00:00",
                "2007-12-20",
                "2007-12-20T10:00:00",
                "2007-12-20 10:00:00.1234567",
            ],
        ),
    ],
)
def test_parse_cell_accepts_only_well_formed_values(spark, kind, readable, unreadable):
    cases = [*readable.items(), *((cell, None) for cell in unreadable)]
    assert_expression_cases(spark, "string", parse_cell(F.col("value"), kind), cases)


def test_null_markers_match_substrings_unless_exact(spark):
    missing_flags = F.array(
        *[is_missing(F.col("value"), schemas.TEXT, exact) for exact in (False, True)]
    )
    cases = [
        ("Nonesuch", [True, False]),
        ("NULL", [True, True]),
        ("", [True, True]),
        ("none", [False, False]),
    ]
    assert_expression_cases(spark, "string", missing_flags, cases)


def test_varchar_cast_counts_code_points_and_never_truncates(spark):
    assert_expression_cases(
        spark,
        "string",
        cast_to_declared_type(F.col("value"), schemas.TEXT, "varchar(2)"),
        [("𝄞𝄞", "𝄞𝄞"), ("abc", None)],
    )


def test_fingerprint_changes_when_values_move_between_columns(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("xy", "z"), ("x", "yz")],
    )
    digests = [row[0] for row in df.select(fingerprint("a", "b")).collect()]
    assert len(set(digests)) == 5 and {len(digest) for digest in digests} == {64}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    timestamps = [
        at("2007-03-11 02:30:00.000001"),
        at("1969-12-31 23:59:59"),
        at("2039-01-01 00:00"),
    ]
    epoch = at("1970-01-01")
    expected = [
        (
            ts,
            (
                86_400 * (ts - epoch).days,
                (ts - epoch) // ts.resolution,
                at(f"{ts:%F %H}:00"),
            ),
        )
        for ts in timestamps
    ]
    expression = F.struct(
        dates.date_key("value"), dates.epoch_micros("value"), dates.hour_start("value")
    )
    assert_expression_cases(spark, "timestamp_ntz", expression, expected)


def test_week_starts_on_sunday(spark):
    cases = [(day("2007-12-23"), 1), (day("2007-12-22"), 7)]
    assert_expression_cases(
        spark, "date", dates.calendar_attributes("value")["dayofweek"], cases
    )
