"""Tests for date parsing, number parsing and distances. The malformed values are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date, to_utc_date, extract_year
from skyledger.functions.text import parse_as
from skyledger.spatial.distances import with_distance
from tests.made_up import INVALID_DATES, create_df


def evaluate(spark, schema, values, expression):
    rows = (
        create_df(spark, schema, [(value,) for value in values])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_calendar_dates(spark, settings, ansi):
    def parse_expected_date(text):
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    years = (0, 1, 999, 1582, 1900, 2000, 2015, 2016, 9999)
    date_strings = [
        f"{y:04d}{m:02d}{d:02d}" for y in years for m in range(14) for d in range(33)
    ]
    malformed = [
        *INVALID_DATES,
        " 2011030",
        "+2011030",
        "2015011.",
        "201501é",
        "２０１５０１０１",
        "2011030\n",
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, "date string", date_strings + malformed, parse_date())
    assert parsed == [parse_expected_date(text) for text in date_strings] + [
        None
    ] * len(malformed)


def test_extract_year_parses_only_first_four_characters(spark):
    date_strings = ["20150230", "2015-03-02", "201503", "UNKNOWN", "20.1", "", None]
    assert (
        evaluate(spark, "date string", date_strings, extract_year())
        == [2015] * 3 + [None] * 4
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    iso_strings = [
        "2018-01-01T23:59:59.999999",
        "2018-01-02T00:00:00",
        "1969-12-31T23:59:59.500000",
    ]
    timestamps = [
        dt.datetime.fromisoformat(f"{iso_string}+00:00") for iso_string in iso_strings
    ]
    dates = evaluate(spark, "at timestamp", timestamps, to_utc_date("at"))
    assert dates == [timestamp.date() for timestamp in timestamps]


def test_parse_as_double_accepts_only_plain_decimals(spark):
    valid = {"12": 12, "-0.5": -0.5, "+3.": 3, ".25": 0.25, " 7 ": 7}
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "12?",
        "-",
        ".",
        "",
        "1 2",
        "9" * 400,
        None,
    ]
    parsed = evaluate(
        spark, "text string", [*valid, *invalid], parse_as(F.col("text"), "double")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "positions, degrees",
    [
        ((0, 0, 1, 0), 1),
        ((179.5, 0, -179.5, 0), 1),
        ((0, 0, 180, 0), 180),
        ((-170.3, 12.7, 9.7, -12.7), 180),
        ((10, 89, -170, 89), 2),
        ((170, -46.9971, 170, -46.9971), 0),
        ((None, 0, 1, 0), None),
    ],
)
def test_great_circle_distance(spark, positions, degrees):
    pair_df = create_df(spark, "a double, b double, c double, d double", [positions])
    expected = None if degrees is None else 6371 * math.radians(degrees)
    assert with_distance(pair_df, *"abcd").first().distance == pytest.approx(expected)
    assert with_distance(pair_df, *"cdab").first().distance == pytest.approx(expected)
