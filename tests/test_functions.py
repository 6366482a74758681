from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from caretime.functions.clock import to_local_date, start_of_day, rounded_hours
from caretime.functions.ranges import parse_range_bounds
from caretime.functions.text import normalize_text, words
from tests.brute_force.layers import hours
from tests.helpers import assert_same_rows, at, collect_rows

DAY_BOUNDS = "2025-01-01 00:00:00+00:00,2025-01-02 00:00:00+00:00"
RANGE_CASES = {
    f"[{DAY_BOUNDS})": ("2025-01-01", "2025-01-02"),
    f"({DAY_BOUNDS}]": ("2025-01-01", "2025-01-02"),
    f"({DAY_BOUNDS})": ("2025-01-01", "2025-01-02"),
    f"[{DAY_BOUNDS}]": ("2025-01-01", "2025-01-02"),
    DAY_BOUNDS: ("2025-01-01", "2025-01-02"),
    "[2025-06-15 14:30:00+00:00,2025-06-15 18:45:00+00:00)": (
        "2025-06-15T14:30",
        "2025-06-15T18:45",
    ),
    "[2025-08-15 00:00:00+00:00,2025-08-22 00:00:00+00:00)": (
        "2025-08-15",
        "2025-08-22",
    ),
    "[2025-12-31 22:00:00+00:00,2026-01-01 02:00:00+00:00)": (
        "2025-12-31T22",
        "2026-01-01T02",
    ),
    "[2025-03-01 01:00:00+02, 2025-03-01T10:00:00-05:30)": (
        "2025-02-28T23",
        "2025-03-01T15:30",
    ),
    "[2025-03-01,2025-03-01 10:00:00.25)": ("2025-03-01", "2025-03-01T10:00:00.25"),
    "[2025-03-02T00:00:00Z,2025-03-01,2025-04-01)": ("2025-03-02", "2025-03-01"),
    "[,2025-01-02)": (None, "2025-01-02"),
    "[2025-01-01,infinity)": ("2025-01-01", None),
    "[2025-01-01)": ("2025-01-01", None),
    '["2025-01-01 00:00:00+00","2025-01-02 00:00:00+00")': (None, None),
    "[2025-02-29,2025-01-01 24:00:00)": (None, None),
    "[2025,2025-1-1)": (None, None),
    "[2025-01-01 10:00,2025-01-01 10:00:00.1234567)": (None, None),
    "[2025-01-01+02,2025-01-01 10:00:00 Europe/Berlin)": (None, None),
    "[2025-01-01\n,\t2025-01-02)": (None, None),
    "empty": (None, None),
    None: (None, None),
}


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_parse_range_bounds(spark):
    parsed_df = create_text_df(spark, RANGE_CASES).select(
        "text", *parse_range_bounds(col("text"))
    )
    expected = [
        (text, *(bound and at(bound) for bound in bounds))
        for text, bounds in RANGE_CASES.items()
    ]
    assert_same_rows(parsed_df, expected)


def test_strict_parsing_raises_on_invalid_range_but_allows_null(spark):
    bounds = parse_range_bounds(col("text"), strict=True)
    assert len(create_text_df(spark, [DAY_BOUNDS, None]).select(*bounds).collect()) == 2
    with pytest.raises(PySparkException, match="Unreadable range: empty"):
        create_text_df(spark, ["empty"]).select(*bounds).collect()


def test_rounded_hours_rounds_half_away_from_zero(spark):
    rounded_df = spark.range(-9_000, 90_000).select("id", rounded_hours(col("id")))
    assert_same_rows(
        rounded_df, [(seconds, hours(seconds)) for seconds in range(-9_000, 90_000)]
    )
    assert str(rounded_df.filter("id = -5").first()[1]) == "0.0"


@pytest.mark.parametrize(
    "zone, instant, day, begins",
    [
        ("UTC", "1969-12-31T23:59:59.5", date(1969, 12, 31), "1969-12-31"),
        ("Europe/Berlin", "2025-10-25T22:00", date(2025, 10, 26), "2025-10-25T22:00"),
        (
            "America/Sao_Paulo",
            "2018-11-04T12:00",
            date(2018, 11, 4),
            "2018-11-04T03:00",
        ),
    ],
)
def test_local_date_and_start_of_day_respect_time_zone(
    spark, zone, instant, day, begins
):
    local_date = to_local_date(lit(at(instant)), zone)
    result_df = spark.range(1).select(local_date, start_of_day(local_date, zone))
    assert collect_rows(result_df) == [(day, at(begins))]


def test_normalizes_and_tokenizes_text(spark):
    text_df = create_text_df(spark, [" Café\r\n CAFÉ,  出張中 a 42 "])
    assert collect_rows(text_df.select(normalize_text("text"), words("text"))) == [
        ("café café, 出張中 a 42", ("cafe", "出張", "張中"))
    ]
