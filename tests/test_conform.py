from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow import with_channel, with_measures, with_month_start
from stockflow.operators.schema import SchemaMismatchError
from tests.support import collect_column, day, make_df, rows

# All of these strings, including the malformed ones, are synthetic test data.
VALID_MONTHS = {
    "2025-10-28": "2025-10-01",
    " 2025-1-5 ": "2025-01-01",
    "2025-10": "2025-10-01",
    "2025-1": "2025-01-01",
    "2025/10/28": "2025-10-01",
    "2025/1/5": "2025-01-01",
    "20251028": "2025-10-01",
    "10/28/2025": "2025-10-01",
    "1/2/2025": "2025-01-01",
    "2024-02-29": "2024-02-01",
    "9999-12-31": "9999-12-01",
    "1969-12-31 23:59:59": "1969-12-01",
    "2025-10-31T23:59:59.9999999999": "2025-10-01",
    "2025-11-01T00:00:00Z": "2025-11-01",
    "2025-10-01T00:30:00+09:00": "2025-09-01",
    "2025-01-31 21:00:00.5-05:00": "2025-02-01",
}
INVALID_MONTHS = [
    None,
    "",
    "junk",
    "未定",
    "today",
    "2025",
    "202510",
    "2025/10",
    "25-10-28",
    "12025-10-28",
    "+2025-10-28",
]
INVALID_MONTHS += [
    "2025-13",
    "2025-02-30",
    "2025/2/29",
    "20250230",
    "28/10/2025",
    "0000-01-01",
    "2025-010-28",
]
INVALID_MONTHS += [
    "２０２５-10-28",
    "2025-10-28 junk",
    "2025-10-28T",
    "2025-10-28\n",
    "\t2025-10-28",
    "2025-10-28 09:00",
]
INVALID_MONTHS += ["2025-1-5 09:00:00", "2025-10-28 24:00:00", "2025-10-28 09:60:00"]
INVALID_MONTHS += ["2025-10-28T09:00:00+0900", "2025-10-28 09:00:00 UTC"]
VALID_NUMBERS = {
    "1.5": 1.5,
    " 2 ": 2.0,
    "\t3\r\n": 3.0,
    "+7": 7.0,
    ".5": 0.5,
    "5.": 5.0,
    "007": 7.0,
    "1e3": 1000.0,
    "-2.5E-1": -0.25,
    "inf": math.inf,
    " +INF ": math.inf,
    "-Infinity": -math.inf,
    "-inFINity": -math.inf,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-",
    "abc",
    "1,000",
    "1_000",
    "1d",
    "1f",
    "0x1p3",
    "NaN",
    "1e",
    "1 2",
]
INVALID_NUMBERS += ["１２", "2\u3000"]


def parse_months(spark, values, **options):
    return collect_column(
        with_month_start(make_df(spark, "month STRING", *zip(values)), **options),
        "month",
    )


def parse_numbers(spark, values):
    return collect_column(
        with_measures(make_df(spark, "qty STRING", *zip(values)), ["qty"]), "qty"
    )


def test_valid_dates_parse_to_month_start_and_invalid_to_null(spark):
    expected = {
        **{text: day(month) for text, month in VALID_MONTHS.items()},
        **dict.fromkeys(INVALID_MONTHS),
    }
    assert dict(zip(expected, parse_months(spark, expected))) == expected


@given(
    st.lists(st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)), min_size=20),
    st.integers(-14 * 60, 14 * 60),
)
def test_arbitrary_dates_parse_in_supported_formats(spark, timestamps, offset_minutes):
    values, expected = [], []
    for ts in timestamps:
        year, month, day_of_month = ts.timetuple()[:3]
        values += [
            f"{year}-{month}",
            f"{year}/{month}/{day_of_month}",
            f"{month}/{day_of_month}/{year}",
        ]
        values += [f"{ts:%Y%m%d}", ts.isoformat(" ")]
        values.append(
            ts.replace(tzinfo=timezone.utc)
            .astimezone(timezone(timedelta(minutes=offset_minutes)))
            .isoformat()
        )
        expected += [date(year, month, 1)] * 6
    assert parse_months(spark, values) == expected


def test_custom_date_formats_are_used_as_fallbacks(spark):
    formats = ["yyyy年M月", "yyyy/MM/dd HH:mm:ss", "dd.MM.yyyy HH:mm XXX"]
    values = [
        "2025年3月",
        "2025/10/31 23:59:59",
        "01.10.2025 03:00 +02:00",
        "2025-07-04",
        "junk",
    ]
    expected = [
        day("2025-03-01"),
        day("2025-10-01"),
        day("2025-10-01"),
        day("2025-07-01"),
        None,
    ]
    assert parse_months(spark, values, formats=formats) == expected


@pytest.mark.parametrize("kind", ["DATE", "TIMESTAMP", "TIMESTAMP_NTZ"])
def test_dates_and_timestamps_truncate_to_utc_month(spark, kind):
    months_df = with_month_start(
        make_df(spark, f"at {kind}", ["2025-11-01"], ["1969-12-31"], [None]), "at"
    )
    assert collect_column(months_df, "month") == [
        day("2025-11-01"),
        day("1969-12-01"),
        None,
    ]
    assert rows(with_month_start(months_df)) == rows(months_df)


def test_month_start_rejects_numeric_or_missing_column(spark):
    df = make_df(spark, "month INT", [20251028])
    with pytest.raises(TypeError, match="of type int"):
        with_month_start(df)
    with pytest.raises(SchemaMismatchError):
        with_month_start(df, "absent")


def test_valid_numbers_parse_to_double_and_invalid_to_null(spark):
    expected = {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}
    assert dict(zip(expected, parse_numbers(spark, expected))) == expected


@given(st.lists(st.floats(allow_nan=False), min_size=20))
def test_doubles_round_trip_through_strings(spark, numbers):
    assert parse_numbers(spark, [repr(number) for number in numbers]) == numbers


@given(st.lists(st.text("0123456789+-./:eETZ \tinf", max_size=25), min_size=50))
def test_parsing_arbitrary_strings_does_not_raise(spark, values):
    assert all(month is None or month.day == 1 for month in parse_months(spark, values))
    assert all(
        number is None or number == float(text)
        for text, number in zip(values, parse_numbers(spark, values))
    )


def test_existing_measures_keep_position_and_nulls_and_missing_measures_are_appended_as_zero(
    spark,
):
    schema = (
        "amount DECIMAL(12,2), note STRING, flag BOOLEAN, `net.qty` INT, rate DOUBLE"
    )
    df = make_df(
        spark, schema, ("12.34", "x", True, 3, math.nan), (None, None, None, None, None)
    )
    measure_cols = ["returns", "rate", "net.qty", "flag", "amount", "fees"]
    result = with_measures(df, measure_cols)
    assert result.columns == [
        "amount",
        "note",
        "flag",
        "net.qty",
        "rate",
        "returns",
        "fees",
    ]
    assert {dtype for name, dtype in result.dtypes if name != "note"} == {"double"}
    assert rows(result) == [
        (12.34, "x", 1.0, 3.0, None, 0.0, 0.0),
        (None, None, None, None, None, 0.0, 0.0),
    ]
    assert rows(with_measures(result, measure_cols)) == rows(result)


def test_measures_reject_date_columns(spark):
    with pytest.raises(TypeError, match="of type date"):
        with_measures(make_df(spark, "qty DATE"), ["qty"])


def test_missing_channel_is_added_as_null_string_and_existing_values_are_preserved(
    spark,
):
    result = with_channel(make_df(spark, "sku STRING", ["A"]))
    assert (result.dtypes, rows(result)) == (
        [("sku", "string"), ("channel", "string")],
        [("A", None)],
    )
    channel_rows = [(" Retail ",), ("",), (None,)]
    assert (
        rows(with_channel(make_df(spark, "channel STRING", *channel_rows)))
        == channel_rows
    )
    assert rows(with_channel(make_df(spark, "channel DOUBLE", [1.0], [math.nan]))) == [
        ("1.0",),
        (None,),
    ]


def test_column_resolution_follows_session_case_sensitivity(spark):
    df = make_df(spark, "Channel STRING, QTY INT", ("online", 2))
    assert rows(with_measures(with_channel(df), ["qty"])) == [("online", 2.0)]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert rows(with_measures(with_channel(df), ["qty"])) == [
            ("online", 2, None, 0.0)
        ]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
