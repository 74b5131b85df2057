from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import lit

from stockflow import ChannelPolicy, register_sources, run_sql_file
from stockflow.functions.channels import WHITESPACE, channel_key
from stockflow.functions.dates import utc_day, utc_month
from stockflow.functions.sql import register_sql_functions
from stockflow.plans.queries import sales_monthly
from stockflow.sources.sql_files import run_sql, coerce_params
from tests.support import make_df, physical_plan, rows


@pytest.mark.parametrize(
    ("value", "bound"),
    [
        ("2025-10-28", date(2025, 10, 28)),
        ("2025/10/28", "2025/10/28"),
        ("2025-1-5", "2025-1-5"),
        ("2025-10-28\n", "2025-10-28\n"),
        ("42", "42"),
        ("", ""),
        (3, 3.0),
        (0, 0.0),
        (2.5, 2.5),
        (True, 1.0),
        (date(2025, 10, 28), "2025-10-28"),
        (Decimal("1.5"), "1.5"),
        ([1, 2], "[1, 2]"),
    ],
)
def test_parameter_type_is_inferred_from_value(value, bound):
    (actual,) = coerce_params({"p": value}).values()
    assert (actual, type(actual)) == (bound, type(bound))


@pytest.mark.parametrize("value", ["2025-02-30", "ABCD-EF-GH", "２０２５-10-28"])
def test_invalid_date_like_string_is_rejected(value):
    with pytest.raises(ValueError, match="'since' is shaped like a date"):
        coerce_params({"since": value})


def test_parameters_are_bound_as_typed_values(spark):
    # The SQL injection payload is synthetic test data.
    params = {
        "d": "2025-10-28",
        "n": True,
        "s": "x' OR '1'='1 ${env:HOME}",
        "unused": 1,
    }
    result_df = run_sql(
        spark, "SELECT :d AS d, :n AS n, :s AS s, ':s' AS literal -- :absent", params
    )
    assert result_df.dtypes == [
        ("d", "date"),
        ("n", "double"),
        ("s", "string"),
        ("literal", "string"),
    ]
    assert rows(result_df) == [(date(2025, 10, 28), 1.0, params["s"], ":s")]


def test_null_parameter_fails_only_when_referenced(spark):
    assert rows(run_sql(spark, "SELECT 1", {"p": None})) == [(1,)]
    for params in ({"p": None}, {"p": None, "other": 1}):
        with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
            run_sql(spark, "SELECT :p", params)


@pytest.mark.parametrize("params", [None, {}])
def test_sql_file_allows_byte_order_mark_comments_and_trailing_semicolon(
    spark, tmp_path, params
):
    path = tmp_path / "4,売上.sql"
    path.write_text(
        "\ufeff-- 在庫\r\nSELECT '茶器' AS name, array(1) AS nested; ", encoding="utf-8"
    )
    assert rows(run_sql_file(spark, path, params)) == [("茶器", [1])]


def test_multi_statement_script_accepts_parameters(spark):
    script = (
        "BEGIN DECLARE since DATE DEFAULT trunc(:today, 'month'); SELECT since; END"
    )
    assert rows(run_sql(spark, script, {"today": "2025-10-28"})) == [
        (date(2025, 10, 1),)
    ]


def test_file_and_query_errors_propagate(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_sql_file(spark, tmp_path / "absent.sql")
    with pytest.raises(ParseException):
        run_sql(spark, "SELEC 1")
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT * FROM no_such_table")


def test_all_tables_in_directory_are_registered_by_default(spark, tiny_dir):
    register_sources(spark, tiny_dir)
    assert not spark.table("kit_components").isEmpty()


@pytest.mark.parametrize(
    "policy", [ChannelPolicy(), ChannelPolicy(["Kid's \\ ${x}", "店舗"], [])]
)
def test_sql_functions_match_column_functions(spark, policy):
    register_sql_functions(spark, policy)
    channels = [
        "online",
        f"{WHITESPACE}Others{WHITESPACE}",
        "KID'S \\ ${x}",
        "店舗",
        "",
        None,
    ]
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2025-10-31 23:59:59.999999",
        "2025-11-01",
        "2025-11-02 09:30",
        None,
        None,
    ]
    df = make_df(spark, "channel STRING, at TIMESTAMP", *zip(channels, timestamps))
    sql_df = df.selectExpr(
        "channel_key(channel)",
        "is_allowed_channel(channel)",
        "is_excluded_channel(channel)",
        "utc_day(at)",
        "utc_month(at)",
        "at < utc_day_end(DATE '2025-10-31')",
    )
    through_october = utc_day("at") <= lit(date(2025, 10, 31))
    python_df = df.select(
        channel_key(),
        policy.allows(),
        policy.excludes(),
        utc_day("at"),
        utc_month("at"),
        through_october,
    )
    assert rows(sql_df) == rows(python_df)


def test_scan_uses_as_of_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = physical_plan(sales_monthly(spark, tiny_dir))
    assert "LessThan(shipped_at," in plan
    assert (
        "ReadSchema: struct<line_id:bigint,sku:string,channel:string,shipped_at:timestamp,qty:int>"
        in plan
    )
