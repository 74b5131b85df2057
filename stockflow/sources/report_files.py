"""Parse shops' tab-separated monthly reports, resolving columns from each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.dates import parse_month
from stockflow.functions.numbers import parse_number
from stockflow.operators.rows import with_costly_columns

# Values of the outcome column.
HEADER = "header"
ACCEPTED = "kept"
REJECTED = "rejected"

VALUE_COLUMNS = ("sku", "channel", "month", "qty", "returns")
REJECTION_COLUMNS = ("file_id", "sender_id", "line_no", "reason", "raw_text")
_FILE_COLUMNS = ("file_id", "sender_id", "sent_at")


def parse_report_files(
    files: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Parse each file's ``body`` into one row per line, tagged with an ``outcome``. Every file yields a line 1.

    * ``kept``: a data line, with ``sku``, ``channel``, ``month``, ``qty`` and ``returns``. Empty and unparseable
      fields are null, and a measure missing from the header defaults to 0.0.
    * ``rejected``: a line with the wrong number of fields, or a whole file (reported as line 1) that lacks the
      ``sku`` or ``month`` column. Both include a ``reason`` and their ``raw_text``.
    * ``header``: line 1 of a valid file.

    Empty lines and lines whose channel the policy does not allow are dropped, but still count toward line numbers.
    Files without a channel column are not filtered by channel.
    """
    lines = with_costly_columns(_explode_lines(files), {"fields": split("text", "\t")})
    is_header = col("line_no") == 1
    reason = coalesce(
        "file_fault",
        when(size("fields") < col("width"), "too_few_fields"),
        when(size("fields") > col("width"), "too_many_fields"),
    )
    outcome = (
        when(col("reason").isNotNull(), REJECTED)
        .when(is_header, HEADER)
        .when((col("channel_at") < 0) | policy.allows(_get_field("channel")), ACCEPTED)
    )
    return (
        lines.filter(is_header | (col("text") != ""))
        .withColumn("reason", reason)
        .transform(with_costly_columns, {"outcome": outcome})
        .filter(col("outcome").isNotNull())
        .withColumns(
            {name: when(_is_accepted(), _get_field(name)) for name in VALUE_COLUMNS}
        )
        .select(
            *_FILE_COLUMNS,
            "line_no",
            "outcome",
            "sku",
            "channel",
            parse_month("month").alias("month"),
            _parse_measure("qty"),
            _parse_measure("returns"),
            "reason",
            when(col("outcome") == REJECTED, col("text")).alias("raw_text"),
        )
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines with header width and column positions (-1 if absent). Invalid files yield one row."""
    positions = {
        f"{name}_at": (array_position("header", name) - 1).cast("int")
        for name in VALUE_COLUMNS
    }
    file_error = (
        when(col("body").isNull(), "no_body")
        .when(col("sku_at") < 0, "no_sku_column")
        .when(col("month_at") < 0, "no_month_column")
    )
    raw_lines = when(col("file_fault").isNull(), col("lines")).otherwise(array("body"))
    return (
        files.withColumn(
            "lines", split(regexp_replace("body", "\\A\ufeff", ""), "\r?\n")
        )
        .withColumn("header", split(get("lines", 0), "\t"))
        .withColumns({"width": size("header"), **positions})
        .withColumn("file_fault", file_error)
        .select(
            *_FILE_COLUMNS,
            "file_fault",
            "width",
            *positions,
            posexplode(raw_lines).alias("at", "text"),
        )
        .withColumn("line_no", col("at") + 1)
    )


def _is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def _get_field(name: str) -> Column:
    return nullif(get("fields", f"{name}_at"), lit(""))


def _parse_measure(name: str) -> Column:
    return (
        when(_is_accepted() & (col(f"{name}_at") < 0), 0.0)
        .otherwise(parse_number(name))
        .alias(name)
    )
