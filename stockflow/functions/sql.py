"""Expose the date and channel helpers as SQL functions for use in SQL files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from stockflow.functions.channels import (
    CANONICAL_CHANNELS,
    DEFAULT_POLICY,
    WHITESPACE,
    ChannelPolicy,
)
from stockflow.functions.dates import SECONDS_PER_DAY


def register_sql_functions(
    spark: SparkSession, policy: ChannelPolicy = DEFAULT_POLICY
) -> None:
    """Register temporary SQL functions for the session. Spark inlines them, so predicate pushdown still applies.

    * ``utc_day(instant)`` and ``utc_month(instant)``: a timestamp's UTC date and the first day of that month.
    * ``utc_day_end(day)``: the exclusive end timestamp of a UTC day.
    * ``channel_key(channel)``: the trimmed, lowercase channel name.
    * ``is_allowed_channel(channel)`` and ``is_excluded_channel(channel)``: allow/deny list membership, never null.
    """
    day_expr = f"date_from_unix_date(CAST(floor(unix_seconds(instant) / {SECONDS_PER_DAY}) AS INT))"
    key_expr = f"if({_build_in_predicate('channel', CANONICAL_CHANNELS)}, channel, lower(btrim(channel, {_quote_literal(WHITESPACE)})))"
    definitions = {
        "utc_day(instant TIMESTAMP_LTZ) RETURNS DATE": day_expr,
        "utc_month(instant TIMESTAMP_LTZ) RETURNS DATE": f"trunc({day_expr}, 'month')",
        "utc_day_end(day DATE) RETURNS TIMESTAMP_LTZ": f"timestamp_seconds((unix_date(day) + 1) * {SECONDS_PER_DAY}L)",
        "channel_key(channel STRING) RETURNS STRING": key_expr,
        "is_allowed_channel(channel STRING) RETURNS BOOLEAN": _build_in_predicate(
            key_expr, policy.allowed
        ),
        "is_excluded_channel(channel STRING) RETURNS BOOLEAN": _build_in_predicate(
            key_expr, policy.excluded
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _build_in_predicate(expression: str, values: Sequence[str]) -> str:
    return (
        f"coalesce({expression} IN ({', '.join(map(_quote_literal, values))}), false)"
        if values
        else "false"
    )


def _quote_literal(text: str) -> str:
    """Escape and quote a SQL string literal, since function bodies cannot use bound parameters."""
    return (
        "'"
        + "".join(
            f"\\u{ord(char):04x}" if char in WHITESPACE + "\\'$" else char
            for char in text
        )
        + "'"
    )
