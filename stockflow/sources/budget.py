"""Parse the manually entered sales budget into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockflow.functions.channels import channel_key
from stockflow.functions.columns import known
from stockflow.functions.dates import parse_month
from stockflow.functions.numbers import finite_or_null, parse_number
from stockflow.operators.rows import with_costly_columns


def parse_budget_entries(budget: DataFrame) -> DataFrame:
    """Return rows with a SKU, a normalized channel and a valid month. ``qty`` is null unless it is a finite number."""
    valid_df = budget.filter(known("sku", "channel"))
    return (
        with_costly_columns(
            valid_df,
            {"month": parse_month("month_text"), "qty": parse_number("qty_text")},
        )
        .filter(known("month"))
        .select(
            "row_id",
            "sku",
            channel_key().alias("channel"),
            "month",
            finite_or_null("qty").alias("qty"),
        )
    )
