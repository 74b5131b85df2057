"""Point-in-time views of the purchase plan. Each change log row is a full snapshot of an order line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from stockflow.functions.columns import known
from stockflow.functions.dates import within_days, within_utc_days
from stockflow.functions.numbers import clip_at_zero, null_to_zero
from stockflow.operators.rows import latest, once

OPEN = "open"
CANCELLED = "cancelled"

# Revisions arrive out of order, so the ID is only a tiebreaker for equal timestamps.
REVISION_ORDER = ("revised_at", "revision_id")


def latest_revisions(revisions: DataFrame, through: date | None = None) -> DataFrame:
    """Return the latest revision of each order line made on or before the UTC date ``through``."""
    return latest(
        revisions.filter(within_utc_days("revised_at", through=through)),
        ["po_line_id"],
        by=REVISION_ORDER,
    )


def get_incoming_orders(revisions: DataFrame, as_of: date) -> DataFrame:
    """Return the order lines that are open on ``as_of`` and due after it."""
    return latest_revisions(revisions, as_of).filter(
        (col("status") == OPEN) & (col("due_on") > as_of)
    )


def get_deliveries(receipts: DataFrame, through: date | None = None) -> DataFrame:
    """Return deduplicated receipts with non-null ``po_line_id``, ``received_on`` and ``qty``, regardless of SKU."""
    valid_receipts = receipts.filter(
        known("po_line_id", "qty") & within_days("received_on", through=through)
    )
    return once(valid_receipts, "receipt_id", "po_line_id", "received_on", "qty")


def compute_backlog(
    revisions: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Return open order lines that are not yet fully received, with the number of days overdue."""
    received_totals = (
        get_deliveries(receipts, as_of)
        .groupBy("po_line_id")
        .agg(F.sum("qty").alias("received"))
    )
    overdue_days = when(known("due_on"), clip_at_zero(datediff(lit(as_of), "due_on")))
    return (
        latest_revisions(revisions, as_of)
        .filter(col("status") == OPEN)
        .join(received_totals, "po_line_id", "left")
        .select(
            "po_line_id",
            "sku",
            "supplier_id",
            "due_on",
            col("qty").cast("bigint").alias("ordered"),
            null_to_zero("received").alias("received"),
            (col("qty") - null_to_zero("received")).alias("outstanding"),
            overdue_days.alias("overdue_days"),
        )
        .filter(col("outstanding") > 0)
    )
