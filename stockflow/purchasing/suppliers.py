"""Score suppliers against the original plan, so that rescheduling a due date does not hide a late delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    percentile,
    struct,
    when,
    year,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import within_days, within_utc_days
from stockflow.functions.numbers import total
from stockflow.purchasing.plan import CANCELLED, REVISION_ORDER, get_deliveries


def compute_delivery_scores(
    revisions: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Return on-time in-full (OTIF) line counts, fill rate and actual lead times in days, per supplier and due year."""
    lead_days = datediff("first_received_on", "ordered_on")
    return (
        _get_due_lines_with_deliveries(revisions, receipts, as_of)
        .groupBy("supplier_id", year("due_on").alias("year"))
        .agg(
            count("*").alias("n_lines"),
            count_if(col("received_by_due") >= col("ordered")).alias("n_on_time"),
            (F.sum("received") / F.sum("ordered")).alias("fill_rate"),
            # An exact percentile keeps one counter per distinct value, which is safe for low-cardinality day counts.
            percentile(lead_days, [0.5, 0.9]).alias("leads"),
        )
        .withColumns({"median_lead": col("leads")[0], "p90_lead": col("leads")[1]})
        .drop("leads")
    )


def _get_due_lines_with_deliveries(
    revisions: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Return non-cancelled order lines originally due by ``as_of``, with their original terms and delivery totals."""
    order_columns = ["supplier_id", "ordered_on", "due_on", "ordered"]
    due_lines = (
        revisions.filter(within_utc_days("revised_at", through=as_of))
        .withColumnRenamed("qty", "ordered")
        .groupBy("po_line_id")
        .agg(
            F.min(struct(*REVISION_ORDER, *order_columns)).alias("first"),
            F.max(struct(*REVISION_ORDER, "status")).alias("last"),
        )
        .select("po_line_id", "first.*", "last.status")
        .filter(
            known(*order_columns)
            & (col("ordered") > 0)
            & within_days("due_on", through=as_of)
        )
        .filter(col("status") != CANCELLED)
    )
    daily_deliveries = (
        get_deliveries(receipts, as_of)
        .groupBy("po_line_id", "received_on")
        .agg(F.sum("qty").alias("qty"), (F.max("qty") > 0).alias("goods_came"))
    )
    return (
        due_lines.join(daily_deliveries, "po_line_id", "left")
        .groupBy("po_line_id", *order_columns)
        .agg(
            total("qty").alias("received"),
            total("qty", where=col("received_on") <= col("due_on")).alias(
                "received_by_due"
            ),
            F.min(when(col("goods_came"), col("received_on"))).alias(
                "first_received_on"
            ),
        )
    )
