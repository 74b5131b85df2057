"""Backfill point-in-time stock reports, using only the rows loaded into the warehouse by each as-of date.

All dates are computed in one pass. Each row is aggregated into the first snapshot in which it is visible, so only
the aggregates are replicated to later snapshots.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import utc_day, within_utc_days
from stockflow.functions.numbers import total
from stockflow.operators.rows import once, union_by_name
from stockflow.purchasing.plan import OPEN, REVISION_ORDER
from stockflow.sources.movements import received, shipped
from stockflow.storage.stored_table import StoredTable


def backfill(
    receipts: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    dates: Iterable[date],
    store: str,
) -> DataFrame:
    """Overwrite the snapshot partition for each as-of date and read it back. Other partitions are unchanged."""
    dates = list(dates)
    table = StoredTable(lines.sparkSession, store, partition_by=col("as_of"))
    table.replace_partitions(
        get_stock_as_of_dates(receipts, lines, revisions, dates), dates
    )
    return table.read(dates)


def get_stock_as_of_dates(
    receipts: DataFrame, lines: DataFrame, revisions: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Return ``received``, ``shipped``, ``stock`` and ``planned`` quantities per ``as_of`` date and SKU."""
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("name at least one as-of date")
    as_of = lit(dates)[col("slot")].alias("as_of")
    return (
        union_by_name(
            _get_stock_movements(receipts, lines, dates),
            _get_planned_quantities(revisions, dates),
        )
        .groupBy("slot", "sku")
        .agg(*(total(name).alias(name) for name in ("received", "shipped", "planned")))
        .select(
            as_of,
            "sku",
            "received",
            "shipped",
            (col("received") - col("shipped")).alias("stock"),
            "planned",
        )
    )


def _find_snapshot_index(day: Column, dates: Sequence[date], offset: int = 0) -> Column:
    """Build a binary search over the sorted ``dates`` for the index of the first date on or after ``day``."""
    if len(dates) == 1:
        return lit(offset)
    middle = len(dates) // 2
    return when(
        day <= dates[middle - 1], _find_snapshot_index(day, dates[:middle], offset)
    ).otherwise(_find_snapshot_index(day, dates[middle:], offset + middle))


def _with_snapshot_index(
    df: DataFrame, event_date: Column, dates: Sequence[date]
) -> DataFrame:
    return (
        df.filter(within_utc_days("loaded_at", through=dates[-1]))
        .withColumn("visible_on", greatest(event_date, utc_day("loaded_at")))
        .withColumn("slot", _find_snapshot_index(col("visible_on"), dates))
    )


def _get_stock_movements(
    receipts: DataFrame, lines: DataFrame, dates: Sequence[date]
) -> DataFrame:
    inbound_df = _with_snapshot_index(
        received(receipts, through=dates[-1]), col("day"), dates
    )
    outbound_df = _with_snapshot_index(
        shipped(lines, through=dates[-1]), col("day"), dates
    )
    return (
        union_by_name(
            once(inbound_df, "receipt_id", "sku", "slot", col("qty").alias("received")),
            once(outbound_df, "line_id", "sku", "slot", col("qty").alias("shipped")),
        )
        .groupBy("sku", "slot")
        .agg(F.sum("received").alias("received"), F.sum("shipped").alias("shipped"))
        .withColumn("slot", explode(sequence("slot", lit(len(dates) - 1))))
    )


def _get_planned_quantities(revisions: DataFrame, dates: Sequence[date]) -> DataFrame:
    revisions_to_date = revisions.filter(
        within_utc_days("revised_at", through=dates[-1])
    )
    line_window = Window.partitionBy("po_line_id").orderBy("slot")
    last_snapshot_index = lead("slot", default=len(dates)).over(line_window) - 1
    return (
        _with_snapshot_index(revisions_to_date, utc_day("revised_at"), dates)
        .groupBy("po_line_id", "slot")
        .agg(
            F.max(struct(*REVISION_ORDER, "status", "sku", "due_on", "qty")).alias(
                "state"
            )
        )
        # Revisions can arrive out of order, so use a running maximum to keep the latest state.
        .select(
            "slot",
            F.max("state").over(line_window).alias("state"),
            last_snapshot_index.alias("last_slot"),
        )
        .select("slot", "last_slot", "state.*")
        .filter((col("status") == OPEN) & known("sku", "qty"))
        .withColumn("slot", explode(sequence("slot", "last_slot")))
        .filter(col("due_on") > lit(list(dates))[col("slot")])
        .select("sku", "slot", col("qty").alias("planned"))
    )
