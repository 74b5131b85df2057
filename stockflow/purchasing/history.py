"""Build an SCD Type 2 history from the purchase plan's change log.

An order line can have an unbounded number of revisions, so no window spans all of them. Instead, the log is partitioned
into evenly sized ranges and revisions are compared within each segment (one order line in one range). One summary row
per segment carries the state, version count and next change across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.numbers import null_to_zero
from stockflow.operators.ordering import RANGE_ID_COLUMN, in_ranges
from stockflow.operators.rows import latest

_TRACKED_COLUMNS = ("status", "due_on", "qty")
_SEGMENT_KEY = ["po_line_id", RANGE_ID_COLUMN]


def plan_history(revisions: DataFrame) -> DataFrame:
    """Return one row per order line and ``version``. A change in status, due date or quantity starts a new version.

    Each version is valid from ``valid_from`` until ``valid_to``, which is null for the current version. ``slip_days``
    is the number of days the due date has moved since version 1.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("revised_at")
    # A segment's first revision has no previous row, so keep it until the segment summaries show if it is a change.
    changes = (
        latest(revisions, ["po_line_id", "revised_at"], by=["revision_id"])
        .select("po_line_id", "revised_at", struct(*_TRACKED_COLUMNS).alias("state"))
        .transform(in_ranges, [asc("po_line_id"), asc("revised_at")])
        .withColumn("before", lag("state").over(segment_window))
        .filter(_has_changed("state", "before"))
    )
    return (
        changes.join(_get_segment_context(changes), _SEGMENT_KEY)
        .filter(known("before") | col("first_opens"))
        .select(
            "po_line_id",
            (col("earlier_versions") + row_number().over(segment_window))
            .cast("int")
            .alias("version"),
            "state.*",
            col("revised_at").alias("valid_from"),
            coalesce(lead("revised_at").over(segment_window), "next_opening").alias(
                "valid_to"
            ),
            datediff("state.due_on", "first_due_on").alias("slip_days"),
        )
    )


def _get_segment_context(changes: DataFrame) -> DataFrame:
    """Return one row per segment with versioning context from the same order line's other segments."""
    line_window = Window.partitionBy("po_line_id")
    ordered_window = line_window.orderBy(RANGE_ID_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # Sort descending to get an expanding frame; Spark would rescan a shrinking frame for every row.
    following_window = line_window.orderBy(desc(RANGE_ID_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_versions = col("n_later_changes") + col("first_opens").cast("int")
    first_change_at = when(col("first_opens"), col("first_at")).otherwise(
        col("second_at")
    )
    return (
        changes.groupBy(*_SEGMENT_KEY)
        .agg(
            min_by("state", "revised_at").alias("first_state"),
            max_by("state", "revised_at").alias("last_state"),
            F.min("revised_at").alias("first_at"),
            F.min(when(known("before"), col("revised_at"))).alias("second_at"),
            count("before").alias("n_later_changes"),
        )
        .withColumn("state_before", lag("last_state").over(ordered_window))
        .withColumn("first_opens", _has_changed("first_state", "state_before"))
        .select(
            *_SEGMENT_KEY,
            "first_opens",
            null_to_zero(F.sum(n_versions).over(preceding_window)).alias(
                "earlier_versions"
            ),
            first("first_state.due_on").over(ordered_window).alias("first_due_on"),
            F.min(first_change_at).over(following_window).alias("next_opening"),
        )
    )


def _has_changed(current_column: str, previous_column: str) -> Column:
    return ~col(current_column).eqNullSafe(col(previous_column))
