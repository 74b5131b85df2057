"""Reconcile the shipment and revenue streams, and report sales that accounting has not posted in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    unix_micros,
    when,
)

from stockflow.functions.channels import channel_key
from stockflow.functions.columns import known
from stockflow.functions.dates import utc_day
from stockflow.functions.numbers import MONEY
from stockflow.operators.rows import union_by_name
from stockflow.storage.stored_table import StoredTable, id_range_partition
from stockflow.streaming.copies import SeenIds
from stockflow.streaming.job import StreamJob, is_batch_uncommitted

_MICROSECOND = timedelta(microseconds=1)


class UnbilledShipmentStream(StreamJob):
    """Track sales with no posting in the billing window, from one day before through one week after shipping.

    Postings can arrive arbitrarily late, so a watermarked join would evict lines too early and report them as
    unbilled. Instead, open items are kept in a state table: lines until a posting in the billing window closes them,
    and postings until their line arrives, whether or not that line is billable.
    """

    SOURCES = ("shipment_lines", "revenue_postings")
    # Wholesale is billed monthly, so its postings are not expected within a week.
    CHANNELS = ("online", "retail")
    EARLIEST = timedelta(hours=-24)
    LATEST = timedelta(hours=168)

    def read(self) -> DataFrame:
        """Return the currently unbilled lines with their ``expected`` amount."""
        expected_amount = (col("qty") * col("unit_price")).cast(MONEY)
        return (
            self._open_items.read()
            .filter(known("shipped_at"))
            .select(
                "line_id",
                "sku",
                "channel",
                utc_day("shipped_at").alias("shipped_on"),
                expected_amount.alias("expected"),
            )
        )

    @property
    def _open_items(self) -> StoredTable:
        return self._table("open_items", partition_by=id_range_partition("line_id"))

    def _events(self, lines: DataFrame, postings: DataFrame) -> DataFrame:
        is_billable = (
            (col("qty") > 0)
            & (col("unit_price") > 0)
            & col("channel").isin(*self.CHANNELS)
        )
        # Non-billable lines get a null shipped_at. They never become open items, but still clear their pending postings.
        all_lines = lines.withColumn("channel", channel_key()).select(
            "line_id",
            "sku",
            "channel",
            when(is_billable, col("shipped_at")).alias("shipped_at"),
            "qty",
            "unit_price",
        )
        return union_by_name(
            all_lines,
            postings.filter(known("line_id", "posted_at")).select(
                "line_id", "posted_at"
            ),
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        open_items = self._open_items
        seen_ids = SeenIds(events, "line_id", self.store)
        lines = events.filter(col("posted_at").isNull())
        if is_batch_uncommitted(open_items, batch_id):
            partitions = open_items.partitions_touched_by(events)
            state = open_items.read(partitions) if partitions else events.limit(0)
            flagged = seen_ids.mark(
                union_by_name(
                    lines.distinct(),
                    _get_first_and_last_postings(union_by_name(state, events)),
                )
            )
            # A duplicate of a line that was already billed and removed from state must not reopen it.
            items = union_by_name(
                state.filter(known("shipped_at")),
                flagged.filter(known("posted_at") | ~col("seen")),
            )
            open_items.replace_partitions(
                self._still_open(items).select(*events.columns),
                partitions,
                {"batch": batch_id},
            )
        seen_ids.record(lines, batch_id)

    def _still_open(self, items: DataFrame) -> DataFrame:
        line_window = Window.partitionBy("line_id")
        delay_us = unix_micros("posted_at") - unix_micros("line_shipped_at")
        is_billed = (
            count_if(
                delay_us.between(
                    self.EARLIEST // _MICROSECOND, self.LATEST // _MICROSECOND
                )
            ).over(line_window)
            > 0
        )
        line_has_arrived = bool_or(col("posted_at").isNull() | col("seen")).over(
            line_window
        )
        return (
            items.withColumn("line_shipped_at", F.max("shipped_at").over(line_window))
            .withColumns({"billed": is_billed, "line_has_come": line_has_arrived})
            .filter(~col("line_has_come") | (known("shipped_at") & ~col("billed")))
        )


def _get_first_and_last_postings(items: DataFrame) -> DataFrame:
    """Return the first and last posting per line and UTC day, bounding state to two postings per line per day.

    The billing window is longer than a day, so if it contains any of a day's postings, it contains the first or last.
    """
    return (
        items.filter(known("posted_at"))
        .groupBy("line_id", utc_day("posted_at"))
        .agg(
            array_distinct(array(F.min("posted_at"), F.max("posted_at"))).alias("ends")
        )
        .select("line_id", explode("ends").alias("posted_at"))
    )
