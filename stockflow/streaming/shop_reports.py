"""Ingest shop report files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from stockflow.functions.columns import known
from stockflow.functions.numbers import finite_or_null
from stockflow.sources.report_files import (
    ACCEPTED,
    REJECTED,
    REJECTION_COLUMNS,
    parse_report_files,
)
from stockflow.streaming.job import StreamJob, is_batch_uncommitted


class ShopReportStream(StreamJob):
    """Maintain units and returns per sender, month and SKU, using the sender's latest file for each month.

    A corrected file replaces the whole month, so SKUs missing from it are removed. An older file that arrives late
    does not overwrite newer data.
    """

    SOURCES = ("report_files",)

    def read(self) -> DataFrame:
        """Return the current totals, each with its source ``file_id``."""
        return self._table("figures").read().drop("sent_at")

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their reason and raw text. A rejected file appears as its line 1."""
        return self._table("quarantine").read()

    def _events(self, files: DataFrame) -> DataFrame:
        return parse_report_files(files, self.policy)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        quarantine = self._table("quarantine")
        totals = self._table("figures", partition_by=col("month"))
        if is_batch_uncommitted(quarantine, batch_id):
            rejected_df = events.filter(col("outcome") == REJECTED)
            quarantine.append(
                rejected_df.select(*REJECTION_COLUMNS), {"batch": batch_id}
            )
            quarantine.compact()
        if is_batch_uncommitted(totals, batch_id):
            valid_df = events.filter(
                (col("outcome") == ACCEPTED) & known("sku", "month")
            )
            aggregated_df = valid_df.groupBy(
                "sender_id", "month", "sku", "file_id", "sent_at"
            ).agg(
                *(
                    F.sum(finite_or_null(measure)).alias(measure)
                    for measure in ("qty", "returns")
                )
            )
            totals.merge(
                aggregated_df,
                _filter_latest_file,
                {"batch": batch_id},
                totals.partitions_touched_by(valid_df),
            )


def _filter_latest_file(rows: DataFrame) -> DataFrame:
    """Keep the latest file per sender and month. Each task drops its superseded files before the shuffle."""
    recency_rank = rank().over(
        Window.partitionBy("sender_id", "month").orderBy(
            desc("sent_at"), desc("file_id")
        )
    )
    return (
        rows.withColumn("recency", recency_rank)
        .filter(col("recency") == 1)
        .drop("recency")
    )
