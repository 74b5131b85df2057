"""Deduplicate a stream across micro-batches, with no time limit.

A watermark would evict old IDs, and without one ``dropDuplicates`` keeps a state entry per ID on the executors forever.
Instead, seen IDs are stored in a table as bitmaps of 64 consecutive IDs per row, and each batch reads and rewrites only
the ID range partitions it affects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

from stockflow.functions.numbers import null_to_zero
from stockflow.storage.stored_table import StoredTable, id_range_partition
from stockflow.streaming.job import is_batch_uncommitted


class SeenIds:
    """Track which IDs in ``events`` appeared in earlier micro-batches. IDs are scoped to the ``within`` columns."""

    def __init__(
        self, events: DataFrame, row_id: str, store: str, within: Sequence[str] = ()
    ) -> None:
        self._table = StoredTable(
            events.sparkSession,
            f"{store}/seen_ids",
            partition_by=id_range_partition("_word"),
        )
        self._key = [*within, "_word"]
        self._word = shiftright(row_id, 6)
        self._bit = call_function(
            "shiftleft", lit(1).cast("bigint"), col(row_id).bitwiseAND(63).cast("int")
        )
        self._blocks = self._table.partitions_touched_by(
            events.withColumn("_word", self._word)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``seen`` flag to a subset of the batch, true where the row's ID has already been recorded."""
        if not self._blocks:
            return df.withColumn("seen", lit(False))
        joined_df = df.withColumn("_word", self._word).join(
            self._table.read(self._blocks), self._key, "left"
        )
        return joined_df.select(
            *df.columns,
            (null_to_zero("_bits").bitwiseAND(self._bit) != 0).alias("seen"),
        )

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Record the IDs in a subset of the batch. Call this last, so a retried batch gets the same ``seen`` flags."""

        def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
            return bitmaps.groupBy(*self._key).agg(bit_or("_bits").alias("_bits"))

        if is_batch_uncommitted(self._table, batch_id):
            new_bitmaps = df.withColumn("_word", self._word).select(
                *self._key, self._bit.alias("_bits")
            )
            self._table.merge(
                new_bitmaps, merge_bitmaps, {"batch": batch_id}, self._blocks
            )


@contextmanager
def first_deliveries(
    events: DataFrame,
    row_id: str,
    store: str,
    batch_id: int,
    within: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the batch's distinct rows with an unseen ``row_id``. Record their IDs if the ``with`` block succeeds."""
    seen_ids = SeenIds(events, row_id, store, within)
    yield seen_ids.mark(events.distinct()).filter(~col("seen")).drop("seen")
    seen_ids.record(events, batch_id)
