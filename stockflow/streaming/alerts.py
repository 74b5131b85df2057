"""Emit alerts when a SKU goes out of stock or back in stock, based on the movements loaded into the warehouse."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    lit,
    unix_date,
    unix_micros,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import SECONDS_PER_DAY, utc_day
from stockflow.operators.ordering import with_key_total_before
from stockflow.operators.rows import union_by_name
from stockflow.storage.stored_table import CommitMetadata, StoredTable
from stockflow.storage.workspace import materialize
from stockflow.streaming.job import StreamJob, is_batch_uncommitted

# Partitions of the job's state table, all updated in a single commit. Pending rows are partitioned by day.
_ALERT = "alert"
_BALANCE = "balance"
_PENDING_PREFIX = "waiting_"
_LATE_EVENT = "straggler"

_MOVEMENT_COLUMNS = ("source", "row_id", "sku", "loaded_at", "change")
_MIN_TIMESTAMP = -(2**63)
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


class StockoutAlertStream(StreamJob):
    """Consume receipt and shipment streams, each ordered by ``loaded_at``, and alert whenever stock crosses zero.

    Rows with the same SKU and ``loaded_at`` form one net change. It is finalized only once both streams' watermarks
    have passed it, so results do not depend on batch boundaries or on which stream is ahead. Until then its rows are
    buffered, so that they can be deduplicated together. A row behind the watermark is either a duplicate or out of
    order; it is not applied, but stored as a late event (see ``stragglers``).

    Each batch sorts and stores only the SKUs it finalizes, and rewrites only the pending partitions it reaches.
    """

    SOURCES = ("goods_receipts", "shipment_lines")

    def read(self) -> DataFrame:
        """Return the alerts raised so far: ``in_stock`` or ``out_of_stock``, with the resulting stock level."""
        return self._state.read([_ALERT]).select("sku", "loaded_at", "alert", "stock")

    def stragglers(self) -> DataFrame:
        """Return late events: rows that arrived after the watermark had passed their ``loaded_at``."""
        return self._state.read([_LATE_EVENT]).select(*_MOVEMENT_COLUMNS)

    def advance(self, source: str, watermark: datetime) -> None:
        """Declare that an idle source has delivered all rows before ``watermark``. Call only while no query runs."""
        if source not in self.SOURCES:
            raise ValueError(f"{source} is none of {self.SOURCES}")
        if not self._state.exists:
            raise FileNotFoundError(f"no batch has been stored in {self.store}")
        micros = (
            watermark.astimezone(UTC) - datetime.fromtimestamp(0, UTC)
        ) // timedelta(microseconds=1)
        self._move_on(self._state.read([]), {source: micros}, {})

    def finish(self) -> None:
        """Flush the pending rows that are still waiting for the watermark to advance."""
        if watermarks := self._state.notes.get("reached"):
            self._settle(self._state.read([]), max(watermarks.values()) + 1, {})

    @property
    def _state(self) -> StoredTable:
        return self._table("state", partition_by=col("kind"))

    def _events(self, receipts: DataFrame, lines: DataFrame) -> DataFrame:
        def to_movements(
            rows: DataFrame, source: str, id_column: str, sign: int
        ) -> DataFrame:
            columns = (
                lit(source),
                id_column,
                "sku",
                "loaded_at",
                col("qty").cast("bigint") * sign,
            )
            return (
                rows.filter(known("sku", "qty"))
                .select(*columns)
                .toDF(*_MOVEMENT_COLUMNS)
            )

        return union_by_name(
            to_movements(receipts, "goods_receipts", "receipt_id", 1),
            to_movements(lines, "shipment_lines", "line_id", -1),
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(self._state, batch_id):
            max_timestamps = events.groupBy("source").agg(
                F.max(unix_micros("loaded_at"))
            )
            self._move_on(events, dict(max_timestamps.collect()), {"batch": batch_id})

    def _move_on(
        self,
        events: DataFrame,
        max_timestamps: dict[str, int],
        metadata: CommitMetadata,
    ) -> None:
        watermarks = dict(self._state.notes.get("reached", {}))
        watermarks.update(
            {
                source: max(ts, watermarks.get(source, ts))
                for source, ts in max_timestamps.items()
            }
        )
        global_watermark = min(
            watermarks.get(source, _MIN_TIMESTAMP) for source in self.SOURCES
        )
        self._settle(events, global_watermark, {**metadata, "reached": watermarks})

    def _settle(
        self, events: DataFrame, watermark: int, metadata: CommitMetadata
    ) -> None:
        """Apply new and pending rows loaded before ``watermark`` (epoch microseconds), and buffer the rest."""
        state = self._state
        prev_watermark = state.notes.get("settled", _MIN_TIMESTAMP)
        watermark = max(watermark, prev_watermark)
        pending_days = {
            name: int(name.removeprefix(_PENDING_PREFIX))
            for name in state.partitions
            if name.startswith(_PENDING_PREFIX)
        }
        affected_partitions = [
            name
            for name, day in pending_days.items()
            if max(prev_watermark, day * _MICROS_PER_DAY) < watermark
        ]
        df = (
            union_by_name(events, state.read(affected_partitions))
            if affected_partitions
            else events
        ).select(*_MOVEMENT_COLUMNS)

        micros = unix_micros("loaded_at")
        pending_partition = concat(
            lit(_PENDING_PREFIX), unix_date(utc_day("loaded_at"))
        )
        df = df.withColumn(
            "kind",
            when(micros < prev_watermark, _LATE_EVENT).when(
                micros >= watermark, pending_partition
            ),
        )
        ready_df = df.filter(col("kind").isNull()).distinct()
        net_changes = entries = materialize(
            ready_df.groupBy("sku", "loaded_at").agg(F.sum("change").alias("change")),
            "steps",
        )
        if state.exists:
            # Stored balances have a null loaded_at, so they sort before all changes for their SKU.
            entries = union_by_name(
                net_changes,
                _aggregate_balances(
                    state.read([_BALANCE]).join(net_changes, "sku", "left_semi")
                ).drop("kind"),
            )
        running_totals = with_key_total_before(
            entries, "sku", [asc_nulls_first("loaded_at")], "change", "stock_before"
        )
        output_df = union_by_name(
            df.filter(known("kind")),
            _aggregate_balances(net_changes),
            _detect_alerts(running_totals),
        )
        state.replace_partitions(
            output_df, affected_partitions, {**metadata, "settled": watermark}
        )
        state.compact(_compact_balances)


def _aggregate_balances(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("sku")
        .agg(F.sum("change").alias("change"))
        .withColumn("kind", lit(_BALANCE))
    )


def _compact_balances(rows: DataFrame) -> DataFrame:
    is_balance = col("kind") == _BALANCE
    return union_by_name(
        rows.filter(~is_balance), _aggregate_balances(rows.filter(is_balance))
    )


def _detect_alerts(running_totals: DataFrame) -> DataFrame:
    stock = col("stock_before") + col("change")
    alert = when(stock > 0, "in_stock").otherwise("out_of_stock")
    transitions = running_totals.filter(
        known("loaded_at") & ((stock > 0) != (col("stock_before") > 0))
    )
    return transitions.select(
        "sku",
        "loaded_at",
        alert.alias("alert"),
        stock.alias("stock"),
        lit(_ALERT).alias("kind"),
    )
