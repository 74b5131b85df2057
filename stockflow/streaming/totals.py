"""Running totals over streams with late-arriving and duplicate rows.

No watermark is set, since one would drop late rows. Each micro-batch is deduplicated and aggregated into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from stockflow.functions.channels import RECEIVING_CHANNEL, channel_key
from stockflow.functions.columns import known
from stockflow.functions.dates import utc_day
from stockflow.functions.numbers import money_total
from stockflow.operators.channels import drop_excluded
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.operators.rows import union_by_name
from stockflow.plans.sales_table import prepare_sales_lines
from stockflow.sources.movements import get_valid_transfers, received, shipped
from stockflow.storage.workspace import cached
from stockflow.streaming.copies import first_deliveries
from stockflow.streaming.job import StreamJob, is_batch_uncommitted


class MonthlySalesStream(StreamJob):
    """Aggregate net units and line counts by SKU, allowed channel (raw value) and event-time month, including late lines."""

    SOURCES = ("shipment_lines",)

    def read(self) -> DataFrame:
        """Return the monthly sales table."""
        return self._table("sales").read()

    def _events(self, lines: DataFrame) -> DataFrame:
        return prepare_sales_lines(lines, self.policy)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        sales_table = self._table("sales", partition_by=col("month"))
        with first_deliveries(events, "line_id", self.store, batch_id) as new_lines:
            if is_batch_uncommitted(sales_table, batch_id):
                affected_partitions = sales_table.partitions_touched_by(events)
                sales_table.merge(
                    new_lines.drop("line_id"),
                    self._add_up,
                    {"batch": batch_id},
                    affected_partitions,
                )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*MONTHLY_KEY).agg(
            F.sum("qty").alias("qty"), F.sum("n_lines").alias("n_lines")
        )


class DailyRevenueStream(StreamJob):
    """Aggregate posting counts and amounts by UTC day and normalized channel, tracking late postings separately.

    Lateness is derived from each posting's ``posted_at`` and ``loaded_at``, so it is independent of batch boundaries.
    """

    SOURCES = ("revenue_postings",)
    GRACE_DAYS = 3

    def read(self) -> DataFrame:
        """Return the daily revenue totals."""
        return self._table("totals").read()

    def late_postings(self) -> DataFrame:
        """Return the deduplicated late postings."""
        return self._table("late").read()

    def _events(self, postings: DataFrame) -> DataFrame:
        return drop_excluded(postings.filter(known("posted_at", "amount")), self.policy)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        is_late = datediff(utc_day("loaded_at"), utc_day("posted_at")) > self.GRACE_DAYS
        late_table = self._table("late")
        totals_table = self._table("totals")
        with first_deliveries(
            events, "posting_id", self.store, batch_id
        ) as deduped, cached(deduped) as postings:
            if is_batch_uncommitted(late_table, batch_id):
                late_table.append(postings.filter(is_late), {"batch": batch_id})
                late_table.compact()
            if is_batch_uncommitted(totals_table, batch_id):
                deltas = postings.select(
                    utc_day("posted_at").alias("posted_on"),
                    channel_key().alias("channel"),
                    (~is_late).cast("bigint").alias("n_postings"),
                    when(~is_late, col("amount")).alias("amount"),
                    is_late.cast("bigint").alias("n_late"),
                    when(is_late, col("amount")).alias("late_amount"),
                )
                totals_table.merge(deltas, self._add_up, {"batch": batch_id})

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("posted_on", "channel").agg(
            F.sum("n_postings").alias("n_postings"),
            money_total("amount").alias("amount"),
            F.sum("n_late").alias("n_late"),
            money_total("late_amount").alias("late_amount"),
        )


class StockBalanceStream(StreamJob):
    """Maintain the current book stock, movement count and last movement date per SKU and normalized channel.

    Each batch appends deltas for the affected balances only. Periodic compaction merges them into the stored balances.
    """

    SOURCES = ("goods_receipts", "shipment_lines", "stock_transfers")

    def read(self) -> DataFrame:
        """Return the current stock balances."""
        return self._add_up(self._table("balances").read())

    def _events(
        self, receipts: DataFrame, lines: DataFrame, transfers: DataFrame
    ) -> DataFrame:
        """Union all movements into one schema, where ``qty`` leaves ``channel``, enters ``to_channel``, or both."""
        movements_by_kind = {
            "receipt": received(receipts).withColumn(
                "to_channel", lit(RECEIVING_CHANNEL)
            ),
            "line": shipped(lines).withColumn("channel", channel_key()),
            "transfer": get_valid_transfers(transfers),
        }
        tagged_dfs = (
            df.withColumns({"kind": lit(kind), "row_id": col(f"{kind}_id")})
            for kind, df in movements_by_kind.items()
        )
        return union_by_name(*tagged_dfs).select(
            "kind", "row_id", "sku", "channel", "to_channel", "day", "qty"
        )

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        qty = col("qty").cast("bigint")
        kind = col("kind")
        movement_legs = array(
            struct("channel", when(kind != "receipt", -qty).alias("stock")),
            struct(
                col("to_channel").alias("channel"),
                when(kind != "line", qty).alias("stock"),
            ),
        )
        balances_table = self._table("balances")
        with first_deliveries(
            events, "row_id", self.store, batch_id, within=["kind"]
        ) as new_movements:
            if is_batch_uncommitted(balances_table, batch_id):
                deltas = new_movements.select(
                    "sku",
                    inline(movement_legs),
                    lit(1).alias("n_movements"),
                    col("day").alias("last_moved_on"),
                )
                balances_table.append(
                    self._add_up(deltas.filter(known("stock"))), {"batch": batch_id}
                )
                balances_table.compact(self._add_up)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("sku", "channel").agg(
            F.sum("stock").alias("stock"),
            F.sum("n_movements").alias("n_movements"),
            F.max("last_moved_on").alias("last_moved_on"),
        )
