"""Monthly sales table, maintained by incrementally merging new shipment lines into their month partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.dates import utc_month
from stockflow.operators.channels import keep_allowed
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.plans.loads import Load
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import cached


def prepare_sales_lines(
    lines: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Prepare lines with a ship date and an allowed channel for monthly aggregation. Supports streaming DataFrames."""
    return (
        keep_allowed(lines, policy)
        .filter(col("shipped_at").isNotNull())
        .withColumns(
            {
                "month": utc_month("shipped_at"),
                "qty": col("qty").cast("double"),
                "n_lines": lit(1),
            }
        )
        .select("line_id", *MONTHLY_KEY, "qty", "n_lines")
    )


class MonthlySalesTable:
    """Sales per SKU, unnormalized channel and month, with the first and last load that contributed to each row."""

    def __init__(
        self, spark: SparkSession, path: str, policy: ChannelPolicy = DEFAULT_POLICY
    ) -> None:
        self._table = StoredTable(spark, path, partition_by=col("month"))
        self._policy = policy

    def apply(self, lines: DataFrame, load: Load) -> bool:
        """Merge a load, rewriting only the affected month partitions. Return False if it was already applied.

        The data and load metadata are committed atomically, so a retried or interrupted load is never double-counted.
        """
        metadata = self._table.notes
        if load.is_recorded_in(metadata):
            return False
        load_number = lit(load.number)
        with cached(
            prepare_sales_lines(load.rows_of(lines), self._policy)
        ) as new_lines:
            changes = (
                new_lines.distinct()
                .drop("line_id")
                .withColumns({"first_load": load_number, "last_load": load_number})
            )
            self._table.merge(
                changes,
                _add_up,
                load.recorded_in(metadata),
                self._table.partitions_touched_by(new_lines),
            )
        return True

    def read(self) -> DataFrame:
        """Read the monthly sales table."""
        return self._table.read()


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MONTHLY_KEY).agg(
        F.sum("qty").alias("qty"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
