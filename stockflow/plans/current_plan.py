"""Purchase plan table, maintained by upserting revisions from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.plans.loads import Load
from stockflow.purchasing.plan import CANCELLED, latest_revisions
from stockflow.storage.stored_table import StoredTable, id_range_partition

_COLUMNS = (
    "po_line_id",
    "revision_id",
    "status",
    "sku",
    "supplier_id",
    "ordered_on",
    "due_on",
    "qty",
)


class CurrentPlanTable:
    """The latest revision of every order line that is not cancelled.

    A cancellation soft-deletes its line with a tombstone, so that a late-arriving older revision
    cannot restore it. Because the latest revision always wins, loads are idempotent and can be applied
    in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, partition_by=id_range_partition("po_line_id")
        )

    def apply(self, revisions: DataFrame, load: Load) -> None:
        """Merge a load's inserts, updates and deletes, rewriting only the affected partitions."""
        self._table.merge(
            load.rows_of(revisions).select(*_COLUMNS, "revised_at"), latest_revisions
        )

    def read(self) -> DataFrame:
        """Read the current plan, excluding cancelled lines."""
        return self._table.read().filter(col("status") != CANCELLED).select(*_COLUMNS)
