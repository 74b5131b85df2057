"""Ingest shop report lines into a stored table and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.sources.report_files import (
    HEADER,
    ACCEPTED,
    REJECTED,
    REJECTION_COLUMNS,
    VALUE_COLUMNS,
    parse_report_files,
)
from stockflow.storage.stored_table import StoredTable


class ReportLineStore:
    """A table with three partitions: accepted lines, rejected records and the log of processed files.

    This layout lets each file be parsed once and all three partitions be updated in one atomic commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: ChannelPolicy = DEFAULT_POLICY
    ) -> None:
        self._table = StoredTable(spark, path, partition_by=col("outcome"))
        self._policy = policy

    def ingest(self, files: DataFrame) -> None:
        """Parse and append files with a new ``file_id``. Reruns are idempotent."""
        if self._table.exists:
            processed_files = self._table.read([HEADER, REJECTED]).filter(
                col("line_no") == 1
            )
            files = files.join(
                processed_files.select("file_id"), "file_id", "left_anti"
            )
        self._table.append(parse_report_files(files, self._policy))

    def lines(self) -> DataFrame:
        """Return the accepted lines."""
        return self._table.read([ACCEPTED]).select("file_id", "line_no", *VALUE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their rejection reason and raw text. A rejected file appears as its first line."""
        return self._table.read([REJECTED]).select(*REJECTION_COLUMNS)
