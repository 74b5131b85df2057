"""Raw table schemas and readers. Each table is a file or directory named ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.sql import register_sql_functions
from stockflow.operators.schema import SchemaMismatchError
from stockflow.storage.folders import Folder

# In tables with a loaded_at column, rows that share an ID (the first column) are exact duplicates.
SCHEMAS = {
    "shipment_lines": (
        "line_id BIGINT, order_id BIGINT, sku STRING, channel STRING, shipped_at TIMESTAMP_LTZ, qty INT, "
        "unit_price DECIMAL(18,2), note STRING, loaded_at TIMESTAMP_LTZ"
    ),
    "revenue_postings": (
        "posting_id BIGINT, line_id BIGINT, sku STRING, channel STRING, posted_at TIMESTAMP_LTZ, "
        "amount DECIMAL(18,2), loaded_at TIMESTAMP_LTZ"
    ),
    "goods_receipts": (
        "receipt_id BIGINT, po_line_id BIGINT, sku STRING, received_on DATE, qty INT, unit_cost DECIMAL(18,2), "
        "loaded_at TIMESTAMP_LTZ"
    ),
    "plan_revisions": (
        "revision_id BIGINT, po_line_id BIGINT, revised_at TIMESTAMP_LTZ, status STRING, sku STRING, "
        "supplier_id BIGINT, ordered_on DATE, due_on DATE, qty INT, loaded_at TIMESTAMP_LTZ"
    ),
    "stock_transfers": (
        "transfer_id BIGINT, sku STRING, channel STRING, to_channel STRING, moved_on DATE, arrived_on DATE, qty INT"
    ),
    "stock_counts": "count_id BIGINT, bin_id BIGINT, sku STRING, channel STRING, counted_at TIMESTAMP_LTZ, qty INT",
    "sku_catalog": (
        "sku STRING, title STRING, category STRING, tags ARRAY<STRING>, supplier_id BIGINT, "
        "list_price DECIMAL(18,2), standard_cost DECIMAL(18,2), pack_size INT, lead_days INT, launched_on DATE, "
        "replaced_by STRING"
    ),
    "kit_components": "kit_sku STRING, component_sku STRING, qty INT",
    "budget_rows": (
        "row_id BIGINT, sku STRING, channel STRING, month_text STRING, qty_text STRING, amount DECIMAL(18,2), "
        "approved BOOLEAN, note STRING"
    ),
    "report_files": "file_id BIGINT, sender_id BIGINT, sent_at TIMESTAMP_LTZ, body STRING",
    "buying_budgets": "entry_id BIGINT, buyer_id BIGINT, month DATE, amount DECIMAL(18,2)",
}

# No output depends on these columns, so source files may omit them.
_OPTIONAL_COLUMNS = {"note", "title"}


class MovementColumns(NamedTuple):
    """Names of the ID, date and measure columns of a movement table."""

    row_id: str
    date: str
    measure: str


MOVEMENT_COLUMNS = {
    "shipment_lines": MovementColumns("line_id", "shipped_at", "qty"),
    "revenue_postings": MovementColumns("posting_id", "posted_at", "amount"),
    "goods_receipts": MovementColumns("receipt_id", "received_on", "qty"),
    "stock_transfers": MovementColumns("transfer_id", "moved_on", "qty"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Raise on missing required columns, which Spark would read as null."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    file_columns = _read_column_names(
        spark, path, Folder(spark, data_dir).modified(f"{name}.parquet")
    )
    if missing := [
        column
        for column in df.columns
        if column not in file_columns | _OPTIONAL_COLUMNS
    ]:
        raise SchemaMismatchError(f"{path} has no column {', '.join(missing)}")
    return df


@lru_cache(maxsize=256)
def _read_column_names(spark: SparkSession, path: str, modified: int) -> frozenset[str]:
    """Return lowercase column names, cached per ``modified`` time because reading a footer triggers a Spark job."""
    return frozenset(column.lower() for column in spark.read.parquet(path).columns)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate or adapt to that schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def register_sources(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] | None = None,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> None:
    """Register raw tables (default: all in ``data_dir``) as temp views, plus the calendar and channel SQL functions."""
    if names is None:
        entries = Folder(spark, data_dir).names()
        names = [name for name in SCHEMAS if f"{name}.parquet" in entries]
        if not names:
            raise FileNotFoundError(f"no source tables in {data_dir}")
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    register_sql_functions(spark, policy)
