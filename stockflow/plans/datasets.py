"""The six standard datasets. Each is defined by a SQL file that takes the as-of date as its ``today`` parameter."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.spread import spread
from stockflow.sources.sql_files import SqlFile, run_sql_file
from stockflow.sources.tables import register_sources

SQL_DIR = resources.files(__package__) / "sql"


@dataclass(frozen=True)
class Dataset:
    """A dataset's SQL file, expected schema and unique key."""

    path: SqlFile
    schema: str
    key: tuple[str, ...]


DATASETS = {
    "sales": Dataset(
        SQL_DIR / "1.sales.sql",
        "sku STRING, channel STRING, month DATE, qty DOUBLE",
        ("sku", "channel", "month"),
    ),
    "revenue": Dataset(
        SQL_DIR / "2.revenue.sql",
        "sku STRING, channel STRING, month DATE, amount DOUBLE",
        ("sku", "channel", "month"),
    ),
    "purchase": Dataset(
        SQL_DIR / "3.purchase.sql",
        "sku STRING, month DATE, qty DOUBLE",
        ("sku", "month"),
    ),
    "purchase_plan": Dataset(
        SQL_DIR / "4,purchase_plan.sql",
        "sku STRING, month DATE, qty DOUBLE",
        ("sku", "month"),
    ),
    "invent_eom": Dataset(
        SQL_DIR / "5.invent_eom.sql",
        "sku STRING, month DATE, qty DOUBLE",
        ("sku", "month"),
    ),
    "transfer": Dataset(
        SQL_DIR / "6.transfer.sql",
        "sku STRING, channel STRING, to_channel STRING, month DATE, qty DOUBLE",
        ("sku", "channel", "to_channel", "month"),
    ),
}

MANIFEST = {name: dataset.path for name, dataset in DATASETS.items()}

# The raw tables that the six SQL files read.
DATASET_SOURCES = (
    "shipment_lines",
    "revenue_postings",
    "goods_receipts",
    "plan_revisions",
    "stock_transfers",
)

# The key that the SQL files use to deduplicate each table or select its latest revisions.
_SOURCE_IDS = {
    "shipment_lines": "line_id",
    "revenue_postings": "posting_id",
    "goods_receipts": "receipt_id",
    "plan_revisions": "po_line_id",
}


def register_dataset_sources(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> None:
    """Call ``register_sources`` and repartition large tables by ID, replacing each dataset's first shuffle."""
    register_sources(spark, data_dir, names, policy)
    for name in names:
        if name in _SOURCE_IDS:
            spread(spark.table(name), [_SOURCE_IDS[name]]).createOrReplaceTempView(name)


def query_datasets(
    spark: SparkSession, as_of: date, names: Iterable[str] = tuple(DATASETS)
) -> dict[str, DataFrame]:
    """Return a lazy DataFrame per dataset as of a date. The sources must be registered (``register_sources``)."""
    return {
        name: run_sql_file(spark, MANIFEST[name], {"today": as_of.isoformat()})
        for name in names
    }
