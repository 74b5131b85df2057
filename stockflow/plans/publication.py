"""Write-audit-publish the six datasets: stage each as Parquet in a common schema, validate, and commit atomically."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockflow.concurrency import run_concurrently
from stockflow.operators.conform import with_channel, with_measures
from stockflow.operators.schema import check_schema
from stockflow.plans.datasets import DATASETS, query_datasets
from stockflow.storage.stored_table import Snapshot, StoredTable

_KEY = ("sku", "channel", "to_channel", "month")
_MEASURES = ("qty", "amount")


class DuplicateKeyError(ValueError):
    """Raised when a dataset has multiple rows with the same key."""


def to_common_schema(df: DataFrame) -> DataFrame:
    """Conform a dataset to the common schema, adding missing channel columns as null and missing measures as 0.0."""
    return (
        df.transform(with_channel, "channel")
        .transform(with_channel, "to_channel")
        .transform(with_measures, _MEASURES)
        .select(*_KEY, *_MEASURES)
    )


def check_unique_key(df: DataFrame, key: tuple[str, ...], label: str) -> None:
    """Raise ``DuplicateKeyError`` with an example if the key is not unique. Nulls are treated as equal."""
    duplicate = df.groupBy(*key).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"{label}: repeated key {duplicate.asDict()}")


def publish(spark: SparkSession, as_of: date, path: str) -> DataFrame:
    """Overwrite the publication at ``path`` with the datasets as of a date, and read it back.

    The previous publication is unchanged if any dataset has a schema mismatch or duplicate keys, or if the job is
    interrupted. The sources must be registered (``register_sources``).
    """
    datasets = query_datasets(spark, as_of)
    publication = StoredTable(spark, path)
    for name, df in datasets.items():
        check_schema(df, StructType.fromDDL(DATASETS[name].schema), name)

    def stage_and_audit(name: str) -> Snapshot:
        df = to_common_schema(datasets[name]).select(lit(name).alias("dataset"), "*")
        staged = publication.stage(df, partition=name)
        check_unique_key(publication.rows_of(staged), DATASETS[name].key, name)
        return staged

    snapshots = run_concurrently(spark, stage_and_audit, datasets)
    partition_dirs = {
        name: snapshot.folders[name] for name, snapshot in zip(datasets, snapshots)
    }
    publication.publish(
        Snapshot(snapshots[0].schema, partition_dirs), {"as_of": as_of.isoformat()}
    )
    return read_publication(spark, path)


def read_publication(
    spark: SparkSession, path: str, names: Iterable[str] = tuple(DATASETS)
) -> DataFrame:
    """Read the named datasets (all by default) from a single published run, labelled by the ``dataset`` column."""
    return StoredTable(spark, path).read(names)
