"""Validate the movement tables before a load: fail on a schema mismatch, count errors and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockflow.concurrency import run_concurrently
from stockflow.functions.columns import known
from stockflow.functions.numbers import total
from stockflow.operators.lookup import lookup
from stockflow.operators.rows import union_by_name
from stockflow.operators.schema import check_schema
from stockflow.sources.tables import MOVEMENT_COLUMNS, SCHEMAS
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import materialize

VALIDATION_ERRORS = ("null_sku", "unlisted_sku", "null_date", "null_measure")

# Unlisted SKUs are broadcast as hash bucket IDs, which caps the broadcast at this many values.
_SKU_BUCKETS = 1 << 22


def validate_sources(
    sources: Mapping[str, DataFrame], catalog: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Return one row of validation counts per source, where ``n_rows = n_repeats + n_rejected + n_accepted``.

    Each source's invalid rows overwrite its table in ``quarantine_dir``. Errors are counted from that table, so the
    summary is always consistent with it.
    """
    spark = catalog.sparkSession
    for name, df in sources.items():
        check_schema(df, StructType.fromDDL(SCHEMAS[name]), name)

    def validate_source(name: str) -> DataFrame:
        StoredTable(spark, f"{quarantine_dir}/{name}").replace(
            find_invalid_rows(name, sources[name], catalog)
        )
        return _summarize_validation(
            name, sources[name], read_quarantine(spark, quarantine_dir, name)
        )

    return union_by_name(*run_concurrently(spark, validate_source, sources))


def read_quarantine(
    spark: SparkSession, quarantine_dir: str, table_name: str
) -> DataFrame:
    """Read the rows of a source table that were rejected by the latest validation run."""
    return StoredTable(spark, f"{quarantine_dir}/{table_name}").read()


def find_invalid_rows(table_name: str, df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct invalid rows of a movement table, with all columns and their errors listed in ``faults``.

    Valid rows are filtered out during the scan, so their wide columns are not shuffled. Only rows with a null, or
    whose SKU shares a hash bucket with an unlisted SKU, are looked up in the catalog.
    """
    columns = MOVEMENT_COLUMNS[table_name]
    error_conditions = {
        "null_sku": col("sku").isNull(),
        "unlisted_sku": col("sku").isNotNull() & col("listed").isNull(),
        "null_date": col(columns.date).isNull(),
        "null_measure": col(columns.measure).isNull(),
    }
    errors = array_compact(
        array(*(when(error_conditions[error], error) for error in VALIDATION_ERRORS))
    )
    listed_skus = catalog.select("sku", lit(True).alias("listed"))
    bucket = pmod(xxhash64("sku"), lit(_SKU_BUCKETS))
    unlisted_skus = (
        df.select("sku")
        .distinct()
        .join(listed_skus, "sku", "left")
        .filter(col("listed").isNull())
    )
    candidates = (
        df.join(
            broadcast(unlisted_skus.select(bucket.alias("bucket")).distinct()),
            bucket == col("bucket"),
            "left",
        )
        .filter(known("bucket") | ~known("sku", columns.date, columns.measure))
        .distinct()
    )
    joined = lookup(
        materialize(candidates, "suspect-rows"), listed_skus, "sku", [columns.row_id]
    )
    return joined.filter(greatest(*error_conditions.values())).select(
        *df.columns, errors.alias("faults")
    )


def _summarize_validation(
    table_name: str, df: DataFrame, rejected: DataFrame
) -> DataFrame:
    counts_by_id = df.groupBy(MOVEMENT_COLUMNS[table_name].row_id).agg(
        count("*").alias("copies")
    )
    n_distinct = count("copies")
    n_rejected = count("faults")
    return union_by_name(
        counts_by_id.select("copies"), rejected.select("faults")
    ).select(
        lit(table_name).alias("source"),
        total("copies").alias("n_rows"),
        (total("copies") - n_distinct).alias("n_repeats"),
        *(_count_errors(error) for error in VALIDATION_ERRORS),
        n_rejected.alias("n_rejected"),
        (n_distinct - n_rejected).alias("n_accepted"),
    )


def _count_errors(error: str) -> Column:
    return count_if(array_contains("faults", error)).alias(f"n_{error}")
