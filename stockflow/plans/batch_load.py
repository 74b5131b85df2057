"""Main batch load: run a manifest of SQL files in order for one as-of date and persist each result by name.

Each dataset is materialized immediately, so a bad query fails at its own entry rather than downstream, and an
interrupted batch can resume in the same directory. Once a batch completes, the next one recomputes every dataset.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stockflow.operators.rows import union_by_name
from stockflow.plans.datasets import MANIFEST
from stockflow.sources.sql_files import (
    Params,
    SqlFile,
    read_sql,
    run_sql,
    coerce_params,
)
from stockflow.storage.folders import Folder
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import new_scratch_path

log = logging.getLogger(__name__)

Manifest = Mapping[str, SqlFile]

LOADED = "loaded"
REUSED = "kept"
FAILED = "failed"
NOT_RUN = "not_run"

# Subdirectory of the store that holds one marker file per completed batch.
_FINISHED_MARKER = "_finished"


@dataclass(frozen=True)
class BatchResult:
    """Result of a batch run: the status of each manifest entry, the completed datasets and any error."""

    spark: SparkSession
    manifest: Manifest
    statuses: Mapping[str, str]
    datasets: Mapping[str, DataFrame]
    error: Exception | None = None

    def report(self) -> DataFrame:
        """Return each entry's load order, name, file, status, and row and column counts (null if not stored)."""
        return union_by_name(
            *(
                self._report_row(load_order, name)
                for load_order, name in enumerate(self.manifest, start=1)
            )
        )

    def _report_row(self, load_order: int, name: str) -> DataFrame:
        df = self.datasets.get(name)
        is_stored = df is not None
        return (df if is_stored else self.spark.range(1)).select(
            lit(load_order).alias("load_order"),
            lit(name).alias("dataset"),
            lit(Path(str(self.manifest[name])).name).alias("file_name"),
            lit(self.statuses[name]).alias("status"),
            (count("*") if is_stored else lit(None)).cast("bigint").alias("n_rows"),
            lit(len(df.columns) if is_stored else None).cast("int").alias("n_cols"),
        )


def attempt_batch(
    spark: SparkSession,
    manifest: Manifest = MANIFEST,
    as_of: date | None = None,
    *,
    params: Params | None = None,
    store: str | None = None,
    inputs: str = "",
) -> BatchResult:
    """Load manifest entries in order, stopping at the first failure and returning its error in the result.

    ``as_of`` is bound as ``:today`` along with any other ``params``; it defaults to the local date, read once. Each
    dataset is written under ``store`` and registered as a temporary view. A dataset from an incomplete batch is reused
    if its SQL text, parameters and ``inputs`` are unchanged. ``inputs`` is a free-form string that identifies any other
    dependencies of the results, such as the data directory and the channel policy.
    """
    if not manifest:
        raise ValueError("the manifest names no dataset")
    if "today" in (params or {}):
        raise ValueError("the parameter 'today' is set through as_of")
    params = {**(params or {}), "today": (as_of or date.today()).isoformat()}
    folder = Folder(spark, store or new_scratch_path(spark, "batch"))
    batch_number = 1 + sum(name.isdigit() for name in folder.names(_FINISHED_MARKER))
    statuses = dict.fromkeys(manifest, NOT_RUN)
    datasets: dict[str, DataFrame] = {}
    error = None
    for name, path in manifest.items():
        table = StoredTable(spark, f"{folder.path}/{name}")
        try:
            statuses[name] = _load_entry(
                spark, path, params, inputs, batch_number, table
            )
        except Exception as exc:
            log.error("dataset %s failed in %s: %s", name, path, exc)
            statuses[name], error = FAILED, exc
            break
        log.info("dataset %s %s from %s", name, statuses[name], path)
        datasets[name] = table.read()
    if error is None:
        folder.create_text(f"{_FINISHED_MARKER}/{batch_number}", params["today"])
    # Register views last, so that a dataset cannot shadow a source of the same name that a later entry reads.
    for name, df in datasets.items():
        df.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
    return BatchResult(spark, manifest, statuses, datasets, error)


def load_batch(
    spark: SparkSession,
    manifest: Manifest = MANIFEST,
    as_of: date | None = None,
    *,
    params: Params | None = None,
    store: str | None = None,
    inputs: str = "",
) -> BatchResult:
    """Run ``attempt_batch`` and re-raise the error if an entry fails."""
    result = attempt_batch(
        spark, manifest, as_of, params=params, store=store, inputs=inputs
    )
    if result.error is not None:
        raise result.error
    return result


def _load_entry(
    spark: SparkSession,
    path: SqlFile,
    params: Params,
    inputs: str,
    batch_number: int,
    table: StoredTable,
) -> str:
    sql_text = read_sql(path)
    fingerprint = {
        "sql_sha256": hashlib.sha256(sql_text.encode("utf-8")).hexdigest(),
        "params": {name: repr(value) for name, value in coerce_params(params).items()},
        "inputs": inputs,
        "batch": batch_number,
    }
    if table.notes.get("recipe") == fingerprint:
        return REUSED
    table.replace(run_sql(spark, sql_text, params), {"recipe": fingerprint})
    return LOADED
