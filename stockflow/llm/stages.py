"""Run corpus pipeline stages in sequence, checkpointing each so that a long run can resume after an interruption."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.sources.tables import read_with_inferred_schema
from stockflow.storage.folders import Folder
from stockflow.storage.workspace import new_scratch_path

# A stage takes the Spark session, the previous stage's output documents, and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Run the ``documents`` table in ``data_dir`` through named stages, checkpointing each output as Parquet.

    A stage is complete once a manifest next to its output records the output folder and row count. If the last run in
    ``checkpoint_dir`` with the same stage names and ``data_dir`` was interrupted, its completed stages are skipped.
    After a completed run, the next starts from scratch. ``checkpoint_dir`` defaults to a new folder under
    ``spark.checkpoint.dir``. Nothing is deleted, and concurrent runs must not share a ``checkpoint_dir``.
    """
    if not stages:
        raise ValueError("there must be at least one stage")
    stage_ids = [f"{number}-{name}" for number, (name, _) in enumerate(stages, 1)]
    run_folder = _resolve_run_folder(
        spark, checkpoint_dir or new_scratch_path(spark, "corpus"), data_dir, stage_ids
    )
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    for stage_id, (_, stage) in zip(stage_ids, stages):
        if not run_folder.has(f"{stage_id}.json"):
            _commit(stage(spark, docs, data_dir), run_folder, stage_id)
        manifest = json.loads(run_folder.read_text(f"{stage_id}.json"))
        output_path = f"{run_folder.path}/{manifest['folder']}"
        _log.info("%s kept %d documents in %s", stage_id, manifest["rows"], output_path)
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            output_path
        )
    return docs


def _resolve_run_folder(
    spark: SparkSession, checkpoint_dir: str, data_dir: str, stage_ids: Sequence[str]
) -> Folder:
    job_id = hashlib.sha256(
        json.dumps([str(data_dir), *stage_ids]).encode()
    ).hexdigest()[:16]
    run_folders = (
        Folder(spark, f"{checkpoint_dir}/{job_id}/run-{number}") for number in count(1)
    )
    return next(
        run_folder
        for run_folder in run_folders
        if not run_folder.has(f"{stage_ids[-1]}.json")
    )


def _commit(docs: DataFrame, run_folder: Folder, stage_id: str) -> None:
    output_folder = f"{stage_id}-{uuid.uuid4().hex}"
    observation = Observation()
    docs.observe(observation, F.count("*").alias("rows")).write.parquet(
        f"{run_folder.path}/{output_folder}"
    )
    manifest = {
        "folder": output_folder,
        "rows": observation.get["rows"],
        "schema": docs.schema.jsonValue(),
    }
    run_folder.create_text(f"{stage_id}.json", json.dumps(manifest))
