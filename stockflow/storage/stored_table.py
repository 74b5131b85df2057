"""A Parquet table with atomic commits.

Overwriting Parquet in place loses data if the job fails midway, and cannot atomically record which
load was applied. Instead, every change is written to a new directory and becomes visible once a small JSON
commit file listing the active directories is created::

    table/data-<id>/part=2025-10-01/*.parquet
    table/_commits/00000007.json

A job that stops before committing leaves the table unchanged. Nothing is ever deleted, so concurrent readers are
unaffected; ``unused_folders`` lists what a retention job may remove. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, nullif, sqrt
from pyspark.sql.types import StructType

from stockflow.storage.folders import Folder

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"
_MAX_FOLDERS = 16

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """A manifest of written data: its schema, the directories of each partition, and the commit metadata."""

    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A transactional Parquet table stored at ``path``.

    ``partition_by`` is an expression with bounded cardinality, such as a month or a bucket. Writes rewrite
    only the affected partitions. Commit metadata (``notes``) holds JSON values committed atomically with the
    data and carried forward to later commits; jobs use it to track what they have applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._part = None if partition_by is None else _partition_name(partition_by)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._folder.has(_commit_name(1))

    @property
    def notes(self) -> CommitMetadata:
        """The metadata as of the latest commit."""
        return self._latest()[1].notes

    @property
    def partitions(self) -> list[str]:
        """The names of the partitions that hold committed rows."""
        return list(self._latest()[1].folders)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``. Later commits do not change the result."""
        version, snapshot = self._latest()
        if not version:
            raise FileNotFoundError(
                f"no table has been committed in {self._folder.path}"
            )
        return self.rows_of(snapshot, partitions)

    def rows_of(
        self, snapshot: Snapshot, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a staged or committed snapshot."""
        selected = (
            snapshot.folders
            if partitions is None
            else sorted(set(map(str, partitions)))
        )
        paths = [
            f"{self._folder.path}/{name}"
            for part in selected
            for name in snapshot.folders.get(part, ())
        ]
        schema = StructType.fromJson(snapshot.schema)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def stage(self, df: DataFrame, partition: str = _UNPARTITIONED) -> Snapshot:
        """Write ``df`` to a new directory without committing it, so that it can be validated first.

        If the table has no ``partition_by``, all rows go to the given ``partition``.
        """
        name = f"data-{uuid.uuid4().hex}"
        target = f"{self._folder.path}/{name}"
        if self._part is None:
            df.write.parquet(target)
            return Snapshot(df.schema.jsonValue(), {partition: [name]})
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        df.withColumn(_PARTITION_COLUMN, self._part).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(target)
        part_dirs = (
            entry
            for entry in self._folder.names(name)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        )
        folders = {
            unquote(entry.removeprefix(f"{_PARTITION_COLUMN}=")): [f"{name}/{entry}"]
            for entry in part_dirs
        }
        return Snapshot(df.schema.jsonValue(), folders)

    def publish(self, staged: Snapshot, metadata: CommitMetadata | None = None) -> None:
        """Commit a staged snapshot, replacing the entire contents of the table."""
        version, current = self._latest()
        self._commit(version, current, staged, current.folders, metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.publish(self.stage(df), metadata)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, (), metadata)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        version, current = self._latest()
        self._commit(version, current, self.stage(df), map(str, partitions), metadata)

    def partitions_touched_by(self, df: DataFrame) -> list[str]:
        """Return the existing partitions affected by ``df``, or all of them if any data is unpartitioned."""
        existing = self._latest()[1].folders
        if self._part is None or not existing or _UNPARTITIONED in existing:
            return list(existing)
        return [
            part
            for (part,) in df.select(self._part).distinct().collect()
            if part in existing
        ]

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``changes``, which must have the table's columns.

        ``merge_fn`` receives the union of the affected partitions and the changes, and returns the new contents of
        those partitions, so it can insert, update and delete. Finding the partitions requires a pass over
        ``changes``; if that is expensive, pass ``partitions`` computed from the upstream DataFrame instead.
        """
        version, current = self._latest()
        affected_partitions = (
            self.partitions_touched_by(changes) if partitions is None else partitions
        )
        union_df = (
            self.rows_of(current, affected_partitions).unionByName(changes)
            if affected_partitions
            else changes
        )
        self._commit(
            version,
            current,
            self.stage(merge_fn(union_df)),
            affected_partitions,
            metadata,
        )

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the newest directories of each partition fragmented by appends, applying ``merge_fn`` if given.

        To limit write amplification, an older directory is included only once the newer ones total half its size.
        """
        version, current = self._latest()
        retained, to_compact = dict(current.folders), {}
        for part, names in current.folders.items():
            if len(names) > _MAX_FOLDERS:
                sizes = [self._folder.size(name) for name in names]
                cutoff = min(
                    [
                        len(names) - 2,
                        *(
                            i
                            for i, size in enumerate(sizes)
                            if size <= 2 * sum(sizes[i + 1 :])
                        ),
                    ]
                )
                retained[part], to_compact[part] = names[:cutoff], names[cutoff:]
        if to_compact:
            df = self.rows_of(replace(current, folders=to_compact))
            staged = self.stage(df if merge_fn is None else merge_fn(df))
            self._commit(version, replace(current, folders=retained), staged, (), None)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit. They are safe to delete while no job writes."""
        active = {
            name for names in self._latest()[1].folders.values() for name in names
        }
        active_roots = {name.split("/")[0] for name in active}
        unused = []
        for name in self._folder.names():
            if not name.startswith("data-") or name in active:
                continue
            if name in active_roots:
                part_dirs = (
                    f"{name}/{entry}"
                    for entry in self._folder.names(name)
                    if entry.startswith(f"{_PARTITION_COLUMN}=")
                )
                unused += [part_dir for part_dir in part_dirs if part_dir not in active]
            else:
                unused.append(name)
        return [f"{self._folder.path}/{name}" for name in unused]

    def _latest(self) -> tuple[int, Snapshot]:
        # Versions are contiguous, so an exponential search finds the latest without listing the whole commit log.
        version, step = 0, 1
        while step:
            if self._folder.has(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return 0, Snapshot()
        return version, Snapshot(
            **json.loads(self._folder.read_text(_commit_name(version)))
        )

    def _commit(
        self,
        version: int,
        current: Snapshot,
        staged: Snapshot,
        to_drop: Iterable[str],
        metadata: CommitMetadata | None,
    ) -> None:
        dropped_partitions = set(to_drop)
        folders = {
            part: names
            for part, names in current.folders.items()
            if part not in dropped_partitions
        }
        if folders and _column_types(staged) != _column_types(current):
            raise ValueError(
                f"{self._folder.path} has {_column_types(current)}, not {_column_types(staged)}"
            )
        for part, names in staged.folders.items():
            folders[part] = folders.get(part, []) + names
        snapshot = Snapshot(
            staged.schema, folders, {**current.notes, **(metadata or {})}
        )
        self._folder.create_text(
            _commit_name(version + 1), json.dumps(asdict(snapshot))
        )


def _partition_name(value: Column) -> Column:
    """Cast to a partition name. Null and empty become ``none``, as Spark's default directory name matches neither."""
    return coalesce(nullif(value.cast("string"), lit("")), lit("none"))


def _commit_name(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _column_types(snapshot: Snapshot) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(snapshot.schema)
    }


def id_range_partition(column: str) -> Column:
    """Return a range partitioning expression for sequential IDs, so that each load affects few partitions.

    Ranges widen as IDs grow, which gives 4 partitions for a million IDs and about 4,000 for a trillion.
    Larger IDs wrap around into the same 4,096 partitions.
    """
    return floor(sqrt(F.abs(col(column).cast("double"))) / 256) % 4096
