"""Scale the partition count with the input size to keep per-task memory bounded.

Adaptive query execution coalesces shuffle partitions by compressed size and gives each branch of a union only a share
of the cores. Narrow rows take 10 to 20 times their compressed size in a hash table, so one task can need gigabytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target source file bytes per task: about half a million stock movements.
_TASK_BYTES = 8 << 20
# Sentinel that a source reports when its size is unknown.
_UNKNOWN_BYTES = 2**63 - 1


def spread(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, so that an aggregation or window on those keys needs no additional shuffle.

    The table is returned unchanged if its files fit in one task or it is not file-backed. Triggers no Spark job.
    """
    return co_partition([table], keys)[0]


def co_partition(tables: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Co-partition tables as in ``spread``, based on their combined size. Their union preserves the partitioning."""
    num_partitions = math.ceil(sum(map(_get_source_size_bytes, tables)) / _TASK_BYTES)
    if num_partitions <= 1:
        return list(tables)
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    return [
        table.repartition(max(num_partitions, parallelism), *keys) for table in tables
    ]


def _get_source_size_bytes(table: DataFrame) -> int:
    """Return the total size of a table's source files, using Spark's existing file listing."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
