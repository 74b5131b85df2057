"""Range-partition records into shards of roughly equal size using sampled splitters.

Each record gets a sort key with its group hash in the high bits and its id hash in the low bits. Splitters are the
quantiles of a size-weighted sample of keys. Exact statistics are then computed for the ranges between them, and
oversized ranges are resampled and split again. A shard consists of consecutive ranges, so it is numbered and written
by as many tasks as it has ranges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stockflow.functions.columns import ColumnOrName, as_column
from stockflow.storage.workspace import materialize

_ID_BITS = 23
_SAMPLES_PER_SUBRANGE = 16
_SUBRANGES_PER_SPLIT = 32


def assign_shards(
    records: DataFrame,
    n_shards: int,
    size: ColumnOrName,
    group: ColumnOrName = "text",
    id_col: str = "doc_id",
    tolerance: float = 0.001,
    max_group_fraction: float = 0.02,
    range_rows: int = 2_000_000,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` columns. Slots are contiguous within each shard.

    Records in the same ``group`` are adjacent. They share a shard unless their total size exceeds both the largest
    record and ``max_group_fraction`` times the mean shard size. A shard's total ``size`` differs from the mean by at
    most ``tolerance`` times the mean, or by the size of the record or unsplit group at its boundary if that is larger.
    No task numbers much more than ``range_rows`` records from a single range.

    No rows are dropped: duplicates get consecutive slots, a null group or id is treated as a regular value, and a size
    that is null or below 1 counts as 1. The result does not depend on how the input is partitioned.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    group_bits = shiftleft(shiftrightunsigned(xxhash64(group), _ID_BITS + 1), _ID_BITS)
    sort_key = group_bits + pmod(xxhash64(id_col), lit(1 << _ID_BITS))
    weight = greatest(as_column(size).cast("bigint"), lit(1))
    keys = materialize(
        records.select(sort_key.alias("key"), weight.alias("size")), "shard-keys"
    )

    splitters = np.zeros(1, np.int64)
    for attempt in count():
        ranges = _collect_range_stats(keys, splitters)
        subrange_counts = _count_required_subranges(
            ranges, n_shards, tolerance, max_group_fraction, range_rows
        )
        if not any(subrange_counts):
            break
        splitters = np.union1d(
            splitters, _sample_splitters(keys, ranges, subrange_counts, attempt)
        )

    lookup_placement = _build_range_lookup(
        [stats.low for stats in ranges],
        _plan_shard_layout(ranges, n_shards),
        "shard INT, first_slot BIGINT",
    )
    assigned_df = records.select(
        struct("*").alias("record"), sort_key.alias("key")
    ).withColumn("place", lookup_placement("key"))
    range_window = Window.partitionBy("place").orderBy("key", col("record")[id_col])
    slot = col("place.first_slot") + row_number().over(range_window) - 1
    output_record = (
        col("record")
        .withField("shard", col("place.shard"))
        .withField("slot", col("slot"))
    )
    return (
        assigned_df.withColumn("slot", slot)
        .select(output_record.alias("record"))
        .select("record.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by ``shard``. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))


def _build_range_lookup(
    starts: list[int] | np.ndarray, values: pa.Array, return_type: str
) -> Callable[[str], Column]:
    """Build a UDF that maps each key to the value of its range, given the lower bounds in ``starts``."""
    starts = np.asarray(starts, np.int64)

    @arrow_udf(return_type)
    def lookup_range_value(keys: pa.Array) -> pa.Array:
        return values.take(np.searchsorted(starts, keys.to_numpy(), side="right") - 1)

    return lookup_range_value


def _collect_range_stats(keys: DataFrame, splitters: np.ndarray) -> list[Row]:
    """Collect one row of statistics per non-empty range, in key order."""
    stats_df = keys.groupBy(
        _build_range_lookup(splitters, pa.array(splitters), "BIGINT")("key").alias(
            "start"
        )
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    return sorted(stats_df.collect())


def _is_single_group(stats: Row) -> bool:
    return stats.low >> _ID_BITS == stats.high >> _ID_BITS


def _count_required_subranges(
    ranges: list[Row],
    n_shards: int,
    tolerance: float,
    max_group_fraction: float,
    range_rows: int,
) -> list[int]:
    """Return each range's subrange count: 0 unless it has too many rows, or is oversized and spans a shard boundary."""
    total_size = sum(stats.size for stats in ranges)
    max_range_size = tolerance * total_size / n_shards
    max_group_size = max(
        [
            max_group_fraction * total_size / n_shards,
            *(stats.largest for stats in ranges),
        ]
    )
    subrange_counts, offset = [], 0
    for stats in ranges:
        n_boundaries = (
            (offset + stats.size) * n_shards - 1
        ) // total_size - offset * n_shards // total_size
        is_oversized = stats.size > (
            max_group_size if _is_single_group(stats) else max_range_size
        )
        row_limit_subranges = (
            4 * stats.rows // range_rows if stats.rows > range_rows else 0
        )
        subrange_counts.append(
            max(_SUBRANGES_PER_SPLIT * n_boundaries * is_oversized, row_limit_subranges)
            if stats.low < stats.high
            else 0
        )
        offset += stats.size
    return subrange_counts


def _sample_splitters(
    keys: DataFrame, ranges: list[Row], subrange_counts: list[int], seed: int
) -> np.ndarray:
    """Return new splitters at the weighted quantiles of a sample whose size depends only on ``subrange_counts``."""
    lower_bounds = np.array([stats.low for stats in ranges])
    rates = [
        _SAMPLES_PER_SUBRANGE * n_subranges / stats.size
        for stats, n_subranges in zip(ranges, subrange_counts)
    ]
    sample_prob = col("size") * _build_range_lookup(
        lower_bounds, pa.array(rates), "DOUBLE"
    )("key")
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / float(1 << 53)
    sample = sorted(keys.filter(uniform_hash < sample_prob).distinct().collect())

    # Always split at a range's last key to guarantee progress, even with a poor sample.
    split_keys_by_range = {
        i: [stats.high] for i, stats in enumerate(ranges) if subrange_counts[i]
    }
    for i, sampled_rows in groupby(
        sample, lambda row: np.searchsorted(lower_bounds, row.key, side="right") - 1
    ):
        sampled_keys, sizes = np.array(list(sampled_rows)).T
        cum_weights = np.cumsum(np.maximum(sizes, 1 / rates[i]))
        split_keys_by_range[i].extend(
            sampled_keys[
                np.searchsorted(
                    cum_weights,
                    cum_weights[-1]
                    * np.arange(1, subrange_counts[i])
                    / subrange_counts[i],
                )
            ]
        )

    splitters = []
    for i, split_keys in split_keys_by_range.items():
        # Splitting on both sides of a group keeps it intact and isolates a skewed group in its own range.
        starts = np.array(split_keys) >> _ID_BITS << _ID_BITS
        ends = starts[starts < ranges[i].high >> _ID_BITS << _ID_BITS] + (1 << _ID_BITS)
        splitters.extend(
            [split_keys] if _is_single_group(ranges[i]) else [starts, ends]
        )
    return np.concatenate(splitters)


def _plan_shard_layout(ranges: list[Row], n_shards: int) -> pa.Array:
    """Return each range's shard, chosen by its midpoint in cumulative size, and the slot of its first record."""
    total_size = sum(stats.size for stats in ranges)
    placements = []
    rows_per_shard = Counter()
    offset = 0
    for stats in ranges:
        shard = (2 * offset + stats.size) * n_shards // (2 * total_size)
        placements.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += stats.rows
        offset += stats.size
    return pa.array(
        placements, pa.struct({"shard": pa.int32(), "first_slot": pa.int64()})
    )
