"""Skew-aware dimension joins for fact rows that cannot be pre-aggregated."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

# Size limit for broadcasting a dimension, measured as JSON. Each row counts as at least eight bytes.
_BROADCAST_THRESHOLD_BYTES = 16 << 20
# A key with less than 1 / _MAX_HOT_KEYS of the rows is never salted, regardless of the partition count.
_MAX_HOT_KEYS = 1000

# Maps each hot key, including null, to its number of salt buckets.
HotKeys = Mapping[object, int]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join ``facts`` on ``key`` to a ``dimension``, which has one or a few rows per key.

    A dimension whose measured size is small is broadcast, unless the session disables broadcasts. Otherwise only hot
    keys are salted, and only their dimension rows are replicated. In a loop, call ``find_hot_keys`` once and pass the
    result as ``hot`` to avoid triggering jobs here. The salt hashes ``row_id`` and the input partition ID, so
    duplicate rows are distributed too.
    """
    if hot is None:
        if _fits_broadcast(dimension):
            return facts.join(broadcast(dimension), key, "left")
        hot = find_hot_keys(facts, key)
    if not hot:
        return facts.join(dimension, key, "left")
    n_salts = coalesce(
        *(when(col(key).eqNullSafe(value), count) for value, count in hot.items()),
        lit(1),
    )
    return (
        facts.withColumn("_salt", pmod(F.hash(*row_id, spark_partition_id()), n_salts))
        .join(
            dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
            [key, "_salt"],
            "left",
        )
        .drop("_salt")
    )


def find_hot_keys(facts: DataFrame, key: str) -> HotKeys:
    """Find keys larger than an average shuffle partition, assigning two salt buckets per partition's worth of rows."""
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = facts.groupBy(key).agg(F.count("*").alias("_rows"))
    key_shares = key_counts.select(
        key, (col("_rows") / key_counts.agg(F.sum("_rows")).scalar()).alias("_share")
    )
    hot_key_shares = key_shares.filter(
        col("_share") * min(n_partitions, _MAX_HOT_KEYS) > 1
    ).collect()
    return {
        value: math.ceil(2 * share * n_partitions) for value, share in hot_key_shares
    }


def _fits_broadcast(table: DataFrame) -> bool:
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_sizes = table.select(
        greatest(octet_length(to_json(struct("*"))), lit(8)).alias("size")
    )
    return (
        row_sizes.limit(_BROADCAST_THRESHOLD_BYTES // 8).agg(F.sum("size")).first()[0]
        or 0
    ) < _BROADCAST_THRESHOLD_BYTES
