"""Join helpers that avoid shuffling the corpus when a broadcast is safe, and prevent skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, max_by, struct

from stockflow.storage.workspace import materialize

# Broadcast row limit for tables with a few numeric columns: tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000

# A key is hot if it holds more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000
# Keys with at most this many rows cannot overload a task, so they are never hot, however small the table is.
_SKEW_ROW_THRESHOLD = 100


def stored(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` in the shared workspace and return the reloaded DataFrame and its row count."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("rows")), purpose
    )
    return materialized_df, observation.get["rows"]


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``rows``, an upper bound on its row count, is within the limit.

    Otherwise hint a shuffle hash join, which still avoids sorting the wide side of the join.
    """
    return table.hint("broadcast" if rows <= BROADCAST_ROWS else "shuffle_hash")


def skew_aware_join(
    rows: DataFrame,
    row_count: int,
    lookup_df: DataFrame,
    size: int,
    keys: Sequence[str],
) -> DataFrame:
    """Inner join ``rows``, which has ``row_count`` rows, to a lookup table with one row per join key.

    Column ``n`` of ``lookup_df`` holds each key's count in ``rows``. The lookup table is broadcast if its ``size``,
    measured in narrow rows, is within the limit. Otherwise only the hot keys are broadcast, so their rows are not
    shuffled, and the remaining keys use a shuffle join.
    """
    keys = list(keys)
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), keys)
    is_hot = col("n") > max(row_count // _MAX_HOT_KEYS, _SKEW_ROW_THRESHOLD)
    hot_keys_df = lookup_df.filter(is_hot)
    non_skewed_df = rows.join(
        broadcast(hot_keys_df.select(*keys)), keys, "left_anti"
    ).join(lookup_df.filter(~is_hot), keys)
    return rows.join(broadcast(hot_keys_df), keys).unionByName(non_skewed_df)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row with the greatest ``order_col`` per id.

    Only the id column and the rows with duplicate ids are shuffled to find them.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_ids_df, num_duplicate_ids = stored(
        rows.select(key).groupBy(key).count().filter("count > 1").select(key),
        "repeated-ids",
    )
    if not num_duplicate_ids:
        return rows
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df, num_duplicate_ids)
    max_row = max_by(struct("*"), struct(order_col)).alias("row")
    deduplicated_df = (
        rows.join(duplicate_ids_df, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return without(rows, duplicate_ids_df, key).unionByName(deduplicated_df)


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Anti join ``rows`` against ``ids`` on ``key``, preserving column order."""
    return rows.join(ids, rows[key] == ids[key], "left_anti")
