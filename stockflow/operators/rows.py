"""Row-level operators: deduplication, latest-record selection, unions across schemas and expensive derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, inline, struct

from stockflow.functions.columns import ColumnOrName
from stockflow.operators.spread import spread


def once(table: DataFrame, row_id: str, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns, removing duplicate rows delivered with the same ``row_id``.

    Only these columns and the ID are shuffled. Partitioning by ID avoids skew from hot SKUs, and the partition count
    scales with the input size. All duplicates of a row reach the same task, which keeps only one in memory.
    """
    selected_df = table.select(col(row_id).alias("_row_id"), *columns)
    return spread(selected_df, ["_row_id"]).distinct().drop("_row_id")


def get_first_per_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Each task shuffles only its top-ranked row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        table.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def get_earliest_per_key(
    table: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, ordered by the ``by`` columns."""
    return get_first_per_key(table, keys, [asc(name) for name in by])


def latest(table: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by the ``by`` columns."""
    return get_first_per_key(table, keys, [desc(name) for name in by])


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Aggregating the union replaces a full outer join with a single shuffle, and pre-aggregates hot keys map-side.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def with_costly_columns(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns whose expressions are evaluated only once per row.

    With ``withColumns``, predicate pushdown copies an expression into every downstream filter on its column, so text
    would be parsed repeatedly. Wrapping the expressions in a generator prevents this.
    """
    return table.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
