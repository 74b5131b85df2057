"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, crc32, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Inlined in a lambda, it would run once per element."""
    return transform(array(value), lambda x: func(x))[0]


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, is divisible by ``num_folds``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)
