"""Apply a transformation to a table repeatedly until it converges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from stockflow.storage.workspace import materialize


def iterate_until_convergence(
    table: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unfinished: Column | None = None,
) -> tuple[DataFrame, int]:
    """Apply ``step`` until the count of ``unfinished`` rows (all rows by default) reaches zero or stops changing.

    Returns the final table and the number of iterations that made progress. Each result is materialized to shared
    storage, which truncates the lineage and limits recomputation after an executor failure to the current iteration.
    """

    def count_unfinished(df: DataFrame) -> int:
        return (df if unfinished is None else df.filter(unfinished)).count()

    iterations, remaining = 0, count_unfinished(table)
    while remaining:
        table = materialize(step(table), "step")
        previous_remaining = remaining
        remaining = count_unfinished(table)
        if remaining == previous_remaining:
            break
        iterations += 1
    return table, iterations
