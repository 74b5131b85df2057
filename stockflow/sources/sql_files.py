"""Run SQL files with named parameters whose types are inferred from their values."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Params = Mapping[str, object]
# A local path or a package resource, which may be zipped when it is shipped to a cluster.
SqlFile = str | Path | Traversable

_DATE_PATTERN = re.compile("....-..-..", re.DOTALL)


def coerce_params(params: Params | None) -> dict[str, date | float | str]:
    """Coerce parameter values to the types used for binding.

    Strings formatted like ``2025-10-28`` become DATE, or raise ``ValueError`` if invalid. Integers, floats and booleans
    become DOUBLE. None is left unbound, so a query that references it fails. Anything else becomes a STRING.
    """
    return {
        name: _coerce_param(name, value)
        for name, value in (params or {}).items()
        if value is not None
    }


def _coerce_param(name: str, value: object) -> date | float | str:
    match value:
        case int() | float():
            return float(value)
        case str() if _DATE_PATTERN.fullmatch(value):
            try:
                return date.fromisoformat(value)
            except ValueError as error:
                raise ValueError(
                    f"parameter {name!r} is shaped like a date, but {value!r} is not one"
                ) from error
        case _:
            return str(value)


def read_sql(path: SqlFile) -> str:
    """Read a UTF-8 SQL file, stripping the byte-order mark that some editors add and Spark rejects."""
    return (
        (Path(path) if isinstance(path, str) else path).read_bytes().decode("utf-8-sig")
    )


def run_sql(spark: SparkSession, query: str, params: Params | None = None) -> DataFrame:
    """Run a Spark SQL query unchanged. Values for ``:name`` markers are bound as parameters, never interpolated."""
    return spark.sql(query, args=coerce_params(params))


def run_sql_file(
    spark: SparkSession, path: SqlFile, params: Params | None = None
) -> DataFrame:
    """Run the query in a SQL file. File and query errors propagate to the caller."""
    return run_sql(spark, read_sql(path), params)
