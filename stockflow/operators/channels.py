"""Filter rows by channel policy. Channel values are unchanged; a table without a channel column is not filtered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.schema import find_field, values_of


def passes_allow_list(
    table: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY, column: str = "channel"
) -> Column:
    """Return the predicate that is true for rows retained by ``keep_allowed``."""
    field = find_field(table, column)
    return (
        lit(True) if field is None else policy.allows(values_of(field).cast("string"))
    )


def passes_deny_list(
    table: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY, column: str = "channel"
) -> Column:
    """Return the predicate that is true for rows retained by ``drop_excluded``."""
    field = find_field(table, column)
    return (
        lit(True)
        if field is None
        else ~policy.excludes(values_of(field).cast("string"))
    )


def keep_allowed(
    table: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY, column: str = "channel"
) -> DataFrame:
    """Keep the rows whose channel is on the allow list. Null and unknown channels are dropped."""
    return table.filter(passes_allow_list(table, policy, column))


def drop_excluded(
    table: DataFrame, policy: ChannelPolicy = DEFAULT_POLICY, column: str = "channel"
) -> DataFrame:
    """Drop the rows whose channel is on the deny list. Null and unknown channels are kept."""
    return table.filter(passes_deny_list(table, policy, column))
