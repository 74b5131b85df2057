"""End-to-end cleaning pipeline for a raw table keyed by SKU, channel and month."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.channels import keep_allowed
from stockflow.operators.conform import with_channel, with_measures, with_month_start
from stockflow.operators.ordering import MONTHLY_KEY, with_row_index


def clean_table(
    table: DataFrame,
    measures: Sequence[str],
    *,
    month_from: str = "month",
    policy: ChannelPolicy = DEFAULT_POLICY,
    channel_filter: Callable[[DataFrame, ChannelPolicy], DataFrame] = keep_allowed,
    keys: Sequence[str] = MONTHLY_KEY,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Filter channels, conform the channel, month and measures, then sort and number the rows.

    ``channel_filter`` is ``keep_allowed`` or ``drop_excluded``. It runs first because a missing channel column is
    later added as null, which would make the allow list drop every row.
    """
    return (
        table.transform(channel_filter, policy)
        .transform(with_channel)
        .transform(with_month_start, month_from)
        .transform(with_measures, measures)
        .transform(with_row_index, keys, ties)
    )
