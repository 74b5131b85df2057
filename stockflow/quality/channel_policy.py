"""Audit a channel policy's impact on the data before applying it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy, channel_key
from stockflow.functions.numbers import total
from stockflow.operators.channels import passes_allow_list, passes_deny_list
from stockflow.operators.conform import with_channel
from stockflow.operators.rows import once, union_by_name


def audit_channel_spellings(
    sources: Mapping[str, DataFrame], policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each raw channel value per source, with its share of rows and its classification under the policy."""
    channel_counts = (
        union_by_name(
            *(
                with_channel(df).select(lit(name).alias("source"), "channel")
                for name, df in sources.items()
            )
        )
        .groupBy("source", "channel")
        .agg(count("*").alias("n_rows"))
    )
    source_totals = channel_counts.groupBy("source").agg(
        F.sum("n_rows").alias("source_rows")
    )
    classification = (
        when(col("channel").isNull(), "missing")
        .when(policy.allows(), "allowed")
        .when(policy.excludes(), "excluded")
        .otherwise("unlisted")
    )
    return channel_counts.join(broadcast(source_totals), "source").select(
        "source",
        "channel",
        channel_key().alias("channel_key"),
        classification.alias("verdict"),
        "n_rows",
        (col("n_rows") / col("source_rows")).alias("row_share"),
    )


def compute_policy_impact(
    df: DataFrame, row_id: str, policies: Mapping[str, ChannelPolicy]
) -> DataFrame:
    """Count the rows and units each policy would retain under three filter modes, in a single scan.

    ``deny`` and ``allow`` are the two channel filters. ``ensure_then_allow`` first adds a null channel column if it is
    missing. The allow list then drops every row, which shows why cleaning filters before adding the column.
    """
    conformed_df = with_channel(df)
    metrics = [
        struct(
            lit(name).alias("policy"),
            lit(mode).alias("mode"),
            total("n_rows", where=predicate).alias("n_kept"),
            total("n_rows", where=~predicate).alias("n_dropped"),
            total("qty", where=predicate).alias("kept_qty"),
        )
        for name, policy in policies.items()
        for mode, predicate in (
            ("deny", passes_deny_list(df, policy)),
            ("allow", passes_allow_list(df, policy)),
            ("ensure_then_allow", passes_allow_list(conformed_df, policy)),
        )
    ]
    return (
        once(conformed_df, row_id, "channel", "qty")
        .groupBy("channel")
        .agg(count("*").alias("n_rows"), F.sum("qty").alias("qty"))
        .agg(array(*metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )
