from __future__ import annotations

import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow import (
    DEFAULT_POLICY,
    ChannelPolicy,
    clean_table,
    drop_excluded,
    keep_allowed,
    with_channel,
)
from stockflow.functions.channels import WHITESPACE, channel_key
from stockflow.operators.queries import allow_channels
from tests.support import collect_column, day, make_df, rows, source

ALLOWED = [
    "online",
    " Retail ",
    "WHOLESALE",
    "\tonline\r\n",
    "online",
    "\x1fretail\xa0",
]
EXCLUDED = ["others", "\u3000Others\t"]
UNLISTED = [
    "marketplace",
    "other",
    "others.",
    "on line",
    "online\u200b",
    "ＯＮＬＩＮＥ",
    "",
    None,
]


@pytest.fixture
def table(spark):
    return make_df(spark, "channel STRING", *zip(ALLOWED + EXCLUDED + UNLISTED))


def test_allowlist_preserves_original_values_and_duplicates(table):
    assert collect_column(keep_allowed(table), "channel") == ALLOWED
    assert collect_column(keep_allowed(keep_allowed(table)), "channel") == ALLOWED


def test_denylist_keeps_null_and_unknown_channels(table):
    assert collect_column(drop_excluded(table), "channel") == ALLOWED + UNLISTED
    assert (
        collect_column(drop_excluded(drop_excluded(table)), "channel")
        == ALLOWED + UNLISTED
    )


def test_policy_supports_extended_and_empty_lists(table):
    policy = DEFAULT_POLICY.extended(allow=[" Marketplace"], exclude=["OTHER"])
    assert collect_column(keep_allowed(table, policy), "channel") == [
        *ALLOWED,
        "marketplace",
    ]
    assert "other" not in collect_column(drop_excluded(table, policy), "channel")
    assert keep_allowed(table, ChannelPolicy([], [])).isEmpty()
    assert rows(drop_excluded(table, ChannelPolicy([], []))) == rows(table)


def test_policy_rejects_bare_string_as_channel_list():
    with pytest.raises(TypeError):
        DEFAULT_POLICY.extended(exclude="staff")


def test_filters_are_noops_until_channel_column_is_added(spark):
    df = make_df(spark, "sku STRING", ["A"], [None])
    assert rows(keep_allowed(df)) == rows(drop_excluded(df)) == rows(df)
    assert keep_allowed(with_channel(df)).isEmpty()


def test_allow_channels_query_keeps_all_rows_when_channel_column_is_missing(
    spark, tmp_path
):
    source(spark, "shipment_lines", {"sku": "A"}).drop("channel").write.parquet(
        f"{tmp_path}/shipment_lines.parquet"
    )
    assert rows(allow_channels(spark, str(tmp_path))) == [(1, None, "A", None, None)]


def test_clean_table_keeps_all_rows_when_channel_column_is_missing(spark):
    df = make_df(
        spark,
        "sku STRING, month STRING, qty STRING",
        ("B", "junk", "1d"),
        ("A", "2025/3/9", " 2 "),
    )
    cleaned = clean_table(df, ["qty", "returns"])
    assert cleaned.columns == ["row_index", "sku", "month", "qty", "channel", "returns"]
    assert rows(cleaned) == [
        (0, "A", day("2025-03-01"), 2.0, None, 0.0),
        (1, "B", None, None, None, 0.0),
    ]


def test_clean_table_accepts_custom_filter_and_keys(spark):
    df = make_df(
        spark,
        "channel STRING, at DATE",
        ("pop-up", "2025-02-09"),
        ("Others", None),
        (None, "2025-01-31"),
    )
    cleaned = clean_table(
        df, [], month_from="at", channel_filter=drop_excluded, keys=["month"]
    )
    assert rows(cleaned.drop("at")) == [
        (0, None, day("2025-01-01")),
        (1, "pop-up", day("2025-02-01")),
    ]


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }


@given(
    st.lists(
        st.text(WHITESPACE + "aZÉİ\u200b\ufeff店\U0001f375", max_size=8), min_size=50
    )
)
def test_channel_key_strips_and_lowercases_arbitrary_text(spark, texts):
    keys = make_df(spark, "channel STRING", *zip(texts)).select(
        channel_key().alias("key")
    )
    assert collect_column(keys, "key") == [text.strip().lower() for text in texts]
