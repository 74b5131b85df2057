"""Tests for the sales reports, using datasets small enough to verify by hand."""

from __future__ import annotations

from pyspark.sql.functions import col

from stockflow import ChannelPolicy
from stockflow.quality.completeness import find_restated_sales
from stockflow.sales.breakdowns import pivot_by_channel
from stockflow.sales.rankings import classify_abc_xyz, rank_skus_by_revenue
from stockflow.sales.returns import compute_returns_by_sale_month
from tests.support import assert_rows, day, source

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


def make_postings(spark, *entries):
    records = [
        {"sku": sku, "channel": "retail", "posted_at": ts, "amount": amount}
        for sku, ts, amount in entries
    ]
    return source(spark, "revenue_postings", *records)


def test_ranking_includes_previous_month_rank_outside_top_n(spark):
    january = [
        (sku, "2025-01-09", amount)
        for sku, amount in [("A", 9), ("B", 5), ("C", 5), ("D", 5), ("E", -1)]
    ]
    february = [
        (sku, "2025-02-09", amount) for sku, amount in [("A", 1), ("C", 6), ("E", 3)]
    ]
    ranked_df = rank_skus_by_revenue(
        make_postings(spark, *january, *february), day("2025-02-28"), places=2
    )
    assert_rows(
        ranked_df.filter(col("month") == FEBRUARY).select(
            "place", "sku", "share", "prev_place"
        ),
        [(1, "C", 0.6, 3), (2, "E", 0.3, None)],
    )


def test_abc_xyz_assigns_lower_class_at_exact_threshold(spark):
    def make_monthly_entries(sku, amount, n_months):
        return [
            (sku, f"2024-{month:02}-15", amount) for month in range(1, n_months + 1)
        ]

    postings_df = make_postings(
        spark,
        *make_monthly_entries("steady", 80, 12),
        *make_monthly_entries("uneven", 20, 9),
        *make_monthly_entries("half", 10, 6),
    )
    assert_rows(
        classify_abc_xyz(postings_df, day("2025-01-15")).drop("revenue"),
        [
            ("steady", 0.0, "A", 0.0, "X"),
            ("uneven", 0.8, "B", 3**-0.5, "Y"),
            ("half", 0.95, "C", 1.0, "Z"),
        ],
    )


def test_channel_pivot_has_one_column_per_allowed_channel(spark):
    sales = [("Pop-up", 1), ("retail", 3), ("staff", 5), ("online", 7), (None, 9)]
    records = [
        {"sku": "A", "channel": channel, "shipped_at": "2025-01-05", "qty": qty}
        for channel, qty in sales
    ]
    policy = ChannelPolicy(["pop-up", "retail"], ["staff"])
    pivot_df = pivot_by_channel(
        source(spark, "shipment_lines", *records), day("2025-01-31"), policy
    ).drop("sku", "month")
    assert pivot_df.columns == [
        "pop-up",
        "retail",
        "excluded",
        "unlisted",
        "total_qty",
        "pop-up_share",
    ]
    assert_rows(pivot_df, [(1, 3, 5, 16, 25, 0.25)])


def test_returns_are_attributed_to_sale_month_and_unmatched_units_reconcile_totals(
    spark,
):
    movements = [
        (1, "01-30", 4),
        (1, "02-09", -1),
        (2, "01-10", 1),
        (2, "01-12", -3),
        (3, "02-01", -2),
        (None, "01-10", 9),
    ]
    sale = {"sku": "A", "channel": "online"}
    records = [
        {**sale, "order_id": order_id, "shipped_at": f"2025-{month_day}", "qty": qty}
        for order_id, month_day, qty in movements
    ]
    rates_df = compute_returns_by_sale_month(
        source(spark, "shipment_lines", *records), day("2025-02-28")
    )
    february_row = ("A", "online", day("2025-02-01"), 0, 0, None, None, 0, 2)
    assert_rows(
        rates_df, [("A", "online", JANUARY, 5, 2, 0.4, 6.0, 9, 2), february_row]
    )


def test_restatement_counts_only_lines_loaded_between_month_close_and_as_of_date(spark):
    sale = {"sku": "A", "channel": "online", "shipped_at": "2025-01-20"}
    loads = [("2025-02-05 23:59:59", 1), ("2025-02-06", 2), ("2025-03-01", 4)]
    lines_df = source(
        spark,
        "shipment_lines",
        *({**sale, "loaded_at": ts, "qty": qty} for ts, qty in loads),
    )
    assert_rows(
        find_restated_sales(lines_df, day("2025-02-28")),
        [("A", "online", JANUARY, 1, 3, 2, 1, day("2025-02-06"))],
    )
