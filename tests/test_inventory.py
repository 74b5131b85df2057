"""Inventory report and plan history tests on datasets small enough to verify by hand."""

from __future__ import annotations

from stockflow import ChannelPolicy
from stockflow.inventory.by_channel import rebalance
from stockflow.inventory.counts import counted_stock
from stockflow.inventory.monitoring import (
    out_of_stock_spells,
    projected_stock,
    quarterly_turnover,
)
from stockflow.purchasing.history import plan_history
from tests.support import assert_rows, day, utc_timestamp, source


def make_receipts_and_shipments(spark, *movements):
    """Build receipts from positive-quantity movements and shipment lines from negative-quantity movements."""
    receipts = [
        {"sku": "A", "received_on": date, "qty": qty}
        for date, qty in movements
        if qty > 0
    ]
    lines = [
        {"sku": "A", "shipped_at": date, "qty": -qty}
        for date, qty in movements
        if qty < 0
    ]
    return source(spark, "goods_receipts", *receipts), source(
        spark, "shipment_lines", *lines
    )


def test_stockout_spans_days_without_movements_and_insufficient_receipts(spark):
    movements = [
        ("01-01", 5),
        ("01-03", -5),
        ("01-05", -2),
        ("01-07", 2),
        ("01-10", 1),
        ("01-30", -1),
    ]
    stockouts = out_of_stock_spells(
        *make_receipts_and_shipments(
            spark, *((f"2025-{date}", qty) for date, qty in movements)
        ),
        day("2025-01-31"),
    )
    assert_rows(
        stockouts,
        [
            ("A", day("2025-01-03"), day("2025-01-09"), 7, -2, False),
            ("A", day("2025-01-30"), day("2025-01-31"), 2, 0, True),
        ],
    )


def test_turnover_includes_every_day_and_clamps_negative_stock_to_zero(spark):
    receipts, lines = make_receipts_and_shipments(
        spark, ("2025-03-30", 10), ("2025-07-03", -14)
    )
    assert_rows(
        quarterly_turnover(receipts, lines, day("2025-07-04")),
        [
            ("A", day("2025-01-01"), 2, 10.0, 0, 0.0),
            ("A", day("2025-04-01"), 91, 10.0, 0, 0.0),
            ("A", day("2025-07-01"), 4, 5.0, 14, 2.8),
        ],
    )


def test_unmet_demand_is_lost_not_backordered(spark):
    order = {
        "po_line_id": 1,
        "revised_at": "2025-01-01",
        "sku": "A",
        "due_on": "2025-04-30",
        "qty": 25,
    }
    tables = *make_receipts_and_shipments(
        spark, ("2025-01-01", 22), ("2025-01-15", -10)
    ), source(spark, "plan_revisions", order)
    assert_rows(
        projected_stock(*tables, day("2025-01-31"), horizon=5, demand_months=1).drop(
            "sku", "demand"
        ),
        [
            (day("2025-02-01"), 12, 0, 2, 0),
            (day("2025-03-01"), 2, 0, 0, 8),
            (day("2025-04-01"), 0, 25, 15, 0),
            (day("2025-05-01"), 15, 0, 5, 0),
            (day("2025-06-01"), 5, 0, 0, 5),
        ],
    )


def test_rebalance_allocates_by_largest_remainder_and_breaks_ties_by_channel_name(
    spark,
):
    sales = [
        {"sku": "A", "channel": channel, "shipped_at": "2025-01-05", "qty": 1}
        for channel in ("b", "a", "online")
    ]
    receipts = source(
        spark, "goods_receipts", {"sku": "A", "received_on": "2025-01-01", "qty": 11}
    )
    tables = (
        receipts,
        source(spark, "shipment_lines", *sales),
        source(spark, "stock_transfers"),
    )
    moves = rebalance(
        *tables, day("2025-01-31"), ChannelPolicy(["online", "b", "a", "idle"])
    )
    assert_rows(
        moves.select("channel", "move_qty"),
        [("a", 4), ("b", 3), ("online", -7), ("idle", 0)],
    )


def test_bin_stock_is_forward_filled_with_sku_of_latest_valid_count(spark):
    counts = [
        ("2025-01-30", "A", 9),
        ("2025-01-30", "A", 5),
        ("2025-02-27", "A", -1),
        ("2025-03-30", "B", 2),
    ]
    records = [
        {"bin_id": 1, "counted_at": counted_at, "sku": sku, "qty": qty}
        for counted_at, sku, qty in counts
    ]
    stock = counted_stock(source(spark, "stock_counts", *records), day("2025-03-31"))
    assert_rows(
        stock.select("sku", "month", "qty", "n_carried"),
        [
            ("A", day("2025-01-01"), 5, 0),
            ("A", day("2025-02-01"), 5, 1),
            ("B", day("2025-03-01"), 2, 0),
        ],
    )


def test_plan_history_collapses_unchanged_days_into_one_version(spark):
    revisions = [
        ("01 09:00", "03-01"),
        ("02 09:00", "03-01"),
        ("03 09:00", "03-01"),
        ("03 10:00", "03-09"),
    ]
    revisions += [("03 10:00", "03-05"), ("04 09:00", "03-05"), ("05 09:00", "03-01")]
    records = [
        {"po_line_id": 1, "revised_at": f"2025-01-{ts}", "due_on": f"2025-{due}"}
        for ts, due in revisions
    ]
    v1_start = utc_timestamp("2025-01-01 09:00")
    v2_start = utc_timestamp("2025-01-03 10:00")
    v3_start = utc_timestamp("2025-01-05 09:00")
    assert_rows(
        plan_history(source(spark, "plan_revisions", *records)).drop(
            "po_line_id", "status", "due_on", "qty"
        ),
        [
            (1, v1_start, v2_start, 0),
            (2, v2_start, v3_start, 4),
            (3, v3_start, None, 0),
        ],
    )
