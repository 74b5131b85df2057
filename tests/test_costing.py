"""Costing tests on datasets small enough to verify by hand."""

from __future__ import annotations

import pytest

from stockflow.costing.fifo import cost_of_sales, stock_by_age
from stockflow.costing.margin import gross_margin
from stockflow.costing.moving_average import average_cost
from tests.support import assert_rows, day, source

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2025-0{month}-01") for month in range(1, 5))
AS_OF = day("2025-04-30")


def make_shipment_lines(spark, *shipments):
    defaults = {"sku": "A", "channel": "online", "unit_price": 10}
    return source(
        spark,
        "shipment_lines",
        *({**defaults, "shipped_at": date, "qty": qty} for date, qty in shipments),
    )


@pytest.fixture
def receipts(spark):
    """Receipts of 10 units at cost 1 and 10 at cost 2 on the same day, 3 returned, 5 at null cost and 10 at cost 4."""
    lots = [
        ("01-10", 10, 1),
        ("01-10", 10, 2),
        ("01-20", -3, 9),
        ("02-10", 5, None),
        ("04-10", 10, 4),
    ]
    records = [
        {"sku": "A", "received_on": f"2025-{date}", "qty": qty, "unit_cost": cost}
        for date, qty, cost in lots
    ]
    return source(spark, "goods_receipts", *records)


def test_cost_of_sales_uses_fifo_order_even_if_receipt_follows_shipment(
    spark, receipts
):
    lines = make_shipment_lines(
        spark,
        ("2025-01-05", 12),
        ("2025-01-06", -2),
        ("2025-02-05", 15),
        ("2025-03-05", 10),
    )
    assert_rows(
        cost_of_sales(receipts, lines, AS_OF),
        [
            ("A", JANUARY, 12, 10 * 1 + 2 * 2, 0),
            ("A", FEBRUARY, 15, 8 * 2 + 2 * 4, 5),
            ("A", MARCH, 10, 8 * 4, 2),
        ],
    )


def test_stock_on_hand_is_allocated_to_latest_receipts(spark, receipts):
    ageing = stock_by_age(
        receipts, make_shipment_lines(spark, ("2025-03-05", 5)), AS_OF, limits=[20, 79]
    )
    assert_rows(
        ageing,
        [
            ("A", "0-20", 10, 40, 0),
            ("A", "21-79", 5, 0, 5),
            ("A", "80+", 12, 10 * 2 + 2 * 1, 0),
        ],
    )


def test_stock_exceeding_total_receipts_has_unknown_age(spark, receipts):
    ageing = stock_by_age(
        receipts, make_shipment_lines(spark, ("2025-03-05", -7)), AS_OF, limits=[365]
    )
    assert_rows(ageing, [("A", "0-365", 35, 70, 5), ("A", "unknown", 4, 0, 4)])


def test_average_cost_is_weighted_over_opening_stock_and_purchases(spark, receipts):
    lines = make_shipment_lines(spark, ("2024-12-05", 2), ("2025-03-05", 10))
    assert_rows(
        average_cost(receipts, lines, AS_OF),
        [
            ("A", day("2024-12-01"), -2, None, None),
            ("A", JANUARY, 15, 1.5, 22.5),
            ("A", FEBRUARY, 20, 1.5, 30.0),
            ("A", MARCH, 10, 1.5, 15.0),
            ("A", APRIL, 20, 2.75, 55.0),
        ],
    )


def test_gross_margin_uses_latest_cost_as_of_ship_date_with_standard_cost_fallback(
    spark, receipts
):
    lines = make_shipment_lines(
        spark,
        ("2024-12-05", 1),
        ("2025-01-10", 1),
        ("2025-03-05", 1),
        ("2025-04-10", -1),
    )
    catalog = source(spark, "sku_catalog", {"sku": "A", "standard_cost": 7})
    assert_rows(
        gross_margin(lines, receipts, catalog, AS_OF).select("month", "margin"),
        [(day("2024-12-01"), 3), (JANUARY, 8), (MARCH, 8), (APRIL, -6)],
    )
