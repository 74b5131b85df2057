"""Test reports on small synthetic datasets against hand-calculated results. The as-of date is 2025-10-28."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockflow.registry import named_queries
from stockflow.sales import baskets
from tests.support import assert_rows, day, write_tables

JUL, AUG, SEP, OCT = (day(f"2025-{month:02}-01") for month in range(7, 11))
LAST_MOMENT = "2025-10-28 23:59:59"
TOO_LATE = "2025-10-29"


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def line(when, qty, **more):
    return {"sku": "A", "channel": "online", "shipped_at": when, "qty": qty, **more}


def receipt(when, qty, **more):
    return {"sku": "A", "received_on": when, "qty": qty, **more}


def posting(when, amount, **more):
    return {
        "sku": "A",
        "channel": "online",
        "posted_at": when,
        "amount": amount,
        **more,
    }


def transfer(when, qty, **more):
    return {
        "sku": "A",
        "channel": "online",
        "to_channel": "retail",
        "moved_on": when,
        "qty": qty,
        **more,
    }


def make_revision(po_line_id, when, qty, due_on, **more):
    return {
        "po_line_id": po_line_id,
        "revised_at": when,
        "sku": "A",
        "qty": qty,
        "due_on": due_on,
        **more,
    }


def twice(id_column, record):
    """Return two duplicate rows with the same value in the ID column."""
    return [{id_column: 1000, **record}] * 2


def make_excluded_rows(make_row):
    """Return rows with a null date, measure or SKU, plus one dated after the as-of date."""
    return [
        make_row(None, 99),
        make_row("2025-09-09", None),
        make_row("2025-09-09", 99, sku=None),
        make_row(TOO_LATE, 99),
    ]


def test_invent_eom(report):
    receipts = [
        *twice("receipt_id", receipt("2025-07-31", 10)),
        receipt("2025-10-28", -1),
        *make_excluded_rows(receipt),
    ]
    lines = [
        *twice("line_id", line("2025-08-01", 4, channel=None)),
        line(LAST_MOMENT, 7),
        *make_excluded_rows(line),
    ]
    result = report(
        "invent_eom",
        goods_receipts=receipts,
        shipment_lines=[*lines, line("2025-10-02", -2, sku="a")],
    )
    assert_rows(
        result,
        [("A", JUL, 10), ("A", AUG, 6), ("A", SEP, 6), ("A", OCT, -2), ("a", OCT, 2)],
    )


def test_transfer_monthly(report):
    transfers = [
        transfer("2025-10-01", 2),
        transfer("2025-10-28", 3),
        transfer("2025-10-05", 1, channel="retail", to_channel="online"),
        transfer("2025-10-05", 4, channel="Online"),
        transfer("2025-09-30", None, sku=None, to_channel=""),
        transfer("2025-10-05", 9, to_channel="\u3000ONLINE"),
        transfer("2025-10-05", 9, channel=None),
        transfer(TOO_LATE, 9),
        transfer(None, 9),
    ]
    assert_rows(
        report("transfer_monthly", stock_transfers=transfers),
        [
            ("A", "online", "retail", OCT, 5),
            ("A", "retail", "online", OCT, 1),
            ("A", "Online", "retail", OCT, 4),
            (None, "online", "", SEP, None),
        ],
    )


def test_sql_file_query(report):
    catalog = [
        {"sku": "A", "tags": ["gift", "gift", None]},
        {"sku": "B", "tags": ["gift", "Gift"]},
    ]
    lines = [
        *twice("line_id", line("2026-01-01", 2)),
        line("2026-06-01", None, sku="B"),
        line(None, 9),
    ]
    lines += [
        line("2025-12-31 23:59:59", -1, channel="others"),
        line("2026-01-01", 9, sku="a"),
    ]
    result = report("sql_file_query", sku_catalog=catalog, shipment_lines=lines)
    assert_rows(
        result,
        [("gift", 2025, 1, 1, -1), ("gift", 2026, 2, 2, 2), ("Gift", 2026, 1, 1, None)],
    )


def test_monthly_stock_sheet(report):
    postings = [
        *twice("posting_id", posting("2025-09-09", "1000000000000000.01")),
        posting("2025-10-01", None),
    ]
    postings += [
        posting("2025-09-09", "-1000000000000000", channel=None),
        posting("2025-09-09", 9, channel="others"),
    ]
    result = report(
        "monthly_stock_sheet",
        shipment_lines=[
            line("2025-09-01", 2),
            line("2025-09-01", 1, channel="others"),
            *make_excluded_rows(line),
        ],
        revenue_postings=[*postings, posting(TOO_LATE, 9)],
        goods_receipts=[receipt("2025-09-01", 10)],
        plan_revisions=[make_revision(1, "2025-09-01", 6, "2025-12-24")],
        stock_transfers=[transfer("2025-10-01", 4)],
    )
    december = ("A", day("2025-12-01"), 0, 0, 0, 6, 0, None)
    assert_rows(
        result,
        [("A", SEP, 2, 0.01, 10, 0, 0, 7), ("A", OCT, 0, None, 0, 0, 4, 7), december],
    )


def test_channel_policy_audit(report):
    lines = twice("line_id", {"channel": " Retail\t"}) + [
        {"channel": None},
        {"channel": ""},
    ]
    counts = [{"channel": "OTHERS"}, {"channel": "online\u200b"}]
    assert_rows(
        report("channel_policy_audit", shipment_lines=lines, stock_counts=counts),
        [
            ("shipment_lines", " Retail\t", "retail", "allowed", 2, 0.5),
            ("shipment_lines", None, None, "missing", 1, 0.25),
            ("shipment_lines", "", "", "unlisted", 1, 0.25),
            ("stock_counts", "OTHERS", "others", "excluded", 1, 0.5),
            ("stock_counts", "online\u200b", "online\u200b", "unlisted", 1, 0.5),
        ],
    )


def test_channel_policy_impact(report):
    units_by_channel = {"Marketplace": 2, "staff ": 4, "others": 8, None: 16}
    lines = [
        line(None, qty, channel=channel) for channel, qty in units_by_channel.items()
    ]
    result = report(
        "channel_policy_impact",
        shipment_lines=[*twice("line_id", line(TOO_LATE, 1)), *lines],
        goods_receipts=[*twice("receipt_id", receipt(None, 5)), receipt(None, None)],
    )
    without_channel = [
        ("deny", 2, 0, 5),
        ("allow", 2, 0, 5),
        ("ensure_then_allow", 0, 2, 0),
    ]
    outcomes = {
        ("shipment_lines", "default"): [
            ("deny", 4, 1, 23),
            ("allow", 1, 4, 1),
            ("ensure_then_allow", 1, 4, 1),
        ],
        ("shipment_lines", "extended"): [
            ("deny", 3, 2, 19),
            ("allow", 2, 3, 3),
            ("ensure_then_allow", 2, 3, 3),
        ],
        ("goods_receipts", "default"): without_channel,
        ("goods_receipts", "extended"): without_channel,
    }
    assert_rows(
        result,
        [(*case, *outcome) for case, modes in outcomes.items() for outcome in modes],
    )


def test_month_close_completeness(report):
    loads = [
        ("09-30 23:59:59", "B"),
        ("10-05 23:59:59", None),
        ("10-06", "A"),
        ("10-30", "a"),
        ("10-31", "A"),
    ]
    lines = [
        line("2025-09-01", None, loaded_at=f"2025-{when}", sku=sku)
        for when, sku in loads
    ]
    receipts = twice("receipt_id", receipt("2025-08-31", 1, loaded_at="2025-09-01"))
    assert_rows(
        report(
            "month_close_completeness",
            shipment_lines=[*lines, line(None, 1)],
            goods_receipts=receipts,
        ),
        [
            ("shipment_lines", SEP, 5, 4, 3, 1, 2, day("2025-10-31")),
            ("goods_receipts", AUG, 1, 1, 0, 0, 1, SEP),
        ],
    )


def test_monthly_key_conflicts(report):
    entries = [("Staff", "2025-9-5", "2"), ("staff ", "9/30/2025", " 2.0 ")]
    entries += [
        ("staff", "2025-10-01T00:30:00+09:00", "1e1"),
        ("staff", "20250901", "inf"),
    ]
    entries += [
        ("staff", "2025-10", "1"),
        ("", "2025-08", "1d"),
        ("", "2025/8/9", None),
    ]
    entries += [(None, "2025-08", "1"), ("staff", "junk", "1")] * 2
    budget = [
        {"sku": "A", "channel": channel, "month_text": month, "qty_text": qty}
        for channel, month, qty in entries
    ]
    expected = [
        ("A", "staff", SEP, 4, 1, 4, 2, 2, 10),
        ("A", "", AUG, 2, 6, 7, 0, None, None),
    ]
    assert_rows(report("monthly_key_conflicts", budget_rows=budget), expected)


def test_shipment_revenue_match(report):
    prices = [(1, "1.10"), (1, "1.10"), (2, "1.10"), (3, "1.10"), (4, None), (5, 0)]
    amounts = [(1, "1.20"), (2, "2.21"), (2, None), (4, 1), (9, None), (None, 5)]
    postings = [posting(None, amount, line_id=line_id) for line_id, amount in amounts]
    assert_rows(
        report(
            "shipment_revenue_match",
            shipment_lines=[
                line(None, 2, line_id=line_id, unit_price=price)
                for line_id, price in prices
            ],
            revenue_postings=[
                *twice("posting_id", posting(TOO_LATE, 1, line_id=1)),
                *postings,
            ],
        ),
        [
            (2, "mismatch", Decimal("2.20"), Decimal("2.21"), 2),
            (3, "unposted", Decimal("2.20"), 0, 0),
            (4, "unpriced", None, 1, 1),
            (9, "no_shipment", None, 0, 1),
        ],
    )


def test_months_of_cover(report):
    lines = [
        line("2025-06-30 23:59:59", 1),
        *twice("line_id", line("2025-07-01", 8)),
        line("2025-09-30", -2),
    ]
    lines += [
        line("2025-10-18", 3),
        line(LAST_MOMENT, 1, sku="out"),
        *make_excluded_rows(line),
    ]
    receipts = [receipt("2025-01-01", 15), receipt("2025-01-01", 4, sku="idle")]
    assert_rows(
        report("months_of_cover", shipment_lines=lines, goods_receipts=receipts),
        [
            ("A", 5, 2, 2.5, day("2025-10-18"), 10),
            ("out", -1, 0, 0, day("2025-10-28"), 0),
            ("idle", 4, 0, None, None, None),
        ],
    )


def test_channel_stock_rollforward(report):
    transfers = [
        transfer("2025-10-01", 4, to_channel=None),
        transfer("2025-09-01", 9, to_channel="Online "),
    ]
    assert_rows(
        report(
            "channel_stock_rollforward",
            goods_receipts=[
                *twice("receipt_id", receipt("2025-08-31", 10)),
                *make_excluded_rows(receipt),
            ],
            shipment_lines=[
                line("2025-08-01", -1, channel="ONLINE"),
                line(LAST_MOMENT, 5, channel=None),
            ],
            stock_transfers=[*transfers, *make_excluded_rows(transfer)],
        ),
        [
            ("A", "online", AUG, 0, 10, 0, 0, -1, 11),
            ("A", "online", SEP, 11, 0, 0, 0, 0, 11),
            ("A", "online", OCT, 11, 0, 0, 4, 0, 7),
            ("A", None, OCT, 0, 0, 4, 0, 5, -1),
        ],
    )


def test_transfers_in_transit(report):
    transfers = [
        transfer("2025-07-31", 1, arrived_on="2025-08-31"),
        transfer("2025-08-21", 2),
        transfer("2025-08-25", 4, arrived_on="2025-10-01", to_channel="Retail"),
        transfer("2025-08-25", 9, arrived_on="2025-07-01"),
        transfer("2025-08-25", 9, channel=None),
        transfer("2025-10-01", 9),
        *make_excluded_rows(transfer),
    ]
    expected = [
        ("2025-07-31", 1, 1, 0),
        ("2025-08-31", 2, 6, 10),
        ("2025-09-30", 2, 6, 40),
    ]
    result = report("transfers_in_transit", stock_transfers=transfers)
    assert_rows(
        result,
        [(day(month_end), "A", "retail", *metrics) for month_end, *metrics in expected],
    )


def test_stock_count_variance(report):
    def make_stock_count(bin_id, when, qty, channel="Online"):
        return {
            "bin_id": bin_id,
            "sku": "A",
            "channel": channel,
            "counted_at": f"2025-{when}",
            "qty": qty,
        }

    counts = [
        make_stock_count(1, "09-20", 9),
        make_stock_count(1, "09-20", 3),
        make_stock_count(1, "09-29", -1),
        make_stock_count(2, "09-25", 1),
    ]
    result = report(
        "stock_count_variance",
        stock_counts=[
            *counts,
            make_stock_count(3, "10-31", 2, "wholesale"),
            make_stock_count(4, "09-25", 5, "others"),
        ],
        goods_receipts=twice("receipt_id", receipt("2025-01-01", 10)),
        shipment_lines=[
            line("2025-09-25 23:59:59", 2),
            line("2025-09-26", 9),
            line(None, 9),
        ],
        stock_transfers=[transfer("2025-09-25", 3, to_channel=None)],
    )
    expected = [
        ("A", "online", SEP, day("2025-09-25"), 4, 5, -1),
        ("A", "wholesale", OCT, day("2025-10-31"), 2, 0, 2),
    ]
    assert_rows(result, expected)


def test_purchase_price_variance(report):
    catalog = [
        {"sku": sku, "supplier_id": 7, "standard_cost": cost}
        for sku, cost in [("A", 2), ("B", 4), ("C", None)]
    ]
    receipts = [
        *twice("receipt_id", receipt("2025-10-01", 10, unit_cost="2.50")),
        receipt("2025-10-02", 9),
    ]
    receipts += [
        receipt("2025-10-28", -2, unit_cost=2),
        receipt(TOO_LATE, 9, unit_cost=1),
    ]
    receipts += [receipt("2025-10-02", 1, sku=sku, unit_cost=3) for sku in "BC"]
    result = report(
        "purchase_price_variance", sku_catalog=catalog, goods_receipts=receipts
    )
    assert_rows(result, [(7, OCT, 2, 9, 24, 20, 4, 0.2)])


def test_open_purchase_backlog(report):
    revisions = [
        make_revision(1, "2025-09-01", 99, None),
        make_revision(1, "2025-09-01", 10, "2025-10-20"),
        make_revision(1, TOO_LATE, 10, None, status="closed"),
        make_revision(2, LAST_MOMENT, 5, None),
        make_revision(3, "2025-09-01", 5, "2025-12-01"),
        make_revision(4, "2025-09-01", 5, None, status="Open"),
        make_revision(5, "2025-09-01", None, None),
        make_revision(6, "2025-09-01", 1, None),
    ]
    receipts = twice("receipt_id", receipt("2025-10-01", 7, po_line_id=1, sku=None))
    receipts += [receipt(TOO_LATE, 5, po_line_id=2)]
    receipts += [
        receipt("2025-10-28", -1, po_line_id=1),
        receipt("2025-10-28", 1, po_line_id=6),
    ]
    assert_rows(
        report(
            "open_purchase_backlog", plan_revisions=revisions, goods_receipts=receipts
        ).drop("sku", "supplier_id"),
        [
            (1, day("2025-10-20"), 10, 6, 4, 8),
            (2, None, 5, 0, 5, None),
            (3, day("2025-12-01"), 5, 0, 5, 0),
        ],
    )


def test_supplier_delivery_score(report):
    terms = {"supplier_id": 7, "ordered_on": "2025-03-01"}
    revisions = [
        make_revision(po_line_id, "2025-03-01", 10, "2025-03-11", **terms)
        for po_line_id in range(1, 5)
    ]
    revisions += [
        make_revision(2, "2025-03-05", 5, "2025-04-01", **terms),
        make_revision(5, "2025-03-01", 10, TOO_LATE, **terms),
    ]
    revisions.append(make_revision(4, "2025-03-05", 10, None, status="cancelled"))
    receipts = [
        *twice("receipt_id", receipt("2025-03-11", 10, po_line_id=1)),
        receipt(None, 10, po_line_id=3),
    ]
    receipts += [
        receipt("2025-03-02", -1, po_line_id=2),
        receipt("2025-03-21", 6, po_line_id=2),
    ]
    result = report(
        "supplier_delivery_score", plan_revisions=revisions, goods_receipts=receipts
    )
    assert_rows(result, [(7, 2025, 3, 1, 0.5, 15, 19)])


def test_sales_trend_windows(report):
    lines = [
        *twice("line_id", line("2024-10-01", 6)),
        line("2025-01-01", 3, channel=" Online"),
        line(LAST_MOMENT, -9),
    ]
    no_sales_metrics = [(0, 0, None, 0, 3)] * 6
    metrics = [
        (6, None, None, 6, 6),
        (0, 6, None, 3, 6),
        (0, 0, None, 2, 6),
        (3, 0, None, 1, 3),
        (0, 3, None, 1, 3),
    ]
    metrics += [(0, 0, None, 1, 3), *no_sales_metrics, (-9, 0, 6, -3, -6)]
    months = [
        day(f"{2024 + offset // 12}-{offset % 12 + 1:02}-01") for offset in range(9, 22)
    ]
    result = report(
        "sales_trend_windows", shipment_lines=[*lines, *make_excluded_rows(line)]
    )
    assert_rows(
        result,
        [
            ("A", "online", month, *row)
            for month, row in zip(months, metrics, strict=True)
        ],
    )


def test_sales_outliers(report):
    def make_monthly_lines(sku, quantities):
        return [
            line(f"2024-{month:02}-01", qty, sku=sku)
            for month, qty in enumerate(quantities, 1)
        ]

    # The median is 10 and the median absolute deviation is 0, so outliers must differ by more than 5. June's qty is null.
    lines = [
        *make_monthly_lines("A", [10, 15, 10, 10, 10, None, *[10] * 6]),
        *twice("line_id", line("2024-03-31 23:59:59", 6)),
    ]
    lines += [
        *make_monthly_lines("too short", [*[10] * 10, 500]),
        line("2025-10-01", 10, sku="too short"),
    ]
    expected = [
        ("A", "online", day("2024-03-01"), 16, 10, 0),
        ("A", "online", day("2024-06-01"), 0, 10, 0),
    ]
    assert_rows(report("sales_outliers", shipment_lines=lines), expected)


def test_sales_cube(report):
    lines = [
        *twice("line_id", line("2025-10-01", 5, order_id=1)),
        line(LAST_MOMENT, -1, channel="Online"),
    ]
    lines += [
        line("2025-10-02", 2, sku="unlisted", order_id=1),
        line("2025-10-02", 9, channel="others"),
    ]
    catalog = [{"sku": "A", "category": "tea"}]
    by_category = [(0, "tea", 4, 1, 1), (0, None, 2, 1, 1), (4, None, 6, 2, 1)]
    by_channel_month = [
        (0, "online", OCT),
        (1, "online", None),
        (2, None, OCT),
        (3, None, None),
    ]
    assert_rows(
        report(
            "sales_cube",
            shipment_lines=[*lines, *make_excluded_rows(line)],
            sku_catalog=catalog,
        ),
        [
            (category_bit + dim_bits, category, *dims, *metrics)
            for category_bit, category, *metrics in by_category
            for dim_bits, *dims in by_channel_month
        ],
    )


def test_price_volume_bridge(report):
    lines = [
        *twice("line_id", line("2024-01-01", 10)),
        line("2024-10-01", 9),
        line("2025-09-30 23:59:59", 12),
    ]
    postings = [
        posting("2024-09-30", 20),
        *twice("posting_id", posting("2025-01-01", 30, channel="Online")),
    ]
    postings += [
        posting("2025-05-05", 7, channel="retail"),
        *make_excluded_rows(posting),
    ]
    assert_rows(
        report(
            "price_volume_bridge",
            shipment_lines=[*lines, *make_excluded_rows(line)],
            revenue_postings=postings,
        ),
        [
            ("A", "online", 10, 12, 20, 30, 2, 2.5, 4, 6),
            ("A", "retail", 0, 0, 0, 7, None, None, None, None),
        ],
    )


def test_budget_vs_actual(report):
    entries = [
        ("2025-09", "5"),
        ("2025/9/9", "8"),
        ("2025-09", "inf"),
        ("2025-08", "0"),
        ("2025-10", "9"),
        ("x", "9"),
    ]
    budget = [
        {"sku": "A", "channel": "ONLINE", "month_text": month, "qty_text": qty}
        for month, qty in entries
    ]
    lines = [
        *twice("line_id", line("2025-09-01", 3)),
        line("2025-09-30 23:59:59", -1),
        line("2025-07-07", 4),
    ]
    assert_rows(
        report(
            "budget_vs_actual",
            budget_rows=budget,
            shipment_lines=[*lines, *make_excluded_rows(line)],
        ),
        [
            ("A", "online", JUL, None, 4, None),
            ("A", "online", AUG, 0, 0, None),
            ("A", "online", SEP, 8, 2, 0.25),
        ],
    )


def test_launch_sell_through(report):
    launches = {
        "A": "2025-08-31",
        "never traded": "2025-08-01",
        "too new": "2025-10-01",
        "undated": None,
    }
    result = report(
        "launch_sell_through",
        sku_catalog=[
            {"sku": sku, "launched_on": when} for sku, when in launches.items()
        ],
        goods_receipts=[
            *twice("receipt_id", receipt("2025-09-01", 10)),
            *make_excluded_rows(receipt),
        ],
        shipment_lines=[
            line("2025-02-01", 1, channel=None),
            line("2025-09-30 23:59:59", 3),
            line("2025-10-01", 9),
        ],
    )
    assert_rows(result, [(AUG, 0, 2, 0, 1, None), (AUG, 1, 2, 10, 4, 0.4)])


def test_demand_smoothing_forecast(report):
    # For the demand series 10, 0, 7, the forecast errors are -10 and 10 * alpha - 3.
    lines = [
        *twice("line_id", line("2025-07-01", 10)),
        line("2025-08-08", -5),
        line("2025-09-30 23:59:59", 7),
    ]
    lines += [
        line("2025-09-01", 4, channel="Retail"),
        line("2025-10-01", 9),
        *make_excluded_rows(line),
    ]
    result = report("demand_smoothing_forecast", shipment_lines=lines)
    assert_rows(
        result, [("A", "online", 3, 0.3, 100, 7), ("A", "retail", 1, 0.1, 0, 4)]
    )


def test_price_elasticity(report):
    # The mean price doubles from 2 to 4, and the units fall to a quarter.
    lines = [
        *twice("line_id", line("2025-08-01", 6, unit_price=1)),
        line("2025-08-31", 2, unit_price=5),
    ]
    lines += [
        line("2025-09-01", 2, unit_price=4),
        line("2025-09-01", 9, unit_price=0),
        line("2025-09-01", 9),
    ]
    lines += [
        line("2025-10-01", 9, unit_price=9),
        line("2025-09-01", 9, unit_price=9, channel="retail"),
    ]
    lines += [
        line(when, qty, sku="one price", unit_price=3)
        for when, qty in [("2025-08-01", 1), ("2025-09-01", 9)]
    ]
    assert_rows(report("price_elasticity", shipment_lines=lines), [(None, 1, 2, -2)])


def test_approx_price_quantiles_preserves_decimal_precision_for_large_prices(report):
    price = Decimal("1000000000000000.01")
    result = report(
        "approx_price_quantiles",
        shipment_lines=twice("line_id", line("2025-01-01", 1, unit_price=price)),
    )
    assert_rows(result, [(None, "online", 2025, 1, price, price, price)])


def test_reorder_policy_backtest(report):
    catalog = [
        {"sku": "A", "lead_days": 31, "pack_size": 5},
        {"sku": "idle", "lead_days": 1},
        {"sku": "no lead time"},
    ]
    lines = [
        *twice("line_id", line("2023-10-01", 3)),
        line("2024-01-31 23:59:59", 4),
        line("2024-02-02", -9),
    ]
    # Opening stock is 3, 4 or 5, and January closes at 0, 0 or 1. February's target of 4, 6 or 7 is met from April on.
    assert_rows(
        report(
            "reorder_policy_backtest",
            sku_catalog=catalog,
            shipment_lines=[*lines, *make_excluded_rows(line)],
        ),
        [
            ("A", 1, 4, 1, 5, 18 * 5 / 21, 0.75),
            ("A", 2, 4, 0, 10, 18 * 10 / 21, 1),
            ("A", 3, 4, 0, 10, (3 + 18 * 11) / 21, 1),
            *(("idle", cover_months, 0, 0, 0, 0, None) for cover_months in (1, 2, 3)),
        ],
    )


@pytest.mark.parametrize("block_skus", [1, 2, 100])
def test_skus_bought_together_is_independent_of_block_size(
    report, monkeypatch, block_skus
):
    monkeypatch.setattr(baskets, "_BLOCK_SKUS", block_skus)
    bulk_order_skus = ["A", "B", *map(str, range(20_000))]
    orders = {
        1: "ABB",
        2: "ABC",
        3: bulk_order_skus,
        4: bulk_order_skus,
        5: "AC",
        6: "C",
        None: "AC",
    }
    lines = [
        line(LAST_MOMENT, 1, order_id=order_id, sku=sku)
        for order_id, skus in orders.items()
        for sku in skus
    ]
    lines += [
        line("2025-01-01", -1, order_id=1, sku="C"),
        line(TOO_LATE, 1, order_id=1, sku="C"),
    ]
    result = report("skus_bought_together", shipment_lines=lines)
    assert_rows(result, [("A", "B", 4, 4 / 6, 0.8, 1.2), ("B", "A", 4, 4 / 6, 1, 1.2)])
