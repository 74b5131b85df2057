from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from stockflow.periods import first_of_month
from stockflow.purchasing import funding
from stockflow.purchasing.buying import get_monthly_budgets, wanted_packs
from stockflow.purchasing.funding import allocate_budgets
from stockflow.purchasing.queries import purchase_plan_optimization
from stockflow.purchasing.reorder import compute_reorder_quantities
from stockflow.sources.tables import read_table
from tests.support import assert_rows, collect_column, day, make_df, source

MONTHS = [first_of_month(day("2025-11-01"), offset) for offset in range(6)]
AMPLE_BUDGETS = dict.fromkeys(MONTHS, Decimal(10**6))
OUTLOOK_SCHEMA = (
    "sku STRING, stock BIGINT, forecasts ARRAY<DOUBLE>, variances ARRAY<DOUBLE>"
)
INCOMING_SCHEMA = "sku STRING, due_on DATE, qty INT"
REQUIREMENTS_SCHEMA = (
    "sku STRING, order_by DATE, next_pack BIGINT, end_pack BIGINT, gap DOUBLE, spread DOUBLE, pack_size INT, "
    "pack_cost DECIMAL(38,2), unit_margin DECIMAL(38,2), lead_days INT"
)
ZERO_VARIANCES = [0.0] * 12


def make_requirement(sku, month_index, packs, cost, margin, shortfall=None, stddev=0):
    """Build a requirement row with a pack size of 1. By default, every pack is certain to sell."""
    return (
        sku,
        MONTHS[month_index],
        0,
        packs,
        packs if shortfall is None else shortfall,
        stddev,
        1,
        cost,
        margin,
        0,
    )


def plan(spark, requirements, *budgets):
    return allocate_budgets(
        make_df(spark, REQUIREMENTS_SCHEMA, *requirements).coalesce(2),
        dict(zip(MONTHS, map(Decimal, budgets))),
    )


def test_requirements_exclude_shortfalls_within_lead_time(spark):
    skus = {
        "A": {},
        "sold at a loss": {"list_price": 1},
        "retired": {"replaced_by": "A"},
    }
    outlook = make_df(
        spark,
        OUTLOOK_SCHEMA,
        *((sku, 4, [30, 31, 31, 28, 31, *[0] * 7], ZERO_VARIANCES) for sku in skus),
    )
    terms = {"lead_days": 30, "pack_size": 6, "standard_cost": 2, "list_price": 5}
    catalog = source(
        spark,
        "sku_catalog",
        *({"sku": sku, **terms, **overrides} for sku, overrides in skus.items()),
    )
    # Demand is one unit per day, and no order can arrive in time for November. Excluding November, the
    # cumulative shortfall is 30 units by 31 December, 41 by 11 January and 52 by 3 March.
    requirements = wanted_packs(
        outlook,
        make_df(spark, INCOMING_SCHEMA, ("A", "2026-01-11", 40)),
        catalog,
        MONTHS[:3],
    )
    expected = [(MONTHS[0], 0, 5), (MONTHS[1], 5, 7), (MONTHS[2], 7, 9)]
    assert_rows(
        requirements, [("A", *packs, 52, 0, 6, 12, 3, 30) for packs in expected]
    )


def test_orders_cover_six_months_from_due_date_for_any_lead_time(spark):
    forecasts_by_lead = {
        0: [300, *[0] * 11],
        1: [300, *[0] * 11],
        340: [100] * 12,
        730: [100] * 12,
    }
    outlook = make_df(
        spark,
        OUTLOOK_SCHEMA,
        *(
            (str(lead_days), 0, forecasts, ZERO_VARIANCES)
            for lead_days, forecasts in forecasts_by_lead.items()
        ),
    )
    terms = (
        {
            "sku": str(lead_days),
            "lead_days": lead_days,
            "standard_cost": 1,
            "list_price": 2,
        }
        for lead_days in forecasts_by_lead
    )
    orders = allocate_budgets(
        wanted_packs(
            outlook,
            make_df(spark, INCOMING_SCHEMA),
            source(spark, "sku_catalog", *terms),
            MONTHS,
        ),
        AMPLE_BUDGETS,
    )
    # From 7 October to 6 April there are 25/31 + 5 + 5/30 months, and from 1 November to 30 April 5 + 29/30.
    assert_rows(
        orders.groupBy("sku").sum("order_qty"),
        [("0", 300), ("1", 290), ("340", 598), ("730", 597)],
    )


def test_packs_are_valued_at_expected_sales_under_uncertain_demand(spark):
    outlook = make_df(spark, OUTLOOK_SCHEMA, ("A", 700, [1000] * 12, [200**2] * 12))
    terms = {
        "sku": "A",
        "lead_days": 0,
        "pack_size": 10,
        "standard_cost": 2,
        "list_price": 3,
    }
    requirements = wanted_packs(
        outlook,
        make_df(spark, INCOMING_SCHEMA),
        source(spark, "sku_catalog", terms),
        MONTHS[:1],
    )
    assert collect_column(requirements, "end_pack") == [(300 + 1.65 * 200) / 10]
    shortfalls = np.random.default_rng(1).normal(300, 200, 100_000)
    for packs in (8, 30, 63):
        (margin_saved,) = collect_column(
            allocate_budgets(requirements, {MONTHS[0]: Decimal(20 * packs)}),
            "margin_saved",
        )
        assert float(margin_saved) / packs == pytest.approx(
            np.clip(shortfalls, 0, 10 * packs).mean() / packs, abs=0.3
        )


def test_later_high_margin_requirement_outranks_urgent_low_margin_for_earlier_budget(
    spark,
):
    assert_rows(
        plan(
            spark,
            [
                make_requirement("good", 1, 13, 10, 30),
                make_requirement("poor", 0, 20, 10, 5),
            ],
            100,
            100,
        ).drop("due_on", "order_qty"),
        [
            ("good", MONTHS[1], 10, 100, 300, 100),
            ("good", MONTHS[0], 3, 30, 90, 100),
            ("poor", MONTHS[0], 7, 70, 35, 100),
        ],
    )


@pytest.mark.parametrize(
    ("needs", "saved"),
    [
        (
            [
                make_requirement("dear", 0, 1, 101, 900),
                make_requirement("cheap", 0, 1, 100, 1),
            ],
            1,
        ),
        (
            [make_requirement("A", 0, 2, 60, 120), make_requirement("B", 0, 1, 40, 70)],
            190,
        ),
        (
            [
                make_requirement("A", 0, 1, 1, 3),
                make_requirement("B", 0, 1, 100, 200),
                make_requirement("C", 0, 99, 1, "1.90"),
            ],
            Decimal("191.10"),
        ),
    ],
)
def test_skips_unaffordable_pack_and_allocates_remaining_budget(spark, needs, saved):
    assert sum(collect_column(plan(spark, needs, 100), "margin_saved")) == saved


@pytest.mark.parametrize(
    ("seed", "costs"),
    [(1, [10]), (2, [10]), *((seed, [2, 4, 7, 9]) for seed in range(3, 13))],
)
def test_plan_optimality_gap_is_bounded(spark, seed, costs):
    rng = random.Random(seed)
    budgets = [10, 20]
    packs = [
        (rng.randrange(2), rng.choice(costs), rng.randrange(1, 30)) for _ in range(11)
    ]

    def compute_margin(assignment):
        spent = [
            sum(
                cost
                for (_, cost, _), order_month in zip(packs, assignment)
                if order_month == month
            )
            for month in range(2)
        ]
        within_budget = all(amount <= budget for amount, budget in zip(spent, budgets))
        return (
            sum(
                margin
                for (_, _, margin), order_month in zip(packs, assignment)
                if order_month is not None
            )
            if within_budget
            else 0
        )

    optimal_margin = max(
        map(
            compute_margin,
            itertools.product(
                *([None, *range(deadline + 1)] for deadline, _, _ in packs)
            ),
        )
    )
    requirements = [
        make_requirement(str(sku), deadline, 1, *cost_and_margin)
        for sku, (deadline, *cost_and_margin) in enumerate(packs)
    ]
    orders = plan(spark, requirements, *budgets).collect()
    skipped_packs = [
        pack
        for sku, pack in enumerate(packs)
        if str(sku) not in {order.sku for order in orders}
    ]
    unspent = [
        budgets[month]
        - sum(row.spend for row in orders if row.order_month == MONTHS[month])
        for month in range(2)
    ]
    assert min(unspent) >= 0 and all(
        cost > max(unspent[: deadline + 1]) for deadline, cost, _ in skipped_packs
    )
    # Budget left unspent or spent on lower-return packs could have earned at most the best skipped pack's rate of return.
    best_rate = max(margin / cost for _, cost, margin in skipped_packs)
    max_gap = best_rate * float(sum(unspent)) + sum(
        max(best_rate * int(row.spend) - int(row.margin_saved), 0) for row in orders
    )
    margin_saved = sum(order.margin_saved for order in orders)
    assert (
        (optimal_margin - max_gap if len(costs) > 1 else optimal_margin)
        <= margin_saved
        <= optimal_margin
    )


@pytest.mark.parametrize(("thresholds", "page"), [(64, 1000), (3, 4)])
def test_threshold_search_and_pagination_match_greedy_reference(
    spark, monkeypatch, thresholds, page
):
    monkeypatch.setattr(funding, "_THRESHOLDS", thresholds)
    monkeypatch.setattr(funding, "_PAGE", page)
    rng = random.Random(1)
    terms = {
        str(sku): (
            rng.randint(2, 40),
            rng.randint(1, 60),
            rng.uniform(5, 90),
            rng.randint(1, 9),
        )
        for sku in range(20)
    }

    def compute_marginal_return(sku, pack):
        cost, margin, shortfall, stddev = terms[sku]
        scale = stddev * math.sqrt(3) / math.pi
        lost_sales_before, lost_sales_after = (
            scale * np.logaddexp(0, (shortfall - packs) / scale)
            for packs in (pack, pack + 1)
        )
        return margin / cost * (lost_sales_before - lost_sales_after)

    remaining_budget, expected_packs = 7001, Counter()
    for sku, _ in sorted(
        itertools.product(terms, range(100)),
        key=lambda pack: -compute_marginal_return(*pack),
    ):
        if terms[sku][0] <= remaining_budget:
            remaining_budget -= terms[sku][0]
            expected_packs[sku] += 1
    orders = plan(
        spark,
        [make_requirement(sku, 0, 100, *sku_terms) for sku, sku_terms in terms.items()],
        7001,
    )
    assert_rows(orders.select("sku", "packs"), expected_packs.items())


def test_monthly_budget_sums_positive_and_negative_entries(spark):
    entries = [
        ("2025-11-01", 70),
        ("2025-11-20", -20),
        ("2025-11-01", None),
        (None, 9),
        ("2025-12-01", -5),
    ]
    df = source(
        spark,
        "buying_budgets",
        *({"month": month, "amount": amount} for month, amount in entries),
    )
    assert get_monthly_budgets(df, MONTHS[:3]) == dict(zip(MONTHS, [50, 0, 0]))


@pytest.mark.parametrize(
    ("folder", "budget"), [("small_dir", Decimal(5000)), ("awkward_dir", None)]
)
def test_full_plan_respects_budgets_pack_sizes_and_lead_times(
    spark, request, folder, budget
):
    data_dir = request.getfixturevalue(folder)
    purchase_plan = purchase_plan_optimization(spark, data_dir, monthly_budget=budget)
    orders = purchase_plan.join(
        read_table(spark, data_dir, "sku_catalog"), "sku"
    ).collect()
    spent = Counter()
    for order in orders:
        assert order.order_qty == order.packs * max(order.pack_size or 1, 1) > 0
        assert order.spend == order.order_qty * order.standard_cost
        assert (
            0
            < order.margin_saved
            <= order.order_qty * (order.list_price - order.standard_cost)
        )
        assert (order.due_on - order.order_month).days == order.lead_days
        assert day("2025-11-01") <= order.order_month <= day("2026-04-01")
        spent[order.order_month] += order.spend
    assert len({(order.sku, order.order_month) for order in orders}) == len(orders) > 0
    assert all(spent[order.order_month] <= order.month_budget for order in orders)
    if budget:
        assert len(spent) == 6 and min(spent.values()) > budget * Decimal("0.99")


def test_integer_reorder_point_is_not_rounded_up(spark):
    catalog = source(spark, "sku_catalog", {"sku": "A", "lead_days": 90})
    lines = source(
        spark, "shipment_lines", {"sku": "A", "shipped_at": "2025-10-01", "qty": 20}
    )
    receipts = source(spark, "goods_receipts")
    revisions = source(spark, "plan_revisions")
    proposal = compute_reorder_quantities(
        catalog, receipts, lines, revisions, day("2025-10-28")
    )
    assert_rows(proposal, [("A", -20, 0, 53.0, 73)])
