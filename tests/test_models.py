"""Tests that models beat their baselines on held-out data and do not leak data from after the training cutoff."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stockflow.functions.dates import within_days, within_utc_days
from stockflow.models import queries
from stockflow.models.clusters import seasonal_clusters
from stockflow.models.delivery_delay import predict_delays
from stockflow.models.demand import forecast_demand, forecast_with_actuals
from stockflow.models.lost_sales import lost_sales
from stockflow.models.stockout_risk import stockout_risk
from stockflow.periods import REPORT_DATE
from stockflow.sources.tables import read_table, read_tables
from tests.support import assert_rows, collect_column, day, duckdb_result, rows, source

CUTOFF = day("2025-09-30")


def as_pandas(table, *index_cols):
    return table.to_pandas().set_index(list(index_cols)).sort_index()


def test_demand_forecast_beats_trailing_mean_baseline(spark, large_dir):
    result = as_pandas(
        queries.demand_forecast_model(spark, large_dir).toArrow(), "sku", "month"
    )
    reference_sql = """
        WITH demand AS (
            SELECT sku, CAST(date_trunc('month', shipped_at) AS DATE) AS month, CAST(sum(qty) AS BIGINT) AS qty
            FROM (SELECT DISTINCT * FROM shipment_lines WHERE qty > 0 AND sku IS NOT NULL) GROUP BY ALL
        )
        SELECT sku, month, baseline, coalesce(qty, 0) AS actual
        FROM (
            SELECT sku, sum(if(d.month >= DATE '2025-07-01', qty, 0)) / 3 AS baseline,
                unnest([DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01']) AS month
            FROM demand d WHERE d.month < DATE '2025-10-01' GROUP BY sku
        ) LEFT JOIN demand USING (sku, month)
    """
    expected = as_pandas(duckdb_result(large_dir, reference_sql), "sku", "month")
    pd.testing.assert_frame_equal(result[["baseline", "actual"]], expected)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    assert (result.forecast - result.actual).abs().sum() <= 0.9 * (
        result.baseline - result.actual
    ).abs().sum()


def test_new_sku_inherits_category_seasonality(spark):
    def make_sale(sku, year, month):
        return {
            "sku": sku,
            "shipped_at": f"{year}-{month:02}-15",
            "qty": 3000 if month == 12 else 1000,
        }

    history = [
        make_sale(f"old{n}", year, month)
        for n in range(9)
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    lines = source(
        spark,
        "shipment_lines",
        *history,
        make_sale("new", 2024, 10),
        make_sale("new", 2024, 11),
    )
    catalog = source(
        spark,
        "sku_catalog",
        *(
            {"sku": sku, "category": "toys"}
            for sku in set(collect_column(lines, "sku"))
        ),
    )
    forecast = forecast_demand(
        lines, catalog, day("2024-11-30"), [day("2024-12-01"), day("2025-01-01")]
    )
    new_sku_forecast = forecast.where(col("sku") == "new").orderBy("month")
    assert collect_column(new_sku_forecast, "forecast") == pytest.approx(
        [3000, 1000], rel=0.1
    )


def test_forecast_ignores_shipments_after_cutoff(spark, awkward_dir):
    lines, catalog = read_tables(spark, awkward_dir, "shipment_lines", "sku_catalog")
    train_lines = lines.where(within_utc_days("shipped_at", through=CUTOFF))
    expected = forecast_with_actuals(train_lines, catalog, REPORT_DATE).drop("actual")
    assert_rows(
        forecast_with_actuals(lines, catalog, REPORT_DATE).drop("actual"),
        rows(expected),
    )


def test_stockout_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    result = as_pandas(queries.stockout_risk_model(spark, large_dir).toArrow(), "sku")
    reference_sql = """
        WITH levels AS (
            SELECT sku, day, CAST(sum(sum(qty)) OVER (PARTITION BY sku ORDER BY day) AS BIGINT) AS level
            FROM (
                SELECT DISTINCT receipt_id, sku, received_on AS day, qty FROM goods_receipts
                UNION ALL SELECT DISTINCT line_id, sku, CAST(shipped_at AS DATE), -qty FROM shipment_lines
            )
            WHERE sku IS NOT NULL AND qty IS NOT NULL AND day <= DATE '2025-11-30'
            GROUP BY sku, day
        )
        SELECT sku, arg_max(level, day) FILTER (day <= DATE '2025-09-30') AS stock,
            bool_or(day > DATE '2025-09-30' AND level <= 0) AS ran_out
        FROM levels GROUP BY sku HAVING stock > 0
    """
    pd.testing.assert_frame_equal(
        result[["stock", "ran_out"]],
        as_pandas(duckdb_result(large_dir, reference_sql), "sku"),
    )
    assert result.risk.between(0, 1).all()
    n_stockouts = result.ran_out.sum()
    roc_auc = (result.risk.rank()[result.ran_out].mean() - (n_stockouts + 1) / 2) / (
        len(result) - n_stockouts
    )
    assert roc_auc >= 0.77
    assert result.risk.mean() == pytest.approx(result.ran_out.mean(), abs=0.05)


def test_stockout_risk_ignores_rows_after_cutoff(spark, awkward_dir):
    table_names = "goods_receipts", "shipment_lines", "plan_revisions", "sku_catalog"
    receipts, lines, revisions, catalog = read_tables(spark, awkward_dir, *table_names)
    expected = stockout_risk(
        receipts.where(within_days("received_on", through=CUTOFF)),
        lines.where(within_utc_days("shipped_at", through=CUTOFF)),
        revisions.where(within_utc_days("revised_at", through=CUTOFF)),
        catalog,
        REPORT_DATE,
    )
    assert len(set(collect_column(expected, "risk"))) > 1
    assert_rows(
        queries.stockout_risk_model(spark, awkward_dir).drop("ran_out"),
        rows(expected.drop("ran_out")),
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_predicted_delays_beat_training_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = as_pandas(
        queries.delivery_delay_model(spark, data_dir).toArrow(), "po_line_id"
    )
    reference_sql = """
        SELECT po_line_id, supplier_id, CAST(came - due_on AS INT) AS actual_delay,
            revised_at >= DATE '2025-01-01' AS is_new, coalesce(came < DATE '2025-01-01', false) AS was_known
        FROM plan_revisions
        LEFT JOIN (SELECT po_line_id, min(received_on) AS came FROM goods_receipts WHERE qty > 0 GROUP BY ALL)
            USING (po_line_id)
        QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY revised_at, revision_id) = 1 AND due_on IS NOT NULL
    """
    po_lines = as_pandas(duckdb_result(data_dir, reference_sql), "po_line_id")
    observed_cols = ["supplier_id", "actual_delay"]
    pd.testing.assert_frame_equal(
        result[observed_cols],
        po_lines[po_lines.is_new][observed_cols],
        check_dtype=False,
    )
    median = po_lines[~po_lines.is_new & po_lines.was_known].actual_delay.median()
    assert np.isfinite(result.predicted_delay).all()
    assert (result.predicted_delay - result.actual_delay).abs().mean() <= 0.7 * (
        median - result.actual_delay
    ).abs().mean()


def test_predicted_delays_ignore_receipts_after_cutoff(spark, awkward_dir):
    revisions, receipts, catalog = read_tables(
        spark, awkward_dir, "plan_revisions", "goods_receipts", "sku_catalog"
    )
    train_receipts = receipts.where(
        within_days("received_on", through=day("2024-12-31"))
    )
    expected = predict_delays(
        revisions, train_receipts, catalog, day("2025-01-01")
    ).drop("actual_delay")
    assert np.isfinite(collect_column(expected, "predicted_delay")).all()
    assert_rows(
        queries.delivery_delay_model(spark, awkward_dir).drop("actual_delay"),
        rows(expected),
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "large_dir"])
def test_clusters_explain_at_least_25_percent_of_profile_variance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = as_pandas(queries.seasonal_sku_clusters(spark, data_dir).toArrow(), "sku")
    sales = "SELECT DISTINCT line_id, sku, month(shipped_at) AS month, qty FROM shipment_lines"
    sales = duckdb_result(
        data_dir, sales + " WHERE qty > 0 AND year(shipped_at) IN (2023, 2024)"
    ).to_pandas()
    monthly_qty = sales.pivot_table(
        index="sku", columns="month", values="qty", aggfunc="sum", fill_value=0
    )
    monthly_qty = monthly_qty[monthly_qty.sum(axis=1) >= 50]
    profiles = monthly_qty.div(monthly_qty.sum(axis=1), axis=0)
    assert result.total_qty.to_dict() == monthly_qty.sum(axis=1).to_dict()
    assert result.peak_month.to_dict() == monthly_qty.idxmax(axis=1).to_dict()
    assert set(result.cluster) <= set(range(6))
    centroids = profiles.groupby(result.cluster).transform("mean")
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(profiles - centroids, axis=1), atol=1e-12
    )
    assert (result.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_are_independent_of_input_partitioning(spark, small_dir):
    lines = read_table(spark, small_dir, "shipment_lines")
    period = day("2023-01-01"), day("2024-12-31")
    assert_rows(
        seasonal_clusters(lines.repartition(7), *period),
        rows(seasonal_clusters(lines, *period)),
    )


def test_clustering_across_multiple_tasks_finds_expected_clusters(spark, monkeypatch):
    monkeypatch.setattr("stockflow.models.clusters._SKUS_PER_TASK", 10)
    sales = [
        {"sku": str(sku), "shipped_at": f"2024-0{1 + sku % 3}-01", "qty": 100 + sku}
        for sku in range(60)
    ]
    lines = source(
        spark,
        "shipment_lines",
        *sales,
        *({**sale, "shipped_at": "2024-09-01", "qty": 5} for sale in sales),
    )
    result = seasonal_clusters(lines, day("2024-01-01"), day("2024-12-31"), clusters=3)
    sizes = rows(result.groupBy("cluster", "peak_month").count())
    assert sorted((cluster, size) for cluster, _, size in sizes) == [
        (0, 20),
        (1, 20),
        (2, 20),
    ]


def test_single_sku_forms_its_own_cluster(spark):
    sales = [
        {"sku": "A", "shipped_at": shipped_at, "qty": 25}
        for shipped_at in ("2024-03-01", "2024-05-01")
    ]
    lines = source(spark, "shipment_lines", *sales)
    ((sku, total_qty, peak_month, _, distance),) = rows(
        seasonal_clusters(lines, day("2024-01-01"), day("2024-12-31"))
    )
    assert (sku, total_qty, peak_month, distance) == ("A", 50, 3, 0.0)


def test_lost_sales_apply_daily_sales_rate_to_stockout_days(spark):
    def make_daily_sales(start_date, n_days):
        return [
            {
                "sku": "A",
                "shipped_at": str(day(start_date) + timedelta(offset)),
                "qty": 2,
            }
            for offset in range(n_days)
        ]

    lines = make_daily_sales("2025-01-01", 41) + make_daily_sales("2025-03-01", 31)
    lines.append({"sku": "A", "shipped_at": "2025-02-20", "qty": 6})
    lines.append({"sku": "never stocked", "shipped_at": "2025-03-30", "qty": 1})
    receipts = [
        {"sku": "A", "received_on": date, "qty": qty}
        for date, qty in [("2024-11-15", 82), ("2025-03-01", 99)]
    ]
    estimate = lost_sales(
        source(spark, "goods_receipts", *receipts),
        source(spark, "shipment_lines", *lines),
        source(
            spark,
            "sku_catalog",
            {"sku": "A", "launched_on": "2025-01-01", "list_price": "1.50"},
        ),
        day("2025-03-31"),
    )
    assert_rows(
        estimate,
        [
            ("A", day("2025-02-01"), 10, 18, 20, 6, 2.0, 30.0, Decimal("45.00")),
            ("never stocked", day("2025-03-01"), 0, 2, 0, 1, None, None, None),
        ],
    )


def test_replaced_sku_has_no_lost_sales_after_last_sale(spark):
    successors = {"current": None, "retired": "current"}
    estimate = lost_sales(
        source(
            spark,
            "goods_receipts",
            *(
                {"sku": sku, "received_on": "2025-01-01", "qty": 5}
                for sku in successors
            ),
        ),
        source(
            spark,
            "shipment_lines",
            *({"sku": sku, "shipped_at": "2025-01-10", "qty": 5} for sku in successors),
        ),
        source(
            spark,
            "sku_catalog",
            *(
                {"sku": sku, "replaced_by": successor}
                for sku, successor in successors.items()
            ),
        ),
        day("2025-01-30"),
    )
    assert_rows(estimate.select("sku", "days_out", "lost_qty"), [("current", 20, 10.0)])


def test_lost_sales_recover_seasonal_demand_censored_by_stockouts(spark):
    rng = np.random.default_rng(3)
    lines, receipts, unmet_demand = [], [], 0
    for sku in map(str, range(12)):
        stock = 0
        for offset in range(730):
            current_date = day("2023-01-01") + timedelta(offset)
            if offset == 0 or (offset + 5 * int(sku)) % 60 == 0:
                receipts.append(
                    {"sku": sku, "received_on": current_date, "qty": 170 - stock}
                )
                stock = 170
            demand = int(rng.poisson(3 + 2 * np.sin(2 * np.pi * offset / 365)))
            if stock <= 0:
                unmet_demand += demand
            elif demand:
                lines.append(
                    {"sku": sku, "shipped_at": str(current_date), "qty": demand}
                )
                stock -= demand
    tables = source(spark, "goods_receipts", *receipts), source(
        spark, "shipment_lines", *lines
    )
    estimate = lost_sales(*tables, source(spark, "sku_catalog"), day("2024-12-30"))
    assert sum(collect_column(estimate, "lost_qty")) == pytest.approx(
        unmet_demand, rel=0.1
    )
