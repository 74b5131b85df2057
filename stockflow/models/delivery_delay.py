"""Predict an order line's delivery delay at the time it is placed.

The delay is modelled as a supplier effect plus a due-month effect, such as a holiday shutdown. Each is fitted on the
residuals of the other. Both use medians, because a few very late deliveries would skew a mean.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    element_at,
    lit,
    median,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import utc_day
from stockflow.functions.numbers import null_to_zero
from stockflow.operators.lookup import lookup
from stockflow.operators.rows import get_earliest_per_key
from stockflow.purchasing.plan import REVISION_ORDER
from stockflow.storage.workspace import materialize

# An effect estimated from this many lines is shrunk by half.
_SUPPLIER_SHRINKAGE = 0.5
_MONTH_SHRINKAGE = 5.0


def predict_delays(
    revisions: DataFrame, receipts: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_delay`` and, if known, ``actual_delay`` in days for lines placed on or after ``cutoff``.

    Training uses only lines both placed and first delivered before ``cutoff``. A missing supplier falls back to the
    SKU's catalog supplier, and an unknown supplier gets no supplier effect.
    """
    lines = materialize(
        _get_initial_order_terms(revisions, receipts, catalog), "order-lines"
    )
    training = lines.filter(
        (col("placed_on") < cutoff) & (col("first_received_on") < cutoff)
    )
    month_effect = _fit_month_effect(training)
    residual = col("actual_delay") - month_effect
    intercept = training.agg(null_to_zero(median(residual))).first()[0]
    supplier_effects = training.groupBy("likely_supplier").agg(
        _shrunken_median(residual - intercept, _SUPPLIER_SHRINKAGE).alias("habit")
    )
    prediction = intercept + null_to_zero("habit") + month_effect
    return (
        lines.filter(col("placed_on") >= cutoff)
        .transform(lookup, supplier_effects, "likely_supplier", ["po_line_id"])
        .select(
            "po_line_id",
            "supplier_id",
            prediction.alias("predicted_delay"),
            "actual_delay",
        )
    )


def _get_initial_order_terms(
    revisions: DataFrame, receipts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each order line's earliest revision, with the days from its due date to the first receipt."""
    first_receipts = (
        receipts.filter(known("po_line_id") & (col("qty") > 0))
        .groupBy("po_line_id")
        .agg(F.min("received_on").alias("first_received_on"))
    )
    default_suppliers = catalog.select(
        "sku", col("supplier_id").alias("usual_supplier")
    )
    return (
        get_earliest_per_key(revisions, ["po_line_id"], by=REVISION_ORDER)
        .filter(known("due_on"))
        .join(first_receipts, "po_line_id", "left")
        .transform(lookup, default_suppliers, "sku", ["po_line_id"])
        .select(
            "po_line_id",
            "supplier_id",
            coalesce("supplier_id", "usual_supplier").alias("likely_supplier"),
            F.month("due_on").alias("due_month"),
            utc_day("revised_at").alias("placed_on"),
            "first_received_on",
            datediff("first_received_on", "due_on").alias("actual_delay"),
        )
    )


def _fit_month_effect(training: DataFrame) -> Column:
    """Estimate the days a line's due month adds to its supplier's median delay. Collects at most twelve rows."""
    supplier_medians = training.groupBy("likely_supplier").agg(
        median("actual_delay").alias("usual_delay")
    )
    residual = col("actual_delay") - col("usual_delay")
    effects = dict(
        lookup(training, supplier_medians, "likely_supplier", ["po_line_id"])
        .groupBy("due_month")
        .agg(null_to_zero(_shrunken_median(residual, _MONTH_SHRINKAGE)))
        .collect()
    )
    return element_at(
        lit([effects.get(month, 0.0) for month in range(1, 13)]), col("due_month")
    )


def _shrunken_median(days: Column, shrinkage: float) -> Column:
    """Aggregate to the exact median, shrunk towards 0 for small samples. Stores one counter per distinct delay."""
    return median(days) * count(days) / (count(days) + shrinkage)
