"""Purchase price variance: compare actual and standard costs to detect price drift and outdated standard costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stockflow.functions.columns import known
from stockflow.functions.numbers import MONEY, money_total, safe_divide
from stockflow.operators.rows import once
from stockflow.sources.movements import received


def variance_from_standard(
    receipts: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Compute net units received, actual value, standard value and variance per catalog supplier and month.

    Receipts without a unit cost and SKUs without a standard cost are excluded. Supplier returns count as negative.
    """
    priced_receipts = received(receipts, through=as_of).filter(known("unit_cost"))
    return (
        once(priced_receipts, "receipt_id", "sku", "month", "qty", "unit_cost")
        .groupBy("sku", "month")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum(col("qty") * col("unit_cost")).alias("paid"),
        )
        .join(catalog.filter(known("standard_cost")), "sku")
        .groupBy("supplier_id", "month")
        .agg(
            count("*").alias("n_skus"),
            F.sum("qty").alias("qty"),
            money_total("paid").alias("paid_value"),
            money_total(col("qty") * col("standard_cost")).alias("standard_value"),
        )
        .withColumn("variance", (col("paid_value") - col("standard_value")).cast(MONEY))
        .withColumn("variance_rate", safe_divide("variance", "standard_value"))
    )
