"""The purchase, sales and inventory sheet, which combines the six datasets into one wide table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, col, lit, when

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.dates import utc_month, within_utc_days
from stockflow.operators.channels import drop_excluded
from stockflow.operators.rows import once, union_by_name
from stockflow.operators.spread import co_partition

_KEY = ("sku", "month")
# Maps each output column to its source dataset and measure.
_COLUMNS = {
    "sold": ("sales", "qty"),
    "revenue": ("revenue", "amount"),
    "purchased": ("purchase", "qty"),
    "planned": ("purchase_plan", "qty"),
    "transferred": ("transfer", "qty"),
    "stock": ("invent_eom", "qty"),
}


def compute_decimal_revenue(
    postings: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute revenue per SKU and month as decimals, since the revenue dataset's doubles cannot be summed exactly."""
    filtered_postings = drop_excluded(
        postings.filter(within_utc_days("posted_at", through=as_of)), policy
    )
    amounts = once(
        filtered_postings,
        "posting_id",
        "sku",
        utc_month("posted_at").alias("month"),
        "amount",
    )
    return amounts.groupBy(*_KEY).agg(F.sum("amount").alias("amount"))


def build_stock_sheet(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per SKU and month present in any dataset, with measures summed across channels.

    A flow measure is 0.0 if its dataset has no matching rows, and null if all its values are null. Stock is a balance,
    so it is null if there is no matching row. Measures are summed in their original type, then cast to double.

    The datasets are already aggregated, with few rows per key, so they are shuffled without map-side aggregation.
    """
    measure_dfs, agg_exprs = [], []
    for bit_index, (column, (dataset, measure)) in enumerate(_COLUMNS.items()):
        source_mask = lit(2**bit_index).alias("origin")
        measure_dfs.append(
            datasets[dataset].select(*_KEY, col(measure).alias(column), source_mask)
        )
        has_rows = bit_get(bit_or("origin"), lit(bit_index)) == 1
        total = F.sum(column).cast("double")
        agg_exprs.append(
            when(has_rows, total)
            .otherwise(None if column == "stock" else 0.0)
            .alias(column)
        )
    return (
        union_by_name(*co_partition(measure_dfs, _KEY))
        .filter(col("sku").isNotNull())
        .groupBy(*_KEY)
        .agg(*agg_exprs)
    )
