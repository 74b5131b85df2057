"""Sales comparisons: year over year, budget versus actual, and launch sell-through."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.functions.dates import month_of, months_apart, within_days
from stockflow.functions.numbers import clip_at_zero, money_total, safe_divide, total
from stockflow.inventory.ledger import stock_ledger
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.operators.rows import once, union_by_name
from stockflow.operators.series import running_total
from stockflow.periods import last_month_end, year_to_date
from stockflow.sources.budget import parse_budget_entries
from stockflow.sources.movements import normalize_and_filter_channels, posted, shipped


def compute_revenue_bridge(
    lines: DataFrame,
    postings: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Split the change in year-to-date revenue per SKU and allowed channel into a volume and a price effect.

    The effects are null unless units were sold in both years, in which case they sum to the revenue change.
    """
    periods = {"prev": year_to_date(as_of, years_back=1), "cur": year_to_date(as_of)}
    date_range = periods["prev"][0], periods["cur"][1]
    in_period = {
        name: within_days("month", *bounds) for name, bounds in periods.items()
    }

    def filter_and_deduplicate(
        df: DataFrame, id_col: str, measure_col: str
    ) -> DataFrame:
        df = normalize_and_filter_channels(df, policy).filter(
            in_period["prev"] | in_period["cur"]
        )
        return once(df, id_col, *MONTHLY_KEY, measure_col)

    has_both_prices = known("prev_price", "cur_price")
    volume_effect = (col("cur_qty") - col("prev_qty")) * col("prev_price")
    price_effect_numerator = col("cur_revenue") * col("prev_qty") - col(
        "prev_revenue"
    ) * col("cur_qty")
    return (
        union_by_name(
            filter_and_deduplicate(shipped(lines, *date_range), "line_id", "qty"),
            filter_and_deduplicate(
                posted(postings, *date_range), "posting_id", "amount"
            ),
        )
        .groupBy("sku", "channel")
        .agg(
            *(
                total("qty", where=in_period[name]).alias(f"{name}_qty")
                for name in periods
            ),
            *(
                money_total("amount", where=in_period[name]).alias(f"{name}_revenue")
                for name in periods
            ),
        )
        .withColumns(
            {
                f"{name}_price": safe_divide(f"{name}_revenue", f"{name}_qty")
                for name in periods
            }
        )
        .withColumns(
            {
                "volume_effect": when(has_both_prices, volume_effect),
                "price_effect": when(
                    has_both_prices, safe_divide(price_effect_numerator, "prev_qty")
                ),
            }
        )
    )


def compute_budget_attainment(
    budget: DataFrame,
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare budgeted and actual units per SKU, allowed channel and complete month of the year.

    For duplicate budget keys, the last row with a parseable quantity is used.
    """
    ytd_range = year_to_date(as_of)
    budget_entries = parse_budget_entries(budget).filter(
        known("qty")
        & col("channel").isin(*policy.allowed)
        & within_days("month", *ytd_range)
    )
    sales = normalize_and_filter_channels(shipped(lines, *ytd_range), policy)
    return (
        union_by_name(
            budget_entries.withColumnRenamed("qty", "budget_qty"),
            once(sales, "line_id", *MONTHLY_KEY, "qty"),
        )
        .groupBy(*MONTHLY_KEY)
        .agg(
            max_by("budget_qty", "row_id").alias("budget_qty"),
            total("qty").alias("actual_qty"),
        )
        .withColumn("attainment", safe_divide("actual_qty", "budget_qty"))
    )


def compute_cohort_sell_through(
    catalog: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    launched_since: date,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Compute cumulative sell-through (units sold / units received) per monthly launch cohort and age in months.

    Pre-launch movements are attributed to the launch month. Only complete months are reported.
    """
    end_date = last_month_end(as_of)
    launches = catalog.filter(
        within_days("launched_on", launched_since, end_date)
    ).select("sku", month_of("launched_on").alias("launch_month"))
    max_age = least(months_apart("launch_month", lit(end_date)), lit(months - 1))
    cohort_spine = (
        launches.groupBy("launch_month")
        .agg(count("*").alias("n_skus"))
        .withColumn("age", explode(sequence(lit(0), max_age)))
    )
    measures = ("received", "shipped")
    movements = (
        stock_ledger(receipts, lines, end_date)
        .groupBy("sku", month_of("day").alias("month"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .join(launches, "sku")
        .withColumn("age", clip_at_zero(months_apart("launch_month", "month")))
        .filter(col("age") < months)
    )
    return (
        union_by_name(cohort_spine, movements)
        .groupBy("launch_month", "age")
        .agg(
            F.max("n_skus").alias("n_skus"),
            *(total(measure).alias(measure) for measure in measures),
        )
        .withColumns(
            {
                measure: running_total(measure, ["launch_month"], "age")
                for measure in measures
            }
        )
        .withColumn("sell_through", safe_divide("shipped", "received"))
    )
