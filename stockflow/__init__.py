"""Sales, purchasing and stock reporting by SKU, sales channel and month, on Apache Spark.

The top-level API loads and cleans tables. The reports, models and streaming jobs are in the subpackages.
"""

from stockflow.functions.channels import (
    ALLOWED_CHANNELS,
    DEFAULT_POLICY,
    EXCLUDED_CHANNELS,
    ChannelPolicy,
)
from stockflow.operators.channels import drop_excluded, keep_allowed
from stockflow.operators.cleaning import clean_table
from stockflow.operators.conform import with_channel, with_measures, with_month_start
from stockflow.operators.ordering import sort_by_keys, with_row_index, write_sorted
from stockflow.plans.batch_load import attempt_batch, load_batch
from stockflow.session import build_session
from stockflow.sources.sql_files import run_sql_file
from stockflow.sources.tables import read_table, register_sources

__all__ = [
    "ALLOWED_CHANNELS",
    "DEFAULT_POLICY",
    "EXCLUDED_CHANNELS",
    "ChannelPolicy",
    "attempt_batch",
    "build_session",
    "clean_table",
    "drop_excluded",
    "keep_allowed",
    "load_batch",
    "read_table",
    "register_sources",
    "run_sql_file",
    "sort_by_keys",
    "with_channel",
    "with_measures",
    "with_month_start",
    "with_row_index",
    "write_sorted",
]
