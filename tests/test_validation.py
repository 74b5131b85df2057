from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from stockflow.operators.schema import SchemaMismatchError
from stockflow.quality.validation import (
    find_invalid_rows,
    read_quarantine,
    validate_sources,
)
from stockflow.storage.workspace import materialize
from tests.support import assert_rows, collect_column, physical_plan, source


@pytest.fixture
def catalog(spark):
    return source(spark, "sku_catalog", {"sku": "A"})


def test_invalid_rows_are_quarantined_once_with_all_columns_and_violations(
    spark, catalog, tmp_path
):
    valid_row = {"line_id": 1, "sku": "A", "shipped_at": "2025-01-01", "qty": 1}
    invalid_row = {
        **valid_row,
        "line_id": 2,
        "sku": "a",
        "qty": None,
        "note": "typed by hand",
    }
    lines_df = source(
        spark,
        "shipment_lines",
        valid_row,
        valid_row,
        invalid_row,
        invalid_row,
        invalid_row,
        {"line_id": 3},
    )
    for _ in range(2):
        summary_df = validate_sources(
            {"shipment_lines": lines_df}, catalog, str(tmp_path)
        )
    assert_rows(summary_df, [("shipment_lines", 6, 3, 1, 1, 1, 2, 2, 1)])
    assert_rows(
        read_quarantine(spark, str(tmp_path), "shipment_lines").select(
            "line_id", "note", "faults"
        ),
        [
            (2, "typed by hand", ["unlisted_sku", "null_measure"]),
            (3, None, ["null_sku", "null_date", "null_measure"]),
        ],
    )


def test_schema_mismatch_fails_before_any_write(spark, catalog, tmp_path):
    receipts_df = (
        source(spark, "goods_receipts")
        .withColumn("qty", lit("3"))
        .withColumnRenamed("sku", "code")
    )
    sources = {
        "shipment_lines": source(spark, "shipment_lines"),
        "goods_receipts": receipts_df,
    }
    with pytest.raises(
        SchemaMismatchError,
        match="sku is missing; qty is string, not int; code is not expected",
    ):
        validate_sources(sources, catalog, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_note_column_is_not_shuffled_for_valid_rows(spark, catalog, without_broadcasts):
    valid_row = {"sku": "A", "shipped_at": "2025-01-01", "qty": 1, "note": "sound"}
    lines_df = source(
        spark,
        "shipment_lines",
        *[valid_row] * 50,
        {**valid_row, "sku": "B", "note": "faulty"},
    )
    with patch(
        "stockflow.quality.validation.materialize", side_effect=materialize
    ) as materialize_spy:
        assert collect_column(
            find_invalid_rows("shipment_lines", lines_df, catalog), "note"
        ) == ["faulty"]
    candidates_df = materialize_spy.call_args.args[0]
    # The only exchange that includes the note column deduplicates the candidate invalid rows.
    assert (
        len(re.findall(r"\) Exchange\nInput .*note", physical_plan(candidates_df))) == 1
    )
    assert collect_column(candidates_df, "note") == ["faulty"]
