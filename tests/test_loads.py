from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from stockflow import attempt_batch, load_batch, register_sources
from stockflow.operators.schema import SchemaMismatchError
from stockflow.plans.backfill import backfill
from stockflow.plans.current_plan import CurrentPlanTable
from stockflow.plans.datasets import MANIFEST
from stockflow.plans.loads import Load, build_load_windows
from stockflow.plans.publication import DuplicateKeyError, publish, read_publication
from stockflow.plans.queries import dataset_batch_load, sales_monthly
from stockflow.plans.report_ingest import ReportLineStore
from stockflow.plans.sales_table import MonthlySalesTable
from stockflow.storage.folders import Folder
from stockflow.storage.stored_table import StoredTable
from tests.support import assert_rows, collect_column, day, rows, source, write_tables

AS_OF = day("2025-10-28")
SEPTEMBER = day("2025-09-01")
OCTOBER = day("2025-10-01")


def crash_before_commit():
    return patch.object(Folder, "create_text", side_effect=OSError("power cut"))


@pytest.fixture
def manifest(tmp_path):
    queries = {
        "first": "SELECT :today AS today",
        "second": "SELECT id FROM range(3)",
        "third": "SELECT id FROM range(0)",
    }
    for name, sql in queries.items():
        (tmp_path / f"{name}.sql").write_text(sql)
    return {name: tmp_path / f"{name}.sql" for name in queries}


def test_batch_registers_datasets_by_name_and_reports_row_and_column_counts(
    spark, manifest
):
    batch = load_batch(spark, manifest, AS_OF)
    assert rows(batch.datasets["first"]) == rows(spark.table("first")) == [(AS_OF,)]
    assert rows(batch.report()) == [
        (1, "first", "first.sql", "loaded", 1, 1),
        (2, "second", "second.sql", "loaded", 3, 1),
        (3, "third", "third.sql", "loaded", 0, 1),
    ]


def test_default_date_is_read_once_per_batch(spark, manifest):
    with patch("stockflow.plans.batch_load.date") as mock_date:
        mock_date.today.side_effect = [date(2025, 12, 31), date(2026, 1, 1)]
        batch = load_batch(
            spark,
            {"before midnight": manifest["first"], "after midnight": manifest["first"]},
        )
    assert [rows(dataset) for dataset in batch.datasets.values()] == [
        [(date(2025, 12, 31),)]
    ] * 2


def test_query_runtime_error_stops_batch_at_failing_dataset(spark, manifest):
    manifest["second"].write_text("SELECT 1 / (id - 2) AS quotient FROM range(3)")
    assert attempt_batch(spark, manifest).statuses == {
        "first": "loaded",
        "second": "failed",
        "third": "not_run",
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        load_batch(spark, manifest)


def test_failed_batch_resumes_without_reloading_completed_datasets(
    spark, manifest, tmp_path
):
    store_path = str(tmp_path / "store")
    failed = attempt_batch(
        spark, {**manifest, "second": tmp_path / "absent.sql"}, AS_OF, store=store_path
    )
    resumed = load_batch(spark, manifest, AS_OF, store=store_path)
    assert isinstance(failed.error, FileNotFoundError)
    assert rows(failed.report().select("status", "n_rows")) == [
        ("loaded", 1),
        ("failed", None),
        ("not_run", None),
    ]
    assert rows(resumed.report().select("status", "n_rows")) == [
        ("kept", 1),
        ("loaded", 3),
        ("loaded", 0),
    ]
    assert (
        resumed.datasets["first"].inputFiles() == failed.datasets["first"].inputFiles()
    )


def test_resume_reloads_dataset_if_uncommitted_or_date_or_query_changed(
    spark, manifest, tmp_path
):
    def run_batch(as_of):
        failing_manifest = {**manifest, "second": tmp_path / "absent.sql"}
        return attempt_batch(
            spark, failing_manifest, as_of, store=str(tmp_path / "store")
        ).statuses["first"]

    with crash_before_commit():
        assert run_batch(AS_OF) == "failed"
    assert [run_batch(AS_OF), run_batch(AS_OF), run_batch(day("2025-10-29"))] == [
        "loaded",
        "kept",
        "loaded",
    ]
    manifest["first"].write_text("SELECT :today + 1 AS tomorrow")
    assert run_batch(day("2025-10-29")) == "loaded"


def test_completed_batch_is_reloaded_on_rerun(spark, tmp_path):
    def load_and_count_sales(skus):
        lines = [
            {"sku": sku, "channel": "online", "shipped_at": "2025-10-01", "qty": 1}
            for sku in skus
        ]
        path = write_tables(tmp_path / "data", shipment_lines=lines)
        return (
            dataset_batch_load(spark, path, store=str(tmp_path / "store"))
            .filter("dataset = 'sales'")
            .first()
            .n_rows
        )

    assert [load_and_count_sales("A"), load_and_count_sales("ABC")] == [1, 3]


def test_missing_source_column_raises_error_naming_the_column(spark, tmp_path):
    lines_df = source(
        spark, "shipment_lines", {"sku": "A", "shipped_at": "2025-10-01", "qty": 1}
    )
    lines_df.drop("channel", "note").write.parquet(
        str(tmp_path / "shipment_lines.parquet")
    )
    with pytest.raises(
        SchemaMismatchError, match="shipment_lines.parquet has no column channel$"
    ):
        sales_monthly(spark, str(tmp_path))


def test_publish_is_atomic_and_rejects_invalid_datasets(spark, tmp_path):
    receipts = [{"sku": "A", "received_on": "2025-10-02", "qty": None}]
    revisions = [
        {
            "po_line_id": 1,
            "revised_at": "2025-09-01",
            "sku": "A",
            "due_on": "2025-10-02",
            "qty": 5,
        }
    ]
    postings = [
        {"sku": "A", "channel": "Retail", "posted_at": "2025-09-09", "amount": "1.10"}
    ]
    path = write_tables(
        tmp_path / "data",
        goods_receipts=receipts,
        plan_revisions=revisions,
        revenue_postings=postings,
    )
    register_sources(spark, path)
    output_dir = str(tmp_path / "published")
    invalid_query_path = tmp_path / "faulty.sql"
    revenue_row = ("revenue", "A", "Retail", None, SEPTEMBER, 0.0, 1.1)
    initial_rows = [revenue_row, ("purchase_plan", "A", None, None, OCTOBER, 5.0, 0.0)]
    assert_rows(publish(spark, day("2025-09-30"), output_dir), initial_rows)

    for expected_error, sql in [
        (SchemaMismatchError, "SELECT 'A' AS sku, :today AS month, 1 AS qty"),
        (
            DuplicateKeyError,
            "SELECT string(NULL) AS sku, :today AS month, double(id) AS qty FROM range(2)",
        ),
    ]:
        invalid_query_path.write_text(sql)
        with patch.dict(MANIFEST, invent_eom=invalid_query_path), pytest.raises(
            expected_error, match="invent_eom"
        ):
            publish(spark, AS_OF, output_dir)
    with crash_before_commit(), pytest.raises(OSError, match="power cut"):
        publish(spark, AS_OF, output_dir)
    assert_rows(read_publication(spark, output_dir), initial_rows)

    with patch.object(
        Folder, "create_text", autospec=True, side_effect=Folder.create_text
    ) as commit_spy:
        assert_rows(
            publish(spark, AS_OF, output_dir),
            [revenue_row, ("purchase", "A", None, None, OCTOBER, None, 0.0)],
        )
    assert commit_spy.call_count == 1
    assert_rows(read_publication(spark, output_dir, ["revenue"]), [revenue_row])


def test_backfill_is_point_in_time_and_overwrites_only_requested_dates(spark, tmp_path):
    jan_end = day("2025-01-31")
    feb_end = day("2025-02-28")
    late_receipt = {
        "sku": "A",
        "received_on": "2025-01-10",
        "qty": 9,
        "loaded_at": "2025-02-01",
    }
    receipts_df = source(spark, "goods_receipts", late_receipt)
    lines_df = source(
        spark,
        "shipment_lines",
        {"sku": "A", "shipped_at": "2025-01-31 23:59:59", "qty": 2},
    )
    po_line = {"po_line_id": 1, "sku": "A", "due_on": "2025-06-01"}
    revisions_df = source(
        spark,
        "plan_revisions",
        {**po_line, "revised_at": "2025-01-20", "qty": 5},
        {**po_line, "revised_at": "2025-01-10", "qty": 99, "loaded_at": "2025-02-15"},
    )
    store_path = str(tmp_path)
    snapshots = [(jan_end, "A", 0, 2, -2, 5), (feb_end, "A", 9, 2, 7, 5)]
    assert_rows(
        backfill(
            receipts_df, lines_df, revisions_df, [feb_end, jan_end, jan_end], store_path
        ),
        snapshots,
    )
    assert backfill(
        receipts_df, lines_df.limit(0), revisions_df.limit(0), [jan_end], store_path
    ).isEmpty()
    assert_rows(StoredTable(spark, store_path).read(), snapshots[1:])


def test_repeated_or_interrupted_sales_load_is_applied_exactly_once(spark, tmp_path):
    sale = {"sku": None, "channel": "Online", "shipped_at": "2025-09-30 23:59:59"}
    late_sale = {**sale, "line_id": 9, "qty": 4, "loaded_at": "2025-10-01"}
    df = source(
        spark,
        "shipment_lines",
        {**sale, "qty": None, "loaded_at": "2025-09-30 23:59:59"},
        late_sale,
        late_sale,
    )
    first_load, second_load = build_load_windows([day("2025-09-30")])
    table = MonthlySalesTable(spark, str(tmp_path))
    assert table.apply(df, first_load)
    with crash_before_commit(), pytest.raises(OSError):
        table.apply(df, second_load)
    assert_rows(table.read(), [(None, "Online", SEPTEMBER, None, 1, 1, 1)])

    reopened_table = MonthlySalesTable(spark, str(tmp_path))
    assert [
        reopened_table.apply(df, load)
        for load in (second_load, second_load, first_load)
    ] == [True, False, False]
    assert_rows(reopened_table.read(), [(None, "Online", SEPTEMBER, 4.0, 2, 1, 2)])
    for conflicting_load in (
        replace(second_load, number=3),
        Load(1, through=day("2025-01-01")),
    ):
        with pytest.raises(ValueError, match="clashes"):
            reopened_table.apply(df, conflicting_load)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_current_plan_keeps_latest_revision_regardless_of_load_order(
    spark, tmp_path, order
):
    def revision_record(line_id, revised, loaded, **fields):
        return {
            "po_line_id": line_id,
            "revised_at": f"2025-{revised}",
            "loaded_at": f"2025-{loaded}",
            **fields,
        }

    revisions_df = source(
        spark,
        "plan_revisions",
        revision_record(1, "01-20", "01-20", status="cancelled"),
        revision_record(1, "01-10", "02-10", qty=1),
        revision_record(2, "01-20", "01-20", status="cancelled"),
        revision_record(2, "02-10", "02-10", qty=2),
        revision_record(3, "01-20", "01-20", qty=3),
        revision_record(3, "01-20", "02-10", qty=None),
        revision_record(4, "01-20", "01-20", qty=4),
        revision_record(4, "02-10", "02-10", status="cancelled"),
    )
    load_windows = build_load_windows([day("2025-01-31")])
    plan_table = CurrentPlanTable(spark, str(tmp_path))
    for index in order:
        plan_table.apply(revisions_df, load_windows[index])
    assert_rows(
        plan_table.read().select("po_line_id", "revision_id", "qty"),
        [(2, 4, 2), (3, 6, None)],
    )


def test_report_ingest_is_idempotent_uses_per_file_headers_and_quarantines_malformed_input(
    spark, tmp_path
):
    # All reports, including the malformed ones, are synthetic test data.
    bodies = [
        "\ufeffmonth\tsku\tqty\tqty\tmemo\r\n2025/10/5\tA\t1d\t7\t\r\n\r\njunk\t\t 2 \t7\tx\r\n2025-10\tB\r\n",
        "sku\tchannel\tmonth\treturns\nA\t Retail \t202510\t\nA\tothers\t2025-10\t1\nA\t\t2025-10\t1\nA\tb\tc\td\te",
        "SKU\tmonth\nA\t2025-10",
        "sku\tMonth",
        None,
        "sku\tmonth",
    ]
    files_df = source(spark, "report_files", *({"body": body} for body in bodies))
    store = ReportLineStore(spark, str(tmp_path))
    for batch_df in (files_df.filter(col("file_id").isin(1, 3)), files_df, files_df):
        store.ingest(batch_df)
    assert_rows(
        store.lines(),
        [
            (1, 2, "A", None, OCTOBER, None, 0.0),
            (1, 4, None, None, None, 2.0, 0.0),
            (2, 2, "A", " Retail ", None, 0.0, None),
        ],
    )
    assert_rows(
        store.quarantine().drop("sender_id"),
        [
            (1, 5, "too_few_fields", "2025-10\tB"),
            (2, 5, "too_many_fields", "A\tb\tc\td\te"),
            (3, 1, "no_sku_column", bodies[2]),
            (4, 1, "no_month_column", bodies[3]),
            (5, 1, "no_body", None),
        ],
    )
    assert set(collect_column(store.quarantine(), "sender_id")) == {1}
