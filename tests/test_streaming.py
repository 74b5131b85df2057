from __future__ import annotations

import os
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockflow.storage.folders import Folder
from stockflow.storage.stored_table import StoredTable
from stockflow.streaming.alerts import StockoutAlertStream
from stockflow.streaming.copies import first_deliveries
from stockflow.streaming.job import is_batch_uncommitted, read_feed
from stockflow.streaming.shop_reports import ShopReportStream
from stockflow.streaming.totals import (
    DailyRevenueStream,
    MonthlySalesStream,
    StockBalanceStream,
)
from stockflow.streaming.unbilled import UnbilledShipmentStream
from tests.support import (
    assert_rows,
    collect_column,
    day,
    make_df,
    utc_timestamp,
    source_arrow,
)


class StreamHarness:
    """Writes input files for a streaming job, recreating the job each time so it relies only on persisted state."""

    def __init__(self, spark, folder, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.delivered = 0
        for source_name in job_type.SOURCES:
            (folder / source_name).mkdir()

    @property
    def job(self):
        return self.job_type(self.spark, self.folder / "store")

    def deliver(self, **records_by_source):
        for source_name, records in records_by_source.items():
            self.delivered += 1
            path = self.folder / source_name / f"{self.delivered}.parquet"
            pq.write_table(source_arrow(source_name, records), path)
            os.utime(path, (self.delivered, self.delivered))
        return self

    def run(self):
        self.job.catch_up(
            *(
                read_feed(self.spark, name, self.folder / name, 1)
                for name in self.job_type.SOURCES
            )
        )
        return self.job

    def stored(self, table_name):
        return StoredTable(self.spark, self.folder / "store" / table_name).read()

    def rows_written(self, table_name):
        """Run the job and return the number of rows it writes to the given table."""
        existing_files = set((self.folder / "store" / table_name).rglob("*.parquet"))
        self.run()
        new_files = (
            set((self.folder / "store" / table_name).rglob("*.parquet"))
            - existing_files
        )
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    def crash_and_resume(self):
        """Crash right after a batch's first table commit, before Spark marks the batch complete, then restart."""
        commit = Folder.create_text

        def commit_and_crash(*args):
            commit(*args)
            raise OSError("power cut")

        expect_crash = pytest.raises(StreamingQueryException, match="power cut")
        with patch.object(Folder, "create_text", commit_and_crash), expect_crash:
            self.run()
        return self.run()


def test_monthly_sales_deduplicate_and_assign_late_lines_to_shipment_month(
    spark, tmp_path
):
    line = {
        "line_id": 1,
        "sku": "A",
        "channel": "Online",
        "shipped_at": "2023-01-31 23:59:59",
        "qty": 2,
    }
    line_with_nulls = {
        **line,
        "line_id": 2,
        "sku": None,
        "shipped_at": "2025-06-01",
        "qty": None,
    }
    harness = StreamHarness(spark, tmp_path, MonthlySalesStream)
    harness.deliver(
        shipment_lines=[
            line,
            line,
            line_with_nulls,
            {**line, "line_id": 3, "channel": "others"},
        ]
    ).run()
    job = harness.deliver(
        shipment_lines=[line, {**line, "line_id": 4, "qty": -5}]
    ).crash_and_resume()
    assert_rows(
        job.read(),
        [
            ("A", "Online", day("2023-01-01"), -3.0, 2),
            (None, "Online", day("2025-06-01"), None, 1),
        ],
    )


def test_daily_revenue_tracks_late_postings_separately_without_duplicates(
    spark, tmp_path
):
    late = {
        "posting_id": 2,
        "channel": "retail",
        "posted_at": "2025-03-01",
        "amount": 2.2,
        "loaded_at": "2025-03-05",
    }
    on_time = {
        **late,
        "posting_id": 1,
        "channel": " Retail",
        "amount": 1.1,
        "loaded_at": "2025-03-04 23:59:59",
    }
    harness = StreamHarness(spark, tmp_path, DailyRevenueStream)
    harness.deliver(
        revenue_postings=[late, {**on_time, "posting_id": 3, "channel": None}]
    )
    harness.deliver(
        revenue_postings=[on_time, late, {**late, "posting_id": 4, "channel": "Others"}]
    )
    job = harness.crash_and_resume()
    march = day("2025-03-01")
    expected = [
        (march, "retail", 1, Decimal("1.10"), 1, Decimal("2.20")),
        (march, None, 1, Decimal("1.10"), 0, 0),
    ]
    assert_rows(job.read(), expected)
    assert collect_column(job.late_postings(), "posting_id") == [2]


def test_balances_aggregate_three_streams_with_overlapping_ids(spark, tmp_path):
    receipt = {"sku": "A", "received_on": "2025-01-01", "qty": 10}
    line = {"sku": "A", "channel": None, "shipped_at": "2025-01-09", "qty": 7}
    transfer = {
        "sku": "A",
        "channel": "Online",
        "to_channel": None,
        "moved_on": "2025-01-05",
        "qty": 4,
    }
    harness = StreamHarness(spark, tmp_path, StockBalanceStream)
    harness.deliver(goods_receipts=[receipt], shipment_lines=[line])
    harness.deliver(
        goods_receipts=[receipt],
        stock_transfers=[transfer, {**transfer, "to_channel": "online "}],
    )
    job = harness.crash_and_resume()
    assert_rows(
        job.read(),
        [
            ("A", "online", 6, 2, day("2025-01-05")),
            ("A", None, -3, 2, day("2025-01-09")),
        ],
    )


def test_batch_writes_only_affected_balances_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stockflow.storage.stored_table._MAX_FOLDERS", 2)
    receipts = [
        {"receipt_id": i, "sku": str(i % 50), "received_on": "2025-01-01", "qty": 1}
        for i in range(52)
    ]
    harness = StreamHarness(spark, tmp_path, StockBalanceStream)
    assert harness.deliver(goods_receipts=receipts[:50]).rows_written("balances") == 50
    assert harness.deliver(goods_receipts=receipts[50:51]).rows_written("balances") == 1
    job = harness.deliver(goods_receipts=receipts[51:]).run()
    assert harness.stored("balances").count() == 50
    assert sorted(collect_column(job.read(), "stock")) == [1] * 48 + [2] * 2


def test_alerts_write_state_incrementally_and_allow_advancing_idle_source_watermark(
    spark, tmp_path, monkeypatch
):
    def make_receipt(receipt_id, load_day, qty):
        return {
            "receipt_id": receipt_id,
            "sku": str(receipt_id % 50),
            "qty": qty,
            "loaded_at": f"2025-01-{load_day:02}",
        }

    harness = StreamHarness(spark, tmp_path, StockoutAlertStream)
    assert (
        harness.deliver(
            goods_receipts=[make_receipt(i, 1, 1) for i in range(50)]
        ).rows_written("state")
        == 50
    )
    assert (
        harness.deliver(goods_receipts=[make_receipt(50, 2, 1)]).rows_written("state")
        == 1
    )
    assert harness.job.read().isEmpty()
    harness.job.advance("shipment_lines", utc_timestamp("2025-02-01"))
    assert harness.job.read().count() == 50
    # One updated balance and one newly buffered row.
    assert (
        harness.deliver(goods_receipts=[make_receipt(100, 3, -2)]).rows_written("state")
        == 2
    )

    monkeypatch.setattr("stockflow.storage.stored_table._MAX_FOLDERS", 1)
    harness.job.finish()
    assert_rows(
        harness.job.read().filter("stock < 1"),
        [("0", utc_timestamp("2025-01-03"), "out_of_stock", 0)],
    )
    assert_rows(
        harness.stored("state").groupBy("kind").count(),
        [("alert", 51), ("balance", 50)],
    )


def test_postings_are_evicted_from_state_once_matching_line_is_seen(spark, tmp_path):
    sale = {"channel": "retail", "shipped_at": "2025-03-05", "qty": 1, "unit_price": 1}
    lines = [sale, {**sale, "channel": "wholesale"}, {**sale, "qty": -1}]

    def make_postings(*line_ids):
        return [{"line_id": line_id, "posted_at": "2025-03-06"} for line_id in line_ids]

    harness = StreamHarness(spark, tmp_path, UnbilledShipmentStream)
    harness.deliver(
        shipment_lines=lines, revenue_postings=make_postings(1, 2, 4, 5)
    ).run()
    assert sorted(collect_column(harness.stored("open_items"), "line_id")) == [4, 5]
    harness.deliver(
        shipment_lines=[{"line_id": 4}], revenue_postings=make_postings(1, 3)
    ).crash_and_resume()
    assert collect_column(harness.stored("open_items"), "line_id") == [5]


def test_alerts_wait_for_slower_stream_and_all_rows_with_same_timestamp(
    spark, tmp_path
):
    def make_receipt(receipt_id, hour, qty):
        return {
            "receipt_id": receipt_id,
            "sku": "A",
            "qty": qty,
            "loaded_at": f"2025-01-01 {hour:02}:00",
        }

    def make_line(line_id, hour, qty):
        return {
            "line_id": line_id,
            "sku": "A",
            "qty": qty,
            "loaded_at": f"2025-01-01 {hour:02}:00",
        }

    def make_alert(hour, alert_type, stock):
        return ("A", utc_timestamp(f"2025-01-01 {hour:02}:00"), alert_type, stock)

    harness = StreamHarness(spark, tmp_path, StockoutAlertStream)
    harness.deliver(
        goods_receipts=[make_receipt(1, 1, 5), make_receipt(2, 2, 1)],
        shipment_lines=[make_line(1, 2, 8), make_line(2, 3, 1)],
    )
    assert_rows(harness.run().read(), [make_alert(1, "in_stock", 5)])

    # The remaining 02:00 receipt arrives, so that hour has no stockout. The file also contains two duplicates.
    harness.deliver(
        goods_receipts=[
            make_receipt(3, 2, 3),
            make_receipt(2, 2, 1),
            make_receipt(1, 1, 5),
            make_receipt(4, 5, 4),
        ]
    )
    job = harness.deliver(shipment_lines=[make_line(3, 4, 1)]).crash_and_resume()
    assert_rows(
        job.read(), [make_alert(1, "in_stock", 5), make_alert(3, "out_of_stock", 0)]
    )
    assert collect_column(job.stragglers(), "row_id") == [1]

    job.finish()
    job.finish()
    assert_rows(
        job.read(),
        [
            make_alert(1, "in_stock", 5),
            make_alert(3, "out_of_stock", 0),
            make_alert(5, "in_stock", 3),
        ],
    )


def test_line_is_unbilled_until_in_window_posting_arrives_regardless_of_delay(
    spark, tmp_path
):
    def make_line(line_id):
        return {
            "line_id": line_id,
            "channel": "Retail",
            "shipped_at": "2025-03-05 12:00",
            "qty": 2,
            "unit_price": 1.25,
        }

    def make_posting(line_id, posted_at):
        return {"line_id": line_id, "posted_at": f"2025-03-{posted_at}"}

    harness = StreamHarness(spark, tmp_path, UnbilledShipmentStream)
    early_postings = [
        make_posting(1, "04 12:00"),
        make_posting(3, "04 11:59:59"),
        make_posting(4, "04 01:00"),
        make_posting(4, "04 23:00"),
    ]
    job = harness.deliver(
        shipment_lines=[make_line(1), make_line(2), make_line(3)],
        revenue_postings=early_postings,
    ).run()
    assert sorted(collect_column(job.read(), "line_id")) == [2, 3]

    late_postings = [
        make_posting(2, "12 12:00"),
        make_posting(2, "12 23:00"),
        make_posting(3, "12 12:00:01"),
    ]
    job = harness.deliver(
        shipment_lines=[make_line(1), make_line(3), make_line(4)],
        revenue_postings=late_postings,
    ).crash_and_resume()
    assert_rows(job.read(), [(3, None, "retail", day("2025-03-05"), Decimal("2.50"))])


def test_corrected_report_overwrites_sender_month_and_stale_report_is_ignored(
    spark, tmp_path
):
    # These reports, including the malformed line, are synthetic test data.
    def make_report(file_id, sent_at, *lines):
        return {
            "file_id": file_id,
            "sent_at": sent_at,
            "body": "\n".join(["sku\tmonth\tqty", *lines]),
        }

    harness = StreamHarness(spark, tmp_path, ShopReportStream)
    harness.deliver(
        report_files=[
            make_report(
                1,
                "2025-03-02",
                "A\t2025-01\t1",
                "B\t2025-01\t2",
                "A\t2025-02\t3",
                "broken",
            )
        ]
    )
    harness.deliver(
        report_files=[
            make_report(
                2, "2025-03-02", "A\t2025-01\t4", "A\t2025-01\t4", "C\t2025-01\tinf"
            ),
            make_report(3, "2025-03-01", "Z\t2025-02\t9"),
        ]
    )
    job = harness.crash_and_resume()
    january = day("2025-01-01")
    february = day("2025-02-01")
    expected = [
        (1, january, "A", 2, 8.0, 0.0),
        (1, january, "C", 2, None, 0.0),
        (1, february, "A", 1, 3.0, 0.0),
    ]
    assert_rows(job.read(), expected)
    assert_rows(job.quarantine(), [(1, 1, 5, "too_few_fields", "broken")])


def test_deduplication_distinguishes_adjacent_ids_across_bigint_range(spark, tmp_path):
    def deduplicate_batch(batch_id, ids):
        with first_deliveries(
            make_df(spark, "id BIGINT", *zip(ids)), "id", str(tmp_path), batch_id
        ) as deduped_df:
            return sorted(collect_column(deduped_df, "id"))

    initial_ids = [-(2**63), -65, -1, 0, 63, 2**40]
    new_ids = [-64, 1, 31, 32, 64, 2**40 + 64, 2**63 - 1]
    assert deduplicate_batch(0, initial_ids * 2) == initial_ids
    assert deduplicate_batch(1, initial_ids + new_ids) == new_ids
    assert deduplicate_batch(2, initial_ids + new_ids) == []


def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1), {"batch": 5})
    assert [is_batch_uncommitted(table, 5), is_batch_uncommitted(table, 6)] == [
        False,
        True,
    ]
    for unexpected_batch_id in (0, 7):
        with pytest.raises(RuntimeError, match="checkpoint"):
            is_batch_uncommitted(table, unexpected_batch_id)
