from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from stockflow.cli import main
from stockflow.registry import named_queries
from tests.support import assert_rows, day, source_arrow, write_tables

LINES = [
    {"sku": "A", "channel": "Pop-up", "shipped_at": "2025-01-05", "qty": 1},
    {"sku": "A", "channel": "online", "shipped_at": "2025-01-05", "qty": 2},
    {"sku": "A", "channel": "Pop-up", "shipped_at": "2025-01-06", "qty": 4},
]
JANUARY = day("2025-01-01")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockflow.cli.build_session", lambda: spark)
    data_dir = write_tables(tmp_path / "data", shipment_lines=LINES)
    return lambda *args: main([*map(str, args), "--data", data_dir])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listed] == list(named_queries())


def test_run_applies_as_of_date_and_allowed_channels(run, tmp_path):
    run(
        "run",
        "sales_monthly",
        "--as-of",
        "2025-01-05",
        "--allow",
        "pop-up",
        "--out",
        tmp_path / "out",
    )
    assert_rows(pq.read_table(tmp_path / "out"), [("A", "Pop-up", JANUARY, 1.0)])


def test_run_rejects_unsupported_query_option(run):
    with pytest.raises(SystemExit, match="month_start takes no as_of"):
        run("run", "month_start", "--as-of", "2025-01-05")


def test_sql_file_runs_with_json_parameters(run, tmp_path):
    (tmp_path / "query.sql").write_text(
        "SELECT sum(qty) * :rate AS scaled, :today AS today FROM shipment_lines"
    )
    run(
        "sql",
        tmp_path / "query.sql",
        "--params",
        '{"rate": 2}',
        "--as-of",
        "2025-01-01",
        "--out",
        tmp_path / "out",
    )
    assert_rows(pq.read_table(tmp_path / "out"), [(14.0, JANUARY)])


def test_sql_on_catalog_tables_does_not_require_data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockflow.cli.build_session", lambda: spark)
    spark.sql(
        "SELECT explode(array(' Retail ', 'others')) AS channel"
    ).createOrReplaceTempView("tills")
    (tmp_path / "query.sql").write_text(
        "SELECT channel FROM tills WHERE is_allowed_channel(channel)"
    )
    main(["sql", str(tmp_path / "query.sql"), "--out", str(tmp_path / "out")])
    assert_rows(pq.read_table(tmp_path / "out"), [(" Retail ",)])


def test_load_fails_on_missing_file_and_resumes_only_with_same_policy(
    run, tmp_path, capsys
):
    (tmp_path / "manifest.json").write_text(
        json.dumps({"units": "units.sql", "skus": "skus.sql"})
    )
    (tmp_path / "units.sql").write_text("SELECT qty FROM shipment_lines")
    args = (
        "load",
        "--manifest",
        tmp_path / "manifest.json",
        "--as-of",
        "2025-01-01",
        "--store",
        tmp_path / "store",
    )
    for policy_args in (["--allow", "pop-up"], []):
        with pytest.raises(SystemExit, match="1"):
            run(*args, *policy_args)
        stdout = capsys.readouterr().out
        assert "failed" in stdout and "kept" not in stdout
    (tmp_path / "skus.sql").write_text("SELECT sku FROM sku_catalog")
    run(*args)
    assert "kept" in capsys.readouterr().out
    run(*args)
    assert "kept" not in capsys.readouterr().out


def test_missing_source_tables_error_includes_data_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockflow.cli.build_session", lambda: spark)
    with pytest.raises(FileNotFoundError, match="no source tables in /nowhere"):
        main(["load", "--data", "/nowhere", "--store", str(tmp_path)])


def test_stream_reports_no_input_files(run, tmp_path, capsys):
    (tmp_path / "data" / "report_files").mkdir()
    run("stream", "report_files", "--store", tmp_path / "stream")
    assert "No files have landed" in capsys.readouterr().out


def test_merge_and_stream_produce_same_sales(run, tmp_path):
    (tmp_path / "data" / "shipment_lines").mkdir()
    pq.write_table(
        source_arrow("shipment_lines", LINES),
        tmp_path / "data" / "shipment_lines" / "first.parquet",
    )
    run(
        "stream",
        "sales_monthly",
        "--store",
        tmp_path / "stream",
        "--finish",
        "--out",
        tmp_path / "streamed",
    )
    run(
        "merge",
        "sales",
        1,
        "--through",
        "2025-01-31",
        "--store",
        tmp_path / "merge",
        "--out",
        tmp_path / "merged",
    )
    assert_rows(
        pq.read_table(tmp_path / "streamed"), [("A", "online", JANUARY, 2.0, 1)]
    )
    assert_rows(
        pq.read_table(tmp_path / "merged"), [("A", "online", JANUARY, 2.0, 1, 1, 1)]
    )
