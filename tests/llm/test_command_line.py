from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stockflow.llm import __main__ as command_line
from tests.llm.corpus import documents
from tests.support import assert_rows


def test_writes_query_output_and_fails_if_directory_exists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, ["Licensed under the MIT License.", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "out")
    argv = ["license_scan", "--data", str(tmp_path), "--out", output_dir]
    command_line.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(argv)
    assert_rows(
        spark.read.parquet(output_dir).select("doc_id", "license_category"),
        [(0, "permissive"), (1, "none")],
    )
