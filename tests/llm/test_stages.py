from __future__ import annotations

import json

import pytest

from stockflow.llm.stages import run_stages
from tests.llm.corpus import documents
from tests.support import assert_rows


def test_failed_run_resumes_from_checkpoint_and_completed_run_restarts(spark, tmp_path):
    input_dir = tmp_path / "data"
    other_input_dir = tmp_path / "other"
    checkpoint_dir = tmp_path / "store"
    calls = []

    def drop_null_text(spark, docs, data_dir):
        calls.append(data_dir)
        return docs.filter("text IS NOT NULL")

    def run(data_dir, text_expr):
        stages = [
            ("filled", drop_null_text),
            (
                "last",
                lambda spark, docs, _: docs.selectExpr("doc_id", f"{text_expr} text"),
            ),
        ]
        return run_stages(spark, stages, str(data_dir), str(checkpoint_dir))

    documents(spark, ["a", None, "b"]).write.parquet(
        str(input_dir / "documents.parquet")
    )
    documents(spark, []).write.parquet(str(other_input_dir / "documents.parquet"))
    with pytest.raises(Exception, match="stopped while writing"):
        run(input_dir, "string(raise_error('stopped while writing'))")
    assert_rows(run(other_input_dir, "upper(text)"), [])
    assert_rows(run(input_dir, "upper(text)"), [(0, "A"), (2, "B")])
    assert calls == [str(input_dir), str(other_input_dir)]

    documents(spark, [], (7, "c")).write.mode("append").parquet(
        str(input_dir / "documents.parquet")
    )
    assert_rows(run(input_dir, "upper(text)"), [(0, "A"), (2, "B"), (7, "C")])
    assert sorted(
        json.loads(manifest.read_text())["rows"]
        for manifest in checkpoint_dir.glob("*/*/1-filled.json")
    ) == [0, 2, 3]
