from __future__ import annotations

import pytest
from pyspark.sql.functions import asc_nulls_last

from corpus_pipeline import STAGES, run
from stockflow.llm.piece_model import load_piece_model
from stockflow.llm.pieces import decode_pieces
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_column, make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    shared_passage = generate_text(1, 60)
    benchmark_text = generate_text(2, 20)
    clean_text = generate_text(3, 200)
    texts = [
        clean_text,
        f"{generate_text(4, 30)}\n{shared_passage}",
        f"{shared_passage}\n{generate_text(5, 30)}",
        "a short note",
        "A short  note",
        clean_text,
        replace_random_words(clean_text, 1, 2),
        f"{generate_text(6, 30)} {benchmark_text[:71]} {generate_text(7, 30)}",
        "404 !!!",
        None,
        "猫が座った" * 20,
    ]
    docs = make_df(
        spark,
        SCHEMA,
        *(
            (doc_id, text, "en" if doc_id % 10 else None, "web", 0)
            for doc_id, text in enumerate(texts)
        ),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "item_id BIGINT, text STRING", (1, benchmark_text)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    decoded = decode_pieces(run(spark, str(tmp_path)), load_piece_model())
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate(
            [clean_text, texts[1], generate_text(5, 30), texts[3]]
        )
    ]
    assert_rows(decoded.select("doc_id", "text", "n_chars"), expected)


def test_line_dedup_keeps_short_footer_only_in_first_document(spark, tiny_dir):
    texts = [f"{generate_text(seed, 30)}\nFollow us" for seed in range(12)]
    deduplicated = dict(STAGES)["line_dedup"](spark, documents(spark, texts), tiny_dir)
    assert_rows(
        deduplicated,
        [(0, texts[0]), *((seed, generate_text(seed, 30)) for seed in range(1, 12))],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("line_dedup", [3, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4]),
        ("piece_encoding", [1, 2, 3, 4, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, tiny_dir, name, kept
):
    stage = dict(STAGES)[name]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " ".join([generate_text(1, 999)] * 100)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = make_df(
        spark,
        SCHEMA,
        *((*row, "en" if row[0] == 3 else None, None, None) for row in edge_cases),
    )
    docs = with_conflicting_columns(docs)
    result = stage(spark, docs, tiny_dir)
    assert collect_column(result.orderBy(asc_nulls_last("doc_id")), "doc_id") == kept
    assert result.dtypes == docs.dtypes or name == STAGES[-1][0]
    assert stage(spark, make_df(spark, SCHEMA), tiny_dir).isEmpty()
