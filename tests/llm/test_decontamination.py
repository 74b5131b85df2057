from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stockflow.llm import joins
from stockflow.llm.decontamination import find_contamination
from stockflow.llm.queries import decontamination
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, make_df, rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_contamination_matches_brute_force(
    spark, monkeypatch, without_broadcasts, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    passage = generate_text(1, 25)
    items = [
        (1, passage),
        (1, passage),
        (2, passage[:71]),
        (3, "Solo"),
        (4, "Été à Paris"),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (None, "nobody's item"),
        *((i, " ".join(rng.choices("ab", k=i))) for i in range(7, 14)),
    ]
    texts = [
        None,
        "",
        "...",
        passage.upper().replace(" ", ",\n"),
        passage[:53],
        "solo_solo solos",
        "été à paris",
    ]
    texts += [
        "ÉTé à PARIS",
        "Nobody s item",
        generate_text(2, 100_000) + " " + passage[-59:],
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    docs = with_conflicting_columns(
        documents(spark, texts, (3, texts[3]), (None, passage))
    )
    actual = (
        find_contamination(
            docs, with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, *items))
        )
        .orderBy("doc_id")
        .collect()
    )
    hit_positions = [
        [position for span in row.spans for position in range(*span)] for row in actual
    ]
    assert [row.n_hit for row in actual] == [
        len(positions) for positions in hit_positions
    ]
    expected = list(reference_contamination(enumerate(texts), items))
    assert [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(actual, hit_positions)
    ] == expected


def test_handles_empty_inputs(spark):
    assert rows(
        find_contamination(
            documents(spark, ["two words"]), make_df(spark, ITEMS_SCHEMA)
        )
    ) == [(0, 2, 0, [], [])]
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, (1, "word"))
    ).isEmpty()


def test_sample_documents_match_brute_force(spark, small_dir):
    docs, items = (
        rows(
            read_with_inferred_schema(spark, small_dir, table_name).select(
                id_column, "text"
            )
        )
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*doc_fields, len(hits), len(ids), hash_ids(ids), bool(hits))
        for *doc_fields, hits, ids in reference_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(decontamination(spark, small_dir), expected)
