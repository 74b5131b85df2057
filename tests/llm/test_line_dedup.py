from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from stockflow.llm import joins
from stockflow.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from stockflow.llm.queries import line_dedup
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows

UNREACHABLE_THRESHOLD = 10**9


def reference_line_dedup(docs, min_words, boilerplate_threshold):
    docs, first_occurrences = sorted(docs), {}
    line_counts = Counter(
        line.removesuffix("\r") for _, text in docs for line in (text or "").split("\n")
    )
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        non_blank = [
            (i, line.removesuffix("\r"), len(split_words(line)))
            for i, line in enumerate(lines)
            if split_words(line)
        ]
        removed_indices = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_words, len(non_blank)) + 1):
                has_boilerplate = any(
                    line_counts[line] >= boilerplate_threshold
                    for _, line, _ in non_blank[start:end]
                )
                if (
                    has_boilerplate
                    or sum(n_words for _, _, n_words in non_blank[start:end])
                    >= min_words
                ):
                    first_occurrence = first_occurrences.setdefault(
                        tuple(line for _, line, _ in non_blank[start:end]),
                        (doc_id, end),
                    )
                    if first_occurrence <= (doc_id, start):
                        removed_indices.update(
                            range(non_blank[start][0], non_blank[end - 1][0] + 1)
                        )
        for (prev_index, *_), (next_index, *_) in itertools.pairwise(non_blank):
            removed_indices.update(
                range(prev_index, next_index)
                if {prev_index, next_index} <= removed_indices
                else ()
            )
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize(
    ("min_words", "copies"),
    [(1, UNREACHABLE_THRESHOLD), (7, UNREACHABLE_THRESHOLD), (5, 3)],
)
def test_random_texts_with_duplicate_lines_match_brute_force(
    spark, monkeypatch, many_partitions, min_words, copies
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rng = random.Random(min_words)
    lines = ["a", "a\r", "b", "c d", "e f g", "", " "] * 30 + [
        f"rare {i}" for i in range(5000)
    ]
    weights = [0.005 if line.startswith("rare") else 1 for line in lines]
    texts = [None, "", "\n"] + [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 25))) for _ in range(300)
    ]
    texts += [texts[10]] * 150
    docs = with_conflicting_columns(
        documents(spark, texts, (5, texts[5]), (None, texts[6]))
    )
    actual = remove_repeated_runs(
        docs, min_words, count_as="n", boilerplate_copies=copies
    )
    assert actual.columns == docs.columns
    assert_rows(
        actual.select("doc_id", "text", "n"),
        reference_line_dedup(enumerate(texts), min_words, copies),
    )


def test_finds_maximal_runs_without_length_limit_and_ignores_short_duplicates(spark):
    long_run = [generate_text(seed, 30) for seed in range(20_000)]
    doc_lines = [
        [*long_run, "the end"],
        ["new", *long_run[5:], "the end", "newer"],
        [long_run[7], "other", long_run[8]],
        ["la " * 25] * 9,
    ]
    docs = documents(spark, map("\n".join, doc_lines))
    assert_rows(find_repeated_runs(docs, min_words=50), [(1, 1, 19_997), (3, 2, 9)])
    assert_rows(
        find_repeated_runs(docs), [(1, 1, 19_997), (2, 0, 1), (2, 2, 3), (3, 1, 9)]
    )


def test_removes_boilerplate_of_any_length_and_keeps_incidental_duplicates(spark):
    boilerplate = (
        [generate_text(1, 9)] * 3
        + [generate_text(2, 30)] * 2
        + ["Home\nAbout us\nOur shops"] * 2
        + ["Advertisement"] * 10
    )
    duplicates = boilerplate + ["Yes."] * 9 + ["So it was said."] * 2
    texts = [
        f"start {i}\n{duplicate}\nend {i}" for i, duplicate in enumerate(duplicates)
    ]
    expected = [
        (i, f"start {i}\nend {i}" if duplicates[i] in boilerplate[:i] else text)
        for i, text in enumerate(texts)
    ]
    assert_rows(remove_repeated_runs(documents(spark, texts)), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, small_dir):
    docs = rows(
        read_with_inferred_schema(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    assert_rows(line_dedup(spark, small_dir), reference_line_dedup(docs, 5, 10))
