"""Find benchmark passages in documents with a prefix-filtered set join, using only built-in expressions.

Each item is split into sliding windows of words, and each window is a set of word shingles with their offsets. A
document can only contain a window if it has all of its shingles, so it must have the first under any ordering: with a
required overlap of all ``n`` shingles, the prefix length is ``n - n + 1``. Ordering by ascending corpus frequency makes
that prefix as selective as possible. Candidates that pass the length and position filters are verified against their
actual words, so hash collisions never affect the result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from stockflow.llm.expressions import bind_once
from stockflow.llm.joins import broadcast_if_small, deduplicate_by_id, stored
from stockflow.operators.lookup import lookup
from stockflow.storage.workspace import materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Maximum number of 64-bit rows in the broadcast Bloom filter. Ten million shingles give a 1% false positive rate.
_FILTER_ROWS = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Find the words in each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` of the matched items, and ``spans``: the
    ranges of matched words, as ``start`` (zero-based) and ``end`` (exclusive). ASCII letters are lowercased first.

    An item shorter than a window is treated as one window. Null and empty texts have no words and never match. An item
    with a null id still matches but is not listed; duplicate items count once. Documents with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    shingles = _build_window_shingles(windows, shingle_words)
    shingle_hits = materialize(_find_shingle_hits(docs, shingles), "shingle-sightings")
    candidates, n_candidates = stored(
        _find_candidate_windows(shingle_hits, shingles), "window-candidates"
    )
    matches = materialize(
        _verify_candidates(docs, candidates, n_candidates, windows),
        "window-occurrences",
    )

    matched_items = (
        lookup(
            matches.select("doc_id", "window").distinct(), windows, "window", ["doc_id"]
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        shingle_hits.groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(_merge_hit_spans(matches), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
        )
    )


def _words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _extract_ngram(words: Column, start: Column, length: Column) -> Column:
    return concat_ws(" ", F.slice(words, start + 1, length))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter(size("words") > 0)
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn("start", explode(sequence(lit(0), size("words") - col("length"))))
        .select(
            "item_id",
            "length",
            _extract_ngram(col("words"), col("start"), col("length")).alias("window"),
        )
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    return (
        windows.select(
            "window", "length", least("length", lit(shingle_words)).alias("width")
        )
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), col("length") - col("width"))))
        .withColumn(
            "shingle",
            xxhash64(_extract_ngram(split("window", " "), col("offset"), col("width"))),
        )
    )


def _find_shingle_hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return every document position that may match a benchmark shingle. This is the only pass over all words.

    A Bloom filter of bounded size selects the positions, so the corpus is not shuffled however large the benchmark is.
    Each document's first position is also kept, to preserve its word count.
    """
    # Safe to collect: the number of distinct widths is at most the shingle size.
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    hashes = [
        xxhash64(_extract_ngram(col("words"), col("position"), lit(width)))
        for width in widths
    ]
    slot = shiftrightunsigned("shingle", 32) % _FILTER_ROWS
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    return (
        docs.select("doc_id", _words().alias("words"))
        .withColumn(
            "position", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
        )
        .select(
            "doc_id",
            size("words").alias("n_words"),
            "position",
            array(*hashes).alias("hashes"),
        )
        .withColumn("shingle", explode_outer("hashes"))
        .join(broadcast(bloom_filter), slot == col("slot"), "left")
        .filter((col("bits").bitwiseAND(mask) == mask) | (col("position") == 0))
        .select("doc_id", "n_words", "position", "shingle")
    )


def _find_candidate_windows(shingle_hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return candidate window positions (``places``) per document, based on hits of each window's rarest shingle."""
    frequencies = shingle_hits.groupBy("shingle").agg(count("*").alias("frequency"))
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "shingle", "offset", "length"
    )
    prefixes = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )
    start = col("position") - col("offset")
    return (
        lookup(
            shingle_hits,
            materialize(prefixes, "window-prefixes"),
            "shingle",
            ["doc_id"],
        )
        .filter((start >= 0) & (start + col("length") <= col("n_words")))
        .groupBy("doc_id")
        .agg(collect_set(struct(start.alias("start"), "length")).alias("places"))
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, n_candidates: int, windows: DataFrame
) -> DataFrame:
    """Keep the candidates that exactly match a window. Only candidate documents are shuffled and retokenized."""

    def extract_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda span: span.withField(
                "window", _extract_ngram(words, span["start"], span["length"])
            ),
        )

    passages = materialize(
        docs.join(
            broadcast_if_small(candidates.select("doc_id"), n_candidates),
            "doc_id",
            "left_semi",
        )
        .join(candidates, "doc_id")
        .select("doc_id", inline_outer(bind_once(_words(), extract_passages))),
        "candidate-passages",
    )
    distinct_windows = windows.select("window", lit(True).alias("is_window")).distinct()
    return (
        lookup(passages, distinct_windows, "window", ["doc_id"])
        .filter("is_window")
        .drop("is_window")
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "length")
    end = col("start") + col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
