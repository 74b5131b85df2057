"""Deduplicate repeated runs of lines with a suffix array, keeping the first occurrence. Uses only built-in expressions.

1. Assign an id to each repeated line. Segments of consecutive repeated lines (the ``stretch`` column) are the sequences
   to index. Document text is not shuffled.
2. Rank their suffixes by prefix doubling: each pass sorts on a suffix's rank and the rank of the suffix ``depth`` lines
   later. Stop once the depth covers every suffix's ``head``, the prefix that can affect whether a line is removed.
3. Build the suffix array, with one entry per distinct suffix, and compute the longest common prefix (LCP) of adjacent
   entries. An interval whose LCP is at least a given length holds all occurrences of one run of that many lines.
4. Mark all but the first occurrence in each interval as duplicates, and merge overlapping or adjacent duplicates into
   maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockflow.functions.columns import known
from stockflow.llm.expressions import bind_once
from stockflow.llm.joins import (
    broadcast_if_small,
    skew_aware_join,
    deduplicate_by_id,
    stored,
)
from stockflow.operators.ordering import RANGE_ID_COLUMN, in_ranges
from stockflow.storage.workspace import materialize

# A repeated run is treated as coincidental only if it is below both the word count and frequency thresholds.
MIN_WORDS = 5
BOILERPLATE_COPIES = 10


def find_repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    boilerplate_copies: int = BOILERPLATE_COPIES,
) -> DataFrame:
    """Return the maximal runs to remove as ``doc_id``, ``first_line`` (zero-based) and ``end_line`` (exclusive).

    A line is removed if it belongs to a run of whole lines that also occurs in a document with a smaller id, or earlier
    in the same document without overlap. The first occurrence is always kept, as are coincidental repeats: runs of
    fewer than ``min_words`` words in which no line occurs at least ``boilerplate_copies`` times in the corpus. With
    ``min_words=1``, every duplicate line is removed.

    Lines are split on ``\\n`` and compared exactly, ignoring a trailing ``\\r``. Blank lines are skipped when matching
    and are removed only between removed lines. Null and empty texts have no runs. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest text.
    """
    return _materialize_repeated_runs(
        deduplicate_by_id(docs.select("doc_id", "text")), min_words, boilerplate_copies
    )[0]


def remove_repeated_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    count_as: str | None = None,
    boilerplate_copies: int = BOILERPLATE_COPIES,
) -> DataFrame:
    """Remove the lines identified by ``find_repeated_runs`` from each document.

    If ``count_as`` is set, the number of removed lines is written to that column. A text with all its lines removed
    becomes empty, and a null text stays null. All other columns are unchanged.
    """
    docs = deduplicate_by_id(docs)
    runs, n_runs = _materialize_repeated_runs(docs, min_words, boilerplate_copies)
    runs_by_doc = runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("first_line", "end_line"))).alias("cuts")
    )

    def rebuild_text(lines: Column) -> Column:
        starts = array_prepend("cuts.end_line", 0)
        ends = array_append("cuts.first_line", size(lines))
        retained_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(retained_slices), "\n")

    text = when(col("cuts").isNull(), col("doc.text")).otherwise(
        bind_once(split("doc.text", "\n"), rebuild_text)
    )
    updated_doc = col("doc").withField("text", text)
    if count_as:
        n_removed = aggregate(
            "cuts", lit(0), lambda acc, run: acc + run["end_line"] - run["first_line"]
        )
        updated_doc = updated_doc.withField(
            count_as, coalesce(n_removed, lit(0)).cast("bigint")
        )
    return (
        docs.select("doc_id", struct("*").alias("doc"))
        .join(broadcast_if_small(runs_by_doc, n_runs), "doc_id", "left")
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def _materialize_repeated_runs(
    docs: DataFrame, min_words: int, boilerplate_copies: int
) -> tuple[DataFrame, int]:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    # A boilerplate line meets the word threshold on its own, regardless of its length.
    effective_words = when(col("n") >= boilerplate_copies, min_words).otherwise(
        col("words")
    )
    lines = _find_repeated_lines(docs).withColumn("words", effective_words).drop("n")
    suffixes, n_suffixes = stored(_build_suffixes(lines, min_words), "line-suffixes")
    max_depth = suffixes.agg(F.max(array_size("head"))).first()[0] or 1
    depth = 1
    while depth < max_depth:
        suffixes = _double_prefix_ranks(suffixes, depth, n_suffixes)
        depth *= 2

    starts, n_starts = stored(suffixes.filter(known("head")), "run-starts")
    first_occurrences = materialize(
        _find_lcp_first_occurrences(starts), "lcp-intervals"
    )

    def is_earlier_occurrence(run: Column) -> Column:
        return (run["doc_id"] != col("doc_id")) | (
            run["position"] + run["length"] <= col("position")
        )

    # Each entry in "originals" is the first occurrence of the shortest run that starts or ends at some line.
    duplicates = (
        skew_aware_join(
            starts.drop("head"), n_starts, first_occurrences, 2 * n_suffixes, ["rank"]
        )
        .withColumn(
            "length", array_max(F.filter("originals", is_earlier_occurrence)["length"])
        )
        .filter(known("length"))
        .select(
            "doc_id",
            "position",
            "length",
            "line",
            element_at("line_numbers", col("length")).alias("last"),
        )
    )
    return stored(_merge_into_runs(duplicates), "line-runs")


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines that occur ``n`` > 1 times, with a ``rank`` and their ``position`` among non-blank lines."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        content = when(line.endswith("\r"), F.left(line, length(line) - 1)).otherwise(
            line
        )
        # Two hashes form a 128-bit key, so accidental collisions are negligible for any corpus.
        return struct(
            line_number.alias("line"),
            xxhash64(content).alias("hash"),
            xxhash64(lit(1), content).alias("check"),
            regexp_count(content, lit(r"\S+")).alias("words"),
        )

    line_structs = F.filter(
        transform(split("text", "\n"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    exploded = docs.select(
        "doc_id", posexplode_outer(line_structs).alias("position", "found")
    )
    lines, n_lines = stored(
        exploded.filter(known("position")).select("doc_id", "position", "found.*"),
        "lines",
    )
    line_counts = (
        lines.groupBy("hash", "check").agg(count("*").alias("n")).filter("n > 1")
    )
    line_ids = stored(
        line_counts.withColumn("rank", monotonically_increasing_id()), "line-ids"
    )
    return skew_aware_join(lines, n_lines, *line_ids, ["hash", "check"]).drop(
        "hash", "check"
    )


def _build_suffixes(lines: DataFrame, min_words: int) -> DataFrame:
    """Build one suffix per line of each segment that has at least ``min_words`` words.

    Every run that meets the threshold is covered by the minimal qualifying runs that start or end at one of its lines.
    Among the minimal runs that start at a suffix, ``head`` holds the line ids of the longest and ``shortest`` holds the
    length of the shortest. Neither exceeds ``min_words`` lines. ``head`` is null if too few words remain in the segment.
    """
    segment_window = Window.partitionBy("doc_id", "stretch")
    start_offset_frame = segment_window.orderBy("words_before").rangeBetween(
        0, min_words - 1
    )
    end_offset_frame = segment_window.orderBy(
        col("words_before") + col("words")
    ).rangeBetween(0, min_words - 1)
    run_by_start, run_by_end = (
        collect_list(struct("rank", "line")).over(frame)
        for frame in (start_offset_frame, end_offset_frame)
    )
    # One array is a prefix of the other, so greatest() returns the longer one.
    head = when(
        col("stretch_words") - col("words_before") >= min_words,
        greatest(run_by_start, run_by_end),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    return (
        lines.withColumn("stretch", col("position") - row_number().over(doc_window))
        .withColumn(
            "words_before",
            F.sum("words").over(segment_window.orderBy("position")) - col("words"),
        )
        .withColumn("stretch_words", F.sum("words").over(segment_window))
        .filter(col("stretch_words") >= min_words)
        .select(
            "doc_id",
            "stretch",
            "position",
            "line",
            "rank",
            size(run_by_start).alias("shortest"),
            head.alias("head"),
        )
        .withColumns({"head": col("head.rank"), "line_numbers": col("head.line")})
    )


def _double_prefix_ranks(suffixes: DataFrame, depth: int, n_suffixes: int) -> DataFrame:
    """Extend suffix ranks from the first ``depth`` lines to ``2 * depth`` lines, sorting only distinct rank pairs."""
    next_rank = lead("rank", depth, -1).over(
        Window.partitionBy("doc_id", "stretch").orderBy("position")
    )
    rank_pairs = materialize(suffixes.withColumn("next_rank", next_rank), "rank-pairs")
    pair_cols = ["rank", "next_rank"]
    sorted_pairs = (
        rank_pairs.groupBy(*pair_cols).agg(count("*").alias("n")).orderBy(*pair_cols)
    )
    ranks = stored(
        sorted_pairs.withColumn("new_rank", monotonically_increasing_id()), "ranks"
    )
    return (
        skew_aware_join(rank_pairs, n_suffixes, *ranks, pair_cols)
        .drop(*pair_cols, "n")
        .withColumnRenamed("new_rank", "rank")
    )


def _find_lcp_first_occurrences(starts: DataFrame) -> DataFrame:
    """Return each rank's suffix count ``n`` and the first occurrence in each of its LCP intervals as ``originals``.

    The suffix array is range-partitioned evenly. An interval can span partitions, so the first occurrence is computed
    within each partition and the partial results are then merged on their common prefix.
    """
    entries = starts.groupBy("rank", "head", "shortest").agg(
        count("*").alias("n"), F.min(struct("doc_id", "position")).alias("first")
    )
    line_matches = zip_with(
        "head", "previous", lambda left, right: left.eqNullSafe(right)
    )
    is_interval_start = col("lcp") < col("length")
    length_window = Window.partitionBy(RANGE_ID_COLUMN, "length").orderBy("rank")
    partial_intervals = materialize(
        in_ranges(entries, [asc("rank")])
        .withColumn(
            "previous",
            coalesce(
                lag("head").over(Window.partitionBy(RANGE_ID_COLUMN).orderBy("rank")),
                array(),
            ),
        )
        .withColumn("lcp", array_position(array_append(line_matches, False), False) - 1)
        .withColumn("length", explode(sequence("shortest", size("head"))))
        .withColumn(
            "part", F.max(when(is_interval_start, col("rank"))).over(length_window)
        )
        .withColumn(
            "first",
            F.min("first").over(Window.partitionBy(RANGE_ID_COLUMN, "length", "part")),
        )
        .select(
            "rank",
            "n",
            "length",
            "part",
            "first",
            when(is_interval_start, F.slice("head", 1, "length")).alias("prefix"),
        ),
        "suffix-array",
    )
    merged_intervals = partial_intervals.filter(known("prefix")).select(
        "length",
        "part",
        F.min("first").over(Window.partitionBy("prefix")).alias("original"),
    )
    first_occurrences = collect_list(
        struct("length", "original.doc_id", "original.position")
    ).alias("originals")
    return (
        partial_intervals.join(merged_intervals, ["length", "part"])
        .groupBy("rank", "n")
        .agg(first_occurrences)
    )


def _merge_into_runs(duplicates: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    max_previous_end = F.max(col("position") + col("length")).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("after_gap", col("position") > max_previous_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("line").alias("first_line"), (F.max("last") + 1).alias("end_line"))
        .drop("run")
    )
