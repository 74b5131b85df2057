"""Detect licences by sentence matching, using only built-in Spark expressions and no shuffle.

Each text is split into sentences, which are normalised and looked up among the known licence sentences. This encodes
the text as a string with one symbol per sentence. The rules are then matched against it, in order, as a single regex.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    str_to_map,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from stockflow.llm.expressions import bind_once
from stockflow.llm.license_rules import (
    CATEGORIES,
    MODIFIED_CATEGORY,
    RESERVED,
    RULES,
    SENTENCES,
    Rule,
)

# Every known sentence contains one of these keywords, so texts and sentences without any can be skipped.
_LICENSE_KEYWORDS = ("licen", "under", "right", "permi", "warrant", "domain")

_SENTENCE_END = "|".join(
    [
        r"(?<!\bv)[.!?][\"')]*\s",
        r"(?<!foundation);\s",
        r"(?<!identifier|licen[sc]e):\s",
        # Split at lines that contain only comment markers or start a notice. Other line breaks are just line wrapping.
        r"\n[^\w\n]*+(?=\n|spdx-|licen[sc]ed? ?(?::|under)|released under|permission |redistribution|all rights)",
        r"\n[^\w\n]*+(?=this \w+ is (?:licen[sc]ed|released|distributed|free))",
    ]
)

# Regex replacements applied in order to a lowercased sentence. Patterns must work in both Java and Python.
_NORMALISATION_RULES = (
    (r"spdx-license-identifier:|^\W*licen[sc]e:", "licensed under "),
    (r"(?<=[0-9])\.0\b|v(?=\.? ?[0-9])", " "),
    (r"[^a-z0-9]+", " "),
    (
        r"\b(?:the|an?|licen[sc]e|version|terms of|international|unported|only|or later)\b",
        " ",
    ),
    (r" +", " "),
    (r"^[ 0-9]+| $", ""),
    (
        r"^(?:this |these |all )?(?:work|file|project|software|program|library|code|content|text)s? (?:is|are) ",
        "",
    ),
    (
        r"^(?:licenced|released|distributed|published|made available|available|provided) under ",
        "licensed under ",
    ),
    # Strip the copyright holder's name, which varies between copies.
    (r"^neither name of .{1,100}? nor ", "neither name nor "),
    (r"^provided by .{1,100}? as is ", "provided as is "),
    (r"^(?:copyright|c) .{0,100}all rights reserved$", "all rights reserved"),
)

# A sentence that shares this many leading words with a known one, but ends differently, counts as a modified version.
_PREFIX_WORDS = 24

_UNKNOWN = "_"
_MODIFIED = "~"
_FIRST_SYMBOL = 0x4E00


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    max_gap: int = 2,
) -> DataFrame:
    """Scan each row's full ``text`` and add licence columns, replacing any existing columns with the same names.

    ``license_matches`` lists each matched rule's ``license``, ``category`` and ``sentences``, in text order. Up to
    ``max_gap`` unknown sentences are allowed between consecutive sentences of a rule. ``licenses`` lists the sorted
    distinct licence names. ``license_category`` is the most restrictive category matched, ``reserved`` if rights are
    reserved and no licence is granted, or ``none`` if nothing matched, including for null and empty texts. Rows are
    processed independently.

    Sentences are compared in full. If one starts like a long clause but ends differently, its licence is reported as
    modified (e.g. ``MIT-modified``) with category ``restricted``.
    """
    symbols = {
        sentence_id: chr(_FIRST_SYMBOL + i)
        for i, sentence_id in enumerate(dict.fromkeys(sentences.values()))
    }
    sentence_lookup = _build_sentence_lookup(sentences, symbols)
    prefix_lookup = _build_prefix_lookup(sentence_lookup)
    gap_pattern = f"{_UNKNOWN}{{0,{max_gap}}}"
    patterns = [
        gap_pattern.join(
            f"{symbols[sentence_id]}{_MODIFIED}?" for sentence_id in rule.sentences
        )
        for rule in rules
    ]
    rule_lookup = {
        "".join(symbols[sentence_id] for sentence_id in rule.sentences): rule
        for rule in reversed(rules)
    }

    def look_up_symbol(text: Column) -> Column:
        return coalesce(
            _look_up(sentence_lookup, text),
            _look_up(prefix_lookup, substring_index(text, " ", _PREFIX_WORDS)),
        )

    def encode_sentence(sentence: Column) -> Column:
        # A notice without a full stop, such as an SPDX tag, ends at the line break, so also try the first line alone.
        candidates = array(sentence, regexp_extract(sentence, r"\w[^\n]*", 0))
        symbol = get(
            array_compact(
                transform(transform(candidates, _normalise_sentence), look_up_symbol)
            ),
            0,
        )
        return coalesce(when(_has_license_keyword(sentence), symbol), lit(_UNKNOWN))

    def decode_match(match: Column) -> Column:
        key = translate(match, _UNKNOWN + _MODIFIED, "")
        is_modified = match.contains(_MODIFIED)
        license_name = _look_up(
            {seq: rule.license for seq, rule in rule_lookup.items()}, key
        )
        category = _look_up(
            {seq: rule.category for seq, rule in rule_lookup.items()}, key
        )
        return struct(
            concat(license_name, when(is_modified, "-modified").otherwise("")).alias(
                "license"
            ),
            when(is_modified, MODIFIED_CATEGORY).otherwise(category).alias("category"),
            split(
                _look_up(
                    {
                        seq: "\n".join(rule.sentences)
                        for seq, rule in rule_lookup.items()
                    },
                    key,
                ),
                "\n",
            ).alias("sentences"),
        )

    def find_matches(text: Column) -> Column:
        sequence = when(
            _has_license_keyword(text),
            array_join(transform(split(text, _SENTENCE_END), encode_sentence), ""),
        )
        return transform(
            regexp_extract_all(sequence.otherwise(""), lit("|".join(patterns)), 0),
            decode_match,
        )

    matches = col("license_matches")
    ranked_categories = [
        when(array_contains(matches["category"], name), name)
        for name in (*CATEGORIES[::-1], RESERVED)
    ]
    return docs.withColumn(
        "license_matches", bind_once(lower("text"), find_matches)
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(matches["license"])),
            "license_category": coalesce(*ranked_categories, lit("none")),
        }
    )


def _build_sentence_lookup(
    sentences: Mapping[str, str], symbols: Mapping[str, str]
) -> dict[str, str]:
    """Map each normalised sentence to its symbol."""
    lookup = {}
    for sentence, sentence_id in sentences.items():
        if not any(keyword in sentence.lower() for keyword in _LICENSE_KEYWORDS):
            raise ValueError(
                f"the sentence {sentence_id} must contain one of {_LICENSE_KEYWORDS}"
            )
        normalised = reduce(
            lambda text, rule: re.sub(*rule, text),
            _NORMALISATION_RULES,
            sentence.lower(),
        )
        if lookup.setdefault(normalised, symbols[sentence_id]) != symbols[sentence_id]:
            raise ValueError(f"the sentence {sentence_id} cannot be told from another")
    return lookup


def _build_prefix_lookup(sentence_lookup: Mapping[str, str]) -> dict[str, str]:
    """Map the prefix of each long sentence to its symbol, marked as modified."""
    return {
        " ".join(words[:_PREFIX_WORDS]): symbol + _MODIFIED
        for sentence, symbol in sentence_lookup.items()
        if len(words := sentence.split(" ")) >= _PREFIX_WORDS
    }


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _has_license_keyword(text: Column) -> Column:
    return reduce(
        operator.or_, (text.contains(keyword) for keyword in _LICENSE_KEYWORDS)
    )


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in ``mapping``, which is passed as one string literal that Spark constant-folds into a map."""
    entries = "\x1e".join(f"{name}\x1f{value}" for name, value in mapping.items())
    return try_element_at(str_to_map(lit(entries), lit("\x1e"), lit("\x1f")), key)
