"""Tests for license detection. The copyright holders and files in these notices are fictional."""

from __future__ import annotations

import textwrap

import pytest

from stockflow.llm.license_rules import RULES, SENTENCES, Rule
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.queries import license_scan
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import (
    PYTHON_OPERATOR_PATTERN,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, physical_plan, rows

WORDING = {name: wording for wording, name in SENTENCES.items()}


def make_notice(*names):
    return " ".join(WORDING.get(name, name) + "." for name in names)


def wrap_as_comment(text):
    return textwrap.fill(
        text, 70, initial_indent=" * ", subsequent_indent=" * ", break_on_hyphens=False
    )


BSD_START = f"{WORDING['bsd-grant']}:\n\n1. {WORDING['bsd-source']}.\n2. {WORDING['bsd-binary']}.\n"
ENDORSEMENT = WORDING["bsd-endorsement"].replace(
    "the copyright holder", "Example Works"
)
CASES = [
    (None, [], "none"),
    ("", [], "none"),
    (
        "This is not licensed under the MIT License. We wrote about the Apache License, Version 2.0.",
        [],
        "none",
    ),
    (
        'Copyright 2020 Example Works\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use '
        "this file except in compliance with the License.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("a | b | c\nRELEASED UNDER THE MIT LICENCE\nd | e", ["MIT"], "permissive"),
    (
        "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-or-later\nexit",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        wrap_as_comment(make_notice("mit-grant", "mit-notice", "mit-warranty")),
        ["MIT"],
        "permissive",
    ),
    (make_notice("mit-notice", "mit-grant"), [], "none"),
    (make_notice("mit-grant", "One", "Two", "mit-notice"), ["MIT"], "permissive"),
    (make_notice("mit-grant", "One", "Two", "Three", "mit-notice"), [], "none"),
    (
        f"{BSD_START}\n{make_notice('bsd-warranty').upper()}",
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        f"Copyright (c) 2020 Example Works, all rights reserved.\n{BSD_START}3. {make_notice(ENDORSEMENT, 'bsd-warranty')}",
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    ("All rights reserved. All rights reserved.", ["All-Rights-Reserved"], "reserved"),
    (
        "Licensed under CC BY-NC 4.0. License: MIT",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        (generate_text(1, 9) + ". ") * 30_000
        + generate_text(2, 50_000)
        + ". Licensed under LGPLv2.1",
        ["LGPL-2.1"],
        "copyleft",
    ),
]


def test_detects_license_notices_in_common_formats(spark):
    docs = with_conflicting_columns(documents(spark, [text for text, _, _ in CASES]))
    assert rows(scan_licenses(docs).select("licenses", "license_category")) == [
        case[1:] for case in CASES
    ]


def test_long_clause_with_altered_ending_is_reported_as_modified_license(spark):
    # The altered clauses are fictional.
    grant_prefix = WORDING["mit-grant"].partition(" without restriction")[0]
    standard_grant = (
        f"{grant_prefix} without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions"
    )
    cases = [
        (f"{standard_grant}:\n\n{make_notice('mit-notice')}", ["MIT"], "permissive"),
        (
            make_notice(
                f"{grant_prefix} for non-commercial purposes only", "mit-notice"
            ),
            ["MIT-modified"],
            "restricted",
        ),
        (
            make_notice(
                standard_grant.replace("and/or sell", "but not sell"), "mit-notice"
            ),
            ["MIT-modified"],
            "restricted",
        ),
        (
            make_notice(
                f"{standard_grant}\nand a yearly fee", "One", "Two", "mit-notice"
            ),
            ["MIT-modified"],
            "restricted",
        ),
        (
            f"{BSD_START}3. {ENDORSEMENT} and a fee. License: MIT",
            ["BSD-3-Clause-modified", "MIT"],
            "restricted",
        ),
    ]
    actual = scan_licenses(documents(spark, [text for text, _, _ in cases]))
    assert rows(actual.select("licenses", "license_category")) == [
        case[1:] for case in cases
    ]


def test_each_rule_matches_and_reports_its_sentences(spark):
    actual = collect_column(
        scan_licenses(
            documents(spark, [make_notice(*rule.sentences) for rule in RULES])
        ),
        "license_matches",
    )
    assert actual == [
        [{**rule._asdict(), "sentences": list(rule.sentences)}] for rule in RULES
    ]


def test_handles_custom_rules_duplicate_rows_and_empty_input(spark):
    custom_config = {
        "sentences": {"Use needs our permission": "ask"},
        "rules": [Rule("House", "restricted", ("ask",))],
    }
    docs = documents(spark, [], *[(None, "Use needs our permission!")] * 2)
    assert (
        collect_column(scan_licenses(docs, **custom_config), "licenses")
        == [["House"]] * 2
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="must contain"):
        scan_licenses(docs, {"Do as you like": "free"}, [])


def test_detects_sample_document_licenses_without_python_udfs_or_shuffle(
    spark, small_dir
):
    license_markers = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License",
        "MIT": "MIT License",
    }
    scan_df = license_scan(spark, small_dir)
    actual = rows(
        scan_df.join(
            read_with_inferred_schema(spark, small_dir, "documents"), "doc_id"
        ).select("text", "licenses")
    )
    assert all(
        licenses == [name for name, marker in license_markers.items() if marker in text]
        for text, licenses in actual
    )
    assert not PYTHON_OPERATOR_PATTERN.search(
        physical_plan(scan_df)
    ) and "Exchange" not in physical_plan(scan_df)
