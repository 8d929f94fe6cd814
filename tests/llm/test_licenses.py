"""Tests for license template matching and license inheritance from parent directories."""

import re
import textwrap

import pytest

from tests.comparing import assert_same_rows
from viewtrail.llm import licenses
from viewtrail.llm.license_templates import NOTICES, load_full_texts, read_templates
from viewtrail.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id long, path string, text string"


def make_source_with_header(notice: str) -> str:
    lines = [
        "Copyright 2020 The Authors. All rights reserved.",
        "",
        *textwrap.wrap(notice, 76),
    ]
    return "".join(f"# {line}\n" for line in lines) + "import os\n" * 200


def test_detects_license_headers_and_one_line_notices(table):
    cases = {
        make_source_with_header(notice): name for name, notice in NOTICES.items()
    } | {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "prose\n" * 100_000
        + "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "My driving license is under the seat.": None,
        "The storm did some damage, and nobody had permission to enter.": None,
    }
    result_df = scan_licenses(
        table([(i, f"{i}.py", text) for i, text in enumerate(cases)], FILES_SCHEMA)
    )
    assert_same_rows(result_df.select("doc_id", "license"), enumerate(cases.values()))
    assert not re.search("Python|ArrowEval", result_df._jdf.queryExecution().toString())


@pytest.mark.parametrize("plans", [None, "large_corpus_plans"])
def test_files_inherit_from_nearest_license_file(table, request, plans):
    if plans:
        request.getfixturevalue(plans)
    cases = {
        "a/LICENSE": (NOTICES["MIT"], "MIT", "license_file", "a/LICENSE"),
        "a/x/y/deep.c": ("int a;", "MIT", "inherited", "a/LICENSE"),
        "./a//license.py": (None, "MIT", "inherited", "a/LICENSE"),
        "a/own.c": (NOTICES["MPL-2.0"], "MPL-2.0", "header", "a/own.c"),
        "a/v/COPYING.txt": (
            NOTICES["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "a/v/COPYING.txt",
        ),
        "a/v/LICENSE-ISC": (NOTICES["ISC"], "ISC", "license_file", "a/v/LICENSE-ISC"),
        "a/v/w/b.c": ("", "GPL-3.0", "inherited", "a/v/COPYING.txt"),
        "a/odd/LICENSE": (
            "Ask me first.",
            "NOASSERTION",
            "license_file",
            "a/odd/LICENSE",
        ),
        "a/odd/c.c": ("int c;", "NOASSERTION", "inherited", "a/odd/LICENSE"),
        "ab/d.c": ("int d;", None, "none", None),
        None: ("int e;", None, "none", None),
    }
    rows = [(None, path, text, "old", 1) for path, (text, *_) in cases.items()] * 2
    result_df = scan_licenses(
        table(rows, f"{FILES_SCHEMA}, license string, file int")
    ).drop("cosine")
    assert_same_rows(
        result_df,
        [(None, path, *expected) for path, (_, *expected) in cases.items()] * 2,
    )


def test_custom_template_cosine_matches_hand_computed_value(spark, table, tmp_path):
    (tmp_path / "Red.txt").write_text("licence red")
    (tmp_path / "Blue.txt").write_text("licence blue")
    files_df = table(
        [(1, "LICENSE", "red licence extra"), (2, "x/y", "")], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, read_templates(spark, str(tmp_path))).select(
        "license", "cosine"
    )
    # "red" has weight 1 + ln 2 and the other terms have weight 1: cosine = sqrt(3.8667 / 4.8667).
    assert [(name, round(cosine, 4)) for name, cosine in result_df.collect()] == [
        ("Red", 0.8914)
    ] * 2


def test_detects_notices_without_legal_keywords_and_ignores_incidental_terms(table):
    cases = {
        "Available under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Released under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Wir fahren mit dem Zug.": "ISC",
        "x = [0, 1]": "ISC",
    }
    rows = [
        (i, f"a/{i}.md", f"# Notes\n{text}\nint a;") for i, text in enumerate(cases)
    ]
    result_df = scan_licenses(
        table([*rows, (-1, "a/LICENSE", NOTICES["ISC"])], FILES_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", "license"), [*enumerate(cases.values()), (-1, "ISC")]
    )


def test_custom_templates_match_single_line_and_wrapped_notices(table):
    # Synthetic license text.
    notice = (
        "Share this tune with anyone you meet and hum it once for whoever wrote it down"
    )
    templates_df = table(
        [("Tune", notice), ("Mine", "Hands off")], "license string, text string"
    )
    texts = [notice, textwrap.fill(notice, 16), "Hands off"]
    files_df = table(
        [(i, "a.c", f"int a;\n{text}\nint b;") for i, text in enumerate(texts)],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(files_df, templates_df).select(
        "doc_id", "license", "cosine"
    )
    assert_same_rows(result_df, [(0, "Tune", 1.0), (1, "Tune", 1.0), (2, "Mine", 1.0)])


def test_full_license_text_takes_precedence_over_cited_license(table):
    citation = "\nThe icons come from elsewhere:\nLicensed under the MIT License"
    rows = [
        (1, f"{name}/COPYING", text + citation)
        for name, text in load_full_texts().items()
    ]
    result_df = (
        scan_licenses(table(rows, FILES_SCHEMA))
        .filter("cosine > 0.95")
        .select("path", "license")
    )
    names = "Apache-2.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    assert_same_rows(result_df, [(f"{name}/COPYING", name) for name in names])


def test_prefilter_drops_lines_that_weakly_match_many_licenses(table, monkeypatch):
    # Synthetic licenses. The first file has a cosine similarity of 0.35 with each of them.
    notices = {"A": "red apple", "B": "blue sky", "C": "green leaf", "D": "black cat"}
    templates_df = table(notices.items(), "license string, text string")
    files_df = table(
        [(1, "a.c", "red blue green black"), (2, "b.c", "blue sky")], FILES_SCHEMA
    )
    original_best_matches = licenses._best_matches
    passages = []

    def spy_best_matches(candidates_df, *args):
        passages.extend(
            text for row in candidates_df.collect() for text in row.passages
        )
        return original_best_matches(candidates_df, *args)

    monkeypatch.setattr(licenses, "_best_matches", spy_best_matches)
    result_df = scan_licenses(files_df, templates_df).select("doc_id", "license")
    assert_same_rows(result_df, [(1, None), (2, "B")])
    assert passages == ["blue sky"]


def test_detects_all_licenses_that_share_a_family(table):
    # Generate more synthetic licenses than there are families, so some must share one.
    notices = [(f"L{i}", f"{i} {i + 100} {i + 200}") for i in range(1, 71)]
    files_df = table(
        [(i, name, text) for i, (name, text) in enumerate(notices)], FILES_SCHEMA
    )
    result_df = scan_licenses(
        files_df, table(notices, "license string, text string"), min_cosine=1.0
    )
    assert_same_rows(
        result_df.select("path", "license"), [(name, name) for name, _ in notices]
    )


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table([], FILES_SCHEMA)).collect() == []
