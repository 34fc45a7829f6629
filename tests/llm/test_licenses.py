"""Tests for license scanning on small file trees. All files and copyright holders are fictional."""

from __future__ import annotations

import math
from collections import Counter
from importlib.resources import files as resources
from itertools import pairwise
from random import Random
from textwrap import fill, indent

import pytest

from starmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starmill.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)

FILES_SCHEMA = {
    "doc_id": "bigint",
    "repo": "string",
    "path": "string",
    "text": "string",
}
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def run_license_scan(spark, files, **options):
    files_df = create_df(
        spark, FILES_SCHEMA, [(doc_id, *file) for doc_id, file in enumerate(files)]
    )
    return scan_licenses(with_conflicting_columns(files_df), **options)


def test_detects_notices_in_any_position_and_comment_style(spark):
    copyright_notice = "Copyright (c) 2021 Example Widgets Ltd.\nAll rights reserved.\n"
    expected = {
        indent(copyright_notice + LICENSE_TEXTS["BSD-3-Clause"], "# ")
        + "\nimport os": "BSD-3-Clause",
        f"/* {copyright_notice}{LICENSE_TEXTS['BSD-2-Clause']} */ int main();": "BSD-2-Clause",
        "package x;\n" + indent(LICENSE_TEXTS["GPL-2.0"], "// "): "GPL-2.0",
        f"<!-- {LICENSE_TEXTS['LGPL-3.0']} -->": "LGPL-3.0",
        "x = 1\n// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "(c) Someone\nLICENSED UNDER CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_long_text()}\nReleased under the MIT License.": "MIT",
        copyright_notice: ALL_RIGHTS_RESERVED,
        "The driving licence was issued under the old rules.": None,
        "/* " * 20_000 + "license": None,
    }
    result_df = run_license_scan(spark, [("r", "file", text) for text in expected])
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_headers_outside_comments_are_scored_in_full(spark):
    filler, expected = generate_sentences(Random(1), 60), {}
    for license_id in (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
    ):
        single_line = " ".join(LICENSE_TEXTS[license_id].split())
        wrapped = fill(single_line, 76)
        paragraphs = ".\r\n\r\n".join(
            fill(sentence, 76) for sentence in single_line.split(". ")
        )
        layouts = [
            f"{wrapped}\n\n{filler}",
            f'"""{wrapped}\n"""\nimport os',
            f"{filler}\n\n{paragraphs}\n\n{filler}",
            f"{fill(filler)}\n{wrapped}\n{fill(filler)}",
            f"{filler} {single_line} {filler}",
        ]
        expected |= dict.fromkeys(layouts, license_id)
    expected |= {
        "Foo is a small parser for dates. Released under the MIT License.": "MIT",
        "Foo is a small parser for dates. Released\nunder the ISC\nLicense. It is fast.": "ISC",
        "Copyright 2020 Foo. All rights reserved. Licensed under the MIT License.": "MIT",
        f"{filler} The shop lost its licence. It had traded under a new name.": None,
    }
    result_df = run_license_scan(spark, [("r", "file", text) for text in expected])
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(expected.values())
    )


def test_distinguishes_long_licenses_by_full_text(spark):
    license_dir = resources("starmill.llm") / "license_texts"
    license_ids = [
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "Apache-2.0",
        "MPL-2.0",
    ]
    cases = []
    for license_id in license_ids:
        text = (license_dir / f"{license_id}.txt").read_text()
        without_appendix = text.partition("END OF TERMS AND CONDITIONS")[0]
        cases += [
            (license_id, "COPYING", text),
            (license_id, "LICENSE", without_appendix),
            (license_id, "a", text),
        ]
    result_df = run_license_scan(spark, cases)
    assert collect_sorted_rows(result_df, "doc_id", "license", "declared_in") == [
        (doc_id, license_id, path) for doc_id, (license_id, path, _) in enumerate(cases)
    ]


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = [
        ("A", "free license for all for good"),
        ("B", "strict license for nobody"),
    ]
    notice = "a free license for all"

    def count_terms(text):
        return Counter([*text.split(), *map(" ".join, pairwise(text.split()))])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(term_freq)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, term_freq in count_terms(text).items()
        }

    a = compute_tf_idf(notice)
    b = compute_tf_idf(templates[0][1])
    cosine = (
        sum(a[t] * b.get(t, 0) for t in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    result_df = run_license_scan(
        spark, [("r", "f", notice)], templates=templates, min_similarity=0.1
    )
    assert collect_sorted_rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_files_inherit_from_nearest_license_file_in_same_repo(spark):
    declared = {
        (
            "r",
            "LICENSE",
            f"MIT License\n\nCopyright 2020 A\n\n{LICENSE_TEXTS['MIT']}",
        ): "MIT",
        ("r", "lib/COPYING.md", LICENSE_TEXTS["GPL-3.0"]): "GPL-3.0",
        ("r", "vendor/LICENSE.txt", "Ask us first."): UNRECOGNISED,
        ("r", "lib/own.c", "// SPDX-License-Identifier: ISC"): "ISC",
    }
    inherited = {
        ("r", "main.c", "code"): ("MIT", "LICENSE"),
        ("r", "library/license.py", "code"): ("MIT", "LICENSE"),
        ("r", "./lib//deep/er/a.c", None): ("GPL-3.0", "lib/COPYING.md"),
        ("r", "vendor/b.c", ""): (UNRECOGNISED, "vendor/LICENSE.txt"),
    }
    with override_spark_conf(spark, LARGE_DATA_CONF):
        result_df = run_license_scan(
            spark, [*declared, *inherited, ("other", "lib/a.c", "code")]
        )
    origins = ["license_file"] * 3 + ["header"]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "origin", "license", "declared_in"
        )
    ] == [
        *(
            (origin, license_id, path)
            for origin, ((_, path, _), license_id) in zip(origins, declared.items())
        ),
        *(("inherited", *source) for source in inherited.values()),
        (None, None, None),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, f"LICENSE-{license_id}", LICENSE_TEXTS[license_id])
        for license_id in ("MIT", "Apache-2.0")
    ]
    rows += [(1, None, "a", text) for text in [*EDGE_CASE_TEXTS, None]] + [
        (2, None, None, "code")
    ]
    actual = collect_sorted_rows(
        scan_licenses(create_df(spark, FILES_SCHEMA, rows)), "doc_id", "license"
    )
    assert actual == [(1, "Apache-2.0")] * 10 + [
        (2, None),
        (None, "Apache-2.0"),
        (None, "MIT"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).isEmpty()
