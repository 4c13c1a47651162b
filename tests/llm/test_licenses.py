import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from creaseline.llm import licenses
from creaseline.llm.license_templates import standard_templates
from creaseline.llm.licenses import scan_licenses
from tests.llm.made_up import random_text, with_clashing_columns

NOTICES = dict(standard_templates())


def scan_files(spark, files, **options):
    """Scan synthetic (repo, path, text) files and return the results in input order."""
    rows = [(i, *file) for i, file in enumerate(files)]
    files_df = spark.createDataFrame(
        rows, "doc_id int, repo string, path string, text string"
    )
    return (
        scan_licenses(with_clashing_columns(files_df), **options)
        .orderBy("doc_id")
        .collect()
    )


def make_source_with_header(*paragraphs):
    wrapped = "\n\n".join(textwrap.fill(" ".join(text.split())) for text in paragraphs)
    return textwrap.indent(wrapped, "# ", lambda line: True) + "\n\nimport sys\n"


def test_detects_notices_at_any_position_without_false_positives(spark):
    copyright_notice = "Copyright 2020 Jo Example. All rights reserved."
    expected = {
        make_source_with_header(
            "Copyright 2020 Jo Example", NOTICES["Apache-2.0"]
        ): "Apache-2.0",
        make_source_with_header(
            copyright_notice, NOTICES["BSD-3-Clause"]
        ): "BSD-3-Clause",
        make_source_with_header(
            copyright_notice, NOTICES["BSD-2-Clause"]
        ): "BSD-2-Clause",
        make_source_with_header(NOTICES["GPL-2.0"]): "GPL-2.0",
        make_source_with_header(NOTICES["LGPL-3.0"]): "LGPL-3.0",
        "// SPDX-License-Identifier: MPL-2.0\nint main() {}": "MPL-2.0",
        f"{random_text(40_000, 1)}\nReleased under the MIT Licence.": "MIT",
        f"{random_text(50, 2)}. Licensed under CC BY-NC 4.0. {random_text(50, 3)}": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        f"{copyright_notice}\nLicensed under the MIT License.": "MIT",
        copyright_notice: "LicenseRef-Proprietary",
        "Licensed under the Example Corp License, Version 2.0.": None,
        "Released under the Zlib License.": None,
        "This file is not licensed under the MIT License.": None,
        "It is no longer released under the MIT License. Licensed under the ISC License.": "ISC",
        make_source_with_header(
            NOTICES["GPL-2.0"].replace("version 2", "version 1")
        ): None,
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": None,
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": None,
        "The umpire lost a driving license and asked for permission to leave.": None,
        "": None,
        None: None,
    }
    rows = scan_files(spark, [("repo", "file.txt", text) for text in expected])
    assert [row.declared for row in rows] == list(expected.values())
    assert rows[9].all_declared == ["LicenseRef-Proprietary", "MIT"]


def test_detects_license_for_all_templates_and_close_variants(spark):
    expected = [
        *standard_templates(),
        ("MPL-2.0", "Released under the MPL 2.0."),
        (
            "CC-BY-NC-4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International",
        ),
        ("BSD-3-Clause", "Distributed under the terms of the BSD 3-Clause."),
        ("Apache-2.0", "Released under the Apache 2.0."),
    ]
    rows = scan_files(
        spark,
        [("r", path, text) for path in ("a.txt", "LICENSE") for _, text in expected],
    )
    assert [row.declared for row in rows] == [name for name, _ in expected] * 2


@pytest.mark.parametrize("min_cosine", [0.4, 0.7, 1.0])
def test_prefiltered_results_match_exhaustive_scoring(spark, monkeypatch, min_cosine):
    # Synthetic input: templates with words dropped, repeated and added at random.
    rng, files = random.Random(1), []
    for i, (_, text) in enumerate(standard_templates() * 4):
        words = [
            word
            for word in text.split()
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 3]))
        ]
        files.append(
            ("r", "a.txt", " ".join([*words, random_text(rng.randrange(4), i)]))
        )
    prefiltered_results = scan_files(spark, files, min_cosine=min_cosine)
    assert 0 < sum(row.declared is not None for row in prefiltered_results) < len(files)
    monkeypatch.setattr(licenses, "_gate", lambda *_: lambda passage: F.lit(True))
    assert prefiltered_results == scan_files(spark, files, min_cosine=min_cosine)


def test_sentence_and_version_patterns_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = ["v", "rev", ".", ";", "?", " ", "\n", "\t", "2", "0", ".0"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    result_df = spark.createDataFrame(zip(texts), "text string").select(
        F.split("text", licenses._SENTENCE_END),
        F.regexp_replace("text", licenses._ZERO_FRACTION, ""),
    )
    assert result_df.collect() == [
        (
            re.split(r"\n|(?<=[.;!?])(?<!\bv\.)\s", text),
            re.sub(r"(?<=\d)\.0\b", "", text),
        )
        for text in texts
    ]


def test_inherits_from_nearest_license_file_even_if_unrecognised(spark):
    mit, gpl = NOTICES["MIT"], NOTICES["GPL-3.0"]
    expected = [
        (("a", "LICENSE", mit), ("MIT", "license_file", None)),
        (("a", "main.py", None), ("MIT", "inherited", "LICENSE")),
        (("a", "lib/COPYING.txt", gpl), ("GPL-3.0", "license_file", None)),
        (("a", "lib/LICENSE-MIT", mit), ("MIT", "license_file", None)),
        *[(("a", "./lib//deep/x.py", ""), ("GPL-3.0", "inherited", "lib/COPYING.txt"))]
        * 2,
        (
            ("a", "lib/vendor/LICENSE", "Ask us."),
            (None, "unknown", "lib/vendor/LICENSE"),
        ),
        (("a", "lib/vendor/src/v.py", "pass"), (None, "unknown", "lib/vendor/LICENSE")),
        (("a", "COPYRIGHT", "Jo Example"), ("MIT", "inherited", "LICENSE")),
        (("a", "library/license.py", "# ISC License"), ("ISC", "header", None)),
        (("a", "library/y.py", "pass"), ("MIT", "inherited", "LICENSE")),
        (("a", None, "pass"), (None, "unknown", None)),
        (("b", "lib/z.py", "pass"), (None, "unknown", None)),
        ((None, "docs/licence.md", gpl), ("GPL-3.0", "license_file", None)),
        ((None, "docs/a.md", "text"), ("GPL-3.0", "inherited", "docs/licence.md")),
        ((None, "", "text"), (None, "unknown", None)),
    ]
    rows = scan_files(spark, [file for file, _ in expected])
    actual = [(row.license, row.origin, row.inherited_from) for row in rows]
    assert actual == [result for _, result in expected]


def test_cosine_matches_dense_vectors_and_ties_break_by_name(spark):
    templates = [
        ("B", "terms of use"),
        ("A", "terms of use"),
        ("C", "terms for free free use"),
    ]
    text = "free terms for free use today"

    def count_terms(sentence):
        return Counter([*sentence.split(), *pairwise(sentence.split())])

    def to_unit_vector(sentence):
        weights = {}
        for term, count in count_terms(sentence).items():
            doc_freq = max(
                1,
                sum(
                    term in count_terms(template_text) for _, template_text in templates
                ),
            )
            weights[term] = (1 + math.log(count)) * math.log1p(3 / doc_freq)
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vector = to_unit_vector(templates[2][1])
    cosine = sum(
        weight * template_vector.get(term, 0)
        for term, weight in to_unit_vector(text).items()
    )
    files = [("r", "x", text), ("r", "y", "Terms of use")]
    rows = scan_files(spark, files, templates=templates, min_cosine=0.5)
    assert [(row.declared, row.cosine) for row in rows] == [
        ("C", pytest.approx(cosine)),
        ("A", 1),
    ]


def test_preserves_row_count_for_empty_and_duplicate_input(spark):
    assert scan_files(spark, []) == []
    rows = [(None, None, None, "MIT License")] * 2
    duplicates_df = spark.createDataFrame(
        rows, "doc_id int, repo string, path string, text string"
    )
    assert [row.license for row in scan_licenses(duplicates_df).collect()] == [
        "MIT"
    ] * 2
