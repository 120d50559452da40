"""Tests that license templates match the same text as equivalent regular expressions. All notices are synthetic."""

import random
import re
from itertools import combinations

import pytest

from slipgauge.errors import ParameterError
from slipgauge.llm.license_templates import NOTICE, LicenseTemplate
from slipgauge.llm.licenses import scan_licenses
from slipgauge.llm.queries import document_licenses
from slipgauge.llm.token_automata import compile_template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    make_documents,
    random_text,
    load_sample_texts,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support.compare import assert_rows_equal

BSD_LICENSE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
BSD_THIRD_CLAUSE = """Neither the name of Example Widgets Ltd. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def test_detects_license_notices_and_ignores_near_misses(spark):
    cases = {
        BSD_LICENSE.format(""): ["bsd-2-clause"],
        BSD_LICENSE.format(BSD_THIRD_CLAUSE): ["bsd-3-clause"],
        BSD_LICENSE.format("You must not sell it."): [],
        BSD_LICENSE.format("").replace("must retain", "may retain"): [],
        "Available under the terms of an MIT-style licence.": ["mit"],
        "We submit license forms under the MIT dome.": [],
        "GNU General Public License as published by the Free Software Foundation, either version 2": [
            "gpl-2"
        ],
        "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl-3"],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
        "CC BY-NC-ND 3.0. Copyright Someone. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
            "cc-by-nc-nd",
        ],
        "This one ends under the": [],
        "MIT license starts the next.": [],
        random_text(random.Random(0), 400_000)
        + " Mozilla Public License, v. 2.0": ["mpl-2"],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    result_df = scan_licenses(make_documents(spark, cases).coalesce(1))
    assert_rows_equal(result_df.select("doc_id", "labels"), enumerate(cases.values()))


def test_nested_markup_matches_equivalent_regex(spark):
    markup = """<<beginOptional>>d<<endOptional>> a <<beginOptional>> b <<beginOptional>> c <<endOptional>>
        <<var;name="gap";words=1-3>> <<endOptional>> <<var;name="end";match="c d|b|">> A!"""
    pattern = re.compile("d?a(bc?.{1,3})?(cd|b|)a")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde", k=rng.randrange(30))) for _ in range(500)]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            span
            for span in combinations(range(len(text)), 2)
            if pattern.fullmatch(text, span[0], span[1] + 1)
        ]
        maximal_spans = sorted(
            span
            for span in spans
            if sum(start <= span[0] and span[1] <= end for start, end in spans) == 1
        )
        covered = {
            position
            for start, end in maximal_spans
            for position in range(start, end + 1)
        }
        starts = [span[0] for span in maximal_spans]
        ends = [span[1] for span in maximal_spans]
        expected.append((doc_id, starts, ends, len(covered) / max(len(text), 1)))
    result_df = scan_licenses(
        make_documents(spark, map(" ".join, texts)),
        [LicenseTemplate("made-up", NOTICE, markup)],
    )
    assert_rows_equal(
        result_df.select(
            "doc_id", "passages.first_word", "passages.last_word", "coverage"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<unknown>>",
        "<<beginOptional>> a <<endOptional>>",
        '<<var;name="x";words=1-2>> a',
        'a <<var;name="x";words=3-2>>',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ParameterError):
        compile_template(markup, {})


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(
            spark, [(1, "CC BY-NC x"), (1, "CC BY-NC x"), (None, None)]
        ),
        "labels",
    )
    assert_rows_equal(
        scan_licenses(docs_df).drop("passages"),
        [(1, 4, ["cc-by-nc"], 0.75)] * 2 + [(None, 0, [], 0.0)],
    )
    assert_rows_equal(scan_licenses(make_documents(spark, [])), [])


def test_detects_base_phrases_in_sample_documents(spark, sample_source, tmp_path):
    phrase_to_label = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    texts = [
        *load_sample_texts(sample_source).values(),
        "cc by nc; Under the MIT license, cc_by_nc",
        None,
    ]
    expected = []
    for doc_id, words in enumerate(map(alphanumeric, texts)):
        ngrams = [
            " ".join(words[start : start + 4]) + " " for start in range(len(words))
        ]
        matches = {
            pos: phrase_to_label[phrase]
            for phrase in phrase_to_label
            for pos, ngram in enumerate(ngrams)
            if ngram.startswith(f"{phrase} ")
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_licenses(spark, str(tmp_path)).toArrow()
    assert_rows_equal(actual.drop_columns(["labels", "score"]), expected)
    assert {"gpl-3", "all-rights-reserved"} < set(actual["labels"].to_pylist())
    assert all(
        set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        for row in actual.to_pylist()
    )
