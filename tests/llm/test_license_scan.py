import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, lower_ascii
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.license_scan import (
    Rule,
    LicenseScanner,
    load_builtin_rules,
    scan_licenses,
)

RULES = load_builtin_rules()
SCANNER = LicenseScanner(RULES)
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def detect_licenses(text, scanner=SCANNER):
    return scanner.scan(pa.array([text]))[0]["detections"].as_py()


def expected_base_columns(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_job_finds_all_occurrences_of_base_phrases(spark, tmp_path):
    parts = [
        *PHRASES,
        "CC-BY-NC-SA",
        "Apache License,\n * Version 2.0",
        "under the",
        "MIT",
    ]
    parts += [" "] * 9 + ["cc", "é", "0", "_", " "]
    rows = [
        (doc_id, "".join(Random(doc_id).choices(parts, k=12))) for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, (300, f"{LONG_TEXT} (CC BY-NC)")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_sorted_rows(jobs.license_labels(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sort_rows(
        expected_base_columns(*row[:2]) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
        ("# SPDX-License-Identifier: MIT-0", "mit-0"),
        ("the GNU Lesser General Public Licence, version 3", "lgpl-3"),
        ("licensed under the GNU General Public License.", "gpl"),
        ("GNU Affero General Public License v3.0", "agpl-3"),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"),
        ("CC BY-NC-SA 3.0", "cc-by-nc cc-by-nc-sa"),
        (
            "Copyright (c) 2019 Somebody. All rights reserved.",
            "copyright all-rights-reserved",
        ),
        ("Dual GPLv2 / 3-clause BSD", "gpl-2 bsd-3-clause"),
        (
            "Er kam mit dem Zug. The Apache flew by, and a public license plate fell off.",
            "",
        ),
    ],
)
def test_most_specific_signature_determines_license(text, labels):
    assert [detection["label"] for detection in detect_licenses(text)] == labels.split()


def test_resolves_overlaps_by_containment_then_priority():
    signatures = {
        "inner": "B",
        "first": "C D",
        "outer": "A B C",
        "same": "C D",
        "apart": "E",
    }
    scanner = LicenseScanner(
        [
            Rule(*label_and_signature, "name", 0.5)
            for label_and_signature in signatures.items()
        ]
    )
    assert [detection["label"] for detection in detect_licenses("a b c", scanner)] == [
        "outer"
    ]
    actual = [
        (detection["label"], detection["start"], detection["end"])
        for detection in detect_licenses("a b c d e", scanner)
    ]
    assert actual == [("first", 2, 4), ("apart", 4, 5)]


def test_rule_keywords_are_required_by_signature():
    assert len(RULES) > 250
    for rule in RULES:
        required, num_removed = rule.signature, 1
        while num_removed:
            required, num_removed = re.subn(r"\([^()]*\)\??", " ", required)
        assert "|" not in required and rule.keywords <= set(
            required.lower().split()
        ), rule


@settings(deadline=None, database=None, max_examples=300)
@given(st.sampled_from(RULES).flatmap(lambda rule: st.from_regex(rule.pattern)))
def test_prefilter_has_no_false_negatives(sample):
    text = lower_ascii(sample.decode("latin-1"))
    unfiltered_detections = SCANNER.detect(text.encode(), range(len(RULES)))
    assert [
        tuple(detection.values()) for detection in detect_licenses(text)
    ] == unfiltered_detections


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, []))) == []
