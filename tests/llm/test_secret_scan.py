"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re
import string
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support.tables import create_df, sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.secret_scan import DETECTORS, is_likely_secret, scan_secrets

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
BASE_DETECTORS = [
    (
        "assign",
        rf"""(?i)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def generate_fake_secret(seed, length, alphabet=string.ascii_letters + string.digits):
    return "7" + "".join(Random(seed).choices(alphabet, k=length - 1))


def expected_base_columns(doc_id, text):
    spans = sorted(
        (match.start(), detector_index, match.end())
        for detector_index, (_, pattern, group, min_length) in enumerate(BASE_DETECTORS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{BASE_DETECTORS[detector_index][0]}:{start}:{end}"
        for start, detector_index, end in spans
    )
    counts = (
        sum(span[1] == detector_index for span in spans) for detector_index in range(3)
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_job_matches_reference_regexes(spark, tmp_path):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
    ]
    parts += ["😀", "AKIA", "0123456", "abcdef01", "9" * 15, "QRSTUVW", "x.y-z/"]
    rows = [
        (doc_id, "".join(Random(doc_id).choices(parts, k=60))) for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, f"{LONG_TEXT} secret={generate_fake_secret(1, 12)}"),
    ]
    rows += [(301, "eyJ-" * 250_000 + "0" * 16)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = jobs.secret_spans(spark, str(tmp_path))
    expected = sort_rows(expected_base_columns(*row[:2]) for row in rows)
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == expected
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))


def test_assignment_span_includes_name_but_only_value_is_classified(spark):
    value = generate_fake_secret(1, 16, "0123456789abcdef")
    long_value = generate_fake_secret(2, 40)
    rows = [(1, f"😀 Token = '{value}'", "a"), (2, f"passwd:{value}", "b")]
    rows += [(3, "password = short", "c"), (4, f"secret='{long_value}'", "c")]
    exploded_df = scan_secrets(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(findings)"
    )
    assert collect_sorted_rows(
        exploded_df, "doc_id", "kind", "start", "end", "owners"
    ) == [
        (1, "assign", 2, 27, 2),
        (1, "hex", 11, 27, 2),
        (2, "assign", 0, 23, 2),
        (2, "hex", 7, 23, 2),
        (4, "assign", 0, 48, 1),
    ]


def test_owner_count_distinguishes_examples_from_credentials(spark, without_broadcasts):
    tutorial, forked, leaked = (
        f"token = {generate_fake_secret(seed, 24)}" for seed in range(3)
    )
    rows = [
        *((1, tutorial, owner, "repo") for owner in ("a", "b", None)),
        *((2, forked, "ab"[i % 2], f"repo {i}") for i in range(20)),
        *((3, leaked, "a", f"repo {i % 30}") for i in range(90)),
        (4, "password: your_password_1", None, None),
    ]
    docs = create_df(
        spark, "doc_id long, text string, account string, project string", rows
    )
    findings_df = scan_secrets(docs, owner="account", repository="project")
    exploded_df = findings_df.selectExpr("doc_id", "inline(findings)")
    assert findings_df.count() == len(rows)
    assert set(
        collect_sorted_rows(exploded_df, "doc_id", "owners", "repositories", "verdict")
    ) == {
        (1, 3, 3, "example"),
        (2, 2, 20, "example"),
        (3, 1, 30, "credential"),
        (4, 1, 1, "placeholder"),
    }


def test_non_base_detectors_report_only_credentials(spark):
    pem_marker = "-----{} RSA PRIVATE KEY-----"
    samples = {
        "github": f"ghp_{generate_fake_secret(1, 36)}",
        "gitlab": f"glpat-{generate_fake_secret(2, 20)}",
        "slack": f"xoxb-{generate_fake_secret(3, 30)}",
        "stripe": f"sk_live_{generate_fake_secret(4, 24)}",
        "google": f"AIza{generate_fake_secret(5, 35)}",
        "package": f"npm_{generate_fake_secret(6, 36)}",
        "jwt": f"eyJ{generate_fake_secret(7, 20)}.eyJ{generate_fake_secret(8, 20)}.{generate_fake_secret(9, 43)}",
        "bearer": f"Bearer {generate_fake_secret(10, 30)}",
        "url_password": f"db://user:{generate_fake_secret(11, 14)}@host.example",
        "private_key": f"{pem_marker.format('BEGIN')}\n{generate_fake_secret(12, 64)}\n{pem_marker.format('END')}",
        "quoted": f"'{generate_fake_secret(13, 40)}'",
    }
    assert list(samples) == [
        detector.kind for detector in DETECTORS if not detector.base
    ]
    rows = [(0, " ".join(samples.values()), "a"), (1, f"ghp_{'x' * 36}", "a")]
    rows += [(2, f"ghp_{generate_fake_secret(14, 36)}", owner) for owner in "abc"]
    kinds_df = scan_secrets(create_documents_df(spark, rows)).select(
        "doc_id", "findings.kind"
    )
    assert collect_sorted_rows(kinds_df) == [
        (0, list(samples)),
        (1, []),
        (2, []),
        (2, []),
        (2, []),
    ]


@pytest.mark.parametrize(
    "value", ["4111111111111111", "os.environ.get", "ab1ab1ab1ab1", "MYEXAMPLE7KEY"]
)
def test_numbers_code_and_placeholders_are_not_likely_secrets(value):
    assert not is_likely_secret(value) and is_likely_secret(
        generate_fake_secret(value, 40, "0123456789abcdef")
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(scan_secrets(create_documents_df(spark, []))) == []
