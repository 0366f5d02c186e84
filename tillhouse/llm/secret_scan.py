"""Detect secrets and classify them by how many repositories and owners share the same value.

A key copied from a tutorial appears under many owners, however real it looks. A leaked credential
appears under one owner, possibly in several repositories. Candidates are therefore hashed during
the scan, and the hashes are counted across the corpus. The raw values are never stored or shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, first_matching_label
from tillhouse.llm.documents import doc_id
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import pin


@dataclass(frozen=True)
class Detector:
    """A regex whose only capture group is the secret. It must behave the same in Python and RE2.

    Matches of a `base` detector are always reported; others only if classified as credentials.
    The reported span covers the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    base: bool = False
    whole_match: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        base=True,
        whole_match=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{14,})", base=True),
    Detector("hex", r"([0-9a-f]{16,})", base=True),
    Detector("github", r"\b((?:gh[pousr]|github_pat)_\w{30,})"),
    Detector("gitlab", r"\b(glpat-[\w-]{20,})"),
    Detector("slack", r"\b(xox[abeprs]-[A-Za-z0-9-]{20,})"),
    Detector("stripe", r"\b([rs]k_live_[A-Za-z0-9]{20,})"),
    Detector("google", r"\b(AIza[\w-]{35})"),
    Detector("package", r"\b((?:npm_|pypi-|hf_)[A-Za-z0-9][\w-]{29,})"),
    Detector("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    Detector("bearer", r"\b[Bb]earer +([\w.~+/=-]{20,})"),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]{8,})@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END",
    ),
    Detector("quoted", r"""["']([A-Za-z0-9+/_-]{32,}={0,2})["']"""),
)
# Words and character sequences commonly used as placeholders for secrets.
PLACEHOLDER = re.compile(
    "example|sample|dummy|placeholder|changeme|redacted|your|xxxx|123456|000000|abcdefg",
    re.I,
)
MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "detector": pa.int32(),
        "end": pa.int32(),
        "digest": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return `doc_id` and `findings` (sorted by start, then detector) for each row of `docs`.

    A finding has `kind`, `base`, `start` and `end` (code points, end exclusive), the `digest` of
    the value, its distinct counts of `owners` and `repositories`, and a `verdict`:

    - 'example' if it appears under at least `example_owners` owners, or in at least
      `example_repositories` repositories across multiple owners;
    - otherwise 'credential' if it passes `is_likely_secret`, and 'placeholder' if it does not.

    An assignment's span starts at the key name, but its digest and verdict use only the value.

    Texts are scanned in full; those without findings get an empty list. Null owners count as one
    owner, and an owner's null repositories as one repository. Duplicate rows are each reported but
    do not inflate the counts. Empty input gives an empty result.
    """
    schema = "array<struct<start:int, detector:int, end:int, digest:string, looks_live:boolean>>"
    scanned = pin(
        docs.select(
            doc_id(),
            as_column(owner).alias("owner"),
            as_column(repository).alias("repository"),
            apply_text_udf(_find_batch_candidates, schema, F.col("text")).alias(
                "candidates"
            ),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )
    digest_counts = (
        candidates.groupBy("digest", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    owner_count = F.col("owners")
    repo_count = F.col("repositories")
    is_example = (owner_count >= example_owners) | (owner_count > 1) & (
        repo_count >= example_repositories
    )
    verdict = first_matching_label(
        {"example": is_example, "credential": F.col("looks_live")}, "placeholder"
    )
    classified = lookup(candidates, digest_counts, "digest").withColumns(
        {
            "kind": F.get(F.lit([detector.kind for detector in DETECTORS]), "detector"),
            "base": F.get(F.lit([detector.base for detector in DETECTORS]), "detector"),
            "verdict": verdict,
        }
    )
    finding = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "base",
        "digest",
        "owners",
        "repositories",
        "verdict",
    )
    reported = F.when(F.col("base") | (F.col("verdict") == "credential"), finding)
    findings = F.transform(F.sort_array(F.collect_list(reported)), _without_detector)
    doc_findings = (
        classified.groupBy("row", "doc_id").agg(findings.alias("findings")).drop("row")
    )
    return doc_findings.union(
        scanned.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def is_likely_secret(value: str) -> bool:
    """Return whether `value` has enough entropy, both letters and digits, and no placeholder text."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    return (
        -sum(p * math.log2(p) for p in frequencies) >= MIN_BITS_PER_CHARACTER
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
        and not PLACEHOLDER.search(value)
    )


def _without_detector(finding: Column) -> Column:
    return finding.dropFields("detector")


def _find_batch_candidates(texts: pa.Array) -> pa.Array:
    """Find each text's candidates, prefiltering the batch in one linear pass of a combined regex."""
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    candidates = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        candidates[row] = list(_find_text_candidates(texts[row].as_py()))
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _find_text_candidates(text: str) -> Iterator[tuple[int, int, int, str, bool]]:
    seen_spans = set()
    for detector_index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, span = match[1], match.span(1)
            if len(value) >= detector.min_length and (
                detector.base or span not in seen_spans
            ):
                seen_spans.add(span)
                digest = hashlib.sha256(value.encode()).hexdigest()[:32]
                start, end = match.span() if detector.whole_match else span
                yield start, detector_index, end, digest, is_likely_secret(value)
