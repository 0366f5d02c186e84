"""License detection with priority-ordered signature rules.

The rules in `license_rules.txt` are regular expressions over a text's words, so they ignore line
breaks, comment markers and punctuation. As a prefilter, a rule runs only on texts that contain all
of its keywords; for most texts no rule runs.

When detections overlap, one contained in a longer one is dropped ("cc by" in "cc by sa"). Otherwise
the rule listed earlier in the file takes precedence. Base-tier detections are always kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import ALPHANUMERIC, hash_words

BASE_TIER = "base"
SIGNATURE_MACROS = {
    "license": "licen[sc]e",
    "{v}": "(version |ver |v ?)?",
    " ... ": "( [^ ]+){0,12}? ",
}
_KEYWORD = re.compile(r"\b[A-Z0-9]*[A-Z][A-Z0-9]*\b")
_NON_ALPHANUMERIC_TO_SPACE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "tier": pa.string(),
        "confidence": pa.float64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A license detection rule. See the header of `license_rules.txt` for `signature` syntax."""

    label: str
    signature: str
    tier: str
    confidence: float

    def __post_init__(self) -> None:
        if not self.keywords:
            raise ValueError(f"no keyword is capitalised in: {self.signature}")

    @cached_property
    def keywords(self) -> frozenset[str]:
        return frozenset(word.lower() for word in _KEYWORD.findall(self.signature))

    @cached_property
    def pattern(self) -> re.Pattern[bytes]:
        """The compiled signature. Expects words separated and surrounded by single spaces."""
        regex = self.signature
        for macro, expansion in SIGNATURE_MACROS.items():
            regex = regex.replace(macro, expansion)
        return re.compile(f" (?:{regex.lower()})(?= )".encode())


class Detection(NamedTuple):
    """A match of the rule at index `rank`, spanning word offsets `start` to `end` (exclusive)."""

    start: int
    end: int
    rank: int


def load_builtin_rules() -> list[Rule]:
    """Load the rules from `license_rules.txt` in priority order."""
    rules_text = (
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )
    rules = []
    for line in rules_text.splitlines():
        if line.startswith("["):
            tier, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            rules.append(Rule(*line.split(maxsplit=1), tier, float(confidence)))
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return `doc_id`, `n_words` and license `detections` (sorted by position) for each row.

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. A detection
    has `start` and `end` (zero-based word offsets, end exclusive), and the `label`, `tier` and
    `confidence` of its rule. `rules` are in priority order and default to the built-in rules.

    Texts are scanned in full, without a shuffle. A text with no words has no detections. Rows with
    a null or duplicate `doc_id` are scanned separately. Empty input gives empty output.
    """
    scanner = LicenseScanner(load_builtin_rules() if rules is None else rules)
    detection_schema = (
        "struct<start:long, end:long, label:string, tier:string, confidence:double>"
    )
    scan = apply_text_udf(
        scanner.scan,
        f"n_words long, detections array<{detection_schema}>",
        F.col("text"),
    )
    return docs.select(doc_id(), scan.alias("scan")).select("doc_id", "scan.*")


class LicenseScanner:
    """Applies license rules to batches of texts within a task."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._keywords = sorted({word for rule in rules for word in rule.keywords})
        keyword_hashes = hash_words(pa.array(self._keywords, pa.string()), ALPHANUMERIC)
        self._keyword_numbers = pd.Index(keyword_hashes.values)
        self._ranks_by_keyword = defaultdict(list)
        for rank, rule in enumerate(rules):
            self._ranks_by_keyword[max(sorted(rule.keywords), key=len)].append(rank)

    def scan(self, texts: pa.Array) -> pa.Array:
        texts = pc.ascii_lower(texts)
        words = hash_words(texts, ALPHANUMERIC)
        keyword_ids = self._keyword_numbers.get_indexer(words.values)
        positions = np.flatnonzero(keyword_ids >= 0)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        keywords_by_row = defaultdict(set)
        for row, keyword_id in set(
            zip(rows.tolist(), keyword_ids[positions].tolist(), strict=True)
        ):
            keywords_by_row[row].add(self._keywords[keyword_id])

        detections = [[] for _ in range(len(texts))]
        for row, keywords in keywords_by_row.items():
            candidates = (
                rank
                for word in keywords
                for rank in self._ranks_by_keyword.get(word, ())
            )
            if ranks := [
                rank for rank in candidates if self._rules[rank].keywords <= keywords
            ]:
                detections[row] = self.detect(
                    texts[row].as_buffer().to_pybytes(), ranks
                )
        columns = [
            pa.array(words.sizes),
            pa.array(detections, pa.list_(_DETECTION_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "detections"])

    def detect(self, text: bytes, ranks: Iterable[int]) -> list[tuple]:
        """Match the rules at `ranks` against already lowercased `text` and resolve overlaps."""
        normalized = b" %s " % b" ".join(
            text.translate(_NON_ALPHANUMERIC_TO_SPACE).split()
        )
        matches = [match for rank in ranks for match in self._matches(normalized, rank)]
        base_matches = {
            match for match in matches if self._rules[match.rank].tier == BASE_TIER
        }
        resolved = (
            (m, self._rules[m.rank])
            for m in sorted(base_matches | set(resolve(matches)))
        )
        return [
            (*match[:2], rule.label, rule.tier, rule.confidence)
            for match, rule in resolved
        ]

    def _matches(self, normalized: bytes, rank: int) -> Iterator[Detection]:
        start = offset = 0
        for match in self._rules[rank].pattern.finditer(normalized):
            start = start + normalized.count(b" ", offset, match.start())
            offset = match.start()
            yield Detection(start, start + match[0].count(b" "), rank)


def resolve(matches: Iterable[Detection]) -> Iterator[Detection]:
    """Drop nested detections, then greedily yield non-overlapping ones in priority order."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    is_covered = np.zeros(max_end, bool)
    for match in sorted(outermost, key=lambda match: match.rank):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            yield match
