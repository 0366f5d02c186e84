"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba ke li mo nu ra si to vé ßu ña zo".split()
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row rows row_hash copies size taken target position kept keep_id bucket node parent component"
    " good log_weight leaks held_out score start owner payload content scan col a.b `"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate words of one to four syllables, so short words recur often and long ones rarely."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words in `text` with words unique to the seed and position."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text[, source]) rows with extra columns to test name collisions."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, DOCUMENTS_SCHEMA, rows).select("*", *extra_columns)


LONG_TEXT = generate_text(0, 250_000)
EDGE_CASE_ROWS = [
    (-(2**63), None, None),
    (901, "", "web"),
    (902, " \t\r\n\x0b\x0c", "web"),
    (903, "One", None),
    (904, "ÉTÉ Straße \x1cnul\x00 😀 İ é ́", ""),
    (905, LONG_TEXT, "books"),
    (906, generate_text(906, 60), "web"),
    (906, generate_text(906, 60), "web"),
    (None, generate_text(907, 60), "web"),
    (2**63 - 1, generate_text(908, 60), "Web"),
]
