import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillhouse.llm.arrays import (
    RaggedArray,
    slice_by_size,
    from_binary,
    from_varints,
    to_binary,
    to_varints,
)
from tillhouse.llm.tasks import rebatch_by_text_size
from tillhouse.llm.words import count_words, hash_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text("ab\x00é😀 \x1c \n\x0b", max_size=40), max_size=6))
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [split_words(text) for text in texts]
    assert count_words(column).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = hash_words(column).values.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_long_word_hash_depends_on_chunk_order_and_suffix():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 9999,
        "x" * 9998 + "y",
    ]
    assert len(set(hash_words(pa.array(words)).values.tolist())) == 4


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), max_size=5),
        max_size=5,
    )
)
def test_varint_and_binary_encodings_round_trip(rows):
    ragged = RaggedArray.of(
        np.array(sum(rows, []), np.int64), [len(row) for row in rows]
    )
    assert from_varints(to_varints(ragged)[1:]).tolist() == sum(rows[1:], [])
    decoded = from_binary(to_binary(ragged), np.int64)
    assert [decoded[i].tolist() for i in range(len(rows))] == rows


def test_batches_are_size_limited_without_splitting_items():
    assert [
        (chunk.start, chunk.stop)
        for chunk in slice_by_size(np.array([2, 3, 9, 1, 0]), 5)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    batches = [
        pa.record_batch({"text": pa.repeat("a" * 400, count)}) for count in (1, 0, 3, 1)
    ]
    assert [len(batch) for batch in rebatch_by_text_size(batches, 1_000)] == [2, 2, 1]
