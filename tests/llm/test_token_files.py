import json
import os
import zlib
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.tables import sort_rows, collect_sorted_rows
from tillhouse.llm import files, jobs
from tillhouse.llm.grammar import compress
from tillhouse.llm.token_files import Shard, read_token_files, write_token_files
from tillhouse.llm.tokenizer import LETTERS, PUNCTUATION, Encoder

hypothesis_settings = settings(deadline=None, database=None)
FRAGMENTS = [
    "a",
    "It",
    "'s",
    "ΑΣ",
    "e",
    "́",
    "12",
    "^",
    "!",
    "<|endoftext|>",
    "😀",
    "\x00",
]
SPACES = [" ", "\n", "\x0b", "\x1c", "\x85", " ", " "]


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(Path(vocabulary).read_text("utf-8"))


def expected_token_rows(rows, encode):
    offset = 0
    for doc_id, text, *_ in sort_rows(rows):
        ids = [*encode(text), 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + SPACES)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.by_word
    assert [ids[i].tolist() for i in range(len(texts))] == [*map(encode, texts)]


def make_added_token(content):
    flags = dict.fromkeys(["single_word", "lstrip", "rstrip", "special"], False)
    return {"id": 49408, "content": content, "normalized": True, **flags}


def make_byte_level_pretokenizer(split_type, prefix):
    flags = {"add_prefix_space": prefix, "trim_offsets": True, "use_regex": True}
    return {
        "type": "Sequence",
        "pretokenizers": [{"type": split_type}, {"type": "ByteLevel", **flags}],
    }


@pytest.mark.parametrize(
    "change",
    [
        {},
        {"normalizer": None},
        {"normalizer": {"type": "NFKD"}},
        {"normalizer": {"type": "NFKD"}, "pre_tokenizer": {"type": "WhitespaceSplit"}},
        {"pre_tokenizer": make_byte_level_pretokenizer("Whitespace", prefix=False)},
        {"pre_tokenizer": make_byte_level_pretokenizer("WhitespaceSplit", prefix=True)},
        {"added_tokens": [make_added_token("E.")]},
    ],
)
def test_plain_word_token_ids_match_reference_tokenizer(vocabulary, change):
    tokenizer_json = json.dumps(
        json.loads(Path(vocabulary).read_text("utf-8")) | change
    )
    rng = Random(3)
    words = [
        template.format(letter, rng.choice(LETTERS), rng.choice(PUNCTUATION))
        for letter in LETTERS
        for template in ("{0}", "{0}{1}", "The{0}{2}", "{1}{0}re.")
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        words, add_special_tokens=False
    )
    encoder = Encoder(tokenizer_json)
    ids = encoder.encode(pa.array(words))
    assert encoder.by_word
    assert [ids[i].tolist() for i in range(len(words))] == [
        encoding.ids for encoding in expected
    ]


def test_word_cache_eviction_preserves_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokenizer.MAX_REMEMBERED_BYTES", 100)
    for text in (generate_text(seed, 900) for seed in range(4)):
        assert encoder.encode(pa.array([text])).values.tolist() == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words\n"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert (
        Encoder(path.read_text("utf-8")).encode(pa.array([text])).values.tolist()
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40)),
        max_size=9,
    )
)
def test_grammar_compression_round_trips(runs):
    ids = [token_id for pattern, count in runs for token_id in pattern * count]
    grammar, sequence = compress(np.array(ids, np.uint32))
    assert grammar.expand(sequence).tolist() == ids
    assert grammar.lengths[sequence].sum() == len(ids)


@pytest.mark.parametrize("distinct", [1, 50, 70_000])
def test_compresses_repeated_tokens_for_any_vocabulary_size(distinct):
    ids = np.resize(np.arange(distinct, dtype=np.uint32) * 3, 700_000)
    grammar, sequence = compress(ids)
    assert np.array_equal(grammar.expand(sequence), ids)
    assert len(sequence) < len(ids) / 10


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, target, vocabulary, encode, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, 150))
            for doc_id in Random(1).sample(range(200), 200)
        ),
    ]
    manifest_df = write_token_files(
        create_documents_df(spark, rows), target, vocabulary, 2, shard_bytes=9_000
    )
    assert manifest_df.count() > 16
    file_sizes = {
        path.name: path.stat().st_size for path in Path(target).glob("*.repair")
    }
    assert (
        dict(
            collect_sorted_rows(
                manifest_df.groupBy("file").sum("bytes").toDF("file", "bytes")
            )
        )
        == file_sizes
    )
    assert 1 < len(file_sizes) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert collect_sorted_rows(read_token_files(spark, target)) == list(
        expected_token_rows(rows, encode)
    )


def test_file_names_sort_by_partition_id_regardless_of_digit_count(tmp_path):
    partition_ids = [9, 10, 999_999, 1_000_000, 2**31 - 1]
    with patch.object(files, "TaskContext") as mock_context:
        mock_context.get().partitionId.side_effect = partition_ids
        names = [
            files.create_file(str(tmp_path), 0, ".repair")[0] for _ in partition_ids
        ]
    assert names == sorted(names)


def test_shard_supports_random_access_decoding(spark, tmp_path, vocabulary, encode):
    texts = [generate_text(seed, 900) for seed in range(30)]
    output_dir = tmp_path / "with space"
    write_token_files(
        create_documents_df(spark, enumerate(texts)), str(output_dir), vocabulary, 2
    )
    [path] = output_dir.glob("*.repair")
    ids = [token_id for text in texts for token_id in [*encode(text), 2]]
    assert path.stat().st_size < 1.5 * len(ids)

    shard = Shard(pa.BufferReader(path.read_bytes()))
    assert shard.document(17).tolist() == [*encode(texts[17]), 2]
    for start in (0, len(ids) - 1, len(ids), *Random(2).sample(range(len(ids)), 50)):
        for size in (0, 1, 5_000):
            assert shard.ids(start, start + size).tolist() == ids[start : start + size]
    with pytest.raises(ValueError, match="token shard"):
        Shard(pa.BufferReader(path.read_bytes()[:-2]))


def test_reads_only_files_in_manifest_and_rejects_overwrite(spark, target, vocabulary):
    write_token_files(create_documents_df(spark, []), target, vocabulary, 2)
    Path(target, "000000-00000-lostattempt.repair").write_bytes(b"half a file")
    assert collect_sorted_rows(read_token_files(spark, target)) == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, [(1, "a")]), target, vocabulary, 2)


def test_token_shards_job_reports_checksums_of_stored_ids(spark, sample, encode):
    rows = collect_sorted_rows(
        jobs.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_token_rows(rows, encode)
    ]
    assert collect_sorted_rows(jobs.token_shards(spark, sample)) == expected
