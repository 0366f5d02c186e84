"""Encoding texts inside a task with a vocabulary of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillhouse.llm.arrays import RaggedArray

# Steps of a tokenizer that never look across white space, and splits that discard it.
LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
WORD_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# The Latin, Greek and Cyrillic letters, and the marks that often follow a word.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = ".,;:!?"
MAX_REMEMBERED_BYTES = 64 << 20
_SEPARATOR = "^"
_WORDS_PER_CALL = 256

Encode = Callable[[str], list[int]]


class Encoder:
    """Gives the ids of `Tokenizer.encode` without added special tokens, and never truncates.

    If the tokenizer treats the words between white space independently, each distinct word is
    encoded once and remembered, which is several times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library's thread pool would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._plain = _PlainWordEncoder(self._tokenizer) if self.by_word else None
        self._separator = self._encode_each([_SEPARATOR]).values
        self._remembered = self._encode_new(pa.array([], pa.string()), self._encode)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(split.offsets).to_numpy().astype(np.int64)
        return RaggedArray(ids.values.to_numpy(), offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words, of which only the new ones go to the tokenizer."""
        if self._remembered.nbytes > MAX_REMEMBERED_BYTES:
            # The words that came first are mostly the frequent ones.
            self._remembered = self._remembered[: len(self._remembered) // 2]
        asked_at = pc.index_in(self._remembered["word"], words)
        known = self._remembered["ids"].filter(asked_at.is_valid())
        known_at = asked_at.drop_null()
        new_at = np.delete(np.arange(len(words)), known_at.to_numpy())
        is_plain = self._plain.among(words.take(new_at))
        plain_at = new_at[is_plain]
        other_at = new_at[~is_plain]
        plain = self._encode_new(words.take(plain_at), self._plain.encode)
        other = self._encode_new(words.take(other_at), self._encode)
        self._remembered = pa.concat_tables([self._remembered, plain, other])
        ids = pa.concat_arrays(
            [*known.chunks, *plain["ids"].chunks, *other["ids"].chunks]
        )
        return ids.take(
            np.argsort(np.concatenate([known_at.to_numpy(), plain_at, other_at]))
        )

    def _encode_new(self, words: pa.Array, encode: Encode) -> pa.Table:
        calls = (
            words[at:][:_WORDS_PER_CALL]
            for at in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids = RaggedArray.concatenate(
            [self._encode_words(some.to_pylist(), encode) for some in calls]
        )
        return pa.table(
            {"word": words, "ids": pa.ListArray.from_arrays(ids.offsets, ids.values)}
        )

    def _encode_words(self, words: list[str], encode: Encode) -> RaggedArray:
        """Like `_encode_each` in one call, in which a separator's id shows where each word ends."""
        joined = np.array(encode(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = (
            np.flatnonzero(joined == self._separator)
            if len(self._separator) == 1
            else []
        )
        if len(ends) != len(words):
            return self._encode_each(words)
        return RaggedArray.of(np.delete(joined, ends), np.diff(ends, prepend=-1) - 1)

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        encoded = [self._encode(text) for text in texts]
        return RaggedArray.of(
            np.fromiter(chain.from_iterable(encoded), np.uint32), [*map(len, encoded)]
        )

    def _encode(self, text: str) -> list[int]:
        return _encode_text(self._tokenizer, text)


class _PlainWordEncoder:
    """A shortcut for words of letters alone, perhaps followed by one mark.

    Normalising and splitting a word costs more than the model that then encodes it. Both treat such
    a word character by character, so they are asked once how they spell each character. A letter
    whose spelling depends on its neighbours is left out. No word is plain if such a word could hold
    one of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        def prepared(text: str) -> str:
            normal = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return " ".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            )

        spelled = {char: prepared(f"a{char}")[1:] for char in LETTERS + PUNCTUATION}
        letters = [
            char
            for char in LETTERS
            if prepared(f"{char * 2}a") == f"{spelled[char] * 2}a"
        ]
        alphabet = set("".join(spelled.values()))
        added = tokenizer.get_added_tokens_decoder().values()
        if any(set(prepared(token.content)) <= alphabet for token in added):
            letters = []
        self._pattern = f"^[{''.join(letters)}]+[{PUNCTUATION}]?$" if letters else "^$"
        self._spelling = str.maketrans(spelled)
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()

    def among(self, words: pa.Array) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(words, self._pattern))

    def encode(self, text: str) -> list[int]:
        return _encode_text(self._model, text.translate(self._spelling))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encodes_words_independently(definition: dict) -> bool:
    def steps(part: str, key: str) -> list[dict]:
        step = definition.get(part)
        return step.get(key, [step]) if step else []

    normalizers = steps("normalizer", "normalizers")
    splits = steps("pre_tokenizer", "pretokenizers")
    added = [token["content"] for token in definition["added_tokens"]]
    return (
        all(
            step["type"] in LOCAL_NORMALIZERS or step == COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and any(step in WORD_PRETOKENIZERS for step in splits[:1])
        and all(step["type"] == "ByteLevel" for step in splits[1:])
        and all(token.split() == [token] for token in added)
        and not definition["model"].get("dropout")
    )
