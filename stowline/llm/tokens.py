"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A few frequent words make up most of a corpus. Texts are split at boundaries that no token can span,
and each worker caches its encoded fragments, so the tokenizer only runs on cache misses. The ids
are identical to those from tokenizing each text whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stowline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# Encoding of token ids in a binary column: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 112 << 20
_BYTES_PER_ENTRY = 120

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Bytes that cannot start a whitespace character. The four listed can start non-ASCII whitespace.
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = "It's the end.\nOf the U.S., e.g. example.com,  and   a\n\n b,c\t d 12 345 é 中 x... y.\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Read and broadcast a local ``tokenizers`` JSON file. Only the driver needs the file."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets.

        Special token strings inside a text are encoded as ordinary text.
        """
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class FragmentEncoder:
    """A tokenizer with a size-bounded cache of encoded fragments.

    Falls back to encoding whole texts if a probe text shows that tokens span the split points.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        char_map = _build_char_map(self._tokenizer)
        self._spelling = str.maketrans(char_map)
        self._plain_word = re.compile(f" ?[a{''.join(char_map).strip()}]+")
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        self.cuts_texts = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split = (
            _find_safe_split_points(data)
            if self.cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        fragments = (
            to_binary_array(data, splits).view(pa.large_string()).dictionary_encode()
        )
        encoded_fragments = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(encoded_fragments, pa.large_binary()).take(fragments.indices)
        )
        lengths = (
            np.diff(id_offsets[np.searchsorted(splits, text_offsets)])
            // ID_TYPE.itemsize
        )
        return ids.view(np.uint32).astype(ID_TYPE, copy=False), lengths_to_offsets(
            lengths
        )

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            # Evict the newest half of the cache, since frequent fragments tend to be seen early.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known)
        encoded = list(map(self._known.get, fragments))
        new_entries = {}
        is_plain_word = self._plain_word.fullmatch
        tokenize_word = self._tokenizer.model.tokenize
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            fragment = fragments[index]
            if self.cuts_texts and is_plain_word(fragment):
                ids = [
                    token.id
                    for token in tokenize_word(fragment.translate(self._spelling))
                ]
            else:
                ids = self._tokenizer.encode_batch_fast(
                    [fragment], add_special_tokens=False
                )[0].ids
            encoded[index] = new_entries[fragment] = array("I", ids).tobytes()
        self._known.update(new_entries)
        self._known_bytes += _estimate_cache_bytes(new_entries)
        return encoded


def _build_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map Latin letters and a leading space to their normalized, pre-tokenized forms.

    This lets plain words skip the normalizer and pre-tokenizer, which cost more than the model.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        splitter = tokenizer.pre_tokenizer
        return (
            [word for word, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    char_map = {" ": "".join(pre_tokenize(" a")).removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        mapped = "".join(pre_tokenize(letter))
        if pre_tokenize(f"a{letter}a") == [f"a{mapped}a"]:
            char_map[letter] = mapped
    return char_map


def _estimate_cache_bytes(entries: dict[str, bytes]) -> int:
    return sum(map(len, chain(entries, entries.values()))) + _BYTES_PER_ENTRY * len(
        entries
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which text can be split safely.

    These are before a word's leading space, and between a letter and a period, comma or newline.
    """
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = _IS_VISIBLE[data[spaces + 1]]
    next_bytes = data[1:]
    before_delimiters = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(",")) | (next_bytes == ord("\n"))
    )
    is_split[before_delimiters + 1] = _IS_LETTER[data[before_delimiters]]
    return is_split


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> FragmentEncoder:
    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return FragmentEncoder(definition)
