"""Greedy string tiling with running Karp-Rabin matching (after Wise, 1993).

A tile is a run of words that an item and a text share. Tiles never overlap on either side and may
appear in any order, so a passage whose sentences were reordered is still covered almost entirely.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from stowline.llm.arrays import (
    lengths_to_offsets,
    row_lengths,
    concat_ranges,
    rolling_hashes,
)

# Han characters are written without spaces, so each is treated as a separate word.
_WORD = re.compile(r"[^\W\u3400-\u9fff\U00020000-\U0003ffff]+|\w")
# Sentinel word ids that never match: out-of-vocabulary words, and each side's tiled words.
_UNKNOWN, _TILED_IN_ITEM, _TILED_IN_TEXT, _FIRST_WORD = range(4)


class Tile(NamedTuple):
    """A match of ``length`` words, with zero-based word offsets into the item and the text."""

    item_start: int
    text_start: int
    length: int


class Leak(NamedTuple):
    """A test item found in a text. ``coverage`` is the fraction of the item's words matched."""

    item_id: int | None
    coverage: float
    tiles: list[Tile]


def split_words(text: str) -> list[str]:
    """Split text into alphanumeric words so that matching ignores case, punctuation and spacing."""
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


class SeedIndex:
    """An inverted index of test items by seed, the ``min_match``-word n-gram that starts a tile."""

    def __init__(self, items: Sequence[tuple[int | None, str]], min_match: int) -> None:
        self._min_match = min_match
        self._item_ids = [item_id for item_id, _ in items]
        words = [split_words(text) for _, text in items]
        vocabulary = dict.fromkeys(chain.from_iterable(words))
        self._numbers = {
            word: word_id for word_id, word in enumerate(vocabulary, _FIRST_WORD)
        }
        self._words = self._numbered(list(chain.from_iterable(words)))
        self._lengths = row_lengths(words)
        self._bounds = lengths_to_offsets(self._lengths)
        positions = concat_ranges(
            self._bounds[:-1], np.maximum(self._lengths - min_match + 1, 0)
        )
        seeds = rolling_hashes(self._words, min_match)[positions]
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._places = positions[order]

    def leaks(self, text: str, min_coverage: float) -> list[Leak]:
        """Return the items whose word coverage by tiles of ``text`` is at least ``min_coverage``."""
        word_ids = self._numbered(split_words(text))
        matches = []
        for item_index in self._candidates(word_ids, min_coverage):
            item_word_ids = self._words[
                self._bounds[item_index] : self._bounds[item_index + 1]
            ]
            tiles = greedy_string_tiling(item_word_ids, word_ids, self._min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_word_ids)
            if coverage >= min_coverage:
                matches.append(Leak(self._item_ids[item_index], coverage, tiles))
        return matches

    def _candidates(self, word_ids: np.ndarray, min_coverage: float) -> Iterator[int]:
        """Join on seeds and yield the indices of items that could reach ``min_coverage``.

        Tiles only cover words in matching seeds, so seed coverage is an upper bound.
        """
        if not len(self._seeds):
            return
        seeds = np.sort(rolling_hashes(word_ids, self._min_match))
        shared = seeds[
            self._seeds.take(np.searchsorted(self._seeds, seeds), mode="clip") == seeds
        ]
        if not len(shared):
            return
        shared = np.unique(shared)
        starts, stops = (
            np.searchsorted(self._seeds, shared, side) for side in ("left", "right")
        )
        positions = self._places[concat_ranges(starts, stops - starts)]
        covered_positions = np.unique(positions[:, None] + np.arange(self._min_match))
        item_indices = np.searchsorted(self._bounds, covered_positions, "right") - 1
        items, counts = np.unique(item_indices, return_counts=True)
        yield from items[counts / self._lengths[items] >= min_coverage].tolist()

    def _numbered(self, words: list[str]) -> np.ndarray:
        return np.fromiter(
            map(self._numbers.get, words, repeat(_UNKNOWN)), np.uint64, len(words)
        )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest remaining matches, down to ``min_match`` words.

    Ties are broken by earliest position in the item, then by earliest position in the text.
    """
    item, text, tiles = item.copy(), text.copy(), []
    length = min(len(item), len(text))
    while (
        length := _longest_match_length(item, text, range(min_match, length + 1))
    ) >= min_match:
        item_hashes = rolling_hashes(item, length)
        text_hashes = rolling_hashes(text, length)
        for item_start in np.flatnonzero(np.isin(item_hashes, text_hashes)).tolist():
            item_window = item[item_start : item_start + length]
            if _TILED_IN_ITEM in item_window:
                continue
            for text_start in np.flatnonzero(text_hashes == item_hashes[item_start]):
                text_window = text[text_start : text_start + length]
                if np.array_equal(item_window, text_window):
                    item_window[:], text_window[:] = _TILED_IN_ITEM, _TILED_IN_TEXT
                    tiles.append(Tile(item_start, int(text_start), length))
                    break
        length = min(length - 1, np.count_nonzero(item != _TILED_IN_ITEM))
    return tiles


def _longest_match_length(item: np.ndarray, text: np.ndarray, lengths: range) -> int:
    """Return the largest of ``lengths`` with a hash match, or ``lengths.start - 1`` if none."""

    def has_no_match(length: int) -> bool:
        return not np.isin(
            rolling_hashes(item, length), rolling_hashes(text, length)
        ).any()

    return lengths.start + bisect_left(lengths, True, key=has_no_match) - 1
