"""Estimate password strength from its minimum-cost segmentation into guessable patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits
(log2 of the number of guesses), so segment costs are additive.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from math import comb, inf, log2
from pathlib import Path
from typing import NamedTuple

# Passwords and placeholders ranked ahead of all other words, most likely first.
COMMON_PASSWORDS = """
    password 123456 changeme secret admin test example default none null true false your here
    token key redacted required hidden placeholder letmein welcome iloveyou login root guest user
    pass abc123 monkey dragon master sunshine princess football baseball shadow superman trustno1
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}

# Per-segment overhead: an attacker must also guess which of the five pattern types it uses.
SEGMENT_BITS = log2(5)

_MAX_SEGMENT_LENGTH = 32
_YEAR_COUNT = 150
_YEAR = r"(?:19\d\d|20[0-4]\d)"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_BARE_YEAR = re.compile(_YEAR, re.ASCII)
_DATE = re.compile(
    rf"(?:{_YEAR}|\d\d)([-/._]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-/._]?){_MONTH}\2|{_MONTH}([-/._]?){_DAY}\3)(?:{_YEAR}|\d\d)",
    re.ASCII,
)
_DATE_CHARS = re.compile(r"\d[-/._\d]{3,9}", re.ASCII)
_LAZY_REPEAT = re.compile(rf"(.{{1,{_MAX_SEGMENT_LENGTH}}}?)\1+", re.DOTALL)
_GREEDY_REPEAT = re.compile(rf"(.{{1,{_MAX_SEGMENT_LENGTH}}})\1+", re.DOTALL)
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNLEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column, shifted)
    for row, (*layers, indent) in enumerate(KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_CHARACTER_BITS = {
    char: log2(len(alphabet)) for alphabet in _ALPHABETS for char in alphabet
}
_OTHER_CHARACTER_BITS = log2(100)


class Segment(NamedTuple):
    """The span ``password[start:end]``, matched as a word, date, repeat, keyboard walk or brute force."""

    kind: str
    start: int
    end: int
    bits: float


def load_vocabulary_words(path: str) -> list[str]:
    """Load whole words, most frequent first, from a ``tokenizers`` BPE file with end-of-word suffixes."""
    model = json.loads(Path(path).read_text("utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    ranks = model["vocab"]
    word_tokens = (
        token for token in sorted(ranks, key=ranks.get) if token.endswith(suffix)
    )
    words = (token.removesuffix(suffix) for token in word_tokens)
    return [
        word for word in words if len(word) > 2 and word.isascii() and word.isalpha()
    ]


class GuessEstimator:
    """Estimates guess cost using a ranked dictionary: common passwords, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        dictionary = dict.fromkeys(
            word.translate(_LOWERCASE_TABLE) for word in chain(COMMON_PASSWORDS, words)
        )
        self._ranks = {word: rank for rank, word in enumerate(dictionary, 1)}
        self._stems = {word[:3] for word in dictionary}

    def cheapest(self, password: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost and its segmentation, in time linear in the password length.

        ``cost[i]`` is the minimum cost of the first ``i`` characters. ``brute_cost`` is the minimum
        over segmentations that end in a brute-force span, which the next character may extend.
        """
        cost = [0.0] + [inf] * len(password)
        backpointers = [None] * (len(password) + 1)
        brute_cost, brute_start = inf, 0
        for start, segments in enumerate(self.parts_by_start(password)):
            if cost[start] + SEGMENT_BITS < brute_cost:
                brute_cost = cost[start] + SEGMENT_BITS
                brute_start = start
            brute_cost += character_bits(password[start])
            span_bits = brute_cost - cost[brute_start] - SEGMENT_BITS
            span = Segment("brute_force", brute_start, start + 1, span_bits)
            for segment in (span, *segments):
                total = cost[segment.start] + SEGMENT_BITS + segment.bits
                if total < cost[segment.end]:
                    cost[segment.end], backpointers[segment.end] = total, segment
        best_segments, end = [], len(password)
        while end:
            best_segments.append(backpointers[end])
            end = backpointers[end].start
        return cost[-1], best_segments[::-1]

    def parts_by_start(self, password: str) -> Iterator[list[Segment]]:
        """Yield the word, date, keyboard walk and repeat matches that start at each position."""
        lowercase = password.translate(_LOWERCASE_TABLE)
        variants = dict.fromkeys([lowercase, lowercase.translate(_UNLEET_TABLE)])
        repeat_start = repeat_end = 0
        for start in range(len(password)):
            segments = [
                *_match_dates(password, start),
                *_match_keyboard_walks(password, start),
            ]
            for variant in variants:
                segments += self._words(password, variant, start)
            # Skip repeat matching in the interior of a long repeat to avoid quadratic time.
            if (
                not repeat_start + _MAX_SEGMENT_LENGTH
                < start
                < repeat_end - _MAX_SEGMENT_LENGTH
            ):
                for repeat in self._repeats(password, start):
                    segments.append(repeat)
                    if repeat.end > repeat_end:
                        repeat_start, repeat_end = start, repeat.end
            yield segments

    def _words(self, password: str, variant: str, start: int) -> Iterator[Segment]:
        if variant[start : start + 3] not in self._stems:
            return
        for end in range(
            start + 3, min(start + _MAX_SEGMENT_LENGTH, len(password)) + 1
        ):
            if rank := self._ranks.get(word := variant[start:end]):
                original = password[start:end]
                substitutions = sum(
                    a != b for a, b in zip(original.translate(_LOWERCASE_TABLE), word)
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(rank) + _capitalization_bits(original) + substitutions,
                )

    def _repeats(self, password: str, start: int) -> Iterator[Segment]:
        if not (lazy := _LAZY_REPEAT.match(password, start)):
            return
        greedy = _GREEDY_REPEAT.match(password, start)
        for match in (lazy, greedy) if greedy.end() > lazy.end() else (lazy,):
            repeat_count = len(match[0]) // len(match[1])
            unit_bits = self.cheapest(match[1])[0] - SEGMENT_BITS
            yield Segment("repeat", start, match.end(), unit_bits + log2(repeat_count))


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    return _CHARACTER_BITS.get(character, _OTHER_CHARACTER_BITS)


def _capitalization_bits(word: str) -> float:
    num_uppercase = sum(map(str.isupper, word))
    if num_uppercase and (word.isupper() or num_uppercase == 1 and word[0].isupper()):
        return 1
    return log2(comb(len(word), num_uppercase))


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    if candidate := _DATE_CHARS.match(password, start):
        for end in range(start + 4, candidate.end() + 1):
            if _BARE_YEAR.fullmatch(password, start, end):
                yield Segment("date", start, end, log2(_YEAR_COUNT))
            elif _DATE.fullmatch(password, start, end):
                separator_bits = 0 if password[start:end].isdigit() else 2
                yield Segment(
                    "date", start, end, log2(366 * _YEAR_COUNT) + separator_bits
                )


def _match_keyboard_walks(password: str, start: int) -> Iterator[Segment]:
    """Match runs of three or more adjacent keys, scored by start key, length, turns and shift changes."""
    if (position := _KEY_POSITIONS.get(password[start])) is None:
        return
    bits, direction = log2(len(_KEY_POSITIONS)), None
    for end in range(start + 2, min(start + _MAX_SEGMENT_LENGTH, len(password)) + 1):
        target = _KEY_POSITIONS.get(password[end - 1])
        if (
            target is None
            or (step := (target[0] - position[0], target[1] - position[1]))
            not in _ADJACENT_KEY_OFFSETS
        ):
            return
        bits += (step != direction) * log2(len(_ADJACENT_KEY_OFFSETS)) + (
            target[2] != position[2]
        )
        position, direction = target, step
        if end - start > 2:
            yield Segment("walk", start, end, bits + log2(end - start - 2))
