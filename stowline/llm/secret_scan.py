"""Detect and mask credentials in text.

Three fixed rules match the common formats. Broader context patterns catch what those miss, such as
a password with punctuation, in a URL or in a sentence. These also match prose and placeholders, so
their matches are reported only if they are hard to guess. The scan itself requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stowline.llm.documents import sanitize_text
from stowline.llm.guess_cost import GuessEstimator
from stowline.llm.tasks import make_text_udf
from stowline.operators.rowwise import repartition_if_small

# About a million guesses, more than needed for any single word, date or keyboard row.
MIN_GUESS_BITS = 20.5
MASK = "[SECRET]"

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE

# Fixed rules as (kind, pattern, minimum length). The secret is the pattern's last capture group.
RULES = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
RULE_KINDS = [kind for kind, _, _ in RULES]
HIGH_ENTROPY_KIND = "guess"

# Contexts in which a value may be a credential: settings, sentences, CLI options, URLs and headers.
_CREDENTIAL_NAME = (
    r"(?:pass(?:word|wd|phrase|code)|\bpass|pwd|secret|token|credentials?"
    r"|(?:api|access|secret|private)[-_ ]?key)"
)
_CREDENTIAL_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
CONTEXT_PATTERNS = (
    re.compile(
        rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_CREDENTIAL_VALUE}""",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(
        rf"pass(?:word|phrase|code) (?:is|was):? {_CREDENTIAL_VALUE}",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(rf"--{_CREDENTIAL_NAME} {_CREDENTIAL_VALUE}", _IGNORE_CASE_FLAGS),
    re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
    re.compile(
        r"(?:\bbearer|authorization: basic) ([\w.~+/=-]*[\w=])", _IGNORE_CASE_FLAGS
    ),
)
# Matches a variable, template field or mask used in place of a real value.
_PLACEHOLDER = re.compile(r"\$[A-Z_]+|\$?\{.*\}|\$\(.*|<.*>|\[[A-Z_]+\].*|%\w+%")
# Every rule or context match contains one of these, so texts without any can be skipped.
_PREFILTER_PATTERN = r"(?i:pass|pwd|secret|token|credential|key|bearer|authorization)|://|AKIA|[0-9a-f]{24}"

_FINDINGS_TYPE = (
    "array<struct<kind string, start bigint, end bigint, guess_bits double, parts string, "
    "match_start bigint>>"
)


class Finding(NamedTuple):
    """A secret detected at ``text[start:end]``.

    For secrets in a credential context, ``guess_bits`` and ``parts`` describe the lowest-cost
    guess. A rule's full match begins at ``match_start``; for assignments it includes the key name.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    parts: str | None = None
    match_start: int | None = None


def with_secrets(
    docs: DataFrame, words: Iterable[str] = (), min_bits: float = MIN_GUESS_BITS
) -> DataFrame:
    """Add a ``secrets`` column with every ``Finding`` in the text, ordered by start, then by rule.

    Offsets are in code points. ``words`` is the guess estimator's dictionary, most frequent first.
    Null or empty texts have no findings. Rows are scanned independently, regardless of their ids.
    """
    guesser = docs.sparkSession.sparkContext.broadcast(GuessEstimator(words))
    scan_udf = make_text_udf(
        docs.sparkSession, partial(_scan, guesser, min_bits), _FINDINGS_TYPE
    )
    return repartition_if_small(docs).withColumn("secrets", scan_udf(sanitize_text()))


def mask_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_bits: float = MIN_GUESS_BITS,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share a single mask.

    Texts without secrets, including nulls, are left unchanged.
    """
    guesser = docs.sparkSession.sparkContext.broadcast(GuessEstimator(words))
    mask_udf = make_text_udf(
        docs.sparkSession, partial(_mask_batch, guesser, min_bits, mask), "string"
    )
    return repartition_if_small(docs).withColumn(
        "text", coalesce(mask_udf(sanitize_text()), "text")
    )


def find_secrets(
    text: str, guesser: GuessEstimator, min_bits: float = MIN_GUESS_BITS
) -> list[Finding]:
    """Return rule matches of any guess cost, plus context matches of at least ``min_bits``."""

    def score_span(kind: str, start: int, end: int) -> Finding:
        bits, parts = guesser.cheapest(text[start:end])
        return Finding(kind, start, end, bits, "+".join(part.kind for part in parts))

    findings = []
    for kind, pattern, min_length in RULES:
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                finding = (
                    score_span(kind, start, end)
                    if kind == "assign"
                    else Finding(kind, start, end)
                )
                findings.append(finding._replace(match_start=match.start()))
    context_spans = {
        span
        for pattern in CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
    }
    for span in sorted(
        context_spans - {(finding.start, finding.end) for finding in findings}
    ):
        if not _PLACEHOLDER.fullmatch(text, *span):
            if (finding := score_span(HIGH_ENTROPY_KIND, *span)).guess_bits >= min_bits:
                findings.append(finding)
    return sorted(findings, key=lambda finding: finding.start)


def _find_value_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span(match.lastindex) for match in pattern.finditer(text))


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return ((row, texts[row].as_py()) for row in np.flatnonzero(is_candidate))


def _scan(
    guesser: Broadcast[GuessEstimator], min_bits: float, texts: pa.Array
) -> list[list[Finding]]:
    findings = [[]] * len(texts)
    for row, text in _iter_candidate_texts(texts):
        findings[row] = find_secrets(text, guesser.value, min_bits)
    return findings


def _mask_batch(
    guesser: Broadcast[GuessEstimator], min_bits: float, mask: str, texts: pa.Array
) -> list[str | None]:
    """Return masked texts, with None for unchanged ones to avoid sending them back to the JVM."""
    masked_texts = [None] * len(texts)
    for row, text in _iter_candidate_texts(texts):
        unmasked_parts, cursor = [], 0
        for finding in find_secrets(text, guesser.value, min_bits):
            if finding.start >= cursor:
                unmasked_parts.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        if unmasked_parts:
            masked_texts[row] = mask.join([*unmasked_parts, text[cursor:]])
    return masked_texts
