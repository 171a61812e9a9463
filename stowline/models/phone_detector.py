"""A trainable detector for phone numbers in any national format, including within free text.

Every maximal run of seven or more digits, with optional separators, is a candidate. It is scored by
its shape and context words, or by its column name if it stands alone. Numbers in a list share the
same context. Training adds naive Bayes weights to a few built-in cues, and learns the shapes used
to split adjacent numbers within a run.

A detector is a small table of weights, and redaction is a column expression. It needs no shuffle,
supports streaming, and never stores an unmasked number.
"""

from __future__ import annotations

import json
import logging
import math
import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count_if,
    crc32,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    named_struct,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    struct,
    substr,
    transform,
    trim,
    when,
    zip_with,
)

from stowline.functions import phones
from stowline.functions.cells import column, fully_matches
from stowline.operators.rowwise import repartition_if_small

log = logging.getLogger(__name__)

# Minimum log-odds at which a candidate is redacted. A higher sensitivity redacts more.
SENSITIVITIES = {"LOW": 3.0, "MEDIUM": 0.0, "HIGH": -2.0}

# Context keywords that indicate a phone number or some other kind of number.
_PHONE_CUE = (
    r"phone|fax|\bt[eé]l\b|telefon|mobil|\bcell\b|\bcall|\bring|\bdial|hotline|\breach"
)
_OTHER_CUE = (
    r"isbn|barcode|price|total|amount|order|invoice|account|serial|tracking|ticket|voucher|postal"
    r"|\bzip|\blot\b|\bbatch|\bref\b|date\b|(?:\b|_)id\b"
)
# Dates, amounts, ISBNs, postal codes and IP addresses.
_FALSE_POSITIVE_PATTERN = (
    r"(?:19|20)\d\d([-./])[01]?\d\1[0-3]?\d(?: \d\d?)?|[0-3]?\d([-./])[0-3]?\d\2(?:19|20)\d\d"
    r"|\d+\.\d\d|\d{1,3}(?:\.\d{3})+|97[89](?:-?\d){10}|\d{5}-\d{3}"
    r"|(?!(?:\d\d\.){3}\d\d\z)(?:\d{1,3}\.){3}\d{1,3}"
)
_DEFAULT_WEIGHTS = {
    "number": -0.5,
    "phone cue": 6.0,
    "other cue": -6.0,
    "dialling prefix": 3.0,
    "look-alike": -8.0,
}

# Match Unicode digits, spaces and dashes, not just ASCII.
_BLANK, _DASH = r"\p{Zs}", r"[\p{Pd}\u2212]"
_SEPARATOR = rf"{_BLANK}?{_DASH}{_BLANK}?|[./]|\)[-{_BLANK}]?|{_BLANK}?\(|{_BLANK}"
_NEXT_DIGIT = rf"(?:\p{{Nd}}|(?:{_SEPARATOR})\p{{Nd}})"
_SEVEN_DIGITS = (
    rf"(?<!\p{{Nd}})(?:\+?\((?=\+?\p{{Nd}}{{1,6}}\)))?\+?\p{{Nd}}{_NEXT_DIGIT}{{6}}"
)
_CANDIDATE_PATTERN = f"{_SEVEN_DIGITS}{_NEXT_DIGIT}*+"
_CANDIDATE_LIST_PATTERN = rf"(?=[+(\p{{Nd}}]){_CANDIDATE_PATTERN}(?:(?i:[,;]? | / | or ){_CANDIDATE_PATTERN})*+"

_CONTEXT_CHARACTERS = 60
_WORDS_BEFORE, _WORDS_AFTER = 3, 3
_MAX_FEATURES = 600
_MAX_SHAPES = 60
_LEAST_SUPPORT = 3

# Takes the text before a match, the match, and the text after it.
_MatchCallback = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class PhoneDetector:
    """Per-feature log-odds and known shapes (9 for a digit). Defaults to the built-in cues."""

    weights: Mapping[str, float] = field(default_factory=_DEFAULT_WEIGHTS.copy)
    shapes: Sequence[str] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> PhoneDetector:
        """Train on all labelled examples in one pass.

        Examples come from :func:`build_annotated_examples` or
        :func:`build_weakly_labelled_examples`. Only the most frequent features are kept, which
        bounds the detector's size.
        """
        feature_counts = (
            examples.where(col("is_phone").isNotNull())
            .select(explode("features").alias("feature"), "is_phone")
            .groupBy("feature")
            .agg(
                count_if("is_phone").alias("yes"),
                count_if(~col("is_phone")).alias("no"),
            )
            .orderBy(desc(col("yes") + col("no")), "feature")
            .take(_MAX_FEATURES)
        )
        positives, negatives = next(
            ((pos, neg) for name, pos, neg in feature_counts if name == "number"),
            (0, 0),
        )
        if not positives or not negatives:
            log.warning(
                "examples of one class are missing; only the built-in rules will apply"
            )
            return cls()
        base_rate = positives / (positives + negatives)
        weights = _DEFAULT_WEIGHTS.copy()
        for name, pos_count, neg_count in feature_counts:
            if pos_count + neg_count >= _LEAST_SUPPORT:
                log_ratio = math.log(
                    (pos_count / base_rate + 1) / (neg_count / (1 - base_rate) + 1)
                )
                weights[name] = weights.get(name, round(log_ratio, 2))
        shapes = [
            name.removeprefix("shape ")
            for name, pos_count, neg_count in feature_counts
            if name.startswith("shape ")
            and pos_count >= max(_LEAST_SUPPORT, neg_count / 4)
        ]
        return cls(weights, sorted(shapes[:_MAX_SHAPES], key=len, reverse=True))

    @classmethod
    def from_json(cls, text: str) -> PhoneDetector:
        """Deserialize a detector written by :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize to JSON. The output contains words and shapes, but no phone numbers."""
        return json.dumps(asdict(self), sort_keys=True)

    def redact(
        self, text: Column, mask: str, sensitivity: str, column_name: Column | str = ""
    ) -> Column:
        """Return a struct of the ``text`` with phone numbers masked and the redaction ``count``."""

        def redact_number(
            context_log_odds: Column, _before: Column, number: Column, _after: Column
        ) -> Column:
            log_odds = context_log_odds + self._log_odds(_format_features(number))
            meets_threshold = log_odds >= SENSITIVITIES[sensitivity]
            is_phone = meets_threshold | number.rlike(phones.PHONE_IN_TEXT_PATTERN)
            return when(is_phone, _redaction_struct(lit(mask), 1)).otherwise(
                _redaction_struct(number, 0)
            )

        def redact_list(before: Column, numbers: Column, after: Column) -> Column:
            return _evaluate_once(
                self._log_odds(_context_features(before, after, lit(column_name))),
                lambda context_log_odds: _replace_matches(
                    numbers,
                    self._number_pattern(),
                    partial(redact_number, context_log_odds),
                ),
            )

        has_candidate = text.rlike(rf"\p{{Nd}}{_NEXT_DIGIT}{{6}}")
        return when(
            has_candidate, _replace_matches(text, _CANDIDATE_LIST_PATTERN, redact_list)
        ).otherwise(_redaction_struct(text, 0))

    def _log_odds(self, features: Column) -> Column:
        """Sum the feature weights, hash-bucketed into small maps as Spark map lookup is linear."""
        buckets = [{} for _ in range(len(self.weights) + 1)]
        for name, weight in self.weights.items():
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = weight
        weights = F.from_json(lit(json.dumps(buckets)), "array<map<string, double>>")

        def add_weight(acc: Column, feature: Column) -> Column:
            return acc + coalesce(
                get(weights, crc32(feature) % len(buckets))[feature], lit(0.0)
            )

        return aggregate(features, lit(0.0), add_weight)

    def _number_pattern(self) -> str:
        """Build a regex for one number in a run, splitting only at spaces next to a known shape."""
        if not self.shapes:
            return _CANDIDATE_PATTERN
        known_shape = "(?:{})".format("|".join(map(re.escape, self.shapes))).replace(
            "9", r"\p{Nd}"
        )
        trailing = f"{known_shape}(?!{_NEXT_DIGIT})"
        leading = f"(?:{known_shape}|{_SEVEN_DIGITS}{_NEXT_DIGIT}{{0,10}}?)(?={_BLANK}{trailing})"
        return rf"(?<!\p{{Nd}})(?:{trailing}|{leading}|{known_shape}(?={_BLANK}{_SEVEN_DIGITS})|{_CANDIDATE_PATTERN})"


def build_annotated_examples(df: DataFrame, text_col: str, spans_col: str) -> DataFrame:
    """Build training examples from texts with manually annotated phone numbers.

    ``spans_col`` holds each number's 1-based ``start`` and ``length``, or null if unannotated.
    """
    annotations = transform(
        spans_col, lambda span: substr(text_col, span["start"], span["length"])
    )
    annotated_df = repartition_if_small(df).where(col(spans_col).isNotNull())
    candidates_df = _candidates(
        annotated_df.select(col(text_col).alias("cell"), annotations.alias("marked"))
    )
    matching_annotations = F.filter(
        "marked", lambda number: (length(number) > 6) & contains("numbers", number)
    )
    first_candidate = regexp_substr("numbers", lit(_CANDIDATE_PATTERN))
    numbers_df = candidates_df.withColumn("own", explode_outer(matching_annotations))
    return _build_examples(
        numbers_df, coalesce("own", first_candidate), lit(""), col("own").isNotNull()
    )


def build_weakly_labelled_examples(df: DataFrame) -> DataFrame:
    """Build training examples labelled by number format or column name, without annotations."""
    cells = [
        struct(lit(name).alias("column_name"), column(name).alias("cell"))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    name = lower("column_name")
    number = col("number")
    is_phone = (
        when(number.rlike(phones.PHONE_IN_TEXT_PATTERN), True)
        .when(fully_matches(number, _FALSE_POSITIVE_PATTERN), False)
        .when(name.rlike(_PHONE_CUE), True)
        .when(name.rlike(_OTHER_CUE), False)
    )
    candidates_df = _candidates(repartition_if_small(df).select(inline(array(*cells))))
    numbers_df = candidates_df.withColumn(
        "number", explode(regexp_extract_all("numbers", lit(_CANDIDATE_PATTERN), 0))
    )
    return _build_examples(numbers_df, number, name, is_phone)


def _candidates(cells_df: DataFrame) -> DataFrame:
    cell = col("cell")
    matches = _evaluate_once(
        _split_on_matches(cell, _CANDIDATE_LIST_PATTERN),
        lambda gaps: _map_matches(cell, _CANDIDATE_LIST_PATTERN, gaps, struct),
    )
    match_columns = inline(matches).alias("before", "numbers", "after")
    return cells_df.where(cell.rlike(r"\p{Nd}")).select("*", match_columns)


def _build_examples(
    candidates_df: DataFrame, number: Column, column_name: Column, is_phone: Column
) -> DataFrame:
    context = _context_features(col("before"), col("after"), column_name)
    features = array_compact(concat(context, _format_features(number)))
    return candidates_df.select(features.alias("features"), is_phone.alias("is_phone"))


def _context_features(before: Column, after: Column, column_name: Column) -> Column:
    """Return the nearest cue (null if there is none) and the words on both sides as features."""

    def build_word_features(words: Column, side: str, count: int) -> Column:
        return transform(
            F.slice(words, 1, count), lambda word: concat(lit(f"{side} "), word)
        )

    def build_features(sentence_prefix: Column) -> Column:
        cue_text = when(trim(before) == "", lower(column_name)).otherwise(
            sentence_prefix
        )
        nearest_cue = when(
            cue_text.rlike(f"(?s)(?:{_PHONE_CUE})(?!.*(?:{_OTHER_CUE}))"), "phone cue"
        ).when(cue_text.rlike(_OTHER_CUE), "other cue")
        words_before = regexp_extract_all(sentence_prefix, lit(r"\p{L}++"), 0)
        words_after = regexp_extract_all(
            right_context, lit(r"\G[^.!?;\n\p{L}]*+(\p{L}++)"), 1
        )
        return concat(
            array(nearest_cue),
            build_word_features(reverse(words_before), "before", _WORDS_BEFORE),
            build_word_features(words_after, "after", _WORDS_AFTER),
        )

    left_context = lower(right(before, lit(_CONTEXT_CHARACTERS)))
    right_context = lower(left(after, lit(_CONTEXT_CHARACTERS)))
    # Keep the current sentence. A period right before the number may end an abbreviation ("Tel.").
    return _evaluate_once(
        regexp_extract(left_context, r"(?s)\A(?:.*[.!?;\n](?=.*\p{L}))?(.*)", 1),
        build_features,
    )


def _format_features(number: Column) -> Column:
    """Return features describing the number's format. Absent features are null."""
    return array(
        lit("number"),
        concat(lit("shape "), regexp_replace(number, r"\p{Nd}", "9")),
        when(number.startswith("+") | number.startswith("("), "dialling prefix"),
        when(fully_matches(number, _FALSE_POSITIVE_PATTERN), "look-alike"),
    )


def _split_on_matches(text: Column, pattern: str) -> Column:
    """Return the text before each match and after the last; an extra empty string may follow.

    ``split`` would recompile the pattern for every row, which costs far more than matching.
    """
    return regexp_extract_all(text, lit(rf"((?s:.*?))(?:{pattern}|\z)"), 1)


def _map_matches(
    text: Column, pattern: str, gaps: Column, func: _MatchCallback
) -> Column:
    """Apply ``func`` to each match and the gaps before and after it."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    return transform(
        matches,
        lambda match, index: func(get(gaps, index), match, get(gaps, index + 1)),
    )


def _replace_matches(text: Column, pattern: str, replacer: _MatchCallback) -> Column:
    """Replace each match with the ``text`` returned by ``replacer`` and sum the counts."""

    def join_parts(gaps: Column, replacements: Column) -> Column:
        parts = zip_with(
            gaps,
            replacements,
            lambda gap, replacement: concat_ws("", gap, replacement["text"]),
        )
        count = aggregate(
            replacements, lit(0), lambda acc, replacement: acc + replacement["count"]
        )
        return _redaction_struct(array_join(parts, ""), count)

    def apply_replacements(gaps: Column) -> Column:
        return _evaluate_once(
            _map_matches(text, pattern, gaps, replacer), partial(join_parts, gaps)
        )

    return _evaluate_once(_split_on_matches(text, pattern), apply_replacements)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` via a one-element array to evaluate it once."""
    return transform(array(value), func)[0]


def _redaction_struct(text: Column, count: Column | int) -> Column:
    return named_struct(lit("text"), text, lit("count"), lit(count))
