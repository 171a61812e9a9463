"""Rule-based phone number detection and masking.

A cell containing only a phone number may use any national format. In free text, only the
parenthesized format is matched, since the others resemble dates, lot numbers and IP addresses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, when

from stowline.functions.cells import fully_matches

# Entity type reported for detections, and the default replacement string.
ENTITY_TYPE = "PHONE_NUMBER"
MASK = "******"

# An optional country code, then "(999) 999-9999".
PHONE_IN_TEXT_PATTERN = r"\+?[0-9]{0,3} ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"

_SEVEN_DIGITS_OR_MORE = "(?:[ +().-]*+[0-9]){7}[0-9 +().-]*+"
_POSTAL_CODE_OR_DATE = "[0-9]{5}-[0-9]{3}|[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_phone(cell: Column) -> Column:
    """Check whether the entire cell is a single phone number."""
    pattern = rf"(?!(?:{_POSTAL_CODE_OR_DATE})\z){_SEVEN_DIGITS_OR_MORE}"
    # Digits and separators sort before the colon, so one comparison rules out names and words.
    return (cell < ":") & fully_matches(cell, pattern)


def count_phones_in_text(text: Column) -> Column:
    """Count the phone numbers in free text, returning 0 for null."""
    return when(
        _may_contain_phone(text), regexp_count(text, lit(PHONE_IN_TEXT_PATTERN))
    ).otherwise(0)


def redact_text(text: Column, mask: str = MASK) -> Column:
    """Replace each phone number in free text with the mask."""
    escaped_mask = mask.replace("\\", r"\\").replace("$", r"\$")
    redacted = regexp_replace(text, PHONE_IN_TEXT_PATTERN, escaped_mask)
    return when(_may_contain_phone(text), redacted).otherwise(text)


def count_phones_in_cell(cell: Column) -> Column:
    """Count the phone numbers in a table cell, returning 0 for null."""
    return when(is_phone(cell), 1).otherwise(count_phones_in_text(cell))


def redact_cell(cell: Column, mask: str = MASK) -> Column:
    """Mask the entire cell if it is a phone number; otherwise redact it as free text."""
    return when(is_phone(cell), mask).otherwise(redact_text(cell, mask))


def _may_contain_phone(text: Column) -> Column:
    """Prefilter with a cheap substring check so that most rows skip the regex."""
    return text.contains("(")
