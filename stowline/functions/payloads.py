"""Decoders for the base64 payloads of stream records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, try_validate_utf8, unbase64, when

from stowline.functions.cells import fully_matches


def decode_base64(data: Column) -> Column:
    """Decode base64, returning null if malformed. Spark alone would silently skip invalid parts."""
    is_valid = (octet_length(data) % 4 == 0) & fully_matches(
        data, "[A-Za-z0-9+/]*+={0,2}"
    )
    return when(is_valid, unbase64(data))


def utf8_text(payload: Column) -> Column:
    """Decode bytes as a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))
