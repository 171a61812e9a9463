"""Date and time expressions. They use ``timestamp_ntz`` and ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    regexp_replace,
    replace,
    trunc,
    unix_date,
    when,
)

from stowline.functions.cells import fully_matches

_SLASH_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
_UNPADDED_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{2}Z"
)


def slashed_date(text: Column) -> Column:
    """Parse a month/day/year date like "7/4/15" (year 20yy), returning null if invalid."""
    iso_date = regexp_replace(text, _SLASH_DATE_PATTERN, "20$3-$1-$2")
    return when(fully_matches(text, _SLASH_DATE_PATTERN), iso_date.try_cast("date"))


def unpadded_utc_time(text: Column) -> Column:
    """The time of a text like "2020-07-4T9:05Z", or null if there is none."""
    ntz_text = replace(text, lit("Z"), lit(":00"))
    return when(
        fully_matches(text, _UNPADDED_TIMESTAMP_PATTERN),
        ntz_text.try_cast("timestamp_ntz"),
    )


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch.

    Parquet statistics allow data skipping on this integer, but not on ``timestamp_ntz``.
    """
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)


def epoch_minute(timestamp: Column) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return epoch_hour(timestamp) * 60 + F.minute(timestamp)


def epoch_minute_to_timestamp(minute: Column) -> Column:
    """Return the start timestamp of an epoch minute; the inverse of :func:`epoch_minute`."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MINUTE") * minute
