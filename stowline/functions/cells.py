"""Strict parsers for string columns.

A plain cast either fails the job or silently coerces bad input ("1e2" or "2.5" as a count). These
parsers return a value only if the string represents it exactly, and null otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_DECIMAL_TYPE = re.compile(r"decimal\((\d+), ?(\d+)\)")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(sql_name(name))


def sql_name(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: int | str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def equals_any(col: Column, values: Sequence) -> Column:
    """Like ``isin``, but Parquet can skip pages between the values, not just outside the range."""
    if len(values) < 2:
        return col == lit(values[0]) if values else lit(False)
    mid = len(values) // 2
    return equals_any(col, values[:mid]) | equals_any(col, values[mid:])


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string if it matches the pattern and fits the type; otherwise return null."""
    return when(fully_matches(text, pattern), text.try_cast(data_type))


def value_pattern(data_type: str) -> str:
    """Return the regex for strings that represent the type without loss of precision."""
    if data_type in _INTEGER_TYPES:
        return "-?[0-9]+"
    if data_type == "date":
        return "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if decimal_match := _DECIMAL_TYPE.fullmatch(data_type):
        precision, scale = map(int, decimal_match.groups())
        fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction_pattern}"
    raise ValueError(f"no strict reader for type {data_type!r}")


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse an integer, decimal or date, ignoring surrounding spaces. Returns null if invalid."""
    return cast_if_matches(text, f" *{value_pattern(data_type)} *", data_type)


def leading_flag(text: Column) -> Column:
    """Parse a leading 1 as true and a leading 0 as false, as in "1 (Y)"; otherwise return null."""
    return when(text.startswith("1"), True).when(text.startswith("0"), False)
