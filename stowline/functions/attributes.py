"""Column expressions for item store attributes.

An item maps attribute names to type-tagged values: ``{"size": {"N": "12"}}`` is a number and
``{"size": {"S": "12"}}`` is a string. An attribute's type may vary between items, and values are
never coerced from one type to the other.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_filter

from stowline.functions.cells import cast_if_matches, value_pattern

ITEM_TYPE = "map<string, map<string, string>>"
TEXT_TAG = "S"
NUMBER_TAG = "N"
NUMBER_TYPE = "decimal(38,10)"

COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def get_string_attribute(name: str, item_col: str = "item") -> Column:
    """Return a string attribute, or null if it is missing or not tagged as a string."""
    return _get_attribute_value(item_col, name, TEXT_TAG)


def get_number_attribute(name: str, item_col: str = "item") -> Column:
    """Return a numeric attribute, or null if it is missing, malformed or not tagged as a number."""
    return parse_number(_get_attribute_value(item_col, name, NUMBER_TAG))


def get_string_attributes(*names: str) -> list[Column]:
    """Return string attributes as columns aliased to their attribute names."""
    return [get_string_attribute(name).alias(name) for name in names]


def get_number_attributes(*names: str) -> list[Column]:
    """Return numeric attributes as columns aliased to their attribute names."""
    return [get_number_attribute(name).alias(name) for name in names]


def project_attributes(names: Sequence[str]) -> Column:
    """Keep only the named attributes of an item. Returns an empty map, not null, if none match."""
    return map_filter("item", lambda name, _: name.isin(*names))


def compare_attribute(
    name: str, comparison: str, operand: str | int | Decimal
) -> Column:
    """Build a predicate comparing an attribute to the operand. Strings never match numbers."""
    if comparison not in COMPARISONS:
        raise ValueError(f"the comparison must be one of {' '.join(COMPARISONS)}")
    value = (
        get_string_attribute(name)
        if isinstance(operand, str)
        else get_number_attribute(name)
    )
    return COMPARISONS[comparison](value, lit(operand))


def parse_number(text: Column) -> Column:
    """Parse an ``N`` value as a decimal, returning null if it is invalid."""
    return cast_if_matches(text, value_pattern(NUMBER_TYPE), NUMBER_TYPE)


def _get_attribute_value(item_col: str, name: str, type_tag: str) -> Column:
    return col(item_col)[name][type_tag]
