"""Row filtering by multiple named rules in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from stowline.functions.cells import any_of


def match_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching rule, with the rule's name in ``rule_name``.

    The OR of all rules is applied as a separate filter so it can be pushed down to the file scan.
    """
    rule_names = array(*(when(condition, name) for name, condition in rules.items()))
    return (
        df.where(any_of(rules.values()))
        .select(explode(rule_names).alias("rule_name"), "*")
        .where(col("rule_name").isNotNull())
    )
