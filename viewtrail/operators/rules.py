"""Named validation rules: find the first rule each row fails and count violations per rule."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from viewtrail.functions.measures import null_as_false

Rules = Mapping[str, Column]


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *(when(~null_as_false(condition), name) for name, condition in rules.items())
    )


def count_violations(df: DataFrame, rules: Rules, group_col: str) -> DataFrame:
    """For each group and rule, count all rows, violations, and rows violating only that rule."""
    flags = df.select(
        group_col,
        *((~null_as_false(condition)).alias(name) for name, condition in rules.items())
    )
    is_sole_violation = sum(col(name).cast("int") for name in rules) == 1
    rule_counts = (
        struct(
            lit(name).alias("rule"),
            count("*").alias("row_count"),
            count_if(name).alias("violations"),
            count_if(col(name) & is_sole_violation).alias("sole_violations"),
        )
        for name in rules
    )
    per_group = flags.groupBy(group_col).agg(array(*rule_counts).alias("tallies"))
    return per_group.select(group_col, inline("tallies"))
