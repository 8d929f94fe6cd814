"""Combine DataFrames by union and sum, which treats null keys as equal and avoids outer joins."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from viewtrail.functions.measures import sum_columns


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and sums all other columns."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_columns(*df.drop(*keys).columns))

    return aggregate
