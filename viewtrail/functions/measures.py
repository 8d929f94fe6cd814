"""Arithmetic and boolean helpers with well-defined results for null and empty input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, when


def null_as_false(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def or_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value`` over a group, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each of the given columns, keeping its original name."""
    return [total(name).alias(name) for name in column_names]


def sum_if(condition: Column | str, value: Column | str) -> Column:
    """Sum ``value`` over the rows of a group that satisfy ``condition``."""
    return total(when(_to_column(condition), _to_column(value)))


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(count("*")).scalar()


def to_fixed_point(value: Column) -> Column:
    """Scale ``value`` by 1e9 and round to a long so floating-point error cannot break ties."""
    return rint(value * 1e9).cast("long")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
