"""Helpers for inspecting broadcasts and shuffles in a physical plan and counting rows read."""

import re

from pyspark import Accumulator
from pyspark.sql import DataFrame


def get_broadcast_join_keys(df: DataFrame) -> set[str]:
    """Return the first join key of each broadcast hash join."""
    return set(re.findall(r"BroadcastHashJoin \[(\w+)#", _get_executed_plan(df)))


def get_shuffle_partition_counts(df: DataFrame, *keys: str) -> set[int]:
    """Return the partition counts of shuffles whose hash partitioning includes all of ``keys``."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", _get_executed_plan(df)
    )
    return {
        int(count)
        for key_exprs, count in shuffles
        if all(f"{key}#" in key_exprs for key in keys)
    }


def get_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the columns used as hash partitioning keys in any shuffle."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", _get_executed_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(shuffles)))


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them as they are read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
