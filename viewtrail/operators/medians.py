"""Exact per-key medians that never collect a large group in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    median,
    shiftright,
    spark_partition_id,
)

from viewtrail.operators.joins import lookup_join
from viewtrail.operators.ranking import number_rows
from viewtrail.sources.scratch import materialize

GROUP_LIMIT = 100_000


def exact_median(
    df: DataFrame, key: str, value_col: str, limit: int = GROUP_LIMIT
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` for each non-null ``key``.

    Groups of up to ``limit`` rows go straight to Spark's in-memory aggregate. Larger ones are
    first sorted across many tasks and reduced to their one or two middle rows.
    """
    values = df.select(key, value_col).dropna()
    sizes = values.groupBy(key).count()
    large_keys = materialize(
        sizes.filter(col("count") > limit).select(key), "large_groups"
    )
    if not large_keys.isEmpty():
        middle_rows = _select_middle_rows(
            lookup_join(values, large_keys, key, "semi"), key, value_col
        )
        values = lookup_join(values, large_keys, key, "anti").unionByName(middle_rows)
    return values.repartition(key).groupBy(key).agg(median(value_col).alias("median"))


def _select_middle_rows(values: DataFrame, key: str, value_col: str) -> DataFrame:
    # Break ties by input partition id so that runs of equal values are also split across tasks.
    with_partition_id = values.withColumn("_source", spark_partition_id())
    numbered = number_rows(with_partition_id, [key, value_col, "_source"], "_number")
    bounds_sum = F.min("_number") + F.max("_number")
    midpoints = array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1)).alias(
        "_centre"
    )
    middle_numbers = (
        numbered.groupBy(key).agg(midpoints).select(explode("_centre").alias("_number"))
    )
    middle_rows = lookup_join(
        numbered, materialize(middle_numbers, "middle_numbers"), "_number", "semi"
    )
    return middle_rows.select(key, value_col)
