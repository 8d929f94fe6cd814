"""Codegen-friendly operations on integer ranges and sorted integer arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from viewtrail.operators.joins import repartition_for_compute

_CHUNK_SIZE = 16_384


def explode_range(
    df: DataFrame, start: Column, stop: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, stop)``.

    Ranges are chunked and shuffled first, so a single huge range is spread across many tasks.
    """
    bounded = df.withColumns(
        {"_start": start.cast("long"), "_last": stop.cast("long") - 1}
    )
    chunks = bounded.filter(col("_start") <= col("_last")).withColumn(
        "_chunk", explode(sequence("_start", "_last", lit(_CHUNK_SIZE)))
    )
    numbers = sequence("_chunk", least(col("_chunk") + (_CHUNK_SIZE - 1), "_last"))
    repartitioned = repartition_for_compute(chunks, *df.columns, "_chunk")
    return repartitioned.select(*df.columns, explode(numbers).alias(output_col))


def count_below(
    df: DataFrame, array_col: str, value_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Add a column counting the elements of the sorted ``array_col`` less than ``value_col``.

    Uses a binary search unrolled for up to ``max_length`` elements, because Spark's array
    functions would scan the whole array and do not support codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        candidate = f"{output_col} + {2**power}"
        df = df.withColumn(
            output_col,
            expr(
                f"if(get({array_col}, {candidate} - 1) < {value_col}, {candidate}, {output_col})"
            ),
        )
    return df
