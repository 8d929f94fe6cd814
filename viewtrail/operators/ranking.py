"""Top-N, ranking and row numbering that never sort an unbounded group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from viewtrail.operators.joins import lookup_join
from viewtrail.session import shuffle_partitions
from viewtrail.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Order, limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``position`` as the first column.

    Without a limit, all rows go to a single partition, which is only suitable for the aggregates
    of a single-file report. Use ``number_rows`` for large tables.
    """
    top_df = (
        df.repartition(1)
        if limit is None
        else df.orderBy(*order_by).limit(limit).coalesce(1)
    )
    position = (monotonically_increasing_id() + 1).cast("int").alias("position")
    return top_df.sortWithinPartitions(*order_by).select(position, "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``limit`` rows
    per input partition.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers, ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized, which pins the sampled boundaries.
    Only the partition sizes are collected, to convert local offsets into global row numbers.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    with_ids = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_offset = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return with_ids.withColumn(
        output_col, lit(list(offsets))[partition_id] + local_offset
    )


def with_ranks(df: DataFrame, **count_cols: str) -> DataFrame:
    """Add a descending rank for each ``rank_col=count_col`` argument, null where the count is 0.

    Ties share the best rank. Only the distinct counts are sorted, never the rows, and counts
    that sum to ``n`` have fewer than ``sqrt(2n)`` distinct values.
    """
    ranked = df
    for rank_col, count_col in count_cols.items():
        histogram = (
            df.filter(col(count_col) > 0)
            .groupBy(count_col)
            .agg(count("*").alias("_tied"))
        )
        num_preceding = F.sum("_tied").over(Window.orderBy(desc(count_col))) - col(
            "_tied"
        )
        ranks = histogram.select(
            count_col, (num_preceding + 1).cast("int").alias(rank_col)
        )
        ranked = lookup_join(ranked, ranks, count_col, probe=df)
    return ranked
