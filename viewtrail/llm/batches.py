"""Wrap Python functions as Arrow UDFs whose memory usage is independent of the batch size."""

import math
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``SLICE_BYTES``.

    Each batch is buffered off-heap several times, in both the JVM and the Python worker. With
    Spark's default limit and full documents as rows, this takes hundreds of megabytes per task.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > SLICE_BYTES:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split ``batch`` into consecutive slices of about ``SLICE_BYTES`` each."""
    num_slices = max(1, round(batch.nbytes / SLICE_BYTES))
    rows_per_slice = max(1, math.ceil(len(batch) / num_slices))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def make_slice_udf(
    func: Callable[[pa.Array], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func`` on slices of a column, expecting one result per value."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                pa.array(func(chunk), arrow_type) for chunk in iter_slices(batch)
            )
        # Workers are reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, data_type)


def make_scalar_udf(
    func: Callable[[Any], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func`` on each value."""
    return make_slice_udf(
        lambda chunk: [func(value) for value in chunk.to_pylist()], result_type
    )
