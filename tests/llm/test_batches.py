"""Tests that Arrow batches sent to Python are size-limited without losing any values."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from viewtrail.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    make_scalar_udf,
    iter_slices,
)


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(0, 2_000, 1, 1).select(repeat(lit("a"), 10_000).alias("text"))
    limit_arrow_batch_size(spark)
    assert (
        df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 1.1 * SLICE_BYTES
    )
    lengths_df = df.select(make_scalar_udf(len, "long")(col("text")).alias("length"))
    assert lengths_df.filter("length = 10000").count() == 2_000


def test_slices_concatenate_to_original_batch():
    batch = pa.array(["a" * SLICE_BYTES] * 3 + [None, ""])
    slices = list(iter_slices(batch))
    assert len(slices) == 3 and pa.concat_arrays(slices) == batch
    assert list(iter_slices(batch[:0])) == []
