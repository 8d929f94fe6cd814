"""Deterministic sampling that is independent of input partitioning and row order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from viewtrail.functions.draws import uniform
from viewtrail.functions.measures import row_count


def check_fraction(name: str, fraction: float) -> None:
    """Raise ``ValueError`` if ``fraction`` is outside [0, 1]."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {fraction}")


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each value of ``key`` independently with probability ``fraction``."""
    check_fraction(f"the sample fraction for {key}", fraction)
    return df.filter(uniform(seed, f"sample/{key}", key) < fraction)


def sample_exactly(
    df: DataFrame, size: int, seed: int, *id_cols: Column | str
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each row's random value is derived from ``id_cols``, by default its position in the source
    Parquet files. The rows with the lowest values are selected, after a filter at the scan has
    narrowed the input to a small candidate set.
    """
    metadata_cols = (
        f"_metadata.{name}" for name in ("file_name", "file_size", "row_index")
    )
    with_random = df.withColumn(
        "_draw", uniform(seed, "sample/rows", *(id_cols or metadata_cols))
    )
    # By the Chernoff bound, the probability that fewer than ``size`` rows pass is below exp(-50).
    expected_candidates = size + 10 * math.sqrt(size) + 100
    candidates = with_random.filter(col("_draw") * row_count(df) < expected_candidates)
    return candidates.orderBy("_draw").limit(size).select(*df.columns)
