"""Match ages to categories by target age range, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
)

from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import materialize

# Ages outside these bounds are clamped to the outermost bands but still matched exactly.
_YOUNGEST_BAND, _OLDEST_BAND = 0, 120


def is_in_age_range(num_stddevs: float = 1) -> Column:
    """Return whether ``age`` is strictly within ``num_stddevs * sd`` of ``target_age``."""
    lower, upper = _age_bounds(num_stddevs)
    return (col("age") > lower) & (col("age") < upper)


def with_age_matched_categories(
    users: DataFrame, categories: DataFrame, num_stddevs: float = 1
) -> DataFrame:
    """Add ``fitting``: the sorted categories whose age range contains ``age``, or null if none.

    Each category is exploded into one row per year it covers, which turns the range join into an
    equi-join. Only distinct ages are joined.
    """
    bands = sequence(*(_age_band(bound) for bound in _age_bounds(num_stddevs)))
    ages = users.select("age").distinct().withColumn("_band", _age_band(col("age")))
    categories_by_age = (
        ages.join(categories.withColumn("_band", explode(bands)), "_band")
        .filter(is_in_age_range(num_stddevs))
        .groupBy("age")
        .agg(sort_array(collect_list("category")).alias("fitting"))
    )
    return lookup_join(
        users, materialize(categories_by_age, "fitting_categories"), "age"
    )


def _age_bounds(num_stddevs: float) -> tuple[Column, Column]:
    margin = num_stddevs * col("sd")
    return col("target_age") - margin, col("target_age") + margin


def _age_band(age: Column) -> Column:
    return floor(least(greatest(age, lit(_YOUNGEST_BAND)), lit(_OLDEST_BAND)))
