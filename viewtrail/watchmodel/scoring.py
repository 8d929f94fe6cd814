"""Score users against video feature groups, with optional pruning by minimum margin.

Each user is scored once per feature group, regardless of catalogue size. Given a minimum margin,
an upper bound prunes whole categories per user before their feature groups are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, expr, isnotnull, posexplode

from viewtrail.operators.joins import lookup_join, repartition_for_compute
from viewtrail.watchmodel.catalogue import FEATURES

# A margin must exceed this to predict a view, so floating-point error cannot break an exact tie.
DECISION_MARGIN = 1e-9

_BOUND_TOLERANCE = 1e-6


def filter_users_with_prior(weights: DataFrame) -> DataFrame:
    """Keep users with defined prior log odds (fewer views than videos) and add their ``prior``."""
    valid_users = weights.filter(isnotnull("frac_not"))
    return valid_users.withColumn("prior", col("frac_watched") - col("frac_not"))


def evidence(measure: str) -> Column:
    """Sum ``measure`` over all features, for a row with user weights and feature group codes."""
    return expr(
        " + ".join(f"{feature}_{measure}[{feature}_code]" for feature in FEATURES)
    )


def margin() -> Column:
    """Return the log odds of watching, given a user's weights and prior and a feature group."""
    return col("prior") + evidence("margin")


def explode_categories(users: DataFrame, measure: str = "margin") -> DataFrame:
    """Explode each user into one row per ``category_code``, with that category's ``weight``."""
    return users.select(
        "*", posexplode(f"category_{measure}").alias("category_code", "weight")
    )


def join_feature_groups(
    user_categories: DataFrame, feature_groups: DataFrame
) -> DataFrame:
    """Join on ``category_code`` to the feature groups that contain test videos."""
    return lookup_join(
        user_categories,
        feature_groups.filter(col("videos") > 0),
        "category_code",
        "inner",
    )


def score_feature_groups(
    users: DataFrame, feature_groups: DataFrame, min_margin: Column | None = None
) -> DataFrame:
    """Compute ``margin`` per user and feature group; groups below ``min_margin`` may be pruned."""
    other_max_weights = (
        array_max(f"{feature}_margin") for feature in FEATURES if feature != "category"
    )
    users_with_bounds = users.withColumn(
        "at_best", col("prior") + sum(other_max_weights) + _BOUND_TOLERANCE
    )
    user_categories = explode_categories(
        repartition_for_compute(users_with_bounds, "user_id")
    )
    if min_margin is not None:
        user_categories = user_categories.filter(
            col("at_best") + col("weight") >= min_margin
        )
    return join_feature_groups(user_categories, feature_groups).withColumn(
        "margin", margin()
    )
