"""Match users to videos through shared selection keys instead of scoring every pair.

A *selection* is the set of videos matching a (country, category) key, where null is a wildcard.
Each video belongs to at most four. A user's selections combine their interest or an age-matched
category with their location, so users and videos can be equi-joined on the selection key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from viewtrail.affinity.rule import VIDEO_MATCH_COLUMNS
from viewtrail.functions.measures import null_as_false
from viewtrail.operators.ages import with_age_matched_categories


def explode_video_selections(videos: DataFrame) -> DataFrame:
    """Explode each row into one row per ``selection`` matching its country and category."""
    for name in VIDEO_MATCH_COLUMNS:
        videos = videos.withColumn(name, _explode_with_wildcard(array(name)))
    return _with_selection_key(videos)


def explode_matching_categories(users: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per user and ``category`` matched by interest or age, plus a null wildcard."""
    age_categories = coalesce("fitting", array())
    user_categories = with_age_matched_categories(users, categories).withColumn(
        "category",
        _explode_with_wildcard(array_append(age_categories, col("interest"))),
    )
    return user_categories.select(
        *users.columns,
        "category",
        null_as_false(col("interest") == col("category")).alias("interest_match"),
        null_as_false(array_contains("fitting", col("category"))).alias("age_match"),
    )


def build_matching_selections(users: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per user and matching ``selection``, with the match flags its videos share."""
    user_selections = explode_matching_categories(users, categories).withColumn(
        "country", _explode_with_wildcard(array("location"))
    )
    return _with_selection_key(
        user_selections.withColumn("location_match", isnotnull("country"))
    )


def build_signed_selections(users: DataFrame, categories: DataFrame) -> DataFrame:
    """Return selections with a ``sign`` so each video counts once, under its exact match flags.

    Uses inclusion-exclusion: a narrower selection adds its videos under its own match flags
    and subtracts them under those of the wider selection.
    """
    selections = build_matching_selections(users, categories).withColumn("sign", lit(1))
    matches_by_field = {
        "category": ("interest_match", "age_match"),
        "country": ("location_match",),
    }
    for field, match_columns in matches_by_field.items():
        signs = when(isnull(f"selection.{field}"), lit([1])).otherwise(lit([1, -1]))
        match_flags = {
            match: col(match) & (col("_step") > 0) for match in match_columns
        }
        exploded = selections.withColumn("_step", explode(signs))
        selections = exploded.withColumns(
            {**match_flags, "sign": col("sign") * col("_step")}
        )
    return selections.drop("_step")


def _explode_with_wildcard(values: Column) -> Column:
    return explode(array_union(values, array(lit(None).cast("string"))))


def _with_selection_key(df: DataFrame) -> DataFrame:
    return df.withColumn("selection", struct(*VIDEO_MATCH_COLUMNS)).drop(
        *VIDEO_MATCH_COLUMNS
    )
