"""Shared definitions of weeks, late-arriving rows, valid durations, duration buckets and genders."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    trunc,
    when,
)

# Video duration buckets with their inclusive (min, max) bounds in minutes.
DURATION_BUCKETS = {
    "supershort": (1, 5),
    "short": (6, 10),
    "medium": (11, 15),
    "lengthy": (16, 30),
    "tiring": (31, 50),
}

# Accepted lowercase spellings of each gender code.
GENDER_SPELLINGS = {"F": ("f", "female"), "M": ("m", "male"), "O": ("o",)}


def as_views(history: DataFrame, *required_columns: str) -> DataFrame:
    """Rename the keys to ``user_id`` and ``video_id`` and drop rows with a null required column."""
    views = history.withColumnsRenamed(
        {"wh_user_id": "user_id", "wh_video_id": "video_id"}
    )
    for name in required_columns:
        views = views.filter(col(name).isNotNull())
    return views


def aggregate_user_video_pairs(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``view_count`` and ``extra_aggs`` for each ``user_id`` and ``video_id`` pair."""
    views = as_views(history, "user_id", "video_id")
    return views.groupBy("user_id", "video_id").agg(
        count("*").alias("view_count"), *extra_aggs
    )


def timestamp_literal(timestamp: datetime.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def view_month() -> Column:
    """Truncate ``view_date`` to the first day of its month."""
    return trunc("view_date", "month")


def view_week() -> Column:
    """Truncate ``view_date`` to the Monday that starts its week."""
    return trunc("view_date", "week")


def load_day() -> Column:
    """Return the date part of ``loaded_at``."""
    return col("loaded_at").cast("date")


def is_late() -> Column:
    """Check whether the row was loaded more than one day after the view."""
    return datediff(load_day(), "view_date") > 1


def has_valid_duration() -> Column:
    """Check that ``view_duration`` is finite and non-negative. Spark sorts NaN above infinity."""
    return (col("view_duration") >= 0) & (col("view_duration") < math.inf)


def sum_minutes_watched() -> Column:
    """Sum a group's valid view durations, returning 0 if there are none."""
    return coalesce(F.sum(when(has_valid_duration(), col("view_duration"))), lit(0.0))


def bucketize_duration(minutes: Column) -> Column:
    """Return the duration bucket containing ``minutes``, or null if none matches."""
    return coalesce(
        *(
            when(minutes.between(*bounds), name)
            for name, bounds in DURATION_BUCKETS.items()
        )
    )


def normalize_gender(gender: Column) -> Column:
    """Map known spellings to ``F``, ``M`` or ``O``, ignoring case, and the rest to ``unknown``."""
    codes = (
        when(lower(gender).isin(*spellings), code)
        for code, spellings in GENDER_SPELLINGS.items()
    )
    return coalesce(*codes, lit("unknown"))
