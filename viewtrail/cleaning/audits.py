"""Data quality checks on existing tables, whose older rows were never validated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    when,
)

from viewtrail.dimensions.quotas import LOW_PERCENT_RANGE, MID_PERCENT_RANGE
from viewtrail.functions.measures import null_as_false, or_zero
from viewtrail.functions.viewing import (
    DURATION_BUCKETS,
    as_views,
    bucketize_duration,
    is_late,
    has_valid_duration,
    load_day,
)
from viewtrail.operators.joins import with_user_and_video
from viewtrail.operators.rules import first_failed_rule
from viewtrail.schemas import QUOTA

_VIEW_KEYS = ("user_id", "video_id", "view_date", "view_duration")


def find_duration_mismatches(videos: DataFrame) -> DataFrame:
    """Return videos with a missing or mismatched duration or bucket, plus the expected bucket."""
    actual = lower("duration_bucket")
    expected = bucketize_duration(col("duration"))
    failed_rule = first_failed_rule(
        {
            "missing": isnotnull("duration") & isnotnull("duration_bucket"),
            "unknown_bucket": actual.isin(*DURATION_BUCKETS),
            "out_of_range": actual == expected,
        }
    )
    return videos.select(
        "video_id",
        "duration_bucket",
        "duration",
        expected.alias("expected_bucket"),
        failed_rule.alias("problem"),
    ).filter(isnotnull("problem"))


def find_quota_violations(users: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return one row per user and violation: no quota, invalid counts, or a wrong sum or share."""
    total, low, mid, high = quota_cols = [
        col(name).cast("long") for name in QUOTA.names[1:]
    ]
    is_complete = least(*(null_as_false(column >= 0) for column in quota_cols))

    def percent_of_total(percent: int) -> Column:
        return floor(total * percent / 100)

    checks = {
        "incomplete": ~is_complete,
        "wrong_sum": is_complete & (low + mid + high != total),
        "low_share": is_complete
        & ~low.between(*map(percent_of_total, LOW_PERCENT_RANGE)),
        "mid_share": is_complete
        & ~mid.between(*map(percent_of_total, MID_PERCENT_RANGE)),
    }
    problems = array(*(when(is_violated, name) for name, is_violated in checks.items()))
    violations = quotas.select("user_id", explode(problems).alias("problem")).dropna(
        subset="problem"
    )
    users_without_quota = users.join(quotas, "user_id", "anti")
    return violations.unionByName(
        users_without_quota.select("user_id", lit("no_quota").alias("problem"))
    )


def audit_history(history: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """Count incomplete, unmatched, invalid, late-arriving and duplicate rows per load date.

    Every row after a view's first load is a duplicate, so duplicate counts can be derived from
    two aggregations without shuffling all copies of a view into one window partition.
    """
    views = as_views(history).withColumn("load_date", load_day())
    enriched_views = with_user_and_video(
        views,
        users.select("user_id", lit(True).alias("profiled")),
        videos.select(
            "video_id", "duration", "posted_on", lit(True).alias("catalogued")
        ),
    )
    checks = {
        "incomplete": greatest(*(isnull(name) for name in _VIEW_KEYS)),
        "unknown_user": isnotnull("user_id") & isnull("profiled"),
        "unknown_video": isnotnull("video_id") & isnull("catalogued"),
        "before_posting": col("view_date") < col("posted_on").cast("date"),
        "bad_duration": ~has_valid_duration()
        | (col("view_duration") > col("duration")),
        "late": is_late(),
    }
    counts = enriched_views.groupBy("load_date").agg(
        count("*").alias("row_count"),
        *(count_if(is_violated).alias(name) for name, is_violated in checks.items()),
    )
    first_loads = (
        views.groupBy(*_VIEW_KEYS)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("first_loads"))
    )
    duplicate_count = col("row_count") - or_zero("first_loads")
    return counts.join(first_loads, "load_date", "left").select(
        *counts.columns, duplicate_count.alias("repeated")
    )
