"""Forecast each video's monthly views from its views in preceding months."""

import calendar
import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
    year,
)

from viewtrail.functions.measures import or_zero
from viewtrail.functions.viewing import as_views
from viewtrail.learning.regression import fit_linear
from viewtrail.sources.scratch import materialize

# Lookback window sizes for the mean monthly views features.
LOOKBACK_MONTHS = (1, 2, 4, 8, 12)

_FEATURES = (*(f"level_{window}" for window in LOOKBACK_MONTHS), "novelty")


def forecast_views(
    history: DataFrame, videos: DataFrame, month: datetime.date
) -> DataFrame:
    """Return each video's previous-month views and its actual and predicted views for ``month``.

    The model is trained on the previous month's log views, then applied one month ahead.
    Rows dated in ``month`` or later are never used for training or features.
    """
    counts = count_monthly_views(history, month)
    video_ages = videos.select(
        "video_id", _months_before(month, "posted_on").alias("age")
    )
    monthly_views = video_ages.join(counts, "video_id", "left").fillna(
        0, counts.columns[1:]
    )
    monthly_views = materialize(monthly_views, "monthly_views")

    prev_month_days = (month.replace(day=1) - datetime.timedelta(days=1)).day
    days_ratio = calendar.monthrange(month.year, month.month)[1] / prev_month_days
    train_df = _with_features_as_of(monthly_views, 1).withColumn(
        "target", log1p(col("views_1") * days_ratio)
    )
    forecast = expm1(fit_linear(train_df, _FEATURES, "target"))
    return _with_features_as_of(monthly_views, 0).select(
        "video_id",
        col("views_1").alias("previous_views"),
        col("views_0").alias("actual_views"),
        greatest(forecast, lit(0.0)).alias("predicted_views"),
    )


def count_monthly_views(history: DataFrame, month: datetime.date) -> DataFrame:
    """Count each video's views ``n`` months before ``month`` as ``views_<n>``, per required lag."""
    lags = range(max(LOOKBACK_MONTHS) + 2)
    months_ago = _months_before(month, "view_date")
    start, stop = (
        add_months(lit(month.replace(day=1)), offset) for offset in (-lags[-1], 1)
    )
    return (
        as_views(history, "video_id")
        .filter((col("view_date") >= start) & (col("view_date") < stop))
        .groupBy("video_id")
        .agg(*(count_if(months_ago == lag).alias(f"views_{lag}") for lag in lags))
    )


def _months_before(month: datetime.date, date_col: str) -> Column:
    return 12 * (month.year - year(date_col)) + (month.month - F.month(date_col))


def _with_features_as_of(monthly_views: DataFrame, lag: int) -> DataFrame:
    """Add point-in-time features as of the start of the month ``lag`` months back."""
    levels = {
        f"level_{window}": log1p(
            sum(col(f"views_{lag + 1 + n}") for n in range(window)) / window
        )
        for window in LOOKBACK_MONTHS
    }
    novelty = when(isnotnull("age"), 1 / greatest(col("age") - lag, lit(1)))
    return monthly_views.withColumns({**levels, "novelty": or_zero(novelty)})
