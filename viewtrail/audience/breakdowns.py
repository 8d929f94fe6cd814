"""Views and distinct viewers broken down by user and video attributes.

Distinct viewers are counted by first aggregating the history to one row per user and cell (a
combination of dimension values). Each user has one profile, so those counts are additive across
user attributes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from viewtrail import schemas
from viewtrail.functions.measures import sum_columns
from viewtrail.functions.viewing import (
    as_views,
    sum_minutes_watched,
    normalize_gender,
    view_month,
)
from viewtrail.operators.joins import (
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
    with_user_and_video,
)
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_table, write_parquet
from viewtrail.sources.scratch import materialize

USER_DIMENSIONS = ("location", "resolution_preference", "occupation")
VIDEO_DIMENSIONS = ("duration_bucket", "category")


def count_viewers_by_dimension(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count views and distinct viewers for each value of each report dimension."""
    views = as_views(history, "user_id").select("user_id", "video_id")
    user_attributes = users.select("user_id", *USER_DIMENSIONS)
    catalogue = videos.select("video_id", *VIDEO_DIMENSIONS)
    dimension_structs = (
        struct(lit(name).alias("dimension"), col(name).alias("dimension_value"))
        for name in (*USER_DIMENSIONS, *VIDEO_DIMENSIONS)
    )
    # Avoid ``unpivot``, which would make Spark lose track of the partitioning by user.
    return (
        _aggregate_by_user_and_cell(views, user_attributes, catalogue, VIDEO_DIMENSIONS)
        .select("user_id", "view_count", inline(array(*dimension_structs)))
        .groupBy("dimension", "dimension_value")
        .agg(*sum_columns("view_count"), count_distinct("user_id").alias("viewers"))
    )


def compute_category_shares_by_gender(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compute each category's ``share`` of views per gender and ``lift`` over its overall share."""
    enriched_views = with_user_and_video(
        as_views(history).select("user_id", "video_id"),
        users.select("user_id", normalize_gender(col("gender")).alias("gender")),
        videos.select("video_id", "category").dropna(),
        "inner",
    )
    counts = enriched_views.groupBy("gender", "category").agg(
        count("*").alias("view_count")
    )
    counts = materialize(counts, "gender_views")
    gender_totals = counts.groupBy("gender").agg(
        F.sum("view_count").alias("gender_views")
    )
    share = col("view_count") / col("gender_views")
    category_views = F.sum("view_count").over(Window.partitionBy("category"))
    overall_share = category_views / counts.agg(F.sum("view_count")).scalar()
    return lookup_join(counts, gender_totals, "gender").select(
        *counts.columns, share.alias("share"), (share / overall_share).alias("lift")
    )


def views_cube(history: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """Aggregate views, viewers and minutes by location, category and month, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for location, 2 for category, 1 for month.
    """
    views = as_views(history).select(
        "user_id", "video_id", view_month().alias("month"), "view_duration"
    )
    dimension_tables = users.select("user_id", "location"), videos.select(
        "video_id", "category"
    )
    minutes = sum_minutes_watched().alias("minutes")
    base_cells = _aggregate_by_user_and_cell(
        views, *dimension_tables, ["category", "month"], minutes
    )
    measures = sum_columns("view_count", "minutes")
    cell_keys = ["level", "location", "category", "month"]
    user_cells = _with_subtotals(
        base_cells.withColumn("level", lit(0)), month=1, category=2
    )
    location_cells = (
        user_cells.groupBy("user_id", *cell_keys)
        .agg(*measures)
        .groupBy(*cell_keys)
        .agg(count("user_id").alias("viewers"), *measures)
    )
    all_cells = _with_subtotals(location_cells, location=4)
    return all_cells.groupBy(*cell_keys).agg(
        *sum_columns("view_count", "viewers", "minutes")
    )


def run_cube_build(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    history_path: str,
    output_dir: str,
) -> DataFrame:
    """Write views, viewers and minutes by location, category and month to ``views_cube``."""
    cube = views_cube(
        read_table(spark, history_path, schemas.VIEW),
        read_table(spark, users_path, schemas.USER),
        read_table(spark, videos_path, schemas.VIDEO),
    )
    return write_parquet(cube, join_path(output_dir, "views_cube"))


def _aggregate_by_user_and_cell(
    views: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    cell_keys: Sequence[str],
    *measures: Column
) -> DataFrame:
    """Aggregate ``view_count`` and ``measures`` by user and ``cell_keys``, and join user columns.

    Rows are repartitioned by user and cell before aggregating, to bound task size and spread out
    skewed users. The result is partitioned by user, so grouping by user again needs no shuffle.
    """
    tasks = estimate_task_count(views.sparkSession, views.count())
    cells = (
        repartition_for_compute(
            lookup_join(views, videos, "video_id", tasks=tasks),
            "user_id",
            *cell_keys,
            tasks=tasks
        )
        .groupBy("user_id", *cell_keys)
        .agg(count("*").alias("view_count"), *measures)
    )
    return repartition_for_compute(cells, "user_id", tasks=tasks).join(
        users, "user_id", "left"
    )


def _with_subtotals(cells: DataFrame, **dimension_bits: int) -> DataFrame:
    """For each dimension, add copies of the rows with it nulled and its bit set in ``level``."""
    for name, bit in dimension_bits.items():
        exploded = cells.withColumn("_added", explode(lit([0, bit])))
        dimension_value = when(col("_added") == 0, col(name))
        cells = exploded.withColumns(
            {name: dimension_value, "level": col("level") + col("_added")}
        )
    return cells.drop("_added")
