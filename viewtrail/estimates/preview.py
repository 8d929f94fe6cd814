"""Preview the category report using a uniform random sample of the watch history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, least, lit, try_divide

from viewtrail.functions.measures import row_count
from viewtrail.functions.viewing import as_views
from viewtrail.operators.sampling import sample_exactly
from viewtrail.sources.scratch import materialize

SAMPLE_ROWS = 10_000


def preview_categories(
    history: DataFrame, videos: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Estimate views per category by scaling up ``sample_size`` rows of a Parquet history."""
    views = as_views(history, "user_id").select("video_id")
    sampled_views = materialize(sample_exactly(views, sample_size, seed), "preview")
    # Both broadcast tables have at most ``sample_size`` rows.
    video_categories = videos.select("video_id", "category").join(
        broadcast(sampled_views), "video_id", "semi"
    )
    population_size = row_count(views)
    scale_factor = try_divide(population_size, least(population_size, lit(sample_size)))
    return (
        sampled_views.join(broadcast(video_categories), "video_id", "left")
        .groupBy("category")
        .agg(count("*").alias("sample_rows"))
        .withColumn("estimated_views", col("sample_rows") * scale_factor)
    )
