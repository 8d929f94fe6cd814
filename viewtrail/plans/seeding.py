"""Set up a seeded experiment: sample interests and quotas, then generate a watch history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtrail import schemas
from viewtrail.affinity.generating import generate_history
from viewtrail.affinity.rule import LONG_BUCKETS
from viewtrail.dimensions.interests import run_interest_draw
from viewtrail.dimensions.quotas import DEFAULT_TOTAL, run_quota_draw
from viewtrail.session import run_concurrently
from viewtrail.sources.experiment import Experiment
from viewtrail.sources.files import check_input_outside_output
from viewtrail.sources.formats import read_table, write_csv


def run_seeded_experiment(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    categories_path: str,
    experiment_dir: str,
    *,
    seed: int = 0,
    mean_total: int = DEFAULT_TOTAL,
    long_buckets: Sequence[str] = LONG_BUCKETS,
) -> DataFrame:
    """Sample interests and quotas with a seed and generate an experiment's history from them.

    Writes ``user``, ``quotas``, ``video`` and ``wh`` as CSV so the model jobs can run on the
    directory. Returns each user's interest, quotas and generated view count (``built_views``).
    """
    experiment = Experiment(experiment_dir)
    check_input_outside_output(spark, videos_path, experiment.videos)
    users, quotas, videos = run_concurrently(
        spark,
        lambda: run_interest_draw(
            spark, users_path, categories_path, experiment_dir, seed=seed
        ),
        lambda: run_quota_draw(
            spark, users_path, experiment_dir, seed=seed, mean_total=mean_total
        ),
        lambda: write_csv(
            read_table(spark, videos_path, schemas.VIDEO), experiment.videos
        ),
    )
    categories = read_table(spark, categories_path, schemas.CATEGORY)
    history = generate_history(
        users, videos, categories, quotas, seed, long_buckets=long_buckets
    )
    views = write_csv(history.select(*schemas.VIEW.names), experiment.history)
    view_counts = views.groupBy("wh_user_id").count().toDF("user_id", "built_views")
    interests = users.select("user_id", col("interest").alias("assigned_interest"))
    return (
        interests.join(quotas, "user_id")
        .join(view_counts, "user_id", "left")
        .fillna(0, "built_views")
    )
