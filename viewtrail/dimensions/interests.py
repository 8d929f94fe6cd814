"""Assign each user an interest sampled from the categories that match their age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    size,
    sort_array,
)

from viewtrail import schemas
from viewtrail.functions.draws import random_index
from viewtrail.operators.ages import with_age_matched_categories
from viewtrail.sources.experiment import Experiment
from viewtrail.sources.files import check_input_outside_output
from viewtrail.sources.formats import read_table, write_csv

# A category matches ages within this many standard deviations (``sd``) of its target age.
MAX_AGE_STDDEVS = 2


def assign_interests(
    users: DataFrame, categories: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each user's candidate categories (all of them if none match) and sampled interest."""
    return _with_sampled_interest(
        users.select("user_id", "age"), categories, seed
    ).select(
        "user_id",
        size("choice").alias("candidate_count"),
        array_join("choice", "|").alias("candidates"),
        isnull("fitting").alias("fallback"),
        col("interest").alias("assigned_interest"),
    )


def run_interest_draw(
    spark: SparkSession,
    users_path: str,
    categories_path: str,
    output_dir: str,
    *,
    seed: int = 0
) -> DataFrame:
    """Replace each user's ``interest`` with a sampled one and write the users as CSV to ``user``."""
    output_path = Experiment(output_dir).users
    check_input_outside_output(spark, users_path, output_path)
    users = read_table(spark, users_path, schemas.USER)
    updated_users = _with_sampled_interest(
        users, read_table(spark, categories_path, schemas.CATEGORY), seed
    )
    return write_csv(updated_users.select(*schemas.USER.names), output_path)


def _with_sampled_interest(
    users: DataFrame, categories: DataFrame, seed: int
) -> DataFrame:
    all_categories = categories.agg(sort_array(collect_list("category"))).scalar()
    with_matches = with_age_matched_categories(users, categories, MAX_AGE_STDDEVS)
    with_candidates = with_matches.withColumn(
        "choice", coalesce("fitting", all_categories)
    )
    sampled_index = random_index(size("choice"), seed, "interest", "user_id").cast(
        "int"
    )
    return with_candidates.withColumn("interest", get("choice", sampled_index))
