"""Infer a user's interest from the categories they watch."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, log, log1p

from viewtrail.functions.measures import null_as_false
from viewtrail.functions.viewing import timestamp_literal
from viewtrail.learning.mixes import category_counts
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.ranking import first_per_group
from viewtrail.sources.scratch import materialize


def infer_interests(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    joined_before: datetime.datetime,
) -> DataFrame:
    """Return the declared and predicted interest of each viewer outside the training set.

    Each category is mapped to an interest and a weight, trained on users who joined before the
    cutoff and declared an interest. The prediction is a weighted vote over the videos watched.
    """
    is_train = null_as_false(
        isnotnull("interest") & (col("join_date") < timestamp_literal(joined_before))
    )
    flagged_users = users.select("user_id", "interest", is_train.alias("teaches"))
    counts = materialize(
        category_counts(history, flagged_users, videos), "category_counts"
    )
    train_groups = counts.filter("teaches").groupBy("interest", "category")
    joint_counts = materialize(
        train_groups.agg(F.sum("videos").alias("mass")), "interest_mass"
    )

    interest_totals = joint_counts.groupBy("interest").agg(F.sum("mass").alias("mass"))
    fallback = (
        interest_totals.orderBy(desc("mass"), "interest")
        .limit(1)
        .select("interest")
        .scalar()
    )
    votes = (
        lookup_join(
            counts.filter(~col("teaches")),
            materialize(_compute_interest_signals(joint_counts), "signals"),
            "category",
        )
        .groupBy("user_id", "interest", "signalled")
        .agg(F.sum(col("videos") * col("strength")).alias("votes"))
    )
    top_interests = first_per_group(votes, ["user_id"], [desc("votes"), "signalled"])
    predicted = coalesce("signalled", fallback).alias("predicted_interest")
    return top_interests.select("user_id", "interest", predicted).dropna(
        subset="predicted_interest"
    )


def _compute_interest_signals(joint_counts: DataFrame) -> DataFrame:
    """Return each category's most strongly associated interest, weighted by ``log1p(lift)``."""
    with_marginals = joint_counts
    for col_name in ("interest", "category"):
        totals = joint_counts.groupBy(col_name).agg(
            F.sum("mass").alias(f"{col_name}_mass")
        )
        with_marginals = lookup_join(
            with_marginals, totals, col_name, probe=joint_counts
        )
    baseline_share = col("category_mass") / joint_counts.agg(F.sum("mass")).scalar()
    with_lift = with_marginals.withColumn(
        "lift", col("mass") / col("interest_mass") / baseline_share
    )
    order = [(col("mass") * log("lift")).desc(), "interest"]
    return first_per_group(with_lift, ["category"], order).select(
        "category", col("interest").alias("signalled"), log1p("lift").alias("strength")
    )
