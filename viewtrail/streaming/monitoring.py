"""Online recall of the watch model, using prequential (test-then-train) evaluation.

Each view is scored by the model trained on all earlier load days. When late data arrives, the
affected users' later days are rescored, so the metrics do not depend on batch order or size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from viewtrail.functions.measures import or_zero, sum_if, sum_columns
from viewtrail.functions.viewing import as_views, load_day
from viewtrail.operators.joins import (
    filter_by_keys,
    lookup_join,
    repartition_for_compute,
)
from viewtrail.operators.stacking import union_by_name, sum_by
from viewtrail.schemas import DATE, INT, LONG, USER, VIDEO, build_schema
from viewtrail.sources.arrivals import LandingSource
from viewtrail.sources.files import join_path
from viewtrail.sources.folds import MergeSpec
from viewtrail.sources.formats import read_table
from viewtrail.sources.scratch import materialize, materialize_all
from viewtrail.sources.versioned import VersionedTable
from viewtrail.streaming.running import Pace, run_stream
from viewtrail.watchmodel.catalogue import (
    FEATURES,
    build_feature_groups,
    build_vocabulary,
    split_catalogue,
)
from viewtrail.watchmodel.examples import prior_columns
from viewtrail.watchmodel.scoring import DECISION_MARGIN
from viewtrail.watchmodel.training import smoothed_log_probability

LEARNED_PAIR = build_schema(user_id=LONG, video_id=LONG, day=INT, view_count=LONG)
DAILY_RECALL = build_schema(
    load_date=DATE, view_count=LONG, scored_views=LONG, predicted_views=LONG
)

# Skew threshold: a user with more (day, feature group) rows in one batch is split across tasks.
BUSY_LESSONS = 20_000

_PAIR_KEYS = ("user_id", "video_id")
_PERIOD_DAYS = 16
# Days that need no scoring are collapsed into one sentinel day that sorts before any real day.
_EARLIEST_DAY_SENTINEL = -(2**30)


def run_recall_stream(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    history_path: str,
    output_dir: str,
    *,
    smoothing: float = 1.0,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track in ``recall`` how many of each day's views the model trained on prior days predicted.

    Per load day, ``view_count`` counts the views of known users and videos, ``scored_views``
    those whose user already had a model, and ``predicted_views`` the true positives.
    """
    recall_table = VersionedTable(
        spark, join_path(output_dir, "recall"), DAILY_RECALL, MergeSpec(["load_date"])
    )
    pairs_table = VersionedTable(
        spark,
        join_path(output_dir, "pairs"),
        LEARNED_PAIR,
        MergeSpec([*_PAIR_KEYS, "day"]),
    )

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        catalogue = split_catalogue(read_table(spark, videos_path, VIDEO))
        users = read_table(spark, users_path, USER).select("user_id")
        views = as_views(batch_df)
        by_pair_day = views.groupBy(*_PAIR_KEYS, unix_date(load_day()).alias("day"))
        counts = by_pair_day.agg(count("*").alias("view_count"))
        vocabulary, batch_pairs = materialize_all(
            vocabulary=build_vocabulary(catalogue),
            arrivals=lookup_join(counts, users, "user_id", "semi", probe=views),
        )
        active_users = batch_pairs.select("user_id").distinct()
        first_day = batch_pairs.agg(F.min("day")).first()[0]
        day = when(col("day") >= first_day, col("day")).otherwise(
            _EARLIEST_DAY_SENTINEL
        )
        stored_pairs = pairs_table.read(
            lambda pairs: filter_by_keys(pairs, active_users)
        )
        known_pairs = materialize(
            pairs_table.fold(stored_pairs.withColumn("day", day)), "known_pairs"
        )
        daily_pairs = pairs_table.fold(union_by_name(batch_pairs, known_pairs))
        recall_delta = _daily_recall(daily_pairs, catalogue, vocabulary, smoothing)
        if not known_pairs.filter(col("day") > _EARLIEST_DAY_SENTINEL).isEmpty():
            stale_recall = _daily_recall(known_pairs, catalogue, vocabulary, smoothing)
            negated_counts = {name: -col(name) for name in DAILY_RECALL.names[1:]}
            recall_delta = recall_table.fold(
                union_by_name(recall_delta, stale_recall.withColumns(negated_counts))
            )
        # Commit recall first: if the pairs were committed first, a replay would double-count them.
        recall_table.append(recall_delta, tag)
        pairs_table.append(batch_pairs, tag)

    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    run_stream(history_stream, commit_batch, output_dir, pace)
    return recall_table.read().withColumn(
        "recall", try_divide("predicted_views", "scored_views")
    )


def _daily_recall(
    daily_pairs: DataFrame,
    catalogue: DataFrame,
    vocabulary: DataFrame,
    smoothing: float,
) -> DataFrame:
    """Score each day's views using the cumulative counts of prior days."""
    feature_groups = materialize(
        build_feature_groups(catalogue, vocabulary, "train_videos"), "kinds"
    )
    video_count, train_video_count = catalogue.agg(
        count("*"), count_if("is_train")
    ).first()
    training_counts = materialize(
        _aggregate_training_counts(daily_pairs, catalogue), "lessons"
    )
    enriched = lookup_join(
        _split_into_periods(training_counts),
        feature_groups,
        "kind_id",
        probe=training_counts,
    )

    prior = prior_columns(lit(video_count), _sum_over_prior_days("view_count"))
    watched = _sum_over_prior_days("watched")
    unwatched = train_video_count - _sum_over_prior_days("train_watched")
    margin = prior["frac_watched"] - prior["frac_not"]
    for feature in FEATURES:
        unwatched_with_value = col(f"{feature}_train_videos") - _sum_over_prior_days(
            "train_watched", feature
        )
        p_watch = or_zero(
            smoothed_log_probability(
                _sum_over_prior_days("watched", feature), watched, smoothing
            )
        )
        p_not = or_zero(
            smoothed_log_probability(unwatched_with_value, unwatched, smoothing)
        )
        margin += when(isnotnull(feature), p_watch - p_not).otherwise(0)
    return (
        repartition_for_compute(enriched, "user_id", "period")
        .withColumn("margin", margin)
        .filter((col("day") > _EARLIEST_DAY_SENTINEL) & isnotnull("kind_id"))
        .groupBy(date_from_unix_date("day").alias("load_date"))
        .agg(
            *sum_columns("view_count"),
            sum_if(isnotnull("margin"), "view_count").alias("scored_views"),
            sum_if(col("margin") > DECISION_MARGIN, "view_count").alias(
                "predicted_views"
            ),
        )
    )


def _aggregate_training_counts(
    daily_pairs: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count views and first-time views per user, day and feature group."""
    is_first = col("day") == F.min("day").over(Window.partitionBy(*_PAIR_KEYS))
    flagged = daily_pairs.withColumn("is_first", is_first)
    enriched = lookup_join(
        flagged, catalogue.drop(*FEATURES), "video_id", probe=daily_pairs
    )
    return enriched.groupBy("user_id", "day", "kind_id").agg(
        *sum_columns("view_count"),
        count_if(col("is_first") & isnotnull("kind_id")).alias("watched"),
        count_if(col("is_first") & col("is_train")).alias("train_watched"),
    )


def _split_into_periods(training_counts: DataFrame) -> DataFrame:
    """Split skewed users' training counts into periods that can be scored in parallel.

    Each ``period`` is seeded with the totals of all earlier ones. Other users get a null period.
    """
    period = floor(col("day") / _PERIOD_DAYS)
    row_counts = (
        training_counts.groupBy("user_id", period.alias("period"))
        .count()
        .groupBy("user_id")
    )
    row_counts = row_counts.agg(
        F.sum("count").alias("count"), collect_list("period").alias("periods")
    )
    skewed_users = materialize(
        row_counts.filter(col("count") > BUSY_LESSONS).drop("count"), "busy_users"
    )
    with_period = lookup_join(training_counts, skewed_users, "user_id").withColumn(
        "period", when(isnotnull("periods"), period)
    )
    later_periods = F.filter("periods", lambda p: p > col("period"))
    carryover_totals = (
        with_period.filter(isnotnull("periods"))
        .drop("day")
        .transform(sum_by("user_id", "kind_id", "period", "periods"))
        .withColumns(
            {"period": explode(later_periods), "day": lit(_EARLIEST_DAY_SENTINEL)}
        )
        .drop("periods")
        .transform(sum_by("user_id", "kind_id", "period", "day"))
    )
    return union_by_name(with_period.drop("periods"), carryover_totals)


def _sum_over_prior_days(count_col: str, *partition_cols: str) -> Column:
    """Sum ``count_col`` over prior days, partitioned by user, period and ``partition_cols``."""
    window = Window.partitionBy("user_id", "period", *partition_cols).orderBy("day")
    return or_zero(
        F.sum(count_col).over(window.rangeBetween(Window.unboundedPreceding, -1))
    )
