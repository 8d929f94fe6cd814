"""Train the watch model: log probabilities per user and feature value, for one or more configs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from viewtrail.functions.draws import uniform
from viewtrail.functions.measures import or_zero, sum_columns
from viewtrail.functions.structs import struct_of
from viewtrail.operators.joins import lookup_join, repartition_for_compute
from viewtrail.operators.stacking import union_by_name
from viewtrail.session import run_concurrently
from viewtrail.sources.files import join_path, read_text, write_text
from viewtrail.sources.formats import write_parquet
from viewtrail.watchmodel.catalogue import FEATURES
from viewtrail.watchmodel.examples import TrainingData, prior_columns
from viewtrail.watchmodel.settings import TrainingConfig

SAMPLING_SEED = 42
CLASS_SCORES = ("p_watch", "p_not")

_MARKER = "_state"
_COUNTS = ("watched_count", "unwatched_count")


@dataclass(frozen=True)
class WatchModel:
    """Scoring artifacts: per-user ``weights`` and the ``vocabulary`` that indexes them."""

    weights: DataFrame
    vocabulary: DataFrame

    def save(self, model_dir: str) -> None:
        """Overwrite any saved model, marking it complete once both tables are written."""
        spark = self.weights.sparkSession
        marker_path = join_path(model_dir, _MARKER)
        write_text(spark, marker_path, "")
        run_concurrently(
            spark,
            lambda: write_parquet(self.weights, join_path(model_dir, "weights")),
            lambda: write_parquet(self.vocabulary, join_path(model_dir, "vocabulary")),
        )
        write_text(spark, marker_path, "complete")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WatchModel":
        """Load the model saved in ``model_dir``."""
        if not read_text(spark, join_path(model_dir, _MARKER)):
            raise ValueError(f"the model in {model_dir} was not saved to the end")
        paths = (join_path(model_dir, name) for name in ("weights", "vocabulary"))
        return cls(*map(spark.read.parquet, paths))


def smoothed_log_probability(
    count: Column, divisor: Column, smoothing: Column | float
) -> Column:
    """Return ``log((count + smoothing) / divisor)``, or null if the numerator or divisor is 0."""
    return log(try_divide(count + smoothing, divisor))


def train(
    training_data: TrainingData,
    settings: Sequence[TrainingConfig] = (TrainingConfig(),),
    measures: Sequence[str] = ("margin",),
) -> DataFrame:
    """Compute model weights for all configs in a single pass over the user-video pairs.

    Return one row per user with history and ``setting`` index. Each row holds the priors and,
    for each feature and each of ``measures`` (``margin`` or a class score), a weight array such
    as ``country_margin`` indexed by feature code. Null values, excluded features and undefined
    log probabilities all get a weight of 0.
    """

    def build_weight_array(measure: str) -> Column:
        def compute_weight(watched_count: Column, unwatched_count: Column) -> Column:
            p_watch, p_not = map(
                or_zero, _class_scores(watched_count, unwatched_count).values()
            )
            return {"p_watch": p_watch, "p_not": p_not, "margin": p_watch - p_not}[
                measure
            ]

        return array_prepend(zip_with(*_COUNTS, compute_weight), 0.0)

    pivot_exprs = (
        first(when(col("feature") == feature, col(name)), True).alias(
            f"{feature}_{name}"
        )
        for feature in FEATURES
        for name in measures
    )
    return (
        _build_feature_rows(training_data.pairs, training_data, settings)
        .withColumns({measure: build_weight_array(measure) for measure in measures})
        .groupBy("user_id", "setting", "view_count", "all_videos")
        .agg(*pivot_exprs)
        .withColumns(prior_columns(col("all_videos")))
        .drop("all_videos")
    )


def compute_conditionals(
    training_data: TrainingData, users: DataFrame, settings: TrainingConfig
) -> DataFrame:
    """Return counts and conditional log probabilities per user and non-null feature value."""
    pairs = union_by_name(training_data.pairs, users.select("user_id"))
    term_cols = ("smoothing", "watched_divisor", "unwatched_divisor")
    return (
        _build_feature_rows(pairs, training_data, [settings])
        .select(
            "user_id",
            "feature",
            *term_cols,
            inline(arrays_zip("feature_value", *_COUNTS)),
        )
        .withColumns(_class_scores(*map(col, _COUNTS)))
        .drop(*term_cols)
    )


def kept_pairs(pairs: DataFrame, keep_fractions: Sequence[float]) -> DataFrame:
    """Count the watched pairs sampled for training at each ``keep_fraction``."""
    sample_sizes = array(
        *(count_if(_sampling_draw() < fraction) for fraction in keep_fractions)
    )
    counts = pairs.agg(
        map_from_arrays(lit(list(keep_fractions)), sample_sizes).alias("kept")
    )
    return counts.select(explode("kept").alias("keep_fraction", "kept_pairs"))


def _sampling_draw() -> Column:
    """Return a seeded uniform random value for each pair whose video is in the catalogue.

    All fractions use the same value, so a smaller sample is a subset of a larger one.
    """
    return when(
        isnotnull("kind_id"), uniform(SAMPLING_SEED, "keep", "user_id", "video_id")
    )


def _count_feature_values(
    pairs: DataFrame, kinds: DataFrame, keep_fractions: Sequence[float]
) -> DataFrame:
    """Count sampled videos (total and train split) per user, feature value and ``keep_fraction``."""
    fraction_counts = (
        struct_of(
            keep_fraction=fraction,
            watched=count_if(col("draw") < fraction),
            train_watched=count_if((col("draw") < fraction) & col("is_train")),
        )
        for fraction in keep_fractions
    )
    feature_codes = array(*(f"{feature}_code" for feature in FEATURES))
    feature_col = lit(list(FEATURES))[col("nth")].alias("feature")
    return (
        lookup_join(pairs.withColumn("draw", _sampling_draw()), kinds, "kind_id")
        .select("*", posexplode(feature_codes).alias("nth", "code"))
        .groupBy("user_id", "nth", "code")
        .agg(*sum_columns("view_count"), array(*fraction_counts).alias("variants"))
        .select("user_id", feature_col, "code", "view_count", inline("variants"))
    )


def _build_count_arrays(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate totals and a code-ordered count array (``own``) per user, fraction and feature.

    Every pair has a value, possibly null, for each feature, so the sums over one feature are
    the user's totals. Row size is bounded by the vocabulary size, regardless of history length.
    """
    has_value = col("code") > 0
    count_entry = when(has_value, struct("code", struct("watched", "train_watched")))
    feature_counts = (
        repartition_for_compute(counts, "user_id")
        .groupBy("user_id", "keep_fraction", "feature")
        .agg(
            *sum_columns("view_count", "watched", "train_watched"),
            map_from_entries(collect_list(count_entry)).alias("seen"),
        )
    )
    vocab_entries = collect_list(
        when(has_value, struct("code", "feature_value", "train_videos"))
    )
    grouped_vocab = vocabulary.groupBy(
        "feature", "distinct_values", "all_videos", "all_train_videos"
    )
    # All features have the same row count, so a synthetic probe avoids recomputing counts to find hot keys.
    feature_names = lit(list(FEATURES))
    skew_probe = counts.sparkSession.range(10_000).select(
        explode(feature_names).alias("feature")
    )
    feature_values = grouped_vocab.agg(sort_array(vocab_entries).alias("values"))
    joined = lookup_join(feature_counts, feature_values, "feature", probe=skew_probe)
    zero_counts = struct_of(watched=0, train_watched=0)
    user_counts = transform(
        "values.code", lambda code: coalesce(col("seen")[code], zero_counts)
    )
    return joined.withColumn("own", user_counts)


def _build_feature_rows(
    pairs: DataFrame, training_data: TrainingData, settings: Sequence[TrainingConfig]
) -> DataFrame:
    """Build the count arrays and divisors for both classes per user, feature and config."""
    counts = _count_feature_values(
        pairs,
        training_data.kinds,
        sorted({config.keep_fraction for config in settings}),
    )
    unwatched_counts = zip_with(
        "values.train_videos",
        "own.train_watched",
        lambda total, watched: total - watched,
    )
    return (
        _build_count_arrays(counts, training_data.vocabulary)
        .withColumns(
            {
                "feature_value": col("values.feature_value"),
                "unwatched_count": unwatched_counts,
            }
        )
        .select("*", inline(array(*starmap(_config_terms, enumerate(settings)))))
        .filter("applies")
    )


def _config_terms(number: int, settings: TrainingConfig) -> Column:
    """Build a struct of one config's probability terms for a ``_build_count_arrays`` row."""
    watched_col = "watched" if settings.watched_scope == "all" else "train_watched"
    smoothing_total = (
        settings.smoothing * col("distinct_values") if settings.normalized else 0.0
    )

    def compute_divisor(class_size: Column) -> Column:
        return when(
            (class_size > 0) & (col("feature") != settings.left_out),
            class_size + smoothing_total,
        )

    return struct_of(
        setting=number,
        applies=col("keep_fraction") == settings.keep_fraction,
        smoothing=settings.smoothing,
        watched_count=col(f"own.{watched_col}"),
        watched_divisor=compute_divisor(col(watched_col)),
        unwatched_divisor=compute_divisor(
            col("all_train_videos") - col("train_watched")
        ),
    )


def _class_scores(watched_count: Column, unwatched_count: Column) -> dict[str, Column]:
    """Return a feature value's per-class log probabilities for a ``_build_feature_rows`` row."""
    return {
        "p_watch": smoothed_log_probability(
            watched_count, col("watched_divisor"), col("smoothing")
        ),
        "p_not": smoothed_log_probability(
            unwatched_count, col("unwatched_divisor"), col("smoothing")
        ),
    }
