"""Count same-day co-viewers of video pairs while avoiding a pair explosion on skewed users.

A regular user watches a bounded number of videos per day, so pair generation is linear in the
history size. *Heavy* users, such as shared devices or crawlers, have no such bound. Videos with
identical sets of (heavy user, date) form an equivalence *class*, and heavy users are counted per
pair of classes.

A pair needs at least two co-viewers, so each class can exclude its heaviest viewer from candidate
generation and every pair is still found through another user (prefix filtering). Exact counts for
the candidates are then computed by intersecting their ``calendar`` arrays of user-days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from viewtrail.functions.measures import or_zero
from viewtrail.functions.viewing import as_views
from viewtrail.operators.joins import tiled_join, lookup_join, repartition_for_compute
from viewtrail.sources.scratch import materialize, materialize_all

MIN_CO_VIEWERS = 2
MAX_VIDEOS_PER_DAY = 128

_USER_DAY_KEYS = ("user_id", "view_date")
_PAIR_KEYS = ("video_id", "other_video_id")


class CoViewing:
    """Per-video ``viewers`` counts and co-viewed pairs, from history rows with a view date.

    ``pairs`` has one row per pair watched by a regular user, lower ID first, with its total
    ``co_viewers`` and both videos' viewer counts. Pairs watched only by heavy users are derived
    from ``classes``, which is None if there are no heavy users. ``day_limit`` only determines
    which of the two represents a pair.
    """

    def __init__(self, history: DataFrame, day_limit: int = MAX_VIDEOS_PER_DAY):
        views = as_views(history, *_USER_DAY_KEYS, "video_id")
        daily_views = materialize(
            views.select(*_USER_DAY_KEYS, "video_id").distinct(), "visits"
        )
        heavy_user_days = (
            daily_views.groupBy(*_USER_DAY_KEYS)
            .count()
            .filter(col("count") > day_limit)
        )
        self.viewers, heavy_users = materialize_all(
            viewers=daily_views.groupBy("video_id").agg(
                count_distinct("user_id").alias("viewers")
            ),
            heavy_users=heavy_user_days.groupBy("user_id").agg(
                F.max("count").alias("weight")
            ),
        )
        self.classes = (
            None
            if heavy_users.isEmpty()
            else HeavyUserVideoClasses(daily_views, heavy_users, self.viewers)
        )
        if self.classes:
            regular_pairs = _count_regular_co_viewers(
                lookup_join(daily_views, heavy_users, "user_id", "anti")
            )
            pair_counts = self.classes.add_to(
                materialize(regular_pairs, "ordinary_pairs")
            )
        else:
            pair_counts = _count_regular_co_viewers(daily_views)
        pairs = materialize(
            pair_counts.filter(col("co_viewers") >= MIN_CO_VIEWERS), "co_viewers"
        )
        self.pairs = _with_viewer_counts(pairs, self.viewers)


class HeavyUserVideoClasses:
    """Equivalence classes of heavy users' videos, each represented by its least-viewed video.

    ``members`` has each ``video_id`` with its ``viewers`` and ``class_id``. ``pairs`` is like
    ``CoViewing.pairs``, but pairs class representatives, counts only heavy users and includes
    self-pairs. Each count applies to any two members of the paired classes.
    """

    def __init__(
        self, daily_views: DataFrame, heavy_users: DataFrame, viewers: DataFrame
    ):
        user_days = sort_array(collect_list(struct("weight", *_USER_DAY_KEYS))).alias(
            "calendar"
        )
        calendars = (
            lookup_join(daily_views, heavy_users, "user_id", "inner")
            .groupBy("video_id")
            .agg(user_days)
        )
        self._calendars = materialize(calendars.join(viewers, "video_id"), "calendars")
        representative_id = F.min(struct("viewers", "video_id"))["video_id"].alias(
            "class_id"
        )
        classes = materialize(
            self._calendars.groupBy("calendar").agg(representative_id), "classes"
        )
        self.members, candidate_pairs = materialize_all(
            class_members=lookup_join(self._calendars, classes, "calendar").drop(
                "calendar"
            ),
            class_candidates=_generate_candidate_pairs(classes),
        )
        pair_counts = self.add_to(
            candidate_pairs.withColumn("co_viewers", lit(0).cast("long"))
        )
        pairs = materialize(
            pair_counts.filter(col("co_viewers") >= MIN_CO_VIEWERS), "class_pairs"
        )
        self.pairs = _with_viewer_counts(pairs, viewers)

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Return ``pairs`` with heavy users added to the ``co_viewers`` counts."""
        enriched_pairs = pairs
        for join_key in _PAIR_KEYS:
            calendars = self._calendars.select("video_id", "calendar").toDF(
                join_key, f"{join_key}_days"
            )
            enriched_pairs = lookup_join(
                enriched_pairs, calendars, join_key, probe=pairs
            )
        shared_user_days = array_intersect(
            *(f"{join_key}_days" for join_key in _PAIR_KEYS)
        )
        co_viewers = col("co_viewers") + or_zero(
            array_size(array_distinct(shared_user_days.user_id))
        )
        return enriched_pairs.select(*_PAIR_KEYS, co_viewers.alias("co_viewers"))


def _count_regular_co_viewers(daily_views: DataFrame) -> DataFrame:
    """Count co-viewers among regular users, deduplicating each user's pairs within a partition."""
    daily_videos = sort_array(collect_list("video_id")).alias("day")
    remaining_videos = F.slice("day", col("at") + 2, size("day"))
    return (
        repartition_for_compute(daily_views, "user_id")
        .groupBy(*_USER_DAY_KEYS)
        .agg(daily_videos)
        .select("user_id", "day", posexplode("day").alias("at", "video_id"))
        .select(
            "user_id", "video_id", explode(remaining_videos).alias("other_video_id")
        )
        .distinct()
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("co_viewers"))
    )


def _generate_candidate_pairs(classes: DataFrame) -> DataFrame:
    """Return class pairs that share a user-day after excluding each class's heaviest viewer."""

    def is_in_prefix(user_day: Column) -> Column:
        return user_day.user_id != element_at("calendar", -1).user_id

    prefix_rows = classes.select("class_id", inline(F.filter("calendar", is_in_prefix)))
    class_days = materialize(
        prefix_rows.select(*_USER_DAY_KEYS, col("class_id").alias("video_id")),
        "class_days",
    )
    candidate_pairs = tiled_join(
        repartition_for_compute(class_days, *class_days.columns),
        class_days.toDF(*_USER_DAY_KEYS, "other_video_id"),
        _USER_DAY_KEYS,
    )
    return (
        candidate_pairs.filter(col("video_id") <= col("other_video_id"))
        .select(*_PAIR_KEYS)
        .distinct()
    )


def _with_viewer_counts(pairs: DataFrame, viewers: DataFrame) -> DataFrame:
    other_viewers = viewers.toDF("other_video_id", "other_viewers")
    pairs_with_viewers = lookup_join(pairs, viewers, "video_id", "inner")
    return lookup_join(
        pairs_with_viewers, other_viewers, "other_video_id", "inner", probe=pairs
    )
