"""Test that co-viewer counts stay exact regardless of the number of heavy users."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.building import day, create_df, view, write_dataset
from tests.comparing import assert_matches_sql, assert_same_rows
from viewtrail.graph import related, sql
from viewtrail.graph.coviewing import CoViewing
from viewtrail.schemas import LOGGED_VIEW
from viewtrail.sources.site import Site


@pytest.mark.parametrize("day_limit", [0, 6])
def test_heavy_users_are_counted_exactly(spark, salted_joins, day_limit):
    rng = random.Random(5)
    daily_videos = {
        (user_id, day(offset)): sorted(rng.sample(range(40), rng.randint(1, user_id)))
        for user_id in range(1, 16)
        for offset in range(3)
    }
    co_viewers = defaultdict(set)
    for (user_id, _), videos in daily_videos.items():
        for pair in combinations(videos, 2):
            co_viewers[pair].add(user_id)
    rows = [
        view(uid, vid, date)
        for (uid, date), videos in daily_videos.items()
        for vid in videos
    ]

    coviewing = CoViewing(create_df(spark, rows * 2, LOGGED_VIEW), day_limit)

    actual = related.find_most_similar_videos(coviewing, limit=40).filter(
        "video_id < other_video_id"
    )
    expected = [
        (*pair, len(users)) for pair, users in co_viewers.items() if len(users) > 1
    ]
    assert_same_rows(
        actual.select("video_id", "other_video_id", "co_viewers"), expected
    )


def test_grouping_crawled_videos_matches_all_pairs_results(spark, tmp_path):
    rng = random.Random(8)
    crawls = {
        101: range(0, 40),
        102: range(10, 60),
        103: range(25, 80),
        104: range(70, 90),
    }
    rows = [view(uid, vid) for uid, videos in crawls.items() for vid in videos]
    rows += [
        view(uid, rng.randrange(90), day(1)) for uid in range(60) for _ in range(3)
    ]
    rows += [view(uid, vid, day(vid)) for vid in (12, 30, 75) for uid in range(45)]
    site = write_dataset(tmp_path, history=rows)
    coviewing = CoViewing(Site(spark, site).history.read(), day_limit=6)
    assert_matches_sql(
        related.find_most_similar_videos(coviewing), site, sql.CO_WATCHED_VIDEOS
    )
    assert_matches_sql(related.cluster_videos(coviewing), site, sql.CO_WATCH_CLUSTERS)


def test_single_crawler_does_not_cause_pair_explosion(spark):
    user_views = create_df(spark, [view(1, 3), view(1, 4)], LOGGED_VIEW)
    columns = {"wh_user_id": lit(2), "wh_video_id": col("id"), "view_date": lit(day(0))}
    crawler_views = spark.range(200_000).withColumns(columns)
    pairs = CoViewing(
        user_views.unionByName(crawler_views, allowMissingColumns=True)
    ).pairs
    assert_same_rows(
        pairs.select("video_id", "other_video_id", "co_viewers"), [(3, 4, 2)]
    )


def test_overlapping_crawlers_do_not_cause_pair_explosion(spark):
    ids = {"wh_user_id": col("id") % 3, "wh_video_id": floor(col("id") / 3)}
    coviewing = CoViewing(
        spark.range(600_000).withColumns({**ids, "view_date": lit(day(0))})
    )
    expected_other_id = col("position") - (col("position") <= col("video_id")).cast(
        "int"
    )
    is_correct = col("other_video_id") == expected_other_id
    grouped = related.find_most_similar_videos(coviewing).groupBy(
        is_correct, "co_viewers"
    )
    assert_same_rows(grouped.count(), [(True, 3, 1_000_000)])
    assert_same_rows(
        related.cluster_videos(coviewing).drop("video_id").distinct(), [(0, 200_000)]
    )
