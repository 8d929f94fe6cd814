"""Test the audience queries against hand-computed results."""

import datetime

import pytest

from tests.building import day, user, video, view, write_dataset
from tests.comparing import assert_same_rows
from viewtrail.audience import queries

JANUARY = datetime.date(2021, 1, 1)
FEBRUARY = datetime.date(2021, 2, 1)


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    """Write a dataset where user 3 and video 30 have no views; user 9 and video 99 are unknown."""
    return write_dataset(
        tmp_path_factory.mktemp("audience"),
        users=[user(1, gender="Female"), user(2, gender=" M", location=None), user(3)],
        videos=[
            video(10),
            video(20, category="Art", country="UK", duration=0),
            video(30),
        ],
        history=[
            view(1, 10, day(0), 2.0),
            view(1, 10, day(1), 16.0),
            view(1, 20, day(1), -1.0),
            view(1, 20, day(1), 3.0),
            view(2, 10, day(28), 4.0),
            view(9, 99, None, None),
            view(None, 10, day(0), 6.0),
        ],
    )


def test_unknown_users_and_videos_are_grouped_under_null(spark, site):
    actual = queries.distinct_viewers_by_dimension(spark, site)
    assert_same_rows(
        actual.filter("dimension in ('location', 'category')"),
        [
            ("location", "US", 4, 1),
            ("location", None, 2, 2),
            ("category", "Music", 3, 2),
            ("category", "Art", 2, 1),
            ("category", None, 1, 1),
        ],
    )


def test_category_share_and_lift_by_gender(spark, site):
    assert_same_rows(
        queries.category_share_by_gender(spark, site),
        [
            ("F", "Music", 2, 0.5, 5 / 6),
            ("F", "Art", 2, 0.5, 1.25),
            ("unknown", "Music", 1, 1.0, 5 / 3),
        ],
    )


def test_cube_distinguishes_totals_from_null_values(spark, site):
    assert_same_rows(
        queries.views_cube(spark, site)
        .filter("level in (3, 7)")
        .drop("category", "month"),
        [(7, None, 7, 3, 31.0), (3, "US", 4, 1, 21.0), (3, None, 3, 2, 10.0)],
    )


def test_profiles_break_ties_by_name_and_include_inactive_users(spark, site):
    assert_same_rows(
        queries.user_viewing_profile(spark, site),
        [
            (1, 4, 2, 2, 21.0, day(1), "Art", 0.5, 0.5),
            (2, 1, 1, 1, 4.0, day(28), "Music", None, 1.0),
            (3, 0, 0, 0, 0.0, None, None, None, None),
        ],
    )


def test_engagement_caps_completion_and_interpolates_median(spark, site):
    assert_same_rows(
        queries.video_engagement(spark, site),
        [
            (10, 4, 2, 1, 5.0, 0.625),
            (20, 2, 1, 0, 3.0, None),
            (30, 0, 0, 0, None, None),
        ],
    )


def test_trending_previous_rank_looks_back_exactly_one_week(spark, tmp_path):
    history = [
        view(1, 8, day(6)),
        view(1, 7, day(0)),
        view(1, 8, day(7)),
        view(1, 8, day(21)),
    ]
    site = write_dataset(tmp_path, users=[user(1)], history=history)
    assert_same_rows(
        queries.weekly_trending_by_location(spark, site).drop("location", "viewers"),
        [
            (day(0), 1, 7, None),
            (day(0), 2, 8, None),
            (day(7), 1, 8, 2),
            (day(21), 1, 8, None),
        ],
    )


def test_rising_videos_baseline_spans_four_weeks(spark, tmp_path):
    viewers = {(7, 0): 4, (7, 28): 6, (8, 0): 2, (8, 35): 3, (9, 0): 1, (9, 28): 3}
    history = [
        view(uid, vid, day(n))
        for (vid, n), size in viewers.items()
        for uid in range(size)
    ]
    assert_same_rows(
        queries.rising_videos(spark, write_dataset(tmp_path, history=history)),
        [
            (7, day(0), 4, 0.0, 4.0),
            (7, day(28), 6, 1.0, 3.0),
            (8, day(35), 3, 0.0, 3.0),
        ],
    )


def test_active_viewer_windows_span_exactly_7_and_28_days(spark, tmp_path):
    history = [view(offset, None, day(offset)) for offset in (0, 6, 7, 27, 28)]
    site = write_dataset(tmp_path, history=[*history, view(27, 1, day(28))])
    expected = [(0, 1, 1, 1), (6, 1, 2, 2), (7, 1, 2, 3), (27, 1, 1, 4), (28, 2, 2, 4)]
    actual = queries.rolling_active_viewers(spark, site)
    assert_same_rows(
        actual, [(day(offset), *counts, 1) for offset, *counts in expected]
    )


def test_cohort_retention_uses_calendar_months(spark, tmp_path):
    visits = [(1, 27), (1, 28), (1, 29), (2, 0), (3, 28)]
    site = write_dataset(
        tmp_path, history=[view(uid, 1, day(offset)) for uid, offset in visits]
    )
    assert_same_rows(
        queries.cohort_retention(spark, site),
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 1, 2, 1, 0.5), (FEBRUARY, 0, 1, 1, 1.0)],
    )
