"""Tests for recommendations, evaluation metrics and PageRank, using hand-computed results."""

import datetime
import math

import pytest

from tests.building import day, create_df, user, video, view, write_dataset
from tests.comparing import assert_same_rows
from viewtrail.affinity import queries as affinity
from viewtrail.graph.walk import compute_pagerank
from viewtrail.learning import queries as learning
from viewtrail.schemas import LOGGED_VIEW
from viewtrail.watchmodel import queries as watchmodel

NEW_VIDEO_FIELDS = {"posted_on": datetime.datetime(2021, 1, 1)}
CATEGORY_ONLY = dict.fromkeys(
    ["country", "duration_bucket", "max_available_resolution"]
)
# The user watched two Music videos and skipped two Art videos, with prior odds of 2 to 6. With
# smoothing, the odds are 3/2 : 1/2 for Music, 1/2 : 3/2 for Art and even for anything else.
ODDS = {"Music": 1, "News": 1 / 3, "Art": 1 / 9}
CATALOGUE = [
    *(
        video(i, category=category, **CATEGORY_ONLY)
        for i, category in enumerate(["Music", "Art", "Art"])
    ),
    *(
        video(i, category=category, **CATEGORY_ONLY, **NEW_VIDEO_FIELDS)
        for i, category in enumerate(["Music", "Art", "News", None, "Music"], 3)
    ),
]
PAST_VIEWS = [view(1, 0), view(1, 3)]


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("recommending")
    return write_dataset(
        data_dir, users=[user(1)], videos=CATALOGUE, history=PAST_VIEWS
    )


def test_recommendations_are_ranked_by_margin_then_id(spark, site):
    news_margin, art_margin = (
        round(math.log(ODDS[category]), 9) for category in ("News", "Art")
    )
    expected = [
        (1, 1, 7, 0.0),
        (1, 2, 5, news_margin),
        (1, 3, 6, news_margin),
        (1, 4, 4, art_margin),
    ]
    assert_same_rows(watchmodel.nb_top_recommendations(spark, site), expected)


def test_auc_counts_ties_as_half(spark, site):
    assert_same_rows(watchmodel.nb_user_auc(spark, site), [(1, 1, 4, 3.5 / 4)])


def test_country_and_age_match_scores_same_as_interest_match(spark, tmp_path):
    attributes = [
        ("Art", "US"),
        ("Music", "UK"),
        ("Art", "US"),
        (None, None),
        ("Music", "US"),
    ]
    videos = [
        video(i, category=category, country=country)
        for i, (category, country) in enumerate(attributes)
    ]
    categories = [("Art", 34, 5.0), ("Music", 35, 5.0)]
    tables = {"users": [user(1)], "videos": videos, "categories": categories}
    site = write_dataset(tmp_path, history=[view(1, 4)], **tables)
    result = affinity.affinity_top_unwatched(spark, site)
    assert_same_rows(
        result, [(1, 1, 0, 0.5), (1, 2, 1, 0.5), (1, 3, 2, 0.5), (1, 4, 3, 0.0)]
    )


def test_recommenders_are_scored_by_rank_of_holdout_view(spark, tmp_path):
    holdout = [view(1, 7, day(400)), view(1, 0, day(400)), view(3, 1, day(400))]
    users = [user(1, interest="News"), user(2), user(3)]
    history = [*PAST_VIEWS, view(2, 6), view(2, 7)]
    site = write_dataset(
        tmp_path, users=users, videos=CATALOGUE, history=history + holdout
    )
    # Six videos are unwatched, but only the four new ones are candidates for the watch model.
    cases = [("watch_model", 4, 1), ("popular", 6, 2), ("affinity", 6, 6)]
    expected = [
        (method, 1, num_recs, 1, num_recs, 1.0, 1.0, 1 / rank)
        for method, num_recs, rank in cases
    ]
    assert_same_rows(learning.compare_recommenders(spark, site), expected)


def test_pagerank_single_iteration(spark):
    history = create_df(
        spark, [view(1, 10), view(1, 20), view(2, 10), view(2, 10)], LOGGED_VIEW
    )
    # User 1 receives 1/4 + 1/2 and contributes half to each video; user 2 contributes 1/4 to video 10.
    expected = [(10, 2, 0.075 + 0.85 * 5 / 8), (20, 1, 0.075 + 0.85 * 3 / 8)]
    assert_same_rows(compute_pagerank(history, steps=1), expected)
