"""Check that the compared recommenders share one history aggregation and do not broadcast candidates."""

import datetime

import pytest

from tests.building import day, user, video, view, write_dataset
from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_broadcast_join_keys, with_row_counter
from viewtrail.learning import comparing, queries, sql
from viewtrail.sources.scratch import materialize
from viewtrail.sources.site import Site

# User 1 has as many past views as there are videos, so the watch model recommends nothing to them.
# User 2 reaches that count only if a held-out, null-dated or unmatched view is counted by mistake.
EDGE_CASE_VIEWS = [
    *[view(1, 0)] * 4,
    *[view(2, 0)] * 3,
    *(
        view(user_id, video_id, day(400))
        for user_id, video_id in [(1, 2), (1, 2), (2, 0), (2, 3)]
    ),
    *(
        view(user_id, video_id)
        for user_id, video_id in [(2, None), (2, 9), (None, 1), (9, 1)]
    ),
    view(2, 3, None),
]


def test_recommenders_do_not_broadcast_candidates(
    spark, busy_site, large_tables, monkeypatch
):
    broadcast_keys = {}

    def spy_materialize(df, label):
        broadcast_keys[label] = get_broadcast_join_keys(df)
        return materialize(df, label)

    monkeypatch.setattr(comparing, "materialize", spy_materialize)
    result_df = queries.compare_recommenders(spark, busy_site)
    assert not broadcast_keys["picks"] & {"number", "place"}
    assert_matches_sql(result_df, busy_site, sql.COMPARE_RECOMMENDERS)


def test_history_is_sampled_once_and_aggregated_once(spark, busy_site, no_broadcasts):
    site = Site(spark, busy_site)
    history_df, rows_read = with_row_counter(site.history.read())
    dimension_dfs = site.users.read(), site.videos.read(), site.categories.read()
    result_df = comparing.compare_recommenders(
        history_df, *dimension_dfs, queries.VIEWS_HELD_OUT_FROM
    )
    assert_matches_sql(result_df, busy_site, sql.COMPARE_RECOMMENDERS)
    assert rows_read.value == 2 * 6_000


@pytest.mark.parametrize("history", [EDGE_CASE_VIEWS, []], ids=["odd", "empty"])
def test_aggregation_counts_duplicates_and_drops_invalid_views(
    spark, tmp_path, history
):
    videos = [video(i, posted_on=datetime.datetime(2019 + i, 1, 1)) for i in range(4)]
    site = write_dataset(
        tmp_path, users=[user(1), user(2)], videos=videos, history=history
    )
    assert_matches_sql(
        queries.compare_recommenders(spark, site), site, sql.COMPARE_RECOMMENDERS
    )
