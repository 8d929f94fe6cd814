"""Check that streaming counts shuffle one row per pair and count features within user partitions."""

import math

import pytest

from tests.building import user, video, view, write_dataset
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.scaling.plans import (
    get_broadcast_join_keys,
    get_shuffle_keys,
    get_shuffle_partition_counts,
)
from viewtrail.operators import joins
from viewtrail.sources.versioned import VersionedTable
from viewtrail.streaming import counting, queries, sql


@pytest.fixture(params=[True, False], ids=["few_kinds", "many_kinds"])
def few_kinds(request, monkeypatch) -> bool:
    if not request.param:
        monkeypatch.setattr(counting, "BROADCAST_ROWS", 1, raising=False)
    return request.param


def test_feature_counts_shuffle_only_by_user_id(
    spark, busy_site, few_kinds, monkeypatch
):
    batches = []
    original_append = VersionedTable.append

    def spy_append(table, df, tag):
        batches.append(df)
        return original_append(table, df, tag)

    monkeypatch.setattr(VersionedTable, "append", spy_append)
    monkeypatch.setattr(joins, "_TASK_ROWS", 500)
    result_df = queries.stream_nb_counts(spark, busy_site)
    (batch_df,) = batches
    assert get_shuffle_keys(batch_df) == {"user_id"}
    assert get_shuffle_partition_counts(batch_df, "user_id") == {10}
    assert ("kind" in get_broadcast_join_keys(batch_df)) == few_kinds
    assert_matches_sql(result_df, busy_site, sql.STREAM_NB_COUNTS)


def test_null_features_and_duplicate_ids_count_toward_total(spark, tmp_path, few_kinds):
    null_features = dict.fromkeys(
        ["country", "duration_bucket", "max_available_resolution"]
    )
    video_categories = [(1, "Music"), (1, "music"), (2, ""), (3, None)]
    pairs = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 9),
        (1, None),
        (None, 1),
        (9, 1),
        (2, 2),
    ]
    site = write_dataset(
        tmp_path,
        users=[user(1), user(2), user(2)],
        videos=[
            video(video_id, category=name, **null_features)
            for video_id, name in video_categories
        ],
        history=[view(*pair) for pair in pairs],
    )
    counts = [(1, "Music", 1, 4), (1, "music", 1, 4), (1, "", 1, 4), (2, "", 2, 2)]
    expected = [
        (user_id, "category", value, count, total, math.log((count + 1) / total))
        for user_id, value, count, total in counts
    ]
    assert_same_rows(queries.stream_nb_counts(spark, site), expected)


def test_empty_videos_table_returns_no_counts(spark, tmp_path):
    site = write_dataset(tmp_path, users=[user(1)], history=[view(1, 1)])
    assert queries.stream_nb_counts(spark, site).isEmpty()
