"""Check that the shuffle partition count for weekly trends scales with history size."""

import pytest

from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_shuffle_partition_counts
from viewtrail.audience import queries, sql

SQL_BY_QUERY = {
    queries.weekly_trending_by_location: sql.WEEKLY_TRENDING_BY_LOCATION,
    queries.rising_videos: sql.RISING_VIDEOS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_weekly_viewers_partition_count_scales_with_history(
    spark, busy_site, needed_tasks, query
):
    result_df = query(spark, busy_site)
    assert get_shuffle_partition_counts(result_df, "user_id") == {needed_tasks}
    assert get_shuffle_partition_counts(result_df, "video_id", "week_start") == {
        needed_tasks
    }
    assert_matches_sql(result_df, busy_site, SQL_BY_QUERY[query])
