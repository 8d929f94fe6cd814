"""Check that the shuffle partition count for distinct viewers scales with history size."""

from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_shuffle_partition_counts
from viewtrail.audience import queries, sql


def test_distinct_viewers_partition_count_scales_with_history(
    spark, busy_site, needed_tasks
):
    result_df = queries.distinct_viewers_by_dimension(spark, busy_site)
    assert (
        get_shuffle_partition_counts(result_df, "user_id")
        == get_shuffle_partition_counts(result_df, "video_id")
        == {needed_tasks}
    )
    assert_matches_sql(result_df, busy_site, sql.DISTINCT_VIEWERS_BY_DIMENSION)
