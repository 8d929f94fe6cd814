"""Check that the shuffle partition count for the views cube scales with history size."""

from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_shuffle_partition_counts
from viewtrail.audience import breakdowns, sql
from viewtrail.sources.site import Site


def test_views_cube_partition_count_scales_with_history(spark, busy_site, needed_tasks):
    cube_df = breakdowns.views_cube(*Site(spark, busy_site).viewing())
    assert (
        get_shuffle_partition_counts(cube_df, "user_id")
        == get_shuffle_partition_counts(cube_df, "video_id")
        == {needed_tasks}
    )
    assert_matches_sql(cube_df, busy_site, sql.VIEWS_CUBE)
