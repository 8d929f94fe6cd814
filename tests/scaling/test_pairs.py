"""Check that the shuffle partition count for watched pairs scales with history size."""

from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_shuffle_partition_counts
from viewtrail.sources.site import Site
from viewtrail.upkeep import derived, sql


def test_watched_pairs_partition_count_scales_with_history(
    spark, busy_site, needed_tasks
):
    pairs_df = derived.aggregate_watched_pairs(Site(spark, busy_site).history.read())
    assert get_shuffle_partition_counts(pairs_df) == {needed_tasks}
    assert_matches_sql(pairs_df, busy_site, sql.WATCHED_PAIRS)
