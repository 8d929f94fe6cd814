"""Check that affinity candidates, which grow with the watch history, are not broadcast."""

from tests.comparing import assert_matches_sql
from tests.scaling.plans import get_broadcast_join_keys
from viewtrail.affinity import queries, sql


def test_affinity_candidates_are_not_broadcast(spark, busy_site, large_tables):
    result_df = queries.affinity_top_unwatched(spark, busy_site)
    assert "number" not in get_broadcast_join_keys(result_df)
    assert_matches_sql(result_df, busy_site, sql.AFFINITY_TOP_UNWATCHED)
