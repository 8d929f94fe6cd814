"""Check that collaborative filtering candidates, which grow with the watch history, are not broadcast."""

from tests.comparing import assert_same_rows
from tests.scaling.plans import get_broadcast_join_keys
from viewtrail.learning import queries


def test_collaborative_candidates_are_not_broadcast(spark, busy_site, request):
    expected = queries.collaborative_recommendations(spark, busy_site).collect()
    request.getfixturevalue("large_tables")
    result_df = queries.collaborative_recommendations(spark, busy_site)
    assert "number" not in get_broadcast_join_keys(result_df)
    assert len(expected) == 400
    assert_same_rows(result_df, expected)
