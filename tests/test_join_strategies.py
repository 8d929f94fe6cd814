"""Test that queries with no SQL equivalent return the same rows with salted and broadcast joins."""

import pytest

from tests.comparing import assert_same_rows
from viewtrail.affinity import queries as affinity
from viewtrail.dimensions import queries as dimensions
from viewtrail.estimates import queries as estimates
from viewtrail.learning import queries as learning


@pytest.mark.parametrize(
    "query",
    [
        affinity.generate_watch_history,
        affinity.learn_affinity_weights,
        dimensions.assign_user_interest,
        estimates.approx_viewer_reach,
        estimates.approx_duration_quantiles,
        estimates.sampled_category_preview,
        learning.viewer_segments,
        learning.collaborative_recommendations,
        learning.predict_view_duration,
        learning.infer_user_interest,
    ],
)
def test_salted_and_broadcast_joins_return_same_rows(spark, odd_site, request, query):
    broadcast_rows = query(spark, odd_site).collect()
    request.getfixturevalue("salted_joins")
    assert_same_rows(query(spark, odd_site), broadcast_rows)
