"""Test that each approximate query is within its stated error bound of the exact result."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from viewtrail.estimates import queries


@pytest.fixture(params=["odd_site", "large_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def test_viewer_reach_is_within_error_bound(spark, site):
    comparison_sql = """
    WITH exact AS (
        SELECT category, month, count(*) AS views, count(DISTINCT wh_user_id) AS viewers
        FROM (SELECT *, date_trunc('month', view_date)::DATE AS month
              FROM watch_history JOIN videos ON video_id = wh_video_id)
        WHERE wh_user_id IS NOT NULL AND month IS NOT NULL AND category IS NOT NULL
        GROUP BY GROUPING SETS ((category, month), (category)))
    SELECT views = view_count AND abs(approx_viewers - viewers) <= greatest(2, 0.05 * viewers)
    FROM exact FULL JOIN estimated e
      ON e.category = exact.category AND e.month IS NOT DISTINCT FROM exact.month
    """
    estimated = queries.approx_viewer_reach(spark, site)
    assert set(run_sql(site, comparison_sql, estimated=estimated)) == {(True,)}


def test_duration_quantiles_are_within_error_bound(spark, site):
    comparison_sql = """
    SELECT count(*) = view_count AND bool_or(view_duration = estimate)
           AND count(*) FILTER (view_duration < estimate) <= (q + 0.005) * count(*) + 1
           AND count(*) FILTER (view_duration <= estimate) >= (q - 0.005) * count(*) - 1
    FROM watch_history JOIN videos v ON video_id = wh_video_id
    LEFT JOIN (SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS estimate
               FROM estimated) e
      ON e.category IS NOT DISTINCT FROM v.category
     AND e.duration_bucket IS NOT DISTINCT FROM v.duration_bucket
    WHERE isfinite(view_duration) AND view_duration >= 0
    GROUP BY v.category, v.duration_bucket, view_count, q
    """
    estimated = queries.approx_duration_quantiles(spark, site)
    assert set(run_sql(site, comparison_sql, estimated=estimated)) == {(True,)}


def test_heavy_hitter_counts_are_within_error_bound(spark, site):
    comparison_sql = """
    WITH exact AS (
        SELECT date_trunc('month', view_date)::DATE AS month, wh_video_id AS video_id,
               count(*) AS views, sum(views) OVER (PARTITION BY month) AS n
        FROM watch_history WHERE wh_video_id IS NOT NULL AND view_date IS NOT NULL GROUP BY 1, 2)
    SELECT if(approx_views IS NULL, views < 0.002 * n,
              month_views = n AND views >= 0.001 * n AND abs(approx_views - views) <= 0.001 * n)
    FROM exact FULL JOIN estimated USING (month, video_id)
    """
    estimated = queries.approx_heavy_videos(spark, site)
    assert set(run_sql(site, comparison_sql, estimated=estimated)) == {(True,)}


def test_category_preview_is_within_error_bound_and_deterministic(spark, site):
    comparison_sql = """
    WITH exact AS (
        SELECT category, count(*) AS views, sum(views) OVER () AS n
        FROM watch_history LEFT JOIN videos ON video_id = wh_video_id
        WHERE wh_user_id IS NOT NULL GROUP BY 1)
    SELECT sum(sample_rows) OVER () = least(n, 10000)
           AND abs(coalesce(estimated_views, 0) - views) <= if(n > 10000, 0.025 * n, 0)
    FROM exact FULL JOIN estimated e ON e.category IS NOT DISTINCT FROM exact.category
    """
    estimated = queries.sampled_category_preview(spark, site)
    assert set(run_sql(site, comparison_sql, estimated=estimated)) == {(True,)}
    assert_same_rows(estimated, queries.sampled_category_preview(spark, site))
