"""Test generated histories, samples and learned weights against brute force over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, datediff, lit, stddev

from tests.building import create_df, user, video
from tests.comparing import assert_same_rows, run_sql
from viewtrail import schemas
from viewtrail.affinity import queries, sql
from viewtrail.affinity.generating import (
    BASE_DATE,
    generate_history,
    run_history_generation,
)

EXPECTED_PICKS_SQL = f"""
SELECT user_id, weight_bucket, least(quota - 1, video_count) AS n, n, n, n
FROM ({sql.AFFINITY_BUCKET_COUNTS}) WHERE quota >= 2 AND video_count > 0
"""

VALID_PICKS_SQL = f"""
WITH {sql.SCORED_PAIRS_CTE}
SELECT user_id, s.weight_bucket, count(*), count(DISTINCT video_id), count(DISTINCT slot), max(slot)
FROM scored s JOIN user_profiles USING (user_id) JOIN videos USING (video_id)
JOIN picks p ON (wh_user_id, wh_video_id, p.weight_bucket) = (user_id, video_id, s.weight_bucket)
WHERE slot >= 1 AND view_duration IS NOT DISTINCT FROM
      duration * if(lower(duration_bucket) IN ('lengthy', 'tiring'), toleration_level, 0.8)
GROUP BY ALL
"""


def assert_valid_history(spark, site: str) -> None:
    history = queries.generate_watch_history(spark, site)
    expected = run_sql(site, EXPECTED_PICKS_SQL)
    assert_same_rows(run_sql(site, VALID_PICKS_SQL, picks=history), expected)
    assert history.count() == sum(row[2] for row in expected)


def generate_identical_users_history(
    spark, num_users: int, videos: list[dict], **options
):
    """Generate history for users who differ only by ID, with quotas of four high-affinity views."""
    return generate_history(
        create_df(spark, map(user, range(num_users)), schemas.USER),
        create_df(spark, videos, schemas.VIDEO),
        create_df(spark, [], schemas.CATEGORY),
        create_df(spark, [(n, 4, 0, 0, 4) for n in range(num_users)], schemas.QUOTA),
        **options,
    )


def test_buckets_contain_distinct_videos_with_matching_affinity(spark, medium_site):
    assert_valid_history(spark, medium_site)


def test_buckets_are_filled_for_edge_cases_with_salted_joins(
    spark, odd_site, salted_joins
):
    assert_valid_history(spark, odd_site)


def test_videos_are_sampled_uniformly_and_dates_are_normally_distributed(spark):
    videos = [video(n, country="US" if n < 2 else "UK") for n in range(10)]
    history = generate_identical_users_history(spark, 2_000, videos)
    assert all(
        520 < row["count"] < 680
        for row in history.groupBy("wh_video_id").count().collect()
    )
    days = datediff("view_date", lit(BASE_DATE))
    assert history.agg(avg(days), stddev(days)).first() == pytest.approx(
        (99.5, 10), abs=0.4
    )


def test_history_is_independent_of_row_order(spark):
    videos = [video(n) for n in range(30)]
    assert_same_rows(
        generate_identical_users_history(spark, 9, videos),
        generate_identical_users_history(spark, 9, videos[::-1]),
    )


def test_fills_entire_quota_with_tolerance_rule_disabled(spark):
    videos = [video(n, duration_bucket="tiring", duration=40) for n in range(9)]
    history = generate_identical_users_history(
        spark, 1, videos, fill_quota=True, long_buckets=[]
    )
    assert_same_rows(
        history.select("slot", "view_duration"), [(n, 32.0) for n in (1, 2, 3, 4)]
    )


def test_sampling_rate_is_uniform_across_strata(spark, large_site):
    strata_sql = """
    WITH everything AS (
        SELECT 'user' AS entity, user_id AS id, location AS place FROM user_profiles
        UNION ALL SELECT 'video', video_id, country FROM videos),
    halved AS (SELECT *, ntile(2) OVER (PARTITION BY entity ORDER BY id) AS half FROM everything)
    SELECT count(*), count(drawn.id) FROM halved LEFT JOIN drawn USING (entity, id)
    GROUP BY GROUPING SETS ((entity), (entity, place), (entity, half))
    """
    sizes = run_sql(
        large_site, strata_sql, drawn=queries.experiment_sample(spark, large_site)
    )
    assert all(
        abs(sample_size - 0.05 * n) <= 1.1 * math.sqrt(n) + 1
        for n, sample_size in sizes
    )


def test_learned_weights_maximise_likelihood(spark, medium_site):
    weights = dict(queries.learn_affinity_weights(spark, medium_site).collect())
    rates = np.array(run_sql(medium_site, sql.AFFINITY_WATCH_RATES), dtype=float)
    design = np.column_stack([np.ones(len(rates)), rates[:, :3]])
    terms = ("intercept", "interest_match", "location_match", "age_match")
    probabilities = 1 / (1 + np.exp(-design @ [weights[term] for term in terms]))
    assert design.T @ (rates[:, 4] - rates[:, 3] * probabilities) == pytest.approx(
        0, abs=1e-6
    )
