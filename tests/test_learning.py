"""Test that each model outperforms its baseline on held-out data, without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, year

from tests.building import create_df
from tests.comparing import assert_same_rows, run_sql
from viewtrail.affinity import calibrating, rule
from viewtrail.learning import duration, forecast, interest, peers, queries, segments
from viewtrail.learning.regression import fit_linear
from viewtrail.sources.site import Site

KNOWN_VIEWS_CTE = """
known AS (
    SELECT *, view_date < DATE '2021-11-01' AS early FROM watch_history
    JOIN user_profiles ON user_id = wh_user_id JOIN videos ON video_id = wh_video_id)
"""


@pytest.fixture(params=["odd_site", "large_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def test_linear_fit_handles_collinear_features(spark):
    points = [(x, x, x > 2, 3.0 * x + 1) for x in range(6)]
    df = create_df(spark, points, "a int, b int, c boolean, y double")
    assert_same_rows(df.select(fit_linear(df, ["a", "b", "c"], "y")), df.select("y"))


def test_segments_are_compact_and_deterministic(spark, site):
    counts_sql = f"""
    WITH {KNOWN_VIEWS_CTE}
    PIVOT (FROM known SEMI JOIN categories USING (category))
    ON category USING count(DISTINCT video_id) GROUP BY user_id ORDER BY user_id
    """
    expected = run_sql(site, counts_sql)
    rows = sorted(queries.viewer_segments(spark, site).collect())
    assert [row[:2] for row in rows] == [
        (user_id, sum(counts)) for user_id, *counts in expected
    ]

    features = np.array([row[1:] for row in expected], dtype=float)
    features /= features.sum(axis=1, keepdims=True)
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [features[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(rows)), labels]
    assert set(segment_ids) <= set(range(8))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        assigned_distances.sum()
        <= 0.85 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_distances <= squared_distances.min(axis=1)) >= 0.95
    assert_same_rows(queries.viewer_segments(spark, site), rows)


def test_collaborative_filtering_beats_popularity_baseline(
    spark, odd_site, medium_site
):
    comparison_sql = f"""
    WITH {KNOWN_VIEWS_CTE},
    pairs AS (
        SELECT user_id, video_id, bool_or(early) AS early, bool_or(NOT early) AS late
        FROM known GROUP BY ALL),
    candidates AS (
        SELECT user_id, video_id, coalesce(late, false) AS late,
               row_number() OVER (PARTITION BY user_id ORDER BY n DESC, video_id) <= 10 AS popular
        FROM (SELECT DISTINCT user_id FROM pairs WHERE early)
        CROSS JOIN (SELECT video_id, count(*) AS n FROM pairs WHERE early GROUP BY 1)
        LEFT JOIN pairs USING (user_id, video_id) WHERE early IS NOT TRUE)
    SELECT count(*) FILTER (popular), count(*) FILTER (hit = late), count(hit), max(position),
           count(*) FILTER (hit), count(*) FILTER (popular AND late)
    FROM candidates FULL JOIN picks USING (user_id, video_id)
    """
    for site in (odd_site, medium_site):
        recs = queries.collaborative_recommendations(spark, site)
        ((n_expected, n_valid, n_actual, max_rank, hits, baseline_hits),) = run_sql(
            site, comparison_sql, picks=recs
        )
        assert n_expected == n_valid == n_actual and max_rank == 10
    assert hits > 2 * baseline_hits


def test_duration_model_beats_mean_completion_baseline(spark, site, large_site):
    comparison_sql = f"""
    WITH {KNOWN_VIEWS_CTE},
    examples AS (FROM known WHERE duration > 0 AND view_duration BETWEEN 0 AND duration),
    later AS (
        SELECT user_id, video_id, duration, count(*) AS n, avg(view_duration) AS minutes
        FROM examples WHERE NOT early GROUP BY ALL),
    usual AS (SELECT avg(view_duration / duration) AS share FROM examples WHERE early)
    SELECT bool_and(coalesce(n = view_count AND abs(minutes - actual_minutes) < 1e-9
                             AND predicted_minutes BETWEEN 0 AND duration, false)),
           sqrt(sum((predicted_minutes - minutes) ** 2) / sum((duration * share - minutes) ** 2))
    FROM later FULL JOIN predicted USING (user_id, video_id), usual
    """
    predicted = queries.predict_view_duration(spark, site)
    ((is_valid, relative_error),) = run_sql(site, comparison_sql, predicted=predicted)
    assert is_valid and (relative_error <= 0.9 or site != large_site)


def test_interest_inference_meets_accuracy_threshold(spark, site, large_site):
    viewers_sql = f"""
    WITH {KNOWN_VIEWS_CTE}
    SELECT DISTINCT user_id, interest, interest IS NOT NULL AND join_date < DATE '2017-01-01'
    FROM known WHERE category IS NOT NULL
    """
    viewers = run_sql(site, viewers_sql)
    rows = queries.infer_user_interest(spark, site).collect()
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in viewers if not row[2]]
    )
    assert {row.predicted_interest for row in rows} <= {
        row[1] for row in viewers if row[2]
    }
    correct = [
        row.predicted_interest == row.interest
        for row in rows
        if row.interest is not None
    ]
    assert np.mean(correct) >= 0.85 or site != large_site


def test_forecast_beats_previous_month_baseline(spark, site, large_site):
    counts_sql = """
    SELECT video_id, count(*) FILTER (strftime(view_date, '%Y-%m') = '2022-01'),
           count(*) FILTER (strftime(view_date, '%Y-%m') = '2022-02')
    FROM videos LEFT JOIN watch_history ON wh_video_id = video_id GROUP BY 1
    """
    rows = queries.forecast_video_views(spark, site).collect()
    assert_same_rows([row[:3] for row in rows], run_sql(site, counts_sql))
    previous, actual, predicted = np.log1p([row[1:] for row in rows]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    relative_error = np.linalg.norm(predicted - actual) / np.linalg.norm(
        previous - actual
    )
    assert relative_error <= 0.9 or site != large_site


def test_held_out_data_does_not_leak_into_models(spark, small_site):
    history, users, videos = Site(spark, small_site).viewing()
    cutoff = queries.VIEWS_HELD_OUT_FROM
    month = queries.FORECAST_MONTH
    signup_cutoff = queries.USERS_HELD_OUT_FROM
    is_train = col("view_date") < cutoff
    is_maskable = col("view_duration").between(0, 1)
    masked_duration = when(~is_train & is_maskable, 0.0).otherwise(col("view_duration"))
    masked_interest = when(year("join_date") < 2017, col("interest"))

    def run_models(peer_history, duration_history, forecast_history, profiles):
        return (
            peers.recommend_from_peers(peer_history, users, videos, cutoff).drop("hit"),
            duration.predict_durations(duration_history, users, videos, cutoff).drop(
                "actual_minutes"
            ),
            forecast.forecast_views(forecast_history, videos, month).drop(
                "actual_views"
            ),
            interest.infer_interests(history, profiles, videos, signup_cutoff).drop(
                "interest"
            ),
        )

    masked_outputs = run_models(
        history.filter(is_train),
        history.withColumn("view_duration", masked_duration),
        history.filter(col("view_date") < month),
        users.withColumn("interest", masked_interest),
    )
    for actual, expected in zip(
        masked_outputs, run_models(history, history, history, users)
    ):
        assert_same_rows(actual, expected)


def test_forecast_pushes_down_date_filters(spark, small_site):
    counts = forecast.count_monthly_views(
        Site(spark, small_site).history.read(), queries.FORECAST_MONTH
    )
    scan = counts._jdf.queryExecution().sparkPlan().collectLeaves().head()
    filters = scan.metadata().apply("PushedFilters")
    assert (
        "GreaterThanOrEqual(view_date,2021-01-01), LessThan(view_date,2022-03-01)"
        in filters
    )


def test_warns_when_fit_does_not_converge(spark, small_site, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(calibrating, "_NEWTON_STEPS", 1)
    with pytest.warns(RuntimeWarning, match="did not settle"):
        queries.viewer_segments(spark, small_site)
    counts = {"pair_count": 100, "watched_pairs": 1} | dict.fromkeys(
        rule.MATCH_WEIGHTS_TENTHS, True
    )
    rates = spark.range(1).withColumns(
        {name: lit(value) for name, value in counts.items()}
    )
    with pytest.warns(RuntimeWarning, match="did not settle"):
        calibrating.fit_affinity_weights(rates)
