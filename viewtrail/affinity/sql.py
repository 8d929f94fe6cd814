"""DuckDB SQL reference implementations that the tests compare the Spark affinity jobs against.

These queries score every user-video pair with a cross join, which the Spark jobs avoid by design.
"""

SCORED_PAIRS_CTE = """
watched AS (
    SELECT wh_user_id AS user_id, wh_video_id AS video_id, count(*) AS views
    FROM watch_history GROUP BY ALL),
scored AS (
    SELECT user_id, video_id, views,
           coalesce(interest = category, false) AS interest_match,
           coalesce(location = country, false) AS location_match,
           coalesce(age > target_age - sd AND age < target_age + sd, false) AS age_match,
           5 * interest_match::INT + 4 * location_match::INT + age_match::INT AS tenths,
           CASE WHEN tenths < 2 THEN 'low' WHEN tenths < 5 THEN 'mid' ELSE 'high' END
               AS weight_bucket
    FROM user_profiles CROSS JOIN videos
    LEFT JOIN categories USING (category)
    LEFT JOIN watched USING (user_id, video_id)),
wanted AS (
    SELECT user_id, unnest(['low', 'mid', 'high']) AS weight_bucket,
           unnest([views_from_low, views_from_mid, views_from_high]) AS quota
    FROM user_profiles LEFT JOIN user_quotas USING (user_id))
"""

AFFINITY_BUCKET_COUNTS = f"""
WITH {SCORED_PAIRS_CTE}
SELECT user_id, weight_bucket, count(video_id) AS video_count, quota,
       CASE WHEN quota IS NOT NULL THEN greatest(quota - video_count, 0) END AS shortfall
FROM wanted LEFT JOIN scored USING (user_id, weight_bucket)
GROUP BY user_id, weight_bucket, quota
"""

AFFINITY_VIDEO_AUDIENCE = f"""
WITH {SCORED_PAIRS_CTE}
SELECT video_id, count(*) FILTER (weight_bucket = 'low') AS low_users,
       count(*) FILTER (weight_bucket = 'mid') AS mid_users,
       count(*) FILTER (weight_bucket = 'high') AS high_users, avg(tenths) / 10 AS mean_score
FROM videos LEFT JOIN scored USING (video_id) GROUP BY video_id
"""

AFFINITY_TOP_UNWATCHED = f"""
WITH {SCORED_PAIRS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tenths DESC, video_id) AS place
    FROM scored WHERE views IS NULL)
SELECT user_id, place::INT AS position, video_id, tenths / 10 AS score FROM ranked WHERE place <= 10
"""

AFFINITY_WATCH_RATES = f"""
WITH {SCORED_PAIRS_CTE}
SELECT interest_match, location_match, age_match, count(*) AS pair_count,
       count(views) AS watched_pairs, watched_pairs / pair_count AS watch_rate,
       watch_rate / (SELECT nullif(count(views), 0) / count(*) FROM scored) AS lift
FROM scored GROUP BY 1, 2, 3
"""

QUOTA_FULFILMENT = f"""
WITH {SCORED_PAIRS_CTE}
SELECT user_id, weight_bucket, coalesce(sum(views), 0)::BIGINT AS view_count,
       count(views) AS watched_videos, quota,
       CASE WHEN quota > 0 THEN watched_videos / quota END AS fulfilment
FROM wanted LEFT JOIN scored USING (user_id, weight_bucket)
GROUP BY user_id, weight_bucket, quota
"""

OBSERVED_USER_QUOTAS = f"""
WITH {SCORED_PAIRS_CTE}
SELECT user_id, count(*)::INT AS views_req_for_user,
       count(*) FILTER (weight_bucket = 'low')::INT AS views_from_low,
       count(*) FILTER (weight_bucket = 'mid')::INT AS views_from_mid,
       count(*) FILTER (weight_bucket = 'high')::INT AS views_from_high
FROM scored WHERE views > 0 GROUP BY user_id
"""

LOCATION_BIAS_CHECK = """
WITH shares AS (
    SELECT least(floor(location_bias * 10), 9) / 10 AS bias_band,
           avg((country = location)::INT) AS home_share
    FROM watch_history
    JOIN user_profiles ON user_id = wh_user_id
    JOIN videos ON video_id = wh_video_id
    WHERE isfinite(location_bias) AND location_bias BETWEEN 0 AND 1 GROUP BY user_id, location_bias)
SELECT bias_band, count(*) AS viewers, avg(home_share) AS mean_home_share
FROM shares WHERE home_share IS NOT NULL GROUP BY bias_band
"""

EXPECTED_VIEW_DURATION = """
WITH timed AS (
    SELECT if(toleration_level < 0.5, 'low', 'high') AS toleration_bucket, view_duration,
           lower(duration_bucket) AS length_class,
           duration * if(length_class IN ('lengthy', 'tiring'), toleration_level, 0.8) AS expected
    FROM watch_history
    JOIN user_profiles ON user_id = wh_user_id
    JOIN videos ON video_id = wh_video_id
    WHERE isfinite(view_duration) AND view_duration >= 0 AND toleration_level BETWEEN 0 AND 1
      AND isfinite(toleration_level) AND duration IS NOT NULL AND duration_bucket IS NOT NULL)
SELECT toleration_bucket, length_class AS duration_bucket, count(*) AS view_count,
       avg(expected) AS mean_expected, avg(view_duration) AS mean_actual,
       avg(abs(expected - view_duration)) AS mean_abs_error
FROM timed GROUP BY ALL
"""

CATEGORY_AGE_FIT = """
WITH audience AS (
    SELECT DISTINCT category, user_id, age
    FROM watch_history
    JOIN user_profiles ON user_id = wh_user_id
    JOIN videos ON video_id = wh_video_id)
SELECT category, target_age, sd, count(age) AS viewers, avg(age) AS mean_age,
       stddev_pop(age) AS sd_age,
       avg((age > target_age - sd AND age < target_age + sd)::INT) AS share_within_sd,
       avg((age > target_age - 2 * sd AND age < target_age + 2 * sd)::INT) AS share_within_two_sd
FROM categories LEFT JOIN audience USING (category) GROUP BY ALL
"""
