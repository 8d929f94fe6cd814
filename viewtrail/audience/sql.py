"""Reference DuckDB SQL for the audience analyses, used by tests to verify the Spark jobs."""

from viewtrail.reports.sql import JOINED_HISTORY
from viewtrail.upkeep.sql import USABLE_MINUTES

DISTINCT_VIEWERS_BY_DIMENSION = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name} AS dimension_value, count(*) AS view_count,
           count(DISTINCT wh_user_id) AS viewers
    FROM {JOINED_HISTORY} WHERE wh_user_id IS NOT NULL GROUP BY {name}
    """
    for name in (
        "location",
        "resolution_preference",
        "occupation",
        "duration_bucket",
        "category",
    )
)

CATEGORY_SHARE_BY_GENDER = f"""
WITH counts AS (
    SELECT CASE WHEN lower(gender) IN ('f', 'female') THEN 'F'
                WHEN lower(gender) IN ('m', 'male') THEN 'M'
                WHEN lower(gender) = 'o' THEN 'O' ELSE 'unknown' END AS gender,
           category, count(*) AS view_count
    FROM {JOINED_HISTORY} WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT *, view_count / sum(view_count) OVER (PARTITION BY gender) AS share,
       share / (sum(view_count) OVER (PARTITION BY category) / sum(view_count) OVER ()) AS lift
FROM counts
"""

VIEWS_CUBE = f"""
SELECT grouping(location, category, month)::INT AS level, location, category, month,
       count(*) AS view_count, count(DISTINCT wh_user_id) AS viewers,
       coalesce(sum({USABLE_MINUTES}), 0) AS minutes
FROM (SELECT *, date_trunc('month', view_date)::DATE AS month FROM {JOINED_HISTORY})
GROUP BY CUBE (location, category, month) HAVING count(*) > 0
"""

USER_VIEWING_PROFILE = f"""
WITH favourites AS (
    SELECT user_id, category AS top_category FROM {JOINED_HISTORY} WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1)
SELECT user_id, count(wh_user_id) AS view_count, count(DISTINCT wh_video_id) AS distinct_videos,
       count(DISTINCT view_date) AS active_days, coalesce(sum({USABLE_MINUTES}), 0) AS minutes,
       max(view_date) AS last_view, top_category, avg((country = location)::INT) AS home_share,
       avg((category = interest)::INT) AS interest_share
FROM user_profiles
LEFT JOIN favourites USING (user_id)
LEFT JOIN watch_history ON wh_user_id = user_id
LEFT JOIN videos ON video_id = wh_video_id
GROUP BY user_id, top_category
"""

VIDEO_ENGAGEMENT = f"""
WITH returners AS (
    SELECT wh_video_id AS video_id FROM watch_history WHERE wh_user_id IS NOT NULL
    GROUP BY wh_video_id, wh_user_id HAVING count(DISTINCT view_date) >= 2),
timed AS (SELECT *, {USABLE_MINUTES} AS minutes FROM watch_history)
SELECT video_id, count(wh_video_id) AS view_count, count(DISTINCT wh_user_id) AS viewers,
       (SELECT count(*) FROM returners r WHERE r.video_id = v.video_id) AS returning_viewers,
       median(minutes) AS median_minutes,
       avg(least(1, minutes / duration)) FILTER (minutes IS NOT NULL AND duration > 0)
           AS mean_completion
FROM videos v LEFT JOIN timed ON wh_video_id = video_id GROUP BY video_id
"""

WEEKLY_TRENDING_BY_LOCATION = """
WITH counts AS (
    SELECT location, date_trunc('week', view_date)::DATE AS week_start, wh_video_id AS video_id,
           count(DISTINCT user_id) AS viewers
    FROM watch_history JOIN user_profiles ON user_id = wh_user_id
    WHERE location IS NOT NULL AND view_date IS NOT NULL AND wh_video_id IS NOT NULL GROUP BY ALL),
charts AS (
    SELECT *, row_number() OVER (
        PARTITION BY location, week_start ORDER BY viewers DESC, video_id)::INT AS place
    FROM counts QUALIFY place <= 10)
SELECT c.location, c.week_start, c.place AS position, c.video_id, c.viewers,
       earlier.place AS previous_position
FROM charts c LEFT JOIN charts earlier
  ON (earlier.location, earlier.video_id, earlier.week_start + 7)
   = (c.location, c.video_id, c.week_start)
"""

RISING_VIDEOS = """
WITH counts AS (
    SELECT wh_video_id AS video_id, date_trunc('week', view_date)::DATE AS week_start,
           count(DISTINCT wh_user_id) AS viewers
    FROM watch_history WHERE wh_video_id IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(sum(earlier.viewers), 0) / 4 AS baseline
    FROM counts c LEFT JOIN counts earlier
      ON earlier.video_id = c.video_id AND c.week_start - earlier.week_start BETWEEN 7 AND 28
    GROUP BY ALL)
SELECT *, viewers / (baseline + 1) AS growth FROM compared WHERE growth >= 3
"""

ROLLING_ACTIVE_VIEWERS = """
WITH visits AS (
    SELECT DISTINCT wh_user_id, view_date AS visited,
           min(view_date) OVER (PARTITION BY wh_user_id) AS first_visit
    FROM watch_history WHERE wh_user_id IS NOT NULL AND view_date IS NOT NULL)
SELECT view_date, count(*) FILTER (visited = view_date) AS daily_viewers,
       count(DISTINCT wh_user_id) FILTER (visited > view_date - 7) AS viewers_7d,
       count(DISTINCT wh_user_id) AS viewers_28d,
       count(*) FILTER (first_visit = view_date) AS new_viewers
FROM (SELECT DISTINCT visited AS view_date FROM visits)
JOIN visits ON visited BETWEEN view_date - 27 AND view_date
GROUP BY view_date
"""

COHORT_RETENTION = """
WITH visits AS (
    SELECT wh_user_id, view_date,
           date_trunc('month', min(view_date) OVER (PARTITION BY wh_user_id))::DATE AS cohort_month
    FROM watch_history WHERE wh_user_id IS NOT NULL AND view_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT wh_user_id) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, view_date)::INT AS months_since, cohort_size,
       count(DISTINCT wh_user_id) AS active_users, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""
