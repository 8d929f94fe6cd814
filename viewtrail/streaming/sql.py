"""DuckDB reference queries that give tests the expected output of the streaming jobs."""

from viewtrail.cleaning.sql import USER_LINES_CTE
from viewtrail.upkeep.sql import LATEST_VIDEOS, USABLE_MINUTES
from viewtrail.watchmodel.sql import FEATURE_COLUMNS

STREAM_CLEAN_USERS = f"""
WITH {USER_LINES_CTE}
SELECT line_id, if(broken IS NULL, 'header', coalesce(broken[1], 'clean')) AS status,
       if(status = 'clean', user_id, NULL) AS user_id
FROM raw_user_lines LEFT JOIN judged_users USING (line_id)
"""

STREAM_UPSERT_VIDEOS = f"""
WITH {LATEST_VIDEOS}
SELECT * EXCLUDE (row_id, loaded_at), row_id AS source_row_id FROM winners
UNION ALL SELECT *, NULL FROM videos ANTI JOIN winners USING (video_id)
"""

STREAM_DEDUPE_VIEWS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM watch_history"

STREAM_DAILY_CATEGORY_VIEWS = f"""
SELECT view_date, category, count(*) AS view_count,
       count(*) FILTER (loaded_at::DATE - view_date > 1) AS late_views,
       coalesce(sum({USABLE_MINUTES}), 0) AS minutes
FROM watch_history LEFT JOIN videos ON video_id = wh_video_id
WHERE view_date IS NOT NULL GROUP BY ALL
"""

STREAM_TRENDING_VIDEOS = """
WITH windowed AS (
    SELECT date_trunc('week', view_date)::DATE - unnest([0, 7]) AS window_start, wh_video_id
    FROM watch_history
    WHERE wh_user_id IS NOT NULL AND wh_video_id IS NOT NULL AND view_date IS NOT NULL),
ranked AS (
    SELECT window_start, wh_video_id, count(*) AS view_count, row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, wh_video_id) AS place
    FROM windowed GROUP BY 1, 2)
SELECT window_start, place::INT AS position, wh_video_id AS video_id, view_count
FROM ranked WHERE place <= 10
"""

STREAM_VIEWING_STREAKS = """
WITH runs AS (
    SELECT *, view_date - dense_rank() OVER (PARTITION BY wh_user_id ORDER BY view_date)::INT AS run
    FROM watch_history WHERE wh_user_id IS NOT NULL AND view_date IS NOT NULL)
SELECT wh_user_id AS user_id, min(view_date) AS start_date, max(view_date) AS end_date,
       count(DISTINCT view_date)::INT AS day_count, count(*) AS view_count
FROM runs GROUP BY wh_user_id, run
"""

STREAM_NB_COUNTS = f"""
WITH watched AS (
    SELECT user_id, videos.*, count(*) OVER (PARTITION BY user_id) AS watched_total
    FROM (SELECT DISTINCT wh_user_id, wh_video_id FROM watch_history)
    JOIN user_profiles ON user_id = wh_user_id
    JOIN videos ON video_id = wh_video_id)
SELECT user_id, feature, feature_value, count(*) AS watched_count, watched_total,
       ln((count(*) + 1) / watched_total) AS p_watch
FROM (SELECT user_id, watched_total, {FEATURE_COLUMNS} FROM watched)
WHERE feature_value IS NOT NULL GROUP BY user_id, feature, feature_value, watched_total
"""

STREAM_NB_ONLINE_SCORING = f"""
WITH features AS (
    SELECT video_id, posted_on <= TIMESTAMP '2020-09-13 12:26:40' AS is_train, {FEATURE_COLUMNS}
    FROM videos),
vocabulary AS (
    SELECT feature, feature_value, count(*) FILTER (is_train) AS train,
           sum(train) OVER (PARTITION BY feature) AS all_train
    FROM features GROUP BY 1, 2),
arrivals AS (
    SELECT user_id, wh_video_id AS video_id, loaded_at::DATE AS load_date, count(*) AS views,
           sum(views) OVER (
               PARTITION BY user_id ORDER BY load_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
               / (SELECT count(*) FROM videos) AS frac
    FROM watch_history JOIN user_profiles ON user_id = wh_user_id GROUP BY 1, 2, 3),
learned AS (
    SELECT user_id, features.*, min(load_date) AS learned_on
    FROM arrivals JOIN features USING (video_id) GROUP BY ALL),
counted AS (
    SELECT a.*, f.feature, f.feature_value, count(l.video_id) AS watched,
           count(*) FILTER (l.is_train) AS train_watched,
           count(*) FILTER (l.feature_value = f.feature_value) AS alike,
           count(*) FILTER (l.feature_value = f.feature_value AND l.is_train) AS train_alike
    FROM arrivals a JOIN features f USING (video_id)
    LEFT JOIN learned l
      ON l.user_id = a.user_id AND l.feature = f.feature AND l.learned_on < a.load_date
    GROUP BY ALL),
margins AS (
    SELECT load_date, views,
           CASE WHEN frac < 1 THEN ln(frac / (1 - frac)) END
           + coalesce(sum(ln((alike + 1) / nullif(watched, 0))) FILTER (train IS NOT NULL), 0)
           - coalesce(sum(ln((train - train_alike + 1) / nullif(all_train - train_watched, 0))), 0)
               AS margin
    FROM counted LEFT JOIN vocabulary USING (feature, feature_value)
    GROUP BY user_id, video_id, load_date, views, frac)
SELECT load_date, sum(views)::BIGINT AS view_count,
       sum(if(margin IS NULL, 0, views))::BIGINT AS scored_views,
       sum(if(margin > 1e-9, views, 0))::BIGINT AS predicted_views,
       predicted_views / nullif(scored_views, 0) AS recall
FROM margins GROUP BY load_date
"""
