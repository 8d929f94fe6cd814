"""DuckDB reference queries used in tests to verify the Spark table maintenance jobs."""

from viewtrail.cleaning.sql import USER_LINES_CTE, VIDEO_ROWS_CTE, VIEW_LINES_CTE
from viewtrail.schemas import USER, VIDEO

LATEST_USERS = f"""
{USER_LINES_CTE},
winners AS (
    FROM valid_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, line_id DESC) = 1)
"""

LATEST_VIDEOS = f"""
{VIDEO_ROWS_CTE},
winners AS (
    FROM valid_videos WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY loaded_at DESC, row_id DESC) = 1)
"""


def _upsert_sql(target: str, columns: list[str]) -> str:
    is_unchanged = " AND ".join(
        f"winners.{name} IS NOT DISTINCT FROM {target}.{name}" for name in columns
    )
    return f"""
    SELECT {", ".join(f"winners.{name}" for name in columns)},
           CASE WHEN {target}.{columns[0]} IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM winners LEFT JOIN {target} USING ({columns[0]})
    UNION ALL
    SELECT {", ".join(columns)}, 'unchanged' FROM {target} ANTI JOIN winners USING ({columns[0]})
    """


UPSERT_USERS = f"WITH {LATEST_USERS} {_upsert_sql('user_profiles', USER.names)}"

UPSERT_VIDEOS = f"WITH {LATEST_VIDEOS} {_upsert_sql('videos', VIDEO.names)}"

APPEND_HISTORY = f"""
WITH {VIEW_LINES_CTE},
delivered AS (SELECT wh_user_id, wh_video_id, view_date, view_duration FROM judged_views WHERE ok),
added AS (
    FROM delivered
    EXCEPT SELECT wh_user_id, wh_video_id, view_date, view_duration FROM watch_history),
marked AS (
    SELECT view_date, 'stored' AS part FROM watch_history
    UNION ALL SELECT view_date, 'added' FROM added
    UNION ALL SELECT view_date, 'line' FROM delivered)
SELECT view_date, count(*) FILTER (part = 'stored') AS stored_rows,
       count(*) FILTER (part = 'added') AS added_rows,
       count(*) FILTER (part = 'line') - added_rows AS skipped_lines,
       stored_rows + added_rows AS final_rows
FROM marked GROUP BY view_date
"""

INCREMENTAL_DAILY_VIEWS = """
SELECT view_date, wh_video_id, count(*) AS view_count,
       count(*) FILTER (loaded_at >= TIMESTAMP '2022-01-01') AS added_views,
       CASE added_views WHEN 0 THEN 'unchanged' WHEN view_count THEN 'inserted' ELSE 'updated' END
           AS action
FROM watch_history WHERE view_date IS NOT NULL AND wh_video_id IS NOT NULL
GROUP BY view_date, wh_video_id
"""

ENRICHED_HISTORY = """
SELECT wh_user_id, wh_video_id, view_date, view_duration, first, last, age, gender, occupation,
       location, resolution_preference, interest, u.lat AS user_lat, u.long AS user_long,
       u.url AS user_url, title, country, duration_bucket, duration, v.category,
       max_available_resolution, posted_on, v.lat AS video_lat, v.long AS video_long,
       v.url AS video_url, target_age, sd
FROM watch_history
LEFT JOIN user_profiles u ON user_id = wh_user_id
LEFT JOIN videos v ON video_id = wh_video_id
LEFT JOIN categories c ON c.category = v.category
"""

USABLE_MINUTES = (
    "CASE WHEN isfinite(view_duration) AND view_duration >= 0 THEN view_duration END"
)

WATCHED_PAIRS = f"""
SELECT wh_user_id, wh_video_id, count(*) AS view_count, count(DISTINCT view_date) AS view_days,
       min(view_date) AS first_view, max(view_date) AS last_view,
       coalesce(sum({USABLE_MINUTES}), 0) AS minutes
FROM watch_history WHERE wh_user_id IS NOT NULL AND wh_video_id IS NOT NULL GROUP BY ALL
"""
