"""DuckDB reference SQL for the refresh run, used by tests to validate the Spark job."""

from viewtrail.cleaning.sql import VIEW_LINES_CTE
from viewtrail.reports.sql import STATISTICAL_REPORTS
from viewtrail.upkeep.sql import UPSERT_USERS, UPSERT_VIDEOS

_VIEW_COLUMNS = "wh_user_id, wh_video_id, view_date, view_duration"

DELIVERY_REFRESH_RUN = f"""
WITH {VIEW_LINES_CTE},
merged_users AS ({UPSERT_USERS}),
merged_videos AS ({UPSERT_VIDEOS}),
merged_history AS (
    SELECT {_VIEW_COLUMNS} FROM watch_history
    UNION ALL (SELECT {_VIEW_COLUMNS} FROM judged_views WHERE ok EXCEPT SELECT {_VIEW_COLUMNS} FROM watch_history)),
earlier AS ({STATISTICAL_REPORTS}),
refreshed AS (
    WITH user_profiles AS (FROM merged_users), videos AS (FROM merged_videos),
         watch_history AS (FROM merged_history)
    FROM ({STATISTICAL_REPORTS}))
SELECT refreshed.*, earlier.position AS previous_position, earlier.view_count AS previous_count
FROM refreshed LEFT JOIN earlier
  ON earlier.report = refreshed.report AND earlier.label IS NOT DISTINCT FROM refreshed.label
"""
