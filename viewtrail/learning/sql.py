"""DuckDB reference SQL for the recommender comparison, used in tests to validate the Spark job."""

from viewtrail.affinity.sql import AFFINITY_TOP_UNWATCHED
from viewtrail.watchmodel.sql import NB_TOP_RECOMMENDATIONS

COMPARE_RECOMMENDERS = f"""
WITH known AS (
    FROM watch_history SEMI JOIN user_profiles ON user_id = wh_user_id
    SEMI JOIN videos ON video_id = wh_video_id WHERE view_date IS NOT NULL),
past AS (FROM known WHERE view_date < DATE '2021-11-01'),
seen AS (SELECT DISTINCT wh_user_id AS user_id, wh_video_id AS video_id FROM past),
targets AS (SELECT wh_user_id AS user_id, wh_video_id AS video_id FROM known EXCEPT FROM seen),
judged AS (
    SELECT user_id, count(*) AS wanted FROM targets SEMI JOIN seen USING (user_id) GROUP BY ALL),
chart AS (
    SELECT video_id, count(user_id) AS viewers
    FROM videos LEFT JOIN seen USING (video_id) GROUP BY ALL),
offered AS (
    WITH watch_history AS (FROM past)
    SELECT 'affinity' AS method, user_id, video_id, position FROM ({AFFINITY_TOP_UNWATCHED})
    UNION ALL SELECT 'watch_model', user_id, video_id, position FROM ({NB_TOP_RECOMMENDATIONS})
    UNION ALL SELECT 'popular', user_id, video_id,
                     row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, video_id) AS n
    FROM judged CROSS JOIN chart ANTI JOIN seen USING (user_id, video_id) QUALIFY n <= 10),
outcomes AS (
    SELECT method, user_id, video_id, position, wanted, coalesce(hit, false) AS is_hit,
           is_hit AND position = min(if(hit, position, NULL)) OVER (PARTITION BY method, user_id)
               AS is_first_hit
    FROM offered JOIN judged USING (user_id)
    LEFT JOIN (SELECT *, true AS hit FROM targets) USING (user_id, video_id))
SELECT method, everyone AS judged_users, count(video_id) AS picks, count(*) FILTER (is_hit) AS hits,
       count(DISTINCT video_id) AS distinct_videos,
       count(*) FILTER (is_first_hit) / nullif(everyone, 0) AS hit_rate,
       sum(if(is_hit, 1 / wanted, 0)) / nullif(everyone, 0) AS mean_recall,
       sum(if(is_first_hit, 1 / position, 0)) / nullif(everyone, 0) AS mean_reciprocal_rank
FROM (SELECT unnest(['affinity', 'watch_model', 'popular']) AS method,
             (SELECT count(*) FROM judged) AS everyone)
LEFT JOIN outcomes USING (method) GROUP BY method, everyone
"""
