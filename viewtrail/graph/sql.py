"""DuckDB reference queries for the graph analyses, used in tests to verify the Spark jobs."""

_CO_VIEWERS_CTE = """
visits AS (
    SELECT DISTINCT wh_user_id, wh_video_id AS video_id, view_date FROM watch_history
    WHERE wh_user_id IS NOT NULL AND wh_video_id IS NOT NULL AND view_date IS NOT NULL),
audiences AS (SELECT video_id, count(DISTINCT wh_user_id) AS viewers FROM visits GROUP BY 1),
sized AS (FROM visits JOIN audiences USING (video_id)),
pairs AS (
    SELECT a.video_id, b.video_id AS other_video_id, a.viewers, b.viewers AS other_viewers,
           count(DISTINCT wh_user_id) AS co_viewers
    FROM sized a JOIN sized b USING (wh_user_id, view_date)
    WHERE a.video_id <> b.video_id GROUP BY ALL HAVING co_viewers >= 2)
"""

CO_WATCHED_VIDEOS = f"""
WITH {_CO_VIEWERS_CTE},
ranked AS (
    SELECT *, co_viewers / sqrt(viewers * other_viewers) AS similarity,
           row_number() OVER (
               PARTITION BY video_id ORDER BY round(similarity, 9) DESC, other_video_id) AS place
    FROM pairs)
SELECT video_id, place::INT AS position, other_video_id, co_viewers, similarity
FROM ranked WHERE place <= 5
"""

CO_WATCH_CLUSTERS = f"""
WITH RECURSIVE {_CO_VIEWERS_CTE},
links AS (FROM pairs WHERE 20 * co_viewers >= greatest(viewers, other_viewers)),
lowest(video_id, cluster_id) USING KEY (video_id) AS (
    SELECT video_id, video_id FROM audiences
    UNION ALL
    SELECT links.other_video_id, min(changed.cluster_id)
    FROM lowest changed JOIN links USING (video_id)
    JOIN recurring.lowest known ON known.video_id = links.other_video_id
    WHERE changed.cluster_id < known.cluster_id GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest
"""

_WALK_STEPS_CTE = ",".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT video_id, count(*) AS viewers, 0.15 / count(*) OVER () + 0.85 * sum(share) AS score
        FROM links JOIN (
            SELECT user_id, sum(score / viewers) / count(*) AS share
            FROM links JOIN step_{step} USING (video_id) GROUP BY user_id) USING (user_id)
        GROUP BY video_id)
    """ for step in range(10))

VIDEO_WALK_RANK = f"""
WITH links AS (
    SELECT DISTINCT wh_user_id AS user_id, wh_video_id AS video_id FROM watch_history
    WHERE wh_user_id IS NOT NULL AND wh_video_id IS NOT NULL),
step_0 AS (
    SELECT video_id, count(*) AS viewers, 1 / count(*) OVER () AS score FROM links GROUP BY 1),
{_WALK_STEPS_CTE}
FROM step_10
"""
