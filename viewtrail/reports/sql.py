"""DuckDB reference SQL for the standard reports, used by tests to validate the Spark jobs."""

JOINED_HISTORY = """
watch_history
LEFT JOIN user_profiles ON user_id = wh_user_id
LEFT JOIN videos ON video_id = wh_video_id
"""


def _build_ranking_sql(
    label: str, measure: str, where="true", limit="ALL", direction="DESC"
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY views {direction}, {label} NULLS LAST)::INT AS position,
           {label}, views AS {measure}
    FROM (SELECT {label}, count(wh_user_id) AS views
          FROM (SELECT *, duration_bucket AS video_duration FROM {JOINED_HISTORY})
          WHERE {where} GROUP BY ALL)
    ORDER BY 1 LIMIT {limit}
    """


TOP_VIEWERS = f"""
SELECT row_number() OVER (ORDER BY count(wh_video_id) DESC, wh_user_id)::INT AS position,
       wh_user_id AS user_id, first, last, location,
       count(wh_video_id) AS number_of_videos_watched
FROM {JOINED_HISTORY} WHERE wh_user_id IS NOT NULL
GROUP BY wh_user_id, first, last, location ORDER BY 1 LIMIT 10
"""

VIEWS_BY_LOCATION = _build_ranking_sql("location", "number_of_users")

TOP_US_CATEGORIES = _build_ranking_sql("category", "view_count", "location = 'US'", 5)

TOP_DURATION_BUCKETS = _build_ranking_sql("video_duration", "user_count", limit=4)

TOP_VIDEOS_SINCE_2021 = f"""
SELECT row_number() OVER (ORDER BY count(wh_user_id) DESC, wh_video_id)::INT AS position,
       wh_video_id AS video_id, title, count(wh_user_id) AS view_count
FROM {JOINED_HISTORY} WHERE wh_video_id IS NOT NULL AND view_date >= DATE '2021-01-01'
GROUP BY wh_video_id, title ORDER BY 1 LIMIT 10
"""

TOP_RESOLUTIONS = _build_ranking_sql("resolution_preference", "user_count", limit=3)

LEAST_VIEWED_CATEGORIES_FEMALE = _build_ranking_sql(
    "category", "view_count", "gender = 'F'", 5, "ASC"
)

VIEWS_BY_MONTH_2021 = """
SELECT row_number() OVER (ORDER BY count(wh_user_id) DESC, min(view_date))::INT AS position,
       monthname(view_date) AS month, count(wh_user_id) AS view_count
FROM watch_history WHERE year(view_date) = 2021 GROUP BY monthname(view_date)
"""

VIEWS_BY_CATEGORY = _build_ranking_sql("category", "number_of_users")

VIEWS_BY_OCCUPATION = _build_ranking_sql("occupation", "view_count")

_REPORT_SPECS = (
    (TOP_VIEWERS, "user_id", "number_of_videos_watched"),
    (VIEWS_BY_LOCATION, "location", "number_of_users"),
    (TOP_US_CATEGORIES, "category", "view_count"),
    (TOP_DURATION_BUCKETS, "video_duration", "user_count"),
    (TOP_VIDEOS_SINCE_2021, "video_id", "view_count"),
    (TOP_RESOLUTIONS, "resolution_preference", "user_count"),
    (LEAST_VIEWED_CATEGORIES_FEMALE, "category", "view_count"),
    (VIEWS_BY_MONTH_2021, "month", "view_count"),
    (VIEWS_BY_CATEGORY, "category", "number_of_users"),
    (VIEWS_BY_OCCUPATION, "occupation", "view_count"),
)

STATISTICAL_REPORTS = " UNION ALL ".join(f"""
    SELECT 'query_{number}' AS report, position, {label}::VARCHAR AS label, {measure} AS view_count
    FROM ({report_sql})
    """ for number, (report_sql, label, measure) in enumerate(_REPORT_SPECS, start=1))
