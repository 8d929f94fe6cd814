"""Reference DuckDB SQL for the cleaning queries, used by tests to verify the Spark jobs."""

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def _number(expr: str) -> str:
    value = _cast_if_matches(expr, _DECIMAL_PATTERN, "DOUBLE")
    return f"CASE WHEN isfinite({value}) THEN {value} END"


_CSV_FIELDS_EXPR = """
CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"][^,]*)?,)*') THEN list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) ELSE [] END
"""

USER_LINES_CTE = f"""
user_fields AS (SELECT *, {_CSV_FIELDS_EXPR} AS f FROM raw_user_lines),
typed_users AS (
    SELECT line_id, loaded_at, line, f,
           {_cast_if_matches("f[2]", f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")} AS join_date,
           f[3] AS first, f[4] AS last, {_cast_if_matches("f[5]", _INTEGER_PATTERN, "INT")} AS age,
           f[6] AS gender, f[7] AS occupation, f[8] AS location,
           {_number("f[9]")} AS lat, {_number("f[10]")} AS long,
           {_cast_if_matches("f[11]", _INTEGER_PATTERN, "BIGINT")} AS user_id,
           {_number("f[12]")} AS location_bias, {_number("f[13]")} AS toleration_level,
           f[14] AS resolution_preference, f[15] AS interest, f[16] AS url
    FROM user_fields WHERE NOT contains(line, 'toleration_level')),
judged_users AS (
    SELECT * EXCLUDE (f), CASE WHEN len(f) <> 16 THEN ['shape'] ELSE list_filter([
        if(list_contains(f[2:], ''), 'empty', NULL),
        if(contains(url, 'http://video.example/user='), NULL, 'url'),
        if(location_bias BETWEEN 0 AND 1 AND toleration_level BETWEEN 0 AND 1, NULL, 'bias'),
        if(location IN ('Canada', 'US', 'UK'), NULL, 'location'),
        if(age BETWEEN 5 AND 80, NULL, 'age'),
        if(year(join_date) < 2020, NULL, 'join_date'),
        if(gender IN ('M', 'F', 'O', 'MALE', 'Female', 'f', 'FEMALE'), NULL, 'gender')
    ], lambda name: name IS NOT NULL) END AS broken
    FROM typed_users),
valid_users AS (SELECT * EXCLUDE (line, broken) FROM judged_users WHERE len(broken) = 0)
"""

_EXPORTED_INTEGER_PATTERN = _INTEGER_PATTERN + r"(\.0)?"
_VIDEO_FIELDS = (
    "video_id title country lat long duration_bucket duration category "
    "max_available_resolution posted_on url"
).split()
_MISSING_FIELD_EXPRS = ", ".join(
    f"if({name} <> '', NULL, '{name}')" for name in _VIDEO_FIELDS
)

VIDEO_ROWS_CTE = f"""
judged_videos AS (
    SELECT *, concat_ws(',', {_MISSING_FIELD_EXPRS}) AS missing_fields,
           CASE WHEN missing_fields <> '' THEN 'missing'
                WHEN NOT contains(url, 'http://video.example/videoId') THEN 'url' END AS rule
    FROM raw_videos),
valid_videos AS (
    SELECT row_id, loaded_at, {_cast_if_matches("video_id", _EXPORTED_INTEGER_PATTERN, "BIGINT")} AS video_id,
           title, country, {_number("lat")} AS lat, {_number("long")} AS long,
           lower(duration_bucket) AS duration_bucket,
           {_cast_if_matches("duration", _EXPORTED_INTEGER_PATTERN, "INT")} AS duration, category, max_available_resolution,
           CASE WHEN regexp_full_match(posted_on, '(?s){_DATE_PATTERN}([ T]{_TIME_PATTERN}.*)?')
                THEN try_cast(posted_on[:19] AS TIMESTAMP) END AS posted_on,
           url
    FROM judged_videos WHERE rule IS NULL)
"""

VIEW_LINES_CTE = f"""
view_fields AS (
    SELECT *, {_CSV_FIELDS_EXPR} AS f FROM raw_history_lines WHERE NOT contains(line, 'wh_user_id')),
judged_views AS (
    SELECT line_id, loaded_at,
           {_cast_if_matches("f[1]", _INTEGER_PATTERN, "BIGINT")} AS wh_user_id,
           {_cast_if_matches("f[2]", _INTEGER_PATTERN, "BIGINT")} AS wh_video_id,
           {_cast_if_matches("f[3]", _DATE_PATTERN, "DATE")} AS view_date, {_number("f[4]")} AS view_duration,
           len(f) = 4 AND (f[1] = '' OR wh_user_id IS NOT NULL)
               AND (f[2] = '' OR wh_video_id IS NOT NULL) AND (f[3] = '' OR view_date IS NOT NULL)
               AND (f[4] = '' OR view_duration IS NOT NULL) AS ok
    FROM view_fields)
"""

CLEAN_USERS = f"WITH {USER_LINES_CTE} SELECT * EXCLUDE (loaded_at) FROM valid_users"

CLEAN_VIDEOS = f"WITH {VIDEO_ROWS_CTE} SELECT * EXCLUDE (loaded_at) FROM valid_videos"

USER_REJECTS = f"""
WITH {USER_LINES_CTE}
SELECT line_id, loaded_at, broken[1] AS rule, line FROM judged_users WHERE len(broken) > 0
"""

VIDEO_REJECTS = f"""
WITH {VIDEO_ROWS_CTE}
SELECT row_id, rule, missing_fields, video_id, url FROM judged_videos WHERE rule IS NOT NULL
"""

USER_RULE_VIOLATIONS = f"""
WITH {USER_LINES_CTE}
SELECT loaded_at, rule, count(*) AS line_count,
       count(*) FILTER (list_contains(broken, rule)) AS violations,
       count(*) FILTER (broken = [rule]) AS sole_violations
FROM (SELECT loaded_at, broken,
             unnest(['shape', 'empty', 'url', 'bias', 'location', 'age', 'join_date', 'gender'])
                 AS rule
      FROM judged_users)
GROUP BY ALL
"""

LOAD_HISTORY_CSV = f"""
WITH {VIEW_LINES_CTE}
SELECT line_id, 'ok' AS status, wh_user_id, wh_video_id, view_date, view_duration
FROM judged_views WHERE ok
UNION ALL
SELECT line_id, 'malformed', NULL, NULL, NULL, NULL FROM judged_views WHERE NOT ok
"""

DURATION_BUCKET_CHECK = """
WITH buckets(name, shortest, longest) AS (
    VALUES ('supershort', 1, 5), ('short', 6, 10), ('medium', 11, 15), ('lengthy', 16, 30),
           ('tiring', 31, 50))
SELECT video_id, duration_bucket, duration, fitting.name AS expected_bucket,
       CASE WHEN duration IS NULL OR duration_bucket IS NULL THEN 'missing'
            WHEN stated.name IS NULL THEN 'unknown_bucket'
            WHEN duration NOT BETWEEN stated.shortest AND stated.longest THEN 'out_of_range'
       END AS problem
FROM videos
LEFT JOIN buckets stated ON stated.name = lower(duration_bucket)
LEFT JOIN buckets fitting ON duration BETWEEN fitting.shortest AND fitting.longest
WHERE problem IS NOT NULL
"""

QUOTA_CHECK = """
WITH quotas AS (
    SELECT user_id, views_req_for_user::BIGINT AS n, views_from_low::BIGINT AS low,
           views_from_mid::BIGINT AS mid, views_from_high::BIGINT AS high,
           coalesce(n >= 0 AND low >= 0 AND mid >= 0 AND high >= 0, false) AS usable
    FROM user_quotas)
SELECT user_id, 'no_quota' AS problem FROM user_profiles ANTI JOIN user_quotas USING (user_id)
UNION ALL SELECT user_id, 'incomplete' FROM quotas WHERE NOT usable
UNION ALL SELECT user_id, 'wrong_sum' FROM quotas WHERE usable AND low + mid + high <> n
UNION ALL SELECT user_id, 'low_share' FROM quotas WHERE usable AND low > n // 10
UNION ALL SELECT user_id, 'mid_share' FROM quotas
          WHERE usable AND (mid < 3 * n // 10 OR mid > 4 * n // 10)
"""

HISTORY_INTEGRITY_AUDIT = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY wh_user_id, wh_video_id, view_date, view_duration ORDER BY loaded_at) AS nth
    FROM watch_history)
SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (wh_user_id IS NULL OR wh_video_id IS NULL OR view_date IS NULL
                        OR view_duration IS NULL) AS incomplete,
       count(*) FILTER (wh_user_id IS NOT NULL AND user_id IS NULL) AS unknown_user,
       count(*) FILTER (wh_video_id IS NOT NULL AND video_id IS NULL) AS unknown_video,
       count(*) FILTER (view_date < posted_on::DATE) AS before_posting,
       count(*) FILTER (view_duration < 0 OR NOT isfinite(view_duration)
                        OR view_duration > duration) AS bad_duration,
       count(*) FILTER (loaded_at::DATE - view_date > 1) AS late,
       count(*) FILTER (nth > 1) AS repeated
FROM numbered
LEFT JOIN user_profiles ON user_id = wh_user_id
LEFT JOIN videos ON video_id = wh_video_id
GROUP BY ALL
"""
