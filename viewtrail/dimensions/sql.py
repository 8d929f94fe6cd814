"""DuckDB reference queries for the dimension builds, used in tests to verify the Spark jobs."""

BUILD_CATEGORY_DIMENSION = """
WITH titles AS (
    SELECT DISTINCT unnest(json_extract_string(body, '$.items[*].snippet.title')) AS category
    FROM category_documents WHERE json_valid(body))
SELECT category, upper(category[:4]) AS cat_code,
       count(*) OVER (PARTITION BY upper(category[:4])) > 1 AS code_clash, target_age, sd
FROM titles LEFT JOIN categories USING (category)
WHERE category NOT IN ('', 'Shorts')
"""

BUILD_USER_QUOTAS = """
WITH wanted AS (
    SELECT user_id, if(views_req_for_user >= 0, views_req_for_user, 100)::BIGINT AS n
    FROM user_profiles LEFT JOIN user_quotas USING (user_id))
SELECT user_id, n::INT AS views_req_for_user, (n * 5 // 100)::INT AS views_from_low,
       (n * 35 // 100)::INT AS views_from_mid,
       (n - views_from_low - views_from_mid)::INT AS views_from_high
FROM wanted
"""

INTEREST_CANDIDATES = """
WITH judged AS (
    SELECT user_id, category,
           coalesce(age > target_age - 2 * sd AND age < target_age + 2 * sd, false) AS suits,
           NOT bool_or(suits) OVER (PARTITION BY user_id) AS fallback
    FROM user_profiles, categories)
SELECT user_id, count(*)::INT AS candidate_count,
       string_agg(category, '|' ORDER BY category) AS candidates, fallback
FROM judged WHERE suits OR fallback GROUP BY ALL
"""
