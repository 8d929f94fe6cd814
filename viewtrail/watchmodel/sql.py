"""DuckDB reference queries used in tests to verify the watch model's Spark jobs.

These queries enumerate every pair by brute force, which the Spark jobs are designed to avoid.
"""

from viewtrail.upkeep.sql import LATEST_VIDEOS

FEATURE_COLUMNS = """
unnest(['country', 'duration_bucket', 'category', 'max_available_resolution']) AS feature,
unnest([country, duration_bucket, category, max_available_resolution]) AS feature_value
"""

_SPLIT_TIMESTAMP = "TIMESTAMP '2020-09-13 12:26:40'"
_PRECISION_RECALL = (
    "tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall"
)

_PAIRS = f"""
pairs AS (
    SELECT user_id, video_id, country, duration_bucket, category, max_available_resolution,
           posted_on <= {_SPLIT_TIMESTAMP} AS is_train, wh_user_id IS NOT NULL AS watched
    FROM user_profiles CROSS JOIN videos
    LEFT JOIN (SELECT DISTINCT wh_user_id, wh_video_id FROM watch_history)
      ON wh_user_id = user_id AND wh_video_id = video_id)
"""

NB_USER_PRIORS = """
SELECT *, ln(frac) AS frac_watched, CASE WHEN frac < 1 THEN ln(1 - frac) END AS frac_not
FROM (SELECT wh_user_id, count(*) AS view_count,
             count(*) / (SELECT nullif(count(*), 0) FROM videos) AS frac
      FROM watch_history WHERE wh_user_id IS NOT NULL GROUP BY wh_user_id)
"""


def _model_sql(
    smoothing=1.0,
    normalized=False,
    watched="watched",
    left_out="none",
    scored=f"FROM videos WHERE posted_on > {_SPLIT_TIMESTAMP}",
) -> str:
    def smoothed_log_probability(count: str) -> str:
        class_total = f"sum({count}) OVER same"
        denominator = (
            f"{class_total} + {smoothing * normalized} * count(feature_value) OVER same"
        )
        return f"""CASE WHEN {class_total} > 0 AND {count} + {smoothing} > 0
                   THEN ln(({count} + {smoothing})::DOUBLE / ({denominator})::DOUBLE) END"""

    return f"""
    {_PAIRS},
    counts AS (
        SELECT user_id, feature, feature_value, count(*) FILTER ({watched}) AS watched_count,
               count(*) FILTER (is_train AND NOT watched) AS unwatched_count
        FROM (SELECT user_id, is_train, watched, {FEATURE_COLUMNS} FROM pairs) GROUP BY ALL),
    conditionals AS (
        SELECT *, {smoothed_log_probability("watched_count")} AS p_watch, {smoothed_log_probability("unwatched_count")} AS p_not
        FROM counts WINDOW same AS (PARTITION BY user_id, feature)
        QUALIFY feature_value IS NOT NULL),
    priors AS (FROM ({NB_USER_PRIORS}) SEMI JOIN user_profiles ON user_id = wh_user_id),
    scores AS (
        SELECT wh_user_id, video_id AS wh_video_id, coalesce(sum(p_watch), 0) AS p_watch,
               coalesce(sum(p_not), 0) AS p_not
        FROM priors CROSS JOIN (SELECT video_id, {FEATURE_COLUMNS} {scored}) v
        LEFT JOIN conditionals c
          ON c.user_id = wh_user_id AND c.feature = v.feature
         AND c.feature_value = v.feature_value AND c.feature <> '{left_out}'
        GROUP BY ALL),
    predictions AS (
        SELECT wh_user_id, wh_video_id, watched::INT AS label, p_watch, p_not, view_count, frac,
               frac_watched, frac_not
        FROM scores JOIN priors USING (wh_user_id)
        LEFT JOIN pairs ON user_id = wh_user_id AND video_id = wh_video_id),
    margins AS (
        SELECT wh_user_id AS user_id, wh_video_id AS video_id, label = 1 AS watched,
               p_watch - p_not + frac_watched - frac_not AS margin
        FROM predictions WHERE frac < 1)
    """


def _confusion_matrix_sql(margin: str = "margin") -> str:
    return f"""
    count(*) FILTER (watched AND {margin} > 1e-9) AS tp,
    count(*) FILTER (NOT watched AND {margin} > 1e-9) AS fp,
    count(*) FILTER (watched AND {margin} <= 1e-9) AS fn,
    count(*) FILTER (NOT watched AND {margin} <= 1e-9) AS tn
    """


def _evaluation_sql(config_columns: str, **model_params) -> str:
    return f"(WITH {_model_sql(**model_params)} SELECT {config_columns}, {_confusion_matrix_sql()} FROM margins)"


_TRENDING = """
audiences AS (
    SELECT video_id, count(*) FILTER (margin > 1e-9) AS predicted,
           count(*) FILTER (watched) AS actual
    FROM margins GROUP BY video_id),
charts AS (
    SELECT video_id, predicted AS predicted_viewers,
           if(predicted > 0, rank() OVER (ORDER BY predicted DESC), NULL)::INT AS predicted_rank,
           actual AS actual_viewers,
           if(actual > 0, rank() OVER (ORDER BY actual DESC), NULL)::INT AS actual_rank,
           coalesce(predicted_rank <= 100 AND actual_rank <= 100, false) AS in_both
    FROM audiences)
"""

NB_SPLIT_SIZES = f"""
WITH {_PAIRS}
SELECT user_id, count(*) FILTER (is_train AND watched) AS train_watched,
       count(*) FILTER (is_train AND NOT watched) AS train_unwatched,
       count(*) FILTER (NOT is_train AND watched) AS test_watched,
       count(*) FILTER (NOT is_train AND NOT watched) AS test_unwatched
FROM user_profiles LEFT JOIN pairs USING (user_id) GROUP BY user_id
"""

NB_CONDITIONALS = f"WITH {_model_sql()} FROM conditionals"

NB_PREDICT_WATCH = f"WITH {_model_sql()} FROM predictions"

_METRICS = f"""
{_confusion_matrix_sql()}, (tp + tn) / nullif(count(*), 0) AS accuracy, {_PRECISION_RECALL},
(SELECT count(*) / 100 FROM charts WHERE in_both) AS trending_overlap
"""

NB_EVALUATE = f"WITH {_model_sql()}, {_TRENDING} SELECT {_METRICS} FROM margins"

NB_RUN_EXPERIMENT = f"""
WITH {_model_sql(normalized=True, watched="watched AND is_train")}, {_TRENDING}
FROM (SELECT count(*) AS prediction_rows, count(*) FILTER (frac >= 1) AS unjudged_rows,
             avg(p_watch) AS mean_p_watch, avg(p_not) AS mean_p_not FROM predictions),
     (SELECT {_METRICS} FROM margins)
"""

NB_TRENDING_VIDEOS = f"""
WITH {_model_sql()}, {_TRENDING} FROM charts WHERE predicted_rank <= 100 OR actual_rank <= 100
"""

NB_SCORE_NEW_VIDEOS = f"""
WITH {LATEST_VIDEOS},
arrivals AS (FROM winners ANTI JOIN videos USING (video_id)),
{_model_sql(scored="FROM arrivals")}
SELECT video_id, count(*) FILTER (margin > 1e-9) AS predicted_viewers
FROM arrivals LEFT JOIN margins USING (video_id) GROUP BY video_id
"""

NB_TOP_RECOMMENDATIONS = f"""
WITH {_model_sql()},
ranked AS (
    SELECT user_id, video_id, round(margin, 9) AS mark,
           row_number() OVER (PARTITION BY user_id ORDER BY mark DESC, video_id) AS place
    FROM margins WHERE NOT watched)
SELECT user_id, place::INT AS position, video_id, mark AS margin FROM ranked WHERE place <= 10
"""

NB_USER_AUC = f"""
WITH {_model_sql()},
duels AS (
    SELECT user_id, avg((1 + sign(round(seen.margin, 9) - round(other.margin, 9))) / 2) AS auc
    FROM margins seen JOIN margins other USING (user_id)
    WHERE seen.watched AND NOT other.watched GROUP BY user_id)
SELECT wh_user_id AS user_id, count(*) FILTER (margins.watched) AS watched,
       count(*) FILTER (NOT margins.watched) AS unwatched, auc
FROM priors
LEFT JOIN margins ON margins.user_id = wh_user_id
LEFT JOIN duels ON duels.user_id = wh_user_id
WHERE frac < 1 GROUP BY wh_user_id, auc
"""

NB_THRESHOLD_SWEEP = f"""
WITH {_model_sql()}
SELECT added::INT AS threshold, {_confusion_matrix_sql("margin + added")}, {_PRECISION_RECALL}
FROM generate_series(-2, 10) thresholds(added) LEFT JOIN margins ON true GROUP BY added
"""

NB_CALIBRATION = f"""
WITH {_model_sql()}
SELECT ceil(margin - 1e-9)::INT AS margin_band, count(*) AS pair_count,
       count(*) FILTER (watched) AS watched_pairs, avg(1 / (1 + exp(-margin))) AS claimed_rate,
       avg(watched::INT) AS watch_rate
FROM margins GROUP BY 1
"""

NB_METRICS_BY_SEGMENT = f"""
WITH {_model_sql()}
SELECT location, category, {_confusion_matrix_sql()}, {_PRECISION_RECALL}
FROM margins JOIN user_profiles USING (user_id) JOIN videos USING (video_id) GROUP BY 1, 2
"""

NB_SMOOTHING_SWEEP = " UNION ALL ".join(
    _evaluation_sql(
        f"{smoothing}::DOUBLE AS smoothing, {normalized} AS normalized",
        smoothing=smoothing,
        normalized=normalized,
    )
    for smoothing in (0, 0.5, 1, 10)
    for normalized in (False, True)
)

NB_LEAKAGE_COMPARISON = f"""
SELECT *, {_PRECISION_RECALL}
FROM ({_evaluation_sql("'all' AS watched_scope")}
      UNION ALL {_evaluation_sql("'train'", watched="watched AND is_train")})
"""

NB_FEATURE_ABLATION = " UNION ALL ".join(
    _evaluation_sql(f"'{feature}' AS left_out", left_out=feature)
    for feature in (
        "none",
        "country",
        "duration_bucket",
        "category",
        "max_available_resolution",
    )
)
