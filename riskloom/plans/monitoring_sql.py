"""DuckDB reference queries that define the expected output of the monitoring jobs."""

from riskloom.plans.drift_sql import drift_metrics, report
from riskloom.plans.requests_sql import WITH_REQUESTS
from riskloom.plans.scoring_sql import LATEST_MODEL_VERSION, WITH_PREDICTIONS

_WEEK = "date_trunc('week', received_at)::DATE AS week_start"

# Pair each week's values (the current sample) with a copy of the first week's values (the reference sample).
_AGAINST_FIRST_WEEK = """
    SELECT *, true AS is_current FROM weekly
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT week_start) FROM weekly)), * EXCLUDE (week_start), false
    FROM weekly WHERE week_start = (SELECT min(week_start) FROM weekly)"""

REQUEST_DRIFT_WEEKLY = f"""{WITH_REQUESTS}, weekly AS (
        SELECT {_WEEK}, feature_name AS column_name, coalesce(double_value, long_value) AS value,
            text_value AS category, text_value IS NULL AS is_number
        FROM valid_fields
    )
    SELECT week_start, column_name AS feature_name, n_ref, n_cur, test_name, score, drifted
    FROM {report(_AGAINST_FIRST_WEEK, "week_start")} WHERE week_start > (SELECT min(week_start) FROM weekly)"""

PREDICTION_DRIFT_WEEKLY = f"""{WITH_PREDICTIONS}, weekly AS (
        SELECT {_WEEK}, p_default AS value, NULL::VARCHAR AS category, true AS is_number
        FROM answers WHERE outcome = 'valid'
    )
    SELECT week_start, count(*) AS n_requests, count(*) FILTER (value > 0.5) AS n_default, avg(value) AS mean_p_default,
        wasserstein AS score, score >= 0.1 AS drifted
    FROM weekly JOIN {drift_metrics(_AGAINST_FIRST_WEEK, "week_start")} USING (week_start)
    GROUP BY week_start, wasserstein"""

MODEL_VERSION_AGREEMENT = f"""{WITH_PREDICTIONS}, pairs AS (
        SELECT earliest.p_default AS p_old, latest.p_default AS p_new,
            (p_old > 0.5)::INT AS prediction_old, (p_new > 0.5)::INT AS prediction_new
        FROM scores earliest JOIN scores latest USING (request_id)
        WHERE earliest.model_version = (SELECT min(model_version) FROM model_trees) AND latest.model_version = {LATEST_MODEL_VERSION}
    )
    SELECT prediction_old, prediction_new, count(p_old) AS n_requests, avg(p_old) AS mean_p_old,
        avg(p_new) AS mean_p_new, max(abs(p_new - p_old)) AS max_abs_change
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) expected(prediction_old, prediction_new)
    LEFT JOIN pairs USING (prediction_old, prediction_new) GROUP BY ALL"""
