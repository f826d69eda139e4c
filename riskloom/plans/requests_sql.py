"""DuckDB reference queries for the request validation and profiling jobs."""

from riskloom.plans.shared_sql import parse_decimal

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so explicitly reject them outside string literals.
_IS_STRICT_OBJECT = r"""json_valid(body) AND regexp_matches(body, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')"""

# Defines the CTEs requests, objects, sent, typed (each JSON object's manifest fields), verdicts (one validation
# result per request) and valid_fields.
WITH_REQUESTS = f"""
    WITH requests AS (SELECT DISTINCT * FROM scoring_requests),
    objects AS MATERIALIZED (SELECT * FROM requests WHERE {_IS_STRICT_OBJECT}),
    sent AS MATERIALIZED (
        SELECT request_id, entry.key AS feature_name, entry.value ->> '$' AS text, {parse_decimal("text")} AS number
        FROM objects, json_each(body) entry
        QUALIFY entry.id = max(entry.id) OVER (PARTITION BY request_id, entry.key)
    ), typed AS MATERIALIZED (
        SELECT request_id, feature_no, feature_name,
            CASE WHEN feature_type LIKE 'int%' AND number = floor(number) THEN try_cast(text AS BIGINT) END
                AS long_value,
            CASE WHEN feature_type LIKE 'float%' THEN number END AS double_value,
            CASE WHEN feature_type NOT LIKE 'int%' AND feature_type NOT LIKE 'float%' THEN text END AS text_value,
            text IS NULL AS is_missing, long_value IS NULL AND double_value IS NULL AND text_value IS NULL AS is_fault
        FROM (SELECT request_id, unnest((SELECT list(m) FROM feature_manifest m), recursive := true) FROM objects)
        LEFT JOIN sent USING (request_id, feature_name)
    ), verdicts AS (
        SELECT request_id, received_at, sk_id_curr, n_missing, n_bad, first_fault,
            CASE WHEN n_bad IS NULL THEN 'malformed' WHEN first_fault IS NULL THEN 'valid' ELSE 'invalid' END AS outcome
        FROM requests LEFT JOIN (
            SELECT request_id, (count(*) FILTER (is_missing))::INT AS n_missing,
                (count(*) FILTER (is_fault AND NOT is_missing))::INT AS n_bad,
                min_by(feature_name, feature_no) FILTER (is_fault) AS first_fault
            FROM typed GROUP BY request_id
        ) USING (request_id)
    ), valid_fields AS (SELECT * FROM typed JOIN verdicts USING (request_id) WHERE outcome = 'valid')"""

VALIDATE_RECORDS = f"{WITH_REQUESTS} SELECT request_id, outcome, n_missing, n_bad, first_fault FROM verdicts"

MANIFEST_CONFORM = f"""{WITH_REQUESTS}
    SELECT request_id, feature_no, feature_name, long_value, double_value, text_value FROM valid_fields"""

REQUEST_FIELD_CENSUS = f"""{WITH_REQUESTS}
    SELECT feature_name AS field_name, bool_or(feature_no IS NOT NULL) AS in_manifest, count(request_id) AS n_present,
        (SELECT count(*) FROM objects) - n_present AS n_absent, n_present - count(text) AS n_null,
        count(number) AS n_numeric
    FROM sent FULL JOIN feature_manifest USING (feature_name) GROUP BY feature_name"""
