"""DuckDB reference queries that define the expected output of the imputation jobs. KNN uses brute-force search."""

from riskloom.plans.preparation_sql import modes, numeric_features
from riskloom.plans.shared_sql import cells, finite_or_null
from riskloom.sources.schemas import APPLICATION_STRING_COLUMNS

IMPUTE_MEAN = f"""
    WITH means AS (
        SELECT feature, avg({finite_or_null("feature_value")}) AS mean
        FROM {numeric_features("application_train")} GROUP BY feature
    ), present AS (SELECT sk_id_curr, feature, {finite_or_null("feature_value")} AS x
    FROM {numeric_features("application_test")})
    SELECT sk_id_curr, feature, CASE WHEN mean IS NOT NULL THEN coalesce(x, mean) END AS feature_value,
        (count(mean) FILTER (x IS NULL) OVER (PARTITION BY sk_id_curr))::INT AS n_filled
    FROM present JOIN means USING (feature)"""

IMPUTE_MODE = f"""
    SELECT sk_id_curr,
        {", ".join(f"max(coalesce(value, commonest)) FILTER (column_name = '{c}') AS {c}" for c in APPLICATION_STRING_COLUMNS)},
        (count(commonest) FILTER (value IS NULL))::INT AS n_filled
    FROM ({cells("application_train", APPLICATION_STRING_COLUMNS, "sk_id_curr")})
    LEFT JOIN {modes("application_train")} USING (column_name) GROUP BY sk_id_curr"""

_SIMILARITY_COLUMNS = ["ext_source_2", "days_birth", "amt_credit"]
_DISTANCE = " + ".join(
    f"coalesce(pow((donor.{c} - seeker.{c}) / nullif(donor.{c}_std, 0), 2), 0)"
    for c in _SIMILARITY_COLUMNS
)

IMPUTE_KNN = f"""
    WITH filled AS (
        SELECT sk_id_curr, {finite_or_null("ext_source_3")} AS score,
            {", ".join(f"coalesce({finite_or_null(c)}, avg({finite_or_null(c)}) OVER ()) AS {c}" for c in _SIMILARITY_COLUMNS)}
        FROM application_train
    ), placed AS MATERIALIZED (SELECT *, {", ".join(f"stddev_pop({c}) OVER () AS {c}_std" for c in _SIMILARITY_COLUMNS)} FROM filled)
    SELECT sk_id_curr, false AS imputed, score AS ext_source_3 FROM placed WHERE score IS NOT NULL
    UNION ALL
    SELECT seeker.sk_id_curr, true, list_avg(min_by(donor.score, ({_DISTANCE}, donor.sk_id_curr), 5))
    FROM placed seeker LEFT JOIN placed donor ON donor.score IS NOT NULL
    WHERE seeker.score IS NULL GROUP BY seeker.sk_id_curr"""

IMPUTE_KNN_CATEGORY = """
    WITH aged AS (SELECT * FROM application_train WHERE isfinite(days_birth)),
    voters AS (
        SELECT seeker.sk_id_curr, donor.occupation AS vote
        FROM aged seeker JOIN aged donor
            ON seeker.income_kind IS NOT DISTINCT FROM donor.income_kind
            AND seeker.education_level IS NOT DISTINCT FROM donor.education_level
        WHERE seeker.occupation IS NULL AND donor.occupation IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY seeker.sk_id_curr ORDER BY abs(seeker.days_birth - donor.days_birth), donor.sk_id_curr
        ) <= 5
    ), winners AS (
        SELECT sk_id_curr, vote, sum(count(*)) OVER (PARTITION BY sk_id_curr) AS n FROM voters GROUP BY sk_id_curr, vote
        QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY count(*) DESC, vote) = 1
    )
    SELECT sk_id_curr, coalesce(occupation, vote) AS occupation, coalesce(n, 0)::INT AS n_donors
    FROM application_train LEFT JOIN winners USING (sk_id_curr)"""
