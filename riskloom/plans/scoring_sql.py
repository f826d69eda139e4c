"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.evaluation_sql import CONFUSION_COUNTS, HARD_AUC, class_report
from riskloom.plans.features_sql import TWO_LEVEL_ROLLUP, WITH_MATRIX
from riskloom.plans.preparation_sql import WITH_STANDARDISED
from riskloom.plans.requests_sql import WITH_REQUESTS
from riskloom.plans.shared_sql import (
    DECISION_COLUMNS,
    VALID_APPLICATIONS,
    cells,
    clip_to_bounds,
    safe_divide,
    union,
)

LATEST_MODEL_VERSION = "(SELECT max(model_version) FROM model_trees)"

NODES = """(
    SELECT tree_id, model_version, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees
)"""


def forest_scores(features: str, key: str) -> str:
    """Return SQL for each forest version's ``p_default`` per key.

    ``features`` must have the key, ``feature`` and ``feature_value`` columns. Missing features default to 0.
    """
    return f"""(
        WITH RECURSIVE given AS MATERIALIZED (SELECT {key} AS id, feature, feature_value FROM {features}),
        all_nodes AS MATERIALIZED {NODES},
        walk AS (
            SELECT id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
            FROM (SELECT DISTINCT id FROM given)
            UNION ALL
            SELECT walk.id, tree_id,
                CASE WHEN coalesce(feature_value, 0) <= threshold THEN left_node ELSE right_node END
            FROM walk JOIN (SELECT * FROM all_nodes WHERE feature_name IS NOT NULL) USING (tree_id, node)
            LEFT JOIN given ON given.id = walk.id AND given.feature = feature_name
        )
        SELECT id AS {key}, model_version, avg(n_default / n_rows) AS p_default
        FROM walk JOIN all_nodes USING (tree_id, node) WHERE feature_name IS NULL GROUP BY ALL
    )"""


_REQUEST_FEATURES = "(SELECT request_id, feature_name AS feature, double_value AS feature_value FROM valid_fields)"

# Adds two CTEs: scores (per valid request and model version) and answers (all requests with the latest model's score).
WITH_PREDICTIONS = f"""{WITH_REQUESTS}, scores AS MATERIALIZED {forest_scores(_REQUEST_FEATURES, "request_id")},
    answers AS (SELECT * FROM verdicts LEFT JOIN (SELECT * FROM scores WHERE model_version = {LATEST_MODEL_VERSION})
        USING (request_id))"""

SCORE_BATCH = f"""{WITH_PREDICTIONS}
    SELECT request_id, outcome = 'valid' AS is_valid, {DECISION_COLUMNS}
    FROM scoring_requests JOIN answers USING (request_id)"""

SCORE_APPLICANTS = f"""{WITH_STANDARDISED}
    SELECT sk_id_curr, model_version, {DECISION_COLUMNS}
    FROM {forest_scores("standardised WHERE origin = 'test'", "sk_id_curr")} WHERE model_version = {LATEST_MODEL_VERSION}"""

STORED_MODEL_EVALUATION = f"""{WITH_STANDARDISED}, counts AS MATERIALIZED (
        SELECT model_version, {CONFUSION_COUNTS} FROM (
            SELECT *, (p_default > 0.5)::INT AS prediction
            FROM {forest_scores("standardised WHERE target IN (0, 1)", "sk_id_curr")}
            JOIN application_train USING (sk_id_curr)
        ) GROUP BY model_version
    )
    SELECT counts.*, support, precision AS precision_weighted, recall AS recall_weighted, f1 AS f1_weighted,
        {safe_divide("5 * tp", "5 * tp + 4 * fn + fp")} AS f2, {HARD_AUC} AS auc_hard
    FROM counts JOIN {class_report("counts", "model_version")} USING (model_version) WHERE class_name = 'weighted'"""

_LABEL_ENCODED_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]

# Applicants and LIKE patterns for the features that default to 0 when a category is no longer present in the data.
_ABSENT_CATEGORY_PATTERNS = union(
    [
        f"SELECT sk_id_curr, 'buro_status_%' AS pattern FROM ({TWO_LEVEL_ROLLUP})",
        "SELECT sk_id_curr, 'buro_credit_%' FROM bureau",
        "SELECT sk_id_curr, 'prev_%' FROM previous_application",
        "SELECT sk_id_curr, 'pos_%' FROM pos_cash_balance",
        "SELECT sk_id_curr, 'cc_%_' || unnest(['min', 'max', 'mean', 'sum']) FROM credit_card_balance",
        "SELECT sk_id_curr, 'cc_%_var' FROM credit_card_balance GROUP BY sk_id_curr HAVING count(*) > 1",
        """SELECT sk_id_curr, unnest((SELECT list(DISTINCT column_name || '_%') FROM saved_categories
            WHERE table_name = 'application_train')) FROM application_test""",
    ]
)

SCORE_WITH_MODEL = f"""{WITH_MATRIX}, unscaled AS (
        SELECT wanted.*,
            CASE WHEN form.column_name IS NOT NULL THEN coalesce(code, -1)
                WHEN built.feature IS NOT NULL THEN feature_value
                WHEN EXISTS (FROM ({_ABSENT_CATEGORY_PATTERNS}) v WHERE v.sk_id_curr = wanted.sk_id_curr AND feature_name LIKE pattern)
                THEN 0 END AS raw
        FROM (SELECT sk_id_curr, unnest((SELECT list(f) FROM saved_features f), recursive := true)
            FROM {VALID_APPLICATIONS} WHERE origin = 'test') wanted
        LEFT JOIN all_features built
            ON origin = 'test' AND built.sk_id_curr = wanted.sk_id_curr AND built.feature = feature_name
        LEFT JOIN ({cells("application_test", _LABEL_ENCODED_COLUMNS, "sk_id_curr")}) form
            ON form.sk_id_curr = wanted.sk_id_curr AND form.column_name = feature_name
        LEFT JOIN saved_categories known
            ON known.model_id = wanted.model_id AND known.column_name = form.column_name AND category = form.value
    ), given AS MATERIALIZED (SELECT *, coalesce(({clip_to_bounds("raw")} - mean) / nullif(std, 0), 0) AS z FROM unscaled),
    leaves AS (
        WITH RECURSIVE nodes AS MATERIALIZED (
            SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
            FROM saved_trees
        ), walk AS (
            SELECT DISTINCT sk_id_curr, tree_id, 0 AS node FROM given JOIN saved_trees USING (model_id)
            UNION ALL
            SELECT sk_id_curr, tree_id, CASE WHEN z <= threshold THEN left_node ELSE right_node END
            FROM walk JOIN nodes USING (tree_id, node) JOIN given USING (sk_id_curr, model_id, feature_name)
        )
        SELECT sk_id_curr, model_id, avg(leaf_value) AS mean_leaf, sum(leaf_value) AS sum_leaf
        FROM walk JOIN nodes USING (tree_id, node) GROUP BY ALL
    )
    SELECT sk_id_curr, model_id, {DECISION_COLUMNS} FROM (
        SELECT sk_id_curr, model_id, CASE WHEN model_kind = 'forest' THEN mean_leaf
            ELSE 1 / (1 + exp(-intercept - coalesce(sum_leaf, margin))) END AS p_default
        FROM (SELECT sk_id_curr, model_id, sum(coefficient * z) AS margin FROM given GROUP BY ALL)
        LEFT JOIN leaves USING (sk_id_curr, model_id) JOIN saved_models USING (model_id)
    )"""
