"""DuckDB reference query for the expected output of the impurity importance job."""

from riskloom.plans.scoring_sql import NODES

MODEL_IMPORTANCE = f"""
    WITH impure AS (SELECT *, 2 * n_default * (n_rows - n_default) / n_rows AS impurity FROM {NODES}),
    gains AS (
        SELECT parent.model_version, parent.tree_id, parent.feature_name,
            parent.impurity - low.impurity - high.impurity AS gain,
                sum(gain) OVER (PARTITION BY parent.tree_id) AS total
        FROM impure parent
        JOIN impure low ON low.tree_id = parent.tree_id AND low.node = parent.left_node
        JOIN impure high ON high.tree_id = parent.tree_id AND high.node = parent.right_node
    ), shares AS (
        SELECT model_version, feature_name,
            gain / total / count(DISTINCT tree_id) OVER (PARTITION BY model_version) AS share
        FROM gains WHERE total > 0
    ), expected AS (
        SELECT DISTINCT model_version,
            unnest((SELECT list(feature_name) FROM feature_manifest WHERE feature_type LIKE 'float%')) AS feature_name
        FROM model_trees
    )
    SELECT *, (row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, feature_name))::INT
        AS feature_rank
    FROM (
        SELECT model_version, feature_name, coalesce(sum(share), 0) AS importance
        FROM expected LEFT JOIN shares USING (model_version, feature_name) GROUP BY ALL
    )"""
