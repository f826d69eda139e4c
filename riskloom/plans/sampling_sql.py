"""DuckDB reference queries for the sampling jobs."""

from riskloom.plans.shared_sql import LABELLED_APPLICATIONS, in_hash_sample


def _fold(n_folds: int, partition_clause: str = "") -> str:
    row_number = f"row_number() OVER ({partition_clause} ORDER BY md5('42:{n_folds} folds:' || sk_id_curr))"
    return (
        f"(({row_number} * {n_folds} - 1) // count(*) OVER ({partition_clause}))::INT"
    )


RANDOM_SPLIT = f"""
    SELECT sk_id_curr, CASE WHEN {in_hash_sample("0.5")} THEN 'current' ELSE 'reference' END AS side
    FROM application_train"""

STRATIFIED_SPLIT = f"""
    SELECT sk_id_curr, target,
        CASE WHEN {in_hash_sample("0.2", "PARTITION BY target")} THEN 'holdout' ELSE 'train' END AS side
    FROM {LABELLED_APPLICATIONS}"""

ASSIGN_FOLDS = f"""
    SELECT sk_id_curr, target, {_fold(10)} AS fold_plain, {_fold(5, "PARTITION BY target")} AS fold_stratified
    FROM {LABELLED_APPLICATIONS}"""

UNDERSAMPLE = f"""
    SELECT sk_id_curr, target,
        row_number() OVER (PARTITION BY target ORDER BY md5('42:balance:' || sk_id_curr))
            <= least(sum(target) OVER (), sum(1 - target) OVER ()) AS kept
    FROM ({STRATIFIED_SPLIT}) WHERE side = 'train'"""

CLASS_WEIGHTS = f"""
    SELECT sk_id_curr, target,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
    FROM {LABELLED_APPLICATIONS}"""
