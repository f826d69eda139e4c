"""DuckDB reference queries for the expected output of the evaluation jobs."""

from riskloom.plans.shared_sql import (
    LABELLED_APPLICATIONS,
    cells,
    safe_divide,
    string_literals,
)

_SCORERS = ["ext_source_1", "ext_source_2", "ext_source_3"]

CONFUSION_COUNTS = """
    count(*) FILTER (target = 1 AND prediction = 1) AS tp, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 0 AND prediction = 0) AS tn"""

HARD_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"


def class_report(counts_table: str, group_by: str) -> str:
    """Build SQL for per-class metrics and their support-weighted averages from a table of confusion counts."""
    weighted_averages = (
        safe_divide(f"sum({metric} * support)", "sum(support)")
        for metric in ("precision", "recall", "f1")
    )
    return f"""(
        WITH classes AS (
            SELECT {group_by}, class_name, {safe_divide("hits", "said")} AS precision, {safe_divide("hits", "support")} AS recall,
                {safe_divide("2 * precision * recall", "precision + recall")} AS f1, support
            FROM (
                SELECT {group_by}, unnest(['0', '1']) AS class_name, unnest([tn, tp]) AS hits,
                    unnest([tn + fn, tp + fp]) AS said, unnest([tn + fp, tp + fn]) AS support
                FROM {counts_table}
            )
        )
        FROM classes UNION ALL SELECT {group_by}, 'weighted', {", ".join(weighted_averages)}, sum(support)::BIGINT
        FROM classes GROUP BY {group_by}
    )"""


_WITH_COUNTS = f"""
    WITH judged AS (
        SELECT column_name AS scorer, target, value AS score, (value < 0.5)::INT AS prediction
        FROM ({cells(LABELLED_APPLICATIONS, _SCORERS, "target")}) WHERE isfinite(value)
    ), counts AS (
        SELECT scorer, {CONFUSION_COUNTS}
        FROM (SELECT unnest([{string_literals(_SCORERS)}]) AS scorer) LEFT JOIN judged USING (scorer) GROUP BY scorer
    )"""

CONFUSION_MATRIX = f"""{_WITH_COUNTS}
    SELECT *, {safe_divide("n_rows", "sum(n_rows) OVER (PARTITION BY scorer, target)")} AS share_of_target FROM (
        SELECT scorer, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS prediction,
            unnest([tn, fp, fn, tp]) AS n_rows
        FROM counts
    )"""

CLASSIFICATION_REPORT = (
    f"{_WITH_COUNTS} SELECT * FROM {class_report('counts', 'scorer')}"
)

FBETA_SCORE = f"""{_WITH_COUNTS}
    SELECT *, {safe_divide("(1 + beta * beta) * tp", "(1 + beta * beta) * tp + beta * beta * fn + fp")} AS fbeta
    FROM (SELECT scorer, unnest([0.5, 0.7, 2])::DOUBLE AS beta, tp, fp, fn FROM counts)"""

ROC_AUC = f"""{_WITH_COUNTS}
    SELECT scorer, tp + fn AS n_default, tn + fp AS n_repaid, auc_score, {HARD_AUC} AS auc_hard
    FROM counts LEFT JOIN (
        SELECT scorer, avg((sign(repaid.score - defaulted.score) + 1) / 2) AS auc_score
        FROM judged defaulted JOIN judged repaid USING (scorer)
        WHERE defaulted.target = 1 AND repaid.target = 0 GROUP BY scorer
    ) USING (scorer)"""

BUSINESS_COST = f"""{_WITH_COUNTS}
    SELECT scorer, tp + fp + fn + tn AS n_rows, fn, fp, 10 * fn + fp AS cost, cost / nullif(n_rows, 0) AS cost_per_row,
        10 * (tp + fn) AS cost_grant_all, tn + fp AS cost_refuse_all
    FROM counts"""

COST_THRESHOLD = f"""{_WITH_COUNTS}, candidates AS (
        SELECT DISTINCT scorer, score AS cut_off, sum(target) OVER rising AS caught,
            sum(1 - target) OVER rising AS wronged
        FROM judged WINDOW rising AS (PARTITION BY scorer ORDER BY score)
        UNION ALL SELECT scorer, NULL, 0, 0 FROM counts
    ), priced AS (
        SELECT scorer, cut_off, caught::BIGINT AS tp, wronged::BIGINT AS fp,
            (counts.tp + counts.fn - caught)::BIGINT AS fn,
            (counts.tn + counts.fp - wronged)::BIGINT AS tn
        FROM candidates JOIN counts USING (scorer)
    )
    SELECT *, 10 * fn + fp AS cost
    FROM priced QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY cost, tp + fp) = 1"""
