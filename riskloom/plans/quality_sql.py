"""DuckDB reference query for the exact data quality profile."""

from riskloom.plans.shared_sql import unpivot_application, union
from riskloom.sources.schemas import APPLICATION_TABLES

QUALITY_PROFILE = f"""
    WITH observed AS ({union(unpivot_application(table, f"'{table}' AS table_name") for table in APPLICATION_TABLES)}),
    commonest AS (
        SELECT table_name, column_name, value AS mode_number, category AS mode_text
        FROM observed WHERE value IS NOT NULL OR category IS NOT NULL GROUP BY table_name, column_name, value, category
        QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value, category) = 1
    )
    SELECT * FROM (
        SELECT table_name, column_name, count(value) + count(category) AS n_values,
            (count(*) - n_values) / count(*) AS missing_share,
            count(DISTINCT value) + count(DISTINCT category) AS n_distinct,
            min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
            quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
        FROM observed GROUP BY table_name, column_name
    ) LEFT JOIN commonest USING (table_name, column_name)"""
