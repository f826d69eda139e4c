"""Production model monitoring jobs. Only valid, deduplicated requests are counted, in the week they were received."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.decisions import prediction
from riskloom.models.catalog import ModelCatalog
from riskloom.models.request_scorer import RequestScorer
from riskloom.operators import drift
from riskloom.operators.aggregate import aggregate
from riskloom.operators.drift import DEFAULT_RULES, DriftRules
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.metrics import CONFUSION_CELLS
from riskloom.operators.populations import Populations
from riskloom.operators.reshape import complete, create_small_table
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.manifest import Manifest
from riskloom.sources.requests import (
    IS_VALID,
    REQUEST_KEY,
    deduplicate_requests,
    typed_field_expressions,
    validate,
)
from riskloom.sources.tables import read_table

_WEEK = "trunc(date(received_at), 'week') AS week_start"


def request_drift_weekly(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Test every manifest field in each week's requests for drift, using the first week as the reference."""
    manifest = Manifest.read(spark, data_dir)
    valid_df = validate(
        read_table(spark, data_dir, "scoring_requests"), manifest
    ).where(IS_VALID)
    # Field names may differ only by case or collide with a key, so use positional aliases and restore the names last.
    aliases = {
        name: f"field_{position}" for position, name in enumerate(manifest.names)
    }
    field_exprs = [
        f"{expr} AS {aliases[name]}"
        for name, expr in typed_field_expressions(manifest).items()
    ]
    typed_df = checkpoint(
        deduplicate_requests(valid_df.selectExpr(REQUEST_KEY, _WEEK, *field_exprs))
    )
    numeric_fields = manifest.names_of("double", "long")
    string_fields = manifest.names_of("text")
    weekly_populations = Populations.of_periods(
        typed_df,
        "week_start",
        list(map(aliases.get, numeric_fields)),
        list(map(aliases.get, string_fields)),
    )
    report_df = drift.report(
        replace(weekly_populations, numbers=numeric_fields, texts=string_fields), rules
    ).drop("drift_share", "dataset_drift")
    return report_df.withColumnRenamed("column_name", "feature_name")


def prediction_drift_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Report weekly predicted default counts and the drift in predicted probabilities relative to the first week.

    ``score`` is the Wasserstein distance normalised by the first week's standard deviation, regardless of sample size.
    """
    responses_df = RequestScorer.load(spark, model_dir or data_dir).answer(
        read_table(spark, data_dir, "scoring_requests")
    )
    valid_df = responses_df.where("is_valid").selectExpr(
        REQUEST_KEY, _WEEK, "p_default", "prediction"
    )
    scored_df = checkpoint(deduplicate_requests(valid_df))
    weekly_aggs = {
        "n_requests": "count(1)",
        "n_default": "sum(prediction)",
        "mean_p_default": "avg(p_default)",
    }
    distances_df = drift.compare_distributions(
        Populations.of_periods(scored_df, "week_start", ["p_default"])
    )
    drift_scores_df = distances_df.selectExpr(
        "week_start", f"{rules.in_deviations('distance')} AS score"
    )
    weekly_df = (
        aggregate(scored_df, ["week_start"], weekly_aggs)
        .join(drift_scores_df, "week_start", "left")
        .fillna(0, ["score"])
    )
    return weekly_df.selectExpr("*", f"{rules.is_far('score')} AS drifted")


def model_version_agreement(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the requests with the oldest and latest model versions, and count the predictions that change.

    Returns one row for each of the four combinations of old and new prediction.
    """
    catalog = ModelCatalog.at(spark, model_dir or data_dir)
    scorer, oldest_classifier = run_concurrently(
        spark,
        lambda: RequestScorer.load(spark, model_dir or data_dir),
        lambda: catalog.load(catalog.numbers[0]).classifier,
    )
    valid_df = validate(
        read_table(spark, data_dir, "scoring_requests"), scorer.manifest
    ).where(IS_VALID)
    request_matrix = FeatureMatrix(
        valid_df.select(REQUEST_KEY, FEATURES), scorer.manifest.names
    )
    scored_df = scorer.classifier.with_probability(
        oldest_classifier.with_probability(request_matrix, "p_old"), "p_new"
    ).rows.drop(FEATURES)
    prediction_columns = {
        "prediction_old": F.expr(prediction("p_old")),
        "prediction_new": F.expr(prediction("p_new")),
    }
    agreement_aggs = {
        "n_requests": "count(1)",
        "mean_p_old": "avg(p_old)",
        "mean_p_new": "avg(p_new)",
        "max_abs_change": "max(abs(p_new - p_old))",
    }
    all_pairs_df = create_small_table(
        spark, CONFUSION_CELLS.values(), "prediction_old int, prediction_new int"
    )
    agreement_df = aggregate(
        deduplicate_requests(scored_df).withColumns(prediction_columns),
        list(prediction_columns),
        agreement_aggs,
    )
    return complete(agreement_df, all_pairs_df, ["n_requests"])
