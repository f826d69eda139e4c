"""Model explainability jobs: feature importance and per-prediction attributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.features.model_inputs import prepare, split_form
from riskloom.functions.decisions import prediction
from riskloom.models.catalog import ModelCatalog, list_model_versions
from riskloom.models.examples import TrainingSet
from riskloom.models.explain import (
    linear_importance,
    main_reasons,
    shapley_importance,
    shapley_means,
)
from riskloom.models.forest import impurity_importance
from riskloom.models.linear_learners import Logistic
from riskloom.models.request_scorer import RequestScorer
from riskloom.models.runs import write_ranking
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.ordering import rank_features
from riskloom.operators.reshape import union_all
from riskloom.plans.training import BASELINE
from riskloom.runtime import checkpoint, map_concurrently
from riskloom.sources.manifest import Manifest
from riskloom.sources.requests import (
    IS_VALID,
    REQUEST_KEY,
    deduplicate_requests,
    validate,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table


def model_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the manifest's float fields by their decrease in impurity, for each stored forest.

    Each ranking is also exported to ``feature_importances/model_version_<n>``.
    """
    store = Store.open(spark, output).at("feature_importances")
    model_trees_df = read_table(spark, data_dir, "model_trees")
    rankings_df = checkpoint(
        impurity_importance(
            model_trees_df, Manifest.read(spark, data_dir).names_of("double")
        )
    )

    def export_ranking(version: int) -> None:
        write_ranking(
            store,
            f"model_version_{version}",
            rankings_df.where(col("model_version") == version),
        )

    map_concurrently(spark, export_ranking, list_model_versions(rankings_df))
    return rankings_df


def shap_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the manifest's float fields by their mean absolute Shapley value over all valid requests.

    Unlike impurity importance, this measures each feature's effect on the latest model's predictions for live data.
    The ranking is also exported to ``shap_importances``.
    """
    scorer = RequestScorer.load(spark, model_dir or data_dir)
    ranking_df = checkpoint(
        shapley_importance(
            scorer.classifier,
            _load_valid_request_features(spark, data_dir, scorer.manifest),
        )
    )
    write_ranking(
        Store.open(spark, output), "shap_importances", ranking_df, "shap_importance"
    )
    return ranking_df


def saved_model_shap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the features of every saved model by their mean absolute Shapley value over all new applicants.

    Values are probabilities for a forest and log odds for other model families. Ranking uses 9 decimal places so that
    floating-point noise does not affect the order. Each ranking is also exported to ``shap_importances/model_id_<n>``.
    """
    store = Store.open(spark, output).at("shap_importances")
    models = ModelCatalog.with_preprocessing(spark, model_dir or data_dir).load_all(
        spark
    )
    inputs = dict(
        zip(
            models,
            prepare(spark, data_dir, [model.inputs for model in models.values()]),
        )
    )

    def explain_model(model_id: int) -> DataFrame:
        classifier = models[model_id].classifier
        mean_shap_df = shapley_means(classifier, inputs[model_id]).select(
            lit(model_id).cast("long").alias("model_id"),
            "*",
            lit(classifier.base_value).alias("base_value"),
            F.round("importance", 9).alias("rounded"),
        )
        ranking_df = checkpoint(
            rank_features(mean_shap_df, "feature_name", "rounded").drop("rounded")
        )
        write_ranking(store, f"model_id_{model_id}", ranking_df, "shap_importance")
        return ranking_df

    return union_all(map_concurrently(spark, explain_model, models))


def decision_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    n_reasons: int = 3,
) -> DataFrame:
    """Return the refusal reasons for each predicted default: the features that increased its probability most.

    ``base_value`` and the exact Shapley ``attribution`` of all features sum to ``p_default`` for a forest, and to
    its log odds for other model families.
    """
    scorer = RequestScorer.load(spark, model_dir or data_dir)
    requests = _load_valid_request_features(spark, data_dir, scorer.manifest)
    refused_requests = scorer.classifier.with_probability(requests).where(
        f"{prediction()} = 1"
    )
    reasons_df = main_reasons(
        scorer.classifier, refused_requests, [REQUEST_KEY, "p_default"], n_reasons
    )
    base_value = lit(scorer.classifier.base_value).alias("base_value")
    return reasons_df.select(
        *reasons_df.drop("p_default").columns, base_value, "p_default"
    )


def linear_attribution(
    spark: SparkSession, data_dir: str, *, learner: Logistic = BASELINE
) -> DataFrame:
    """Rank the baseline logistic model's features by mean absolute log-odds contribution on the holdout set."""
    split = split_form(spark, data_dir)
    return linear_importance(
        learner.fit(TrainingSet.of(split.training)).coefficients,
        split.training,
        split.holdout,
    )


def _load_valid_request_features(
    spark: SparkSession, data_dir: str, manifest: Manifest
) -> FeatureMatrix:
    """Load and deduplicate the valid requests and return their float features."""
    valid_df = validate(
        read_table(spark, data_dir, "scoring_requests"), manifest
    ).where(IS_VALID)
    matrix = FeatureMatrix(
        deduplicate_requests(valid_df.select(REQUEST_KEY, FEATURES)), manifest.names
    )
    return matrix.select(manifest.names_of("double"))
