"""Jobs that score applications and requests with saved models.

``model_dir`` is the output directory of any training job, or of one of its runs. It defaults to ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.features.applicant_matrix import compute_matrix
from riskloom.features.applications import IS_LABELLED, IS_NEW
from riskloom.features.model_inputs import FormInputs, MatrixInputs, prepare
from riskloom.functions.decisions import decision_columns
from riskloom.models.catalog import ModelCatalog
from riskloom.models.examples import TrainingSet
from riskloom.models.linear_learners import Logistic
from riskloom.models.request_scorer import (
    RequestScorer,
    validate_requests,
    decisions,
    quarantine,
)
from riskloom.models.scoring_model import ScoringModel
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.metrics import confusion_counts, compute_run_metrics
from riskloom.operators.reshape import union_with_label, union_all
from riskloom.operators.scaling import Scaler
from riskloom.plans.training import FAMILIES
from riskloom.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    ensure_min_partitions,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.manifest import Manifest
from riskloom.sources.requests import deduplicate_requests
from riskloom.sources.schemas import APPLICANT_KEY, LABEL_COLUMN
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, read_tables

APPLICATION_MODEL = Logistic(c=0.01, balanced=True)


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate and score JSON requests, writing results to ``decisions`` and rejected requests to ``quarantine``.

    Fails before scoring if there is no model, or if it requires a field missing from the manifest. Returns one
    decision per input row, including redelivered requests.
    """
    store = Store.open(spark, output)
    scorer = RequestScorer.load(spark, model_dir or data_dir)
    scored_df = checkpoint(
        scorer.answer(read_table(spark, data_dir, "scoring_requests"))
    )
    decisions_df, _ = run_concurrently(
        spark,
        lambda: store.write_table("decisions", decisions(scored_df)),
        lambda: store.write_table("quarantine", quarantine(scored_df)),
    )
    return decisions_df


def score_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all new applications from the raw tables with the latest saved model.

    Overwrites that model version's decisions in ``decisions/model_version_<n>``.
    """
    catalog = ModelCatalog.at(spark, model_dir or data_dir)
    model = catalog.load()
    version = catalog.numbers[-1]
    scores = model.classifier.score(
        *_prepare_model_inputs(spark, data_dir, [model], labelled=False)
    )
    decisions_df = scores.selectExpr(
        APPLICANT_KEY, f"{version} AS model_version", *decision_columns()
    )
    return (
        Store.open(spark, output)
        .at("decisions")
        .write_table(f"model_version_{version}", decisions_df)
    )


def stored_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate every saved model on labelled applicants and upsert the results into ``model_metrics`` by version."""
    models = ModelCatalog.at(spark, model_dir or data_dir).load_all(spark)

    def evaluate_model(version: int, matrix: FeatureMatrix) -> DataFrame:
        counts = confusion_counts(
            models[version].classifier.score(matrix), LABEL_COLUMN, "prediction"
        )
        return counts.select(lit(version).alias("model_version"), "*")

    matrices = _prepare_model_inputs(
        spark, data_dir, list(models.values()), labelled=True
    )
    metrics = checkpoint(
        compute_run_metrics(union_all(map(evaluate_model, models, matrices)))
    )
    KeyedTable(Store.open(spark, output), "model_metrics", ["model_version"]).upsert(
        metrics
    )
    return metrics


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all new applications with every saved model, each using its own label encodings, vocabularies and scaler.

    Nothing is fitted and no training applications are read. Overwrites each model's decisions in
    ``decisions/model_id_<n>``. Returns one row per applicant and model.
    """
    store = Store.open(spark, output).at("decisions")
    models = ModelCatalog.with_preprocessing(spark, model_dir or data_dir).load_all(
        spark
    )
    matrices = dict(
        zip(
            models,
            prepare(spark, data_dir, [model.inputs for model in models.values()]),
        )
    )

    def score_and_write(model_id: int) -> DataFrame:
        scores = models[model_id].classifier.score(matrices[model_id])
        decisions_df = scores.selectExpr(
            APPLICANT_KEY, f"{model_id}L AS model_id", *decision_columns()
        )
        return store.write_table(f"model_id_{model_id}", decisions_df)

    return union_all(map_concurrently(spark, score_and_write, models))


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    learner: Logistic = APPLICATION_MODEL,
) -> DataFrame:
    """Fit a model on all labelled applications, save it, and score new applications with the reloaded model.

    ``p_fitted`` is the probability before saving, so a release can verify that the save/load round trip is lossless.
    """
    store = Store.open(spark, output)
    labelled_df = read_table(spark, data_dir, "application_train").where(IS_LABELLED)
    inputs = FormInputs.fit(ensure_min_partitions(labelled_df))
    fitted_model = ScoringModel(
        inputs, learner.fit(TrainingSet.of(inputs.of_applications(labelled_df)))
    )
    loaded_model = ScoringModel.load(
        spark, fitted_model.save(store.run(store.next_run_id()))
    )
    fitted_scores = fitted_model.score_new_applications(spark, data_dir).selectExpr(
        APPLICANT_KEY, "p_default AS p_fitted"
    )
    loaded_scores = loaded_model.score_new_applications(spark, data_dir)
    return fitted_scores.join(loaded_scores.hint("merge"), APPLICANT_KEY).selectExpr(
        APPLICANT_KEY, "p_fitted", *decision_columns()
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train each model family on the manifest's float fields, then save it, reload it and score the requests.

    Training uses all labelled applicants, and fields missing from the matrix default to 0. Each family is saved to
    ``models/<family>`` and its results to ``decisions/<family>``. Requests are parsed once, and rejected requests
    are written to ``quarantine``. Returns one row per family and request.
    """
    store = Store.open(spark, output)
    manifest = Manifest.read(spark, data_dir)
    features = manifest.names_of("double")

    def prepare_training_data() -> tuple[MatrixInputs, TrainingSet]:
        matrix, vocabularies = compute_matrix(
            read_tables(spark, data_dir), only=features, packed=True
        )
        scaler = Scaler.fit(matrix).select(features)
        return MatrixInputs(vocabularies, scaler), TrainingSet.of(
            scaler.transform(matrix)
        )

    def prepare_requests() -> DataFrame:
        requests = checkpoint(
            deduplicate_requests(
                validate_requests(
                    read_table(spark, data_dir, "scoring_requests"), manifest
                )
            )
        )
        store.write_table("quarantine", quarantine(requests))
        return requests

    def train_and_score(family: str) -> DataFrame:
        model_store = store.at(f"models/{family}")
        ScoringModel(inputs, FAMILIES[family].fit(training_set)).save(model_store)
        model_store.write_table("feature_manifest", manifest.to_table(spark))
        scored_df = RequestScorer.load(spark, model_store.location).answer_checked(
            validated_df
        )
        return store.at("decisions").write_table(family, decisions(scored_df))

    (inputs, training_set), validated_df = run_concurrently(
        spark, prepare_training_data, prepare_requests
    )
    return union_with_label(
        dict(zip(FAMILIES, map_concurrently(spark, train_and_score, FAMILIES))), "model"
    )


def _prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[ScoringModel],
    *,
    labelled: bool,
) -> list[FeatureMatrix]:
    """Build a feature matrix for each model using its own preprocessing.

    Forests in ``model_trees`` have no saved preprocessing. Their features are standardised with statistics from all
    labelled applicants, and features missing from the data default to 0.
    """
    if all(model.inputs for model in models):
        return prepare(
            spark, data_dir, [model.inputs for model in models], labelled=labelled
        )
    features = sorted({name for model in models for name in model.classifier.features})
    row_filter = IS_LABELLED if labelled else IS_NEW
    matrix, _ = compute_matrix(
        read_tables(spark, data_dir), f"{IS_LABELLED} OR {row_filter}", only=features
    )
    return [
        Scaler.fit(matrix.where(IS_LABELLED))
        .select(features)
        .transform(matrix.where(row_filter))
    ] * len(models)
