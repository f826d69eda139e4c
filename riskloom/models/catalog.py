"""Look up stored models by version or ID across storage formats.

Models are either saved by this library's training jobs or provided as tables: ``model_trees`` holds forest versions
without preprocessing, and the four ``saved_*`` tables hold models of any type along with their preprocessing.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from riskloom.features.applications import LABEL_ENCODED_COLUMNS
from riskloom.features.model_inputs import MatrixInputs
from riskloom.models.classifiers import LinearClassifier, ModelError
from riskloom.models.forest import Forest, from_counts
from riskloom.models.scoring_model import ScoringModel, list_model_folders
from riskloom.operators.scaling import Scaler
from riskloom.runtime import collect_bounded, map_concurrently
from riskloom.sources.schemas import SAVED_MODEL_TABLES
from riskloom.sources.tables import Tables, has_table, read_table, read_tables

MAX_VERSIONS = 1_000
MAX_MODEL_ROWS = 1_000_000


@dataclass(frozen=True)
class ModelCatalog:
    """A non-empty catalog of lazily loaded models."""

    loaders: Mapping[int, Callable[[], ScoringModel]]

    def __post_init__(self) -> None:
        if not self.loaders:
            raise ModelError("There is no stored model")

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Build a catalog of the models saved by training jobs, falling back to the ``model_trees`` table."""
        if not has_table(spark, location, "model_trees") or list_model_folders(
            spark, location
        ):
            return cls.with_preprocessing(spark, location)
        model_trees = read_table(spark, location, "model_trees")
        return cls(
            {
                version: partial(_load_forest_model, model_trees, version)
                for version in list_model_versions(model_trees)
            }
        )

    @classmethod
    def with_preprocessing(cls, spark: SparkSession, location: str) -> Self:
        """Build a catalog of the models saved by training jobs, falling back to the ``saved_*`` tables."""
        folders = list_model_folders(spark, location)
        if folders or not has_table(spark, location, "saved_models"):
            return cls(
                {
                    version: partial(ScoringModel.load, spark, folder)
                    for version, folder in folders.items()
                }
            )
        tables = read_tables(spark, location, SAVED_MODEL_TABLES)
        models = collect_bounded(tables["saved_models"], MAX_VERSIONS, "saved models")
        return cls(
            {
                model.model_id: partial(_load_saved_model, tables, model)
                for model in models
            }
        )

    @property
    def numbers(self) -> list[int]:
        """The model versions or IDs in ascending order. The last one is the active model."""
        return sorted(self.loaders)

    def load(self, version: int | None = None) -> ScoringModel:
        """Load the given model version, defaulting to the latest."""
        if version is not None and version not in self.loaders:
            raise ModelError(f"There is no stored model with version {version}")
        return self.loaders[self.numbers[-1] if version is None else version]()

    def load_all(self, spark: SparkSession) -> dict[int, ScoringModel]:
        """Load all models concurrently and return them keyed by version, oldest first."""
        return dict(zip(self.numbers, map_concurrently(spark, self.load, self.numbers)))


def list_model_versions(df: DataFrame) -> list[int]:
    """Return the distinct ``model_version`` values in ascending order. Raise ``ModelError`` if there are none."""
    version_rows = collect_bounded(
        df.select("model_version").distinct(), MAX_VERSIONS, "model versions"
    )
    if not version_rows:
        raise ModelError("There is no stored model")
    return sorted(row.model_version for row in version_rows)


def _load_forest_model(model_trees: DataFrame, version: int) -> ScoringModel:
    return ScoringModel(
        None, Forest.of(from_counts(model_trees.where(col("model_version") == version)))
    )


def _load_saved_model(tables: Tables, model: Row) -> ScoringModel:
    model_tables = {
        name: df.where(col("model_id") == model.model_id) for name, df in tables.items()
    }
    features = collect_bounded(
        model_tables["saved_features"], MAX_MODEL_ROWS, "features of a model"
    )
    categories = collect_bounded(
        model_tables["saved_categories"], MAX_MODEL_ROWS, "categories of a model"
    )
    if not features or not categories:
        raise ModelError(f"Model {model.model_id} was saved without its preprocessing")
    features.sort(key=lambda feature: feature.feature_no)
    scaler = Scaler(
        *(
            [feature[column] for feature in features]
            for column in ("feature_name", "mean", "std")
        )
    )
    inputs = _load_saved_inputs(categories, scaler)

    trees_df = model_tables["saved_trees"].select("tree_id", "nodes")
    match model.model_kind:
        case "logistic":
            coefficients = {
                feature.feature_name: feature.coefficient for feature in features
            }
            return ScoringModel(inputs, LinearClassifier(coefficients, model.intercept))
        case "boosted":
            return ScoringModel(
                inputs,
                Forest.of(
                    trees_df, scaler.names, boosted=True, intercept=model.intercept
                ),
            )
        case "forest":
            return ScoringModel(inputs, Forest.of(trees_df, scaler.names))
    raise ModelError(
        f"Model {model.model_id} is of the unknown kind {model.model_kind}"
    )


def _load_saved_inputs(categories: Sequence[Row], scaler: Scaler) -> MatrixInputs:
    vocabularies, codes = {}, {}
    for row in sorted(categories, key=lambda row: row.code):
        group = row.table_name
        if group == "application_train":
            group = (
                "application_codes"
                if row.column_name in LABEL_ENCODED_COLUMNS
                else "application_indicators"
            )
        vocabularies.setdefault(group, {}).setdefault(row.column_name, []).append(
            row.category
        )
        if group == "application_codes":
            codes.setdefault(row.column_name, []).append(row.code)
    return MatrixInputs(vocabularies, scaler, codes)
