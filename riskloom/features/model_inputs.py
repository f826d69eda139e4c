"""Preprocessing for application-form and feature-matrix model inputs, fitted with the holdout set excluded."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant_matrix import (
    Vocabularies,
    build_matrix,
    load_labelled_matrix,
    merge_vocabularies,
)
from riskloom.features.applications import IS_LABELLED, IS_NEW
from riskloom.functions import sql
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.preparation import TablePreprocessor
from riskloom.operators.sampling import SEED, in_sample
from riskloom.operators.scaling import Scaler
from riskloom.runtime import ensure_min_partitions
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    HISTORY_TABLES,
    LABEL_COLUMN,
)
from riskloom.sources.tables import read_table, read_tables

HOLDOUT_FRACTION = 0.2


@dataclass(frozen=True)
class FormInputs:
    """Application-only model inputs: standardised numeric columns and one-hot encoded categorical columns."""

    kind: ClassVar[str] = "form"

    preparation: TablePreprocessor

    @classmethod
    def fit(cls, applications: DataFrame) -> Self:
        """Fit the preprocessor on the given applications."""
        return cls(
            TablePreprocessor.fit(
                applications, APPLICATION_NUMERIC_COLUMNS, APPLICATION_STRING_COLUMNS
            )
        )

    def of_applications(self, applications: DataFrame) -> FeatureMatrix:
        """Transform applications into model features, keeping the applicant key and the label if present."""
        passthrough = [
            column
            for column in (APPLICANT_KEY, LABEL_COLUMN)
            if column in applications.columns
        ]
        return self.preparation.transform(
            ensure_min_partitions(applications), passthrough
        )

    def to_document(self) -> dict:
        """Serialize the fitted state to a JSON-compatible dict."""
        return self.preparation.to_document()

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Restore the fitted state from the output of ``to_document``."""
        return cls(TablePreprocessor.from_document(document))


@dataclass(frozen=True)
class MatrixInputs:
    """Model inputs from the standardised applicant matrix.

    Label encoding uses each category's vocabulary index, unless ``codes`` overrides the values for that column.
    """

    kind: ClassVar[str] = "matrix"

    vocabularies: Vocabularies
    scaler: Scaler
    codes: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def of_matrix(
        self, matrix: FeatureMatrix, source_vocabularies: Vocabularies
    ) -> FeatureMatrix:
        """Re-encode and scale a matrix built with this model's vocabularies or a superset of them."""
        model_vocabulary = self.vocabularies.get("application_codes", {})
        recoded = []
        for column, categories in source_vocabularies["application_codes"].items():
            if column in matrix.names:
                codes = dict(
                    zip(
                        model_vocabulary.get(column, []),
                        self.codes.get(column) or count(),
                    )
                )
                code_lookup = sql.numbers(
                    [-1, *(codes.get(category, -1) for category in categories)]
                )
                recoded.append(f"{code_lookup}[int({FEATURES}[{len(recoded)}]) + 1]")
        # Label-encoded columns always come first in the matrix.
        features = f"{sql.array(recoded, 'double')} || slice({FEATURES}, {len(recoded) + 1}, {len(matrix.names)})"
        return self.scaler.transform(matrix.with_features(features, matrix.names))

    def to_document(self) -> dict:
        """Serialize the fitted state to a JSON-compatible dict."""
        return {
            "vocabularies": self.vocabularies,
            "scaler": self.scaler.to_document(),
            "codes": self.codes,
        }

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Restore the fitted state from the output of ``to_document``."""
        return cls(
            document["vocabularies"],
            Scaler.from_document(document["scaler"]),
            document.get("codes", {}),
        )


ModelInputs = FormInputs | MatrixInputs


def prepare(
    spark: SparkSession,
    data_dir: str,
    all_inputs: Sequence[ModelInputs],
    *,
    labelled: bool = False,
) -> list[FeatureMatrix]:
    """Build a feature matrix per model from the new applications, or the labelled ones if ``labelled`` is set.

    Nothing is refitted. History tables are aggregated once, for the union of the features the models require.
    """
    name, condition = (
        ("application_train", IS_LABELLED) if labelled else ("application_test", IS_NEW)
    )
    applications = read_table(spark, data_dir, name)
    if matrix_inputs := [
        inputs for inputs in all_inputs if isinstance(inputs, MatrixInputs)
    ]:
        tables = {name: applications, **read_tables(spark, data_dir, HISTORY_TABLES)}
        vocabularies = merge_vocabularies(
            [inputs.vocabularies for inputs in matrix_inputs]
        )
        required_features = {
            feature for inputs in matrix_inputs for feature in inputs.scaler.kept
        }
        matrix = build_matrix(
            tables, vocabularies, condition, required_features
        ).materialize()
    selected_df = applications.where(IS_LABELLED) if labelled else applications
    return [
        (
            inputs.of_matrix(matrix, vocabularies)
            if isinstance(inputs, MatrixInputs)
            else inputs.of_applications(selected_df)
        )
        for inputs in all_inputs
    ]


class HoldoutSplit(NamedTuple):
    """Preprocessed training and holdout sets, with the preprocessing state fitted on the training set."""

    inputs: ModelInputs
    training: FeatureMatrix
    holdout: FeatureMatrix


def split_form(spark: SparkSession, data_dir: str, seed: int = SEED) -> HoldoutSplit:
    """Create a stratified 80/20 train/holdout split of the labelled applications and preprocess both sets."""
    labelled = read_table(spark, data_dir, "application_train").where(IS_LABELLED)
    is_holdout = in_sample(
        labelled, APPLICANT_KEY, HOLDOUT_FRACTION, label=LABEL_COLUMN, seed=seed
    )
    training = labelled.where(~is_holdout)
    holdout = labelled.where(is_holdout)
    inputs = FormInputs.fit(ensure_min_partitions(training))
    return HoldoutSplit(
        inputs, inputs.of_applications(training), inputs.of_applications(holdout)
    )


def train_holdout_split(
    matrix: FeatureMatrix, seed: int = SEED
) -> tuple[FeatureMatrix, FeatureMatrix]:
    """Return a stratified 80/20 train/holdout split of a labelled matrix."""
    is_holdout = in_sample(
        matrix.keys(), APPLICANT_KEY, HOLDOUT_FRACTION, label=LABEL_COLUMN, seed=seed
    )
    return matrix.where(~is_holdout), matrix.where(is_holdout)


def split_matrix(spark: SparkSession, data_dir: str, seed: int = SEED) -> HoldoutSplit:
    """Create a stratified 80/20 train/holdout split of the applicant matrix and standardise both sets."""
    matrix, vocabularies = load_labelled_matrix(spark, data_dir, packed=True)
    training, holdout = train_holdout_split(matrix, seed)
    scaler = Scaler.fit(training)
    return HoldoutSplit(
        MatrixInputs(vocabularies, scaler),
        scaler.transform(training),
        scaler.transform(holdout),
    )
