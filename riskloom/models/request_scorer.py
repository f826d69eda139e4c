"""Validate and score raw requests, using the same logic for batch and streaming DataFrames."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.decisions import decision_columns
from riskloom.models.catalog import ModelCatalog
from riskloom.models.classifiers import Classifier
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.runtime import run_concurrently
from riskloom.sources.manifest import Manifest
from riskloom.sources.requests import (
    IS_VALID,
    VALIDATION_COLUMNS,
    REQUEST_KEY,
    validate,
)
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.tables import has_table

RESPONSE_SCHEMA = """
    request_id bigint, received_at timestamp_ntz, sk_id_curr bigint, is_valid boolean, p_default double,
    prediction int, decision string, outcome string, missing_fields array<string>, bad_fields array<string>,
    body string
"""

_ENVELOPE_COLUMNS = [REQUEST_KEY, "received_at", APPLICANT_KEY]


@dataclass(frozen=True)
class RequestScorer:
    """Scores requests with any stored classifier whose required features are all numeric fields of the manifest."""

    manifest: Manifest
    classifier: Classifier

    def __post_init__(self) -> None:
        self.classifier.slots_in(self.manifest.names_of("double", "long"))

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load a model and its ``feature_manifest`` table, falling back to a manifest of the model's features."""
        classifier, manifest = run_concurrently(
            spark,
            lambda: ModelCatalog.at(spark, model_dir).load(version).classifier,
            lambda: (
                Manifest.read(spark, model_dir)
                if has_table(spark, model_dir, "feature_manifest")
                else None
            ),
        )
        return cls(manifest or Manifest.of_features(classifier.names), classifier)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, without a shuffle. Values are scored as sent, with no scaling or clipping.

        Valid requests get ``p_default``, ``prediction`` and ``decision``. Invalid requests keep their
        ``body`` and validation errors.
        """
        return self.answer_checked(validate_requests(requests, self.manifest))

    def answer_checked(self, validated_df: DataFrame) -> DataFrame:
        """Like ``answer``, but take the output of ``validate_requests`` so that several models can share it."""
        scored = self.classifier.with_probability(
            FeatureMatrix(validated_df, self.manifest.names)
        )
        return scored.rows.selectExpr(
            *_ENVELOPE_COLUMNS,
            "is_valid",
            *decision_columns(),
            *VALIDATION_COLUMNS,
            "body",
        )


def validate_requests(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``is_valid``, keeping ``features`` for valid requests and the ``body`` and errors for invalid ones."""
    validated_df = validate(requests, manifest).withColumn("is_valid", expr(IS_VALID))
    payload_exprs = [
        "if(is_valid, NULL, body) AS body",
        f"if(is_valid, {FEATURES}, NULL) AS {FEATURES}",
    ]
    return validated_df.selectExpr(
        *_ENVELOPE_COLUMNS, "is_valid", *VALIDATION_COLUMNS, *payload_exprs
    )


def decisions(responses: DataFrame) -> DataFrame:
    """Select the client-facing columns: one row per request, with null results for invalid requests."""
    return responses.select(
        REQUEST_KEY, "is_valid", "p_default", "prediction", "decision"
    )


def quarantine(responses: DataFrame) -> DataFrame:
    """Return the invalid requests with their body and validation errors."""
    return responses.where("NOT is_valid").select(
        *_ENVELOPE_COLUMNS, "body", *VALIDATION_COLUMNS
    )
