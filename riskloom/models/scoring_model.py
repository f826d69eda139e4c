"""A trained classifier bundled with the preprocessing needed to score raw tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.model_inputs import (
    FormInputs,
    MatrixInputs,
    ModelInputs,
    prepare,
)
from riskloom.models.classifiers import Classifier, LinearClassifier, ModelError
from riskloom.models.forest import Forest
from riskloom.sources import files
from riskloom.sources.store import Store, number_of

_MODEL_NAME = "model"
_METADATA_FILE = "model.json"
_CLASSES_BY_KIND = {
    component.kind: component
    for component in (FormInputs, MatrixInputs, LinearClassifier, Forest)
}


@dataclass(frozen=True)
class ScoringModel:
    """A classifier with its preprocessing and feature order. A saved model does not depend on its training data.

    ``inputs`` is None only for forests loaded from the ``model_trees`` table.
    """

    inputs: ModelInputs | None
    classifier: Classifier

    def save(self, store: Store) -> str:
        """Save the model as a new version in the store and return that version's folder."""
        with store.new_version(_MODEL_NAME) as folder:
            metadata = {
                "input_kind": self.inputs.kind,
                "inputs": self.inputs.to_document(),
                "classifier_kind": self.classifier.kind,
                "classifier": self.classifier.save(store.spark, folder),
            }
            files.write_json(store.spark, f"{folder}/{_METADATA_FILE}", metadata)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest model that ``list_model_folders`` finds at a location, regardless of model type."""
        folders = list_model_folders(spark, location)
        if not folders:
            raise ModelError(f"{location} holds no model")
        metadata = files.read_json(spark, f"{folders[max(folders)]}/{_METADATA_FILE}")
        inputs = _CLASSES_BY_KIND[metadata["input_kind"]].from_document(
            metadata["inputs"]
        )
        classifier_cls = _CLASSES_BY_KIND[metadata["classifier_kind"]]
        return cls(
            inputs,
            classifier_cls.load(spark, folders[max(folders)], metadata["classifier"]),
        )

    def score_new_applications(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return each new applicant with ``p_default`` and ``prediction``."""
        return self.classifier.score(*prepare(spark, data_dir, [self.inputs]))


def list_model_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """Map versions to model folders in a store, run or single version folder. A run's model uses the run number."""
    store = Store(spark, location)
    if files.exists(spark, store.path(_METADATA_FILE)):
        return {number_of(location) or 1: location}
    runs = [store] if store.is_run else store.runs()
    folders_by_run = {
        number_of(run.location): run.current(_MODEL_NAME)
        for run in runs
        if run.has(_MODEL_NAME)
    }
    return folders_by_run or {
        number_of(folder): folder for folder in store.versions(_MODEL_NAME)
    }
