"""Classify document quality using an additive model over structural text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from riskloom.llm import arrays, corpus
from riskloom.llm.additive_model import AdditiveModel, CyclicBoosting
from riskloom.llm.text_features import FEATURES, extract_text_features
from riskloom.runtime import distribute_package, ensure_min_partitions

MAX_EXAMPLES = 100_000
MIN_SCORE = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    estimator: CyclicBoosting = CyclicBoosting(),
) -> AdditiveModel:
    """Fit a model to the 0/1 column ``label_col`` of ``labels``, using only document text joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash, and only their features are collected. Null
    ids and labels other than 0 or 1 are ignored. Multiple labels for an id are averaged, and documents are
    deduplicated by id. With no training examples, the model scores every text 0.5.
    """
    distribute_package(docs.sparkSession)
    targets = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("double").alias("label")
    )
    targets = targets.where("doc_id IS NOT NULL AND label IN (0, 1)")
    targets = corpus.materialize_intermediate(
        targets.groupBy("doc_id").agg(avg("label").alias("label"))
    )
    # Downsample first so that the number of rows shuffled for the exact limit stays close to that limit.
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    sampled = (
        targets.where(id_hash * targets.count() < 2 * max_examples)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )

    examples = ensure_min_partitions(corpus.select_texts(docs)).join(
        corpus.with_join_hint(sampled), "doc_id"
    )
    features = examples.mapInArrow(
        _extract_features, "doc_id long, label double, features binary"
    )
    train_set = (
        features.groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = arrays.from_binary(train_set["features"], np.float32)[0].reshape(
        -1, len(FEATURES)
    )
    return estimator.fit(feature_matrix, arrays.column(train_set, "label"))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1 given the full text.

    Each input row produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty. Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    return ensure_min_partitions(docs.select("doc_id", "text")).select(
        "doc_id", _score_column(model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    distribute_package(docs.sparkSession)
    return ensure_min_partitions(docs).where(_score_column(model) >= min_score)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = extract_text_features(batch["text"]).ravel()
        features = arrays.to_binary(values, np.arange(len(batch) + 1) * len(FEATURES))
        yield batch.select(["doc_id", "label"]).append_column("features", features)


def _score_column(model: AdditiveModel) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return quality_score(col("text").cast("string"))
