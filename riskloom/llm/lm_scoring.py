"""Train a self-attention language model on a corpus and score every document with it.

The corpus is tokenised once. Training is data-parallel and uses every training token: documents are hash-partitioned
into phases that double in size, and each phase into shards of bounded size. Each shard trains its own model replica,
and Spark averages the replicas' parameters before the next phase. Only the average is collected and broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskloom.llm import arrays, corpus
from riskloom.llm.attention import AttentionModel, ModelConfig, Vocabulary
from riskloom.llm.subwords import SubwordEncoder
from riskloom.llm.word_unigram import unigram_scores
from riskloom.runtime import distribute_package, ensure_min_partitions

# Replica parameters are quantised to integer multiples of this step so that their sum is order-independent.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The learning rate is multiplied by ``decay`` after each phase."""

    shape: ModelConfig = ModelConfig()
    phases: int = 4
    shard_tokens: int = 2_000_000
    learning_rate: float = 0.02
    decay: float = 0.6
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    config: TrainingConfig = TrainingConfig(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, then score all documents.

    Returns ``doc_id``, ``held_out``, the ``unigram_scores`` columns, ``score`` (the log10 probability of the full
    text including its end token), ``n_subwords`` and the per-subword ``perplexity``. Null text is treated as empty,
    so it contains only the end token. With no training documents, the model is nearly uniform. Rows are deduplicated
    by id, keeping the greatest text, and rows with a null id are dropped. The model is independent of partitioning.

    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    docs = docs.select(
        col("doc_id").cast("long"), "text", is_held_out.alias("held_out")
    )
    docs = ensure_min_partitions(
        corpus.deduplicate_by_key(docs, content=["text", "held_out"])
    )
    encoder = SubwordEncoder.load(tokenizer)
    tokens = _tokenize(docs, encoder, config)
    model = _train(tokens.where("phase >= 0"), encoder, config)
    baseline = unigram_scores(docs, docs.where("NOT held_out"))
    return baseline.join(_score(tokens, model), "doc_id").selectExpr(
        "doc_id",
        "held_out",
        *baseline.columns[1:],
        "score",
        "n_subwords",
        "pow(10, -score / n_subwords) AS perplexity",
    )


def _token_id_dtype(end_id: int) -> np.dtype:
    return np.min_scalar_type(end_id)


def _tokenize(
    docs: DataFrame, encoder: SubwordEncoder, config: TrainingConfig
) -> DataFrame:
    """Materialise each document's token ``ids``, partitioned by training ``phase`` (-1 for held-out documents)."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    end_id = encoder.size

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            ids, bounds = encoder_bc.value.encode(chunk["text"], end_id, lower=True)
            with_counts = chunk.drop_columns("text").append_column(
                "n_subwords", pa.array(np.diff(bounds))
            )
            yield with_counts.append_column(
                "ids", arrays.to_binary(ids.astype(_token_id_dtype(end_id)), bounds)
            )

    tokens = docs.mapInArrow(
        encode_batches, "doc_id long, held_out boolean, n_subwords long, ids binary"
    )
    bucket = f"pmod(xxhash64({config.seed}, doc_id), {2**config.phases - 1})"
    return corpus.materialize_intermediate(
        tokens.selectExpr(
            "*", f"IF(held_out, -1, length(bin({bucket} + 1)) - 1) AS phase"
        ),
        "phase",
    )


def _train(
    tokens: DataFrame, encoder: SubwordEncoder, config: TrainingConfig
) -> AttentionModel:
    subwords = [
        encoder.tokenizer.id_to_token(token_id) or ""
        for token_id in range(encoder.size + 1)
    ]
    lexical_order = np.array(sorted(range(len(subwords)), key=subwords.__getitem__))
    vocabulary = Vocabulary.from_counts(
        _count_subwords(tokens, encoder.size), lexical_order, config.shape
    )
    model = AttentionModel.untrained(config.shape, vocabulary, config.seed)
    for phase, n_tokens in sorted(
        tokens.groupBy("phase").agg(F.sum("n_subwords")).collect()
    ):
        n_shards = math.ceil(n_tokens / config.shard_tokens)
        lr = config.learning_rate * config.decay**phase
        model = _train_and_average_replicas(
            model, tokens.where(col("phase") == phase), n_shards, lr
        )
    return model


def _count_subwords(tokens: DataFrame, end_id: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(end_id + 1, np.int64)
        for chunk in arrays.iter_chunks(batches, "ids"):
            freqs += np.bincount(
                arrays.from_binary(chunk["ids"], _token_id_dtype(end_id))[0],
                minlength=len(freqs),
            )
        yield pa.record_batch({"id": np.flatnonzero(freqs), "count": freqs[freqs > 0]})

    totals = tokens.select("ids").mapInArrow(count_tokens, "id long, count long")
    totals = totals.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(end_id + 1, np.int64)
    counts[arrays.column(totals, "id")] = arrays.column(totals, "count")
    return counts


def _train_and_average_replicas(
    model: AttentionModel, tokens: DataFrame, n_shards: int, lr: float
) -> AttentionModel:
    model_bc = tokens.sparkSession.sparkContext.broadcast(model)
    dtype = _token_id_dtype(len(model.vocabulary.class_of) - 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        replica = model_bc.value.trained_on(
            *arrays.from_binary(shard.sort_by("lot")["ids"], dtype), lr
        )
        quantized = np.rint(replica.parameters / _RESOLUTION).astype(np.int64)
        return pa.table({"parameter": np.arange(len(quantized)), "steps": quantized})

    sharded = tokens.selectExpr(
        "ids",
        "xxhash64(doc_id) AS lot",
        f"int(pmod(xxhash64(doc_id), {n_shards})) AS shard",
    )
    replicas = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "parameter long, steps long")
    )
    averaged = replicas.groupBy("parameter").agg(
        (F.sum("steps") / count("*")).alias("steps")
    )
    parameters = (
        arrays.column(averaged.toArrow().sort_by("parameter"), "steps") * _RESOLUTION
    )
    model_bc.destroy()
    return replace(model, parameters=parameters.astype(np.float32))


def _score(tokens: DataFrame, model: AttentionModel) -> DataFrame:
    model_bc = tokens.sparkSession.sparkContext.broadcast(model)
    dtype = _token_id_dtype(len(model.vocabulary.class_of) - 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, "ids"):
            ids, bounds = arrays.from_binary(chunk["ids"], dtype)
            log_probs = arrays.segment_sums(
                model_bc.value.log_probabilities(ids, bounds), bounds, np.float64
            )
            yield chunk.drop_columns("ids").append_column(
                "score", pa.array(log_probs / np.log(10))
            )

    return tokens.drop("phase").mapInArrow(
        score_batches, "doc_id long, held_out boolean, n_subwords long, score double"
    )
