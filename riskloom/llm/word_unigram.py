"""A smoothed word unigram model of a corpus, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent words are
broadcast. Most tokens are then scored map-side, and the remaining join covers only rare words, so it has no hot keys.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log2

from riskloom.llm import arrays, corpus
from riskloom.llm.words import TokenizedTexts
from riskloom.runtime import distribute_package

SMOOTHING = 0.5
BROADCAST_WORDS = 1 << 20

_CHUNKS_PER_COUNT = 64


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. Ids must be unique.

    Tokens are the ASCII-lowercased words plus one EOS token. The score is the sum of their log10 probabilities,
    estimated from the counts in ``train_docs`` and smoothed over its vocabulary plus one unknown word.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    counts = train_docs.select("text").mapInArrow(_count_words, "word long, count long")
    counts = corpus.materialize_intermediate(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    log2_bins = counts.groupBy(floor(log2("count"))).agg(
        F.min("count"), count("*"), F.sum("count")
    )
    bin_mins, bin_words, bin_tokens = (
        np.array(sorted(log2_bins.collect(), reverse=True), np.int64)
        .reshape(-1, 4)
        .T[1:]
    )
    is_frequent = col("count") >= int(
        bin_mins[bin_words.cumsum() <= broadcast_words].min(
            initial=np.iinfo(np.int64).max
        )
    )
    n_eos = train_docs.count()
    n_tokens = int(bin_tokens.sum()) + n_eos
    vocab_size = int(bin_words.sum()) + (n_eos > 0)

    frequent_words = counts.where(is_frequent).toArrow()
    log_counts = np.append(
        np.log10(arrays.column(frequent_words, "count") + SMOOTHING),
        np.log10(SMOOTHING),
    )
    broadcast_vocab = spark.sparkContext.broadcast(
        (pd.Index(arrays.column(frequent_words, "word")), log_counts)
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Score the broadcast words. Treat all others as unseen and emit them so the join can correct their scores."""
        index, word_log_counts = broadcast_vocab.value
        for chunk in arrays.iter_chunks(batches):
            words = TokenizedTexts.of(chunk["text"], lower=True)
            vocab_idx = index.get_indexer(words.hashes.view(np.int64))
            rare_idx = np.flatnonzero(vocab_idx < 0)
            rare_bounds = np.searchsorted(rare_idx, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts - np.diff(rare_bounds) + (n_eos > 0),
                    "logs": arrays.segment_sums(
                        word_log_counts[vocab_idx], words.bounds, np.float64
                    )
                    + np.log10(n_eos + SMOOTHING),
                    "rare": pa.ListArray.from_arrays(
                        rare_bounds, words.hashes[rare_idx].view(np.int64)
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, logs double, rare array<long>"
    partial_scores = corpus.materialize_intermediate(
        docs.select("doc_id", "text").mapInArrow(score_frequent_words, schema)
    )
    rare_matches = partial_scores.select("doc_id", explode("rare").alias("word")).join(
        counts.where(~is_frequent).hint("shuffle_hash"), "word"
    )
    corrections = rare_matches.selectExpr(
        "doc_id", "0L", "1L", f"log10(count / {SMOOTHING}D + 1)"
    )
    log_total = float(np.log10(n_tokens + SMOOTHING * (vocab_size + 1)))
    return (
        partial_scores.drop("rare")
        .union(corrections)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(n_tokens).cast("long").alias("train_tokens"),
            (F.sum("logs") - F.sum("n_tokens") * log_total).alias("base_score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_hashes = (
        TokenizedTexts.of(chunk["text"], lower=True).hashes
        for chunk in arrays.iter_chunks(batches)
    )
    for hashes in batched(chunk_hashes, _CHUNKS_PER_COUNT):
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "count": counts})
