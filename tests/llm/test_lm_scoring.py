import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.attention import AttentionModel, ModelConfig, Vocabulary
from riskloom.llm.lm_scoring import TrainingConfig, score_documents
from riskloom.llm.word_unigram import unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    lower_ascii,
    random_text,
    split,
)

VOCAB_SIZE = 11
SHAPE = ModelConfig(
    width=6, context=5, stride=3, classes=4, own_embeddings=8, batch_windows=2
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained = AttentionModel.untrained(
        SHAPE,
        Vocabulary.from_counts(
            rng.integers(0, 9, VOCAB_SIZE), np.arange(VOCAB_SIZE), SHAPE
        ),
    )
    return replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))


def compute_log_probs(model, *sequences):
    return model.log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )


def test_token_distributions_are_normalized_causal_and_independent_across_documents(
    model,
):
    token_ids = np.random.default_rng(1).integers(VOCAB_SIZE, size=20)
    log_probs = compute_log_probs(model, token_ids)
    assert len(log_probs) == len(token_ids)
    assert np.allclose(
        compute_log_probs(model, [3, 1, 4, 1], token_ids, [5])[4:-1], log_probs
    )
    for pos in range(len(token_ids)):
        next_log_probs = np.array(
            [
                compute_log_probs(model, [*token_ids[:pos], token])[-1]
                for token in range(VOCAB_SIZE)
            ]
        )
        assert np.exp(next_log_probs).sum() == pytest.approx(1) and next_log_probs[
            token_ids[pos]
        ] == pytest.approx(log_probs[pos])


def test_every_token_attends_to_preceding_overlap_context(model):
    token_ids = np.zeros(20, int)
    for pos in range(len(token_ids) - SHAPE.overlap - 1):
        perturbed_ids = token_ids.copy()
        perturbed_ids[pos] = 5
        affected = slice(pos + 1, pos + 2 + SHAPE.overlap)
        assert (
            compute_log_probs(model, perturbed_ids)[affected]
            != compute_log_probs(model, token_ids)[affected]
        ).all()


def test_gradients_match_finite_differences(model):
    token_ids = np.random.default_rng(2).integers(VOCAB_SIZE, size=25)
    offsets = np.array([0, 1, 14, 25])
    analytic_grad = sum(
        batch_grad.copy() for batch_grad in model.gradients(token_ids, offsets)
    )

    def compute_loss(step):
        return (
            -replace(model, parameters=model.parameters + step)
            .log_probabilities(token_ids, offsets)
            .sum()
        )

    numeric_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(analytic_grad)) * 1e-6
    ]
    assert np.allclose(analytic_grad, numeric_grad, atol=1e-6)


@pytest.mark.parametrize("broadcast_words", [0, 20, 100_000])
def test_unigram_scores_match_brute_force_for_any_broadcast_size(
    spark, broadcast_words
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 80)).title() for _ in range(60)),
    ]
    tokenized_docs = [[*split(lower_ascii(text)), None] for text in texts]
    counts = Counter(
        token for i, tokens in enumerate(tokenized_docs) if i % 3 for token in tokens
    )
    docs_df = documents(spark, texts)
    scores = index_by_id(
        unigram_scores(docs_df, docs_df.where("doc_id % 3 > 0"), broadcast_words)
    )
    for doc_id, tokens in enumerate(tokenized_docs):
        score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected = [
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(score),
        ]
        assert list(scores[doc_id].values()) == expected


def test_model_learns_word_order_from_training_documents_only(spark):
    rng = random.Random(5)
    phrases = [
        "the cat sleeps",
        "a dog runs home",
        "my bird sings",
        "every fish likes water",
    ]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(300)]
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[-10:]
    ]
    config = TrainingConfig(
        ModelConfig(batch_windows=16), phases=2, shard_tokens=15_000
    )
    is_held_out = col("doc_id") >= 290
    scores = index_by_id(
        score_documents(documents(spark, texts + shuffled), is_held_out, config)
    )
    assert all(
        2 * scores[doc_id]["perplexity"] < scores[doc_id + 10]["perplexity"]
        for doc_id in range(290, 300)
    )

    rerun_scores = index_by_id(
        score_documents(
            documents(spark, texts + EDGE_CASE_TEXTS, partitions=9), is_held_out, config
        )
    )
    assert [rerun_scores[doc_id]["score"] for doc_id in range(300)] == pytest.approx(
        [scores[doc_id]["score"] for doc_id in range(300)]
    )
    assert all(
        row["held_out"] and -math.inf < row["score"] < 0
        for doc_id, row in rerun_scores.items()
        if doc_id >= 300
    )
    assert (
        rerun_scores[300]["score"] == pytest.approx(rerun_scores[301]["score"])
        and rerun_scores[300]["n_subwords"] == 1
    )


def test_handles_duplicate_rows_null_ids_no_training_data_and_empty_input(spark):
    scores = index_by_id(
        score_documents(documents(spark, ["a b"] * 3, [2, 2, None]), lit(True))
    )
    assert list(scores) == [2] and (
        scores[2]["n_known"],
        scores[2]["train_tokens"],
        scores[2]["base_score"],
    ) == (0, 0, 0)
    assert 20_000 < scores[2]["perplexity"] < 100_000
    assert score_documents(documents(spark, [])).count() == 0
