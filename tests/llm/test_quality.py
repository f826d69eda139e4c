import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import quality
from riskloom.llm.additive_model import CyclicBoosting
from riskloom.llm.text_features import FEATURES, extract_text_features
from riskloom.operators.reshape import create_small_table
from tests.helpers import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, words


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, quality int")


def make_mixed_quality_corpus(n_docs):
    """Generate labeled test texts. Every third is deliberately low quality: all caps, a navigation menu or a repeated line."""
    rng, texts = random.Random(8), []
    for i in range(n_docs):
        tokens = words(rng, rng.randint(20, 200))
        low_quality_texts = [
            "!! ".join(tokens).upper(),
            " | ".join(tokens),
            f"{' '.join(tokens[:6])}.\n" * (len(tokens) // 6),
        ]
        texts.append(" ".join(tokens) + "." if i % 3 else rng.choice(low_quality_texts))
    return texts, [int(i % 3 > 0) for i in range(n_docs)]


def test_extracts_features_from_short_text():
    features = extract_text_features(
        pa.array(["Go on\nGo on\nstop 1.", *EDGE_CASE_TEXTS], pa.string())
    )
    actual = dict(zip(FEATURES, features[0]))
    expected = {
        "upper_share": 2 / 19,
        "digit_share": 1 / 19,
        "words": 6,
        "distinct_word_share": 4 / 6,
        "top_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(features).all() and not features[1:3].any()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def evaluate_accuracy(n_pairs):
        model = CyclicBoosting(pairs=n_pairs).fit(features[:4000], labels[:4000])
        return ((model.probability(features[4000:]) > 0.5) == labels[4000:]).mean()

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.95


def test_drops_low_quality_held_out_documents_and_keeps_prose(spark):
    texts, labels = make_mixed_quality_corpus(600)
    docs_df = documents(spark, texts)
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, list(enumerate(labels))[:400]), max_examples=150
    )
    filtered_df = quality.drop_low_quality(docs_df.where("doc_id >= 400"), model)
    assert filtered_df.columns == docs_df.columns
    assert (
        len(
            set(index_by_id(filtered_df))
            ^ {doc_id for doc_id in range(400, 600) if labels[doc_id]}
        )
        <= 2
    )

    scores = index_by_id(
        quality.score_quality(documents(spark, EDGE_CASE_TEXTS), model)
    )
    assert (
        all(0 <= row["score"] <= 1 for row in scores.values())
        and scores[0]["score"] == scores[1]["score"]
    )


def test_handles_degenerate_labels_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["a", "a", "b", None], [1, 1, None, 2])
    for labels in ([], [(1, None), (None, 1), (9, 1)], [(1, 0), (1, 1)]):
        model = quality.fit_quality_model(docs_df, make_labels_df(spark, labels))
        assert collect_sorted(quality.score_quality(docs_df, model)) == [
            (None, 0.5),
            (1, 0.5),
            (1, 0.5),
            (2, 0.5),
        ]
    single_class_model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, [(1, 0), (2, 0)])
    )
    assert quality.drop_low_quality(docs_df, single_class_model).count() == 0
    assert quality.score_quality(documents(spark, []), single_class_model).count() == 0
