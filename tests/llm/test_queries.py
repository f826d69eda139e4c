"""Run the jobs on a full data directory and compare them with single-machine reference implementations."""

import hashlib
import math
import zlib

import numpy as np
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.secret_scan import BASE_RULES
from riskloom.llm.subwords import SubwordEncoder
from tests.helpers import assert_matches_sql, pairwise_auc, read_rows, collect_sorted
from tests.llm import test_embedding_dedup
from tests.llm.corpora import index_by_id
from tests.llm.test_license_scan import license_words
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_secret_scan import scanned


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.fixture(scope="module")
def texts(small):
    return {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}


def test_secret_report(spark, small, texts):
    def format_findings(findings):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in findings)

    def build_expected_row(doc_id, text):
        base_findings = scanned(text, BASE_RULES)
        counts = [
            sum(rule_id == i for _, rule_id, _, _ in base_findings) for i in range(3)
        ]
        return (
            doc_id,
            *counts,
            sha256(format_findings(base_findings)),
            format_findings(scanned(text)),
        )

    assert collect_sorted(queries.secret_report(spark, small)) == sorted(
        build_expected_row(*item) for item in texts.items()
    )


def test_jaccard_classes(spark, small):
    assert_matches_sql(
        queries.jaccard_classes(spark, small), queries_sql.JACCARD_CLASSES, small
    )


def test_license_report(spark, small, texts):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    report = index_by_id(queries.license_report(spark, small))
    for doc_id, tokens in zip(texts, map(license_words, texts.values())):
        matches = {
            pos: label
            for pos in range(len(tokens))
            for label, p in phrases.items()
            if tokens[pos : pos + len(p)] == p
        }
        labels, (*base_fields, all_labels, score) = (
            sorted(set(matches.values())),
            report[doc_id].values(),
        )
        position_range = min(matches, default=None), max(matches, default=None)
        assert base_fields == [
            doc_id,
            len(tokens),
            len(matches),
            *position_range,
            ",".join(labels),
        ]
        assert (
            set(labels) <= set(all_labels.split(","))
            and 0 <= score <= 1
            and (score > 0) == bool(all_labels)
        )


def test_embedding_classes(spark, small):
    rows = sorted(read_rows(small, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[column] for row in rows]) for column in ("embedding", "label")
    )
    assert collect_sorted(
        queries.embedding_classes(spark, small)
    ) == test_embedding_dedup.brute_force(vectors, labels)


def test_repeat_report(spark, small):
    assert_matches_sql(
        queries.repeat_report(spark, small), queries_sql.REPEAT_REPORT, small
    )


def test_language_model_scores_generalize_to_held_out_split(spark, small, texts):
    scores = (
        queries.language_model_scores(spark, small)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )
    assert scores.held_out.to_dict() == {
        doc_id: hash_bucket(doc_id, 5) == 1 for doc_id in texts
    }
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    train_perplexity, held_out_perplexity = scores.groupby(
        "held_out"
    ).perplexity.median()
    assert held_out_perplexity < min(1.2 * train_perplexity, 200)


def test_packed_pieces(spark, small, texts):
    encoder = SubwordEncoder.load()
    packed_df = queries.packed_pieces(spark, small)
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(reference_token_ids(encoder, text), "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = collect_sorted(packed_df)
    assert [row[:5] for row in rows] == sorted(expected)
    assert (
        len({row[5] for row in rows})
        <= math.ceil(sum(row[3] for row in rows) / 4096) + 1
    )


def test_quality_scores_predict_held_out_labels(spark, small, texts):
    scores = index_by_id(queries.quality_scores(spark, small))
    assert {doc_id: row["held_out"] for doc_id, row in scores.items()} == {
        i: hash_bucket(i, 3) == 1 for i in texts
    }
    held_out_rows = [
        row | scores[row["doc_id"]]
        for row in read_rows(small, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) > 0.9
    assert (
        pairwise_auc(
            [row["quality"] for row in held_out_rows],
            [row["score"] for row in held_out_rows],
        )
        > 0.85
    )


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, small, texts
):
    items = read_rows(small, "benchmark")
    expected = {
        doc_id: [item["item_id"] for item in items if item["text"] in text]
        for doc_id, text in texts.items()
    }
    report = index_by_id(queries.contamination_report(spark, small))
    assert {
        doc_id: row["item_ids"] for doc_id, row in report.items()
    } == expected and any(expected.values())
