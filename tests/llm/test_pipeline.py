"""Test each pipeline stage on a corpus with injected test cases. The credential is fake test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.corpus import read, materialize_intermediate
from riskloom.sources.store import Store
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, index_by_id, random_text
from tests.llm.test_quality import make_mixed_quality_corpus

COPY = 1000
NEAR_COPY = 1001
LEAK = 1002
SECRET = 1003
CLEAN_DOC_IDS = {doc_id for doc_id in range(300) if doc_id % 3} | {SECRET}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rng, (texts, labels), data_dir = (
        random.Random(11),
        make_mixed_quality_corpus(300),
        tmp_path_factory.mktemp("corpus"),
    )
    texts[2], benchmark_item = random_text(rng, 190) + ".", random_text(rng, 20)
    injected_texts = {
        COPY: texts[1],
        NEAR_COPY: f"new {texts[2]}",
        LEAK: f"{random_text(rng, 60)} {benchmark_item} {random_text(rng, 60)}.",
        SECRET: f"{random_text(rng, 90)} password: correcthorsebattery {random_text(rng, 90)}.",
    }
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": len(text),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra"),
        }
        for doc_id, text in [
            *enumerate(texts),
            *injected_texts.items(),
            (4, texts[4]),
            (None, random_text(rng, 80) + "."),
        ]
    ]
    tables = {
        "documents": documents,
        "labels": [
            {"doc_id": doc_id, "quality": label} for doc_id, label in enumerate(labels)
        ],
        "benchmark": [{"item_id": 0, "text": benchmark_item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(spark, data):
    docs_df, ids_by_stage = read(spark, data, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_intermediate(
            stage(spark, docs_df, data)
        )
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})

    assert ids_by_stage == [
        CLEAN_DOC_IDS | {None, COPY, NEAR_COPY, LEAK},
        CLEAN_DOC_IDS | {LEAK},
        CLEAN_DOC_IDS,
        CLEAN_DOC_IDS,
    ]
    masked = index_by_id(docs_df)[SECRET]
    assert (
        "[SECRET]" in masked["text"]
        and "horse" not in masked["text"]
        and masked["n_chars"] == len(masked["text"])
    )
    assert set(index_by_id(corpus_pipeline.run(spark, data))) == CLEAN_DOC_IDS


def test_failed_run_resumes_after_last_completed_stage(
    spark, data, tmp_path, monkeypatch
):
    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("doc_id", "string(raise_error('stopped')) AS text")

    stages = corpus_pipeline.STAGES
    cli_args = ["--data", data, "--output", str(tmp_path)]
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(cli_args)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([*cli_args, "--resume", "1"])

    (run,) = Store(spark, str(tmp_path)).runs()
    sequences = run.read_table("sequences").collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == sorted(CLEAN_DOC_IDS)
    assert list(run.read_document("row_counts").values()) == [
        306,
        206,
        202,
        201,
        201,
        201,
        len(sequences),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input_and_null_texts(spark, data, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = read(spark, data, "documents")
    assert stage(spark, docs_df.limit(0), data).count() == 0
    null_text_df = docs_df.where(f"doc_id >= {COPY}").selectExpr(
        "doc_id", "string(NULL) AS text", "bigint(NULL) AS n_chars"
    )
    assert len(stage(spark, null_text_df, data).collect()) == 4
