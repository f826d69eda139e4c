"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mask secrets and pack into training sequences.

Each stage takes the previous stage's output and the data directory containing the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, regardless of their names. All stages process text
without truncation, treat null text as empty, and return an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from riskloom.llm import (
    corpus,
    decontamination,
    jaccard_join,
    packing,
    quality,
    secret_scan,
)
from riskloom.runtime import get_session
from riskloom.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on labelled rows and drop the rows it rejects. Keep all rows if none are labelled."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, corpus.read(spark, sf_dir, "labels"))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Also deduplicate identical rows and drop null ids."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any document id whose text contains a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` if the column exists. No rows are dropped."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence."""
    return packing.pack_pieces(packing.split_into_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.materialize_intermediate(stage(spark, docs, sf_dir))
    return docs


def run_and_persist(store: Store, data_dir: str) -> dict[str, int]:
    """Run the pipeline and persist each stage's table, the final ``sequences``, and their ``row_counts``.

    Existing tables are reused, so an interrupted run resumes after its last completed stage.
    Different input therefore requires a separate store. Returns the row counts.
    """
    df = corpus.read(store.spark, data_dir, "documents")
    counts = {"documents": df.count()}
    for name, stage in [*STAGES, ("sequences", _assemble_sequences)]:
        if not store.has(name):
            with corpus.lean_writes(store.spark):
                store.write_table(name, stage(store.spark, df, data_dir))
        df = store.read_table(name)
        counts[name] = df.count()
    store.write_document("row_counts", counts)
    return counts


def _assemble_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return packing.assemble_sequences(pieces)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline via ``python corpus_pipeline.py`` or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the store that gets a numbered run with the results",
    )
    parser.add_argument(
        "--resume", type=int, metavar="RUN", help="go on with the run of this number"
    )
    args = parser.parse_args(arguments)
    output = Store(get_session(), args.output)
    store = output.run(args.resume or output.next_run_id())
    print(f"Writing to {store.location}", flush=True)
    for name, count in run_and_persist(store, args.data).items():
        print(f"{name:26}{count:>15,}")


if __name__ == "__main__":
    main()
