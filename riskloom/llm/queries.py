"""Jobs that run each corpus operator on the full tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from riskloom.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    license_scan,
    license_templates,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    substring_dedup,
)
from riskloom.llm.corpus import in_fold, read


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a hash of those spans, and the spans for all rules."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_findings = F.filter(
        "findings", lambda finding: finding.rule < len(secret_scan.BASE_RULES)
    )
    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in secret_scan.BASE_RULES),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count at Jaccard threshold 0.85 on four-word shingles."""
    return jaccard_join.similarity_classes(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for the three base licences, all matched labels, and the top score."""
    license_matches = license_scan.find_licenses(read(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match.template < len(license_templates.BASE_TEMPLATES)
    )
    return license_matches.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, cluster and keep flag at a cosine similarity threshold of 0.98 within its label."""
    return embedding_dedup.deduplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word windows and a hash of the remaining text."""
    deduplicated = substring_dedup.deduplicate_substrings(
        read(spark, data_dir, "documents"), window_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and self-attention scores, with a fifth of the corpus held out."""
    return lm_scoring.score_documents(
        read(spark, data_dir, "documents"), held_out=in_fold(5, 1)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 4,096-token sequence."""
    pieces = packing.split_into_pieces(read(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a third of the labels held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages and which benchmark items they come from."""
    return decontamination.contamination_report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
