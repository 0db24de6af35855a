"""Queries that run each operator with standard settings on a full table (``<name>.parquet``) in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm import bpe
from siftwell.llm.classifier import train_classifier
from siftwell.llm.licenses import scan_licenses
from siftwell.llm.main_text import extract_main_text
from siftwell.llm.mixing import plan_mix
from siftwell.llm.near_dedup import cluster_near_duplicates
from siftwell.llm.quality_rules import evaluate_quality
from siftwell.llm.range_join import cluster_similar_vectors
from siftwell.llm.repeats import remove_repeats

# Minimum score to classify a document as high quality. False negatives cost more than false positives.
QUALITY_CUTOFF = 0.3

# Target fraction of tokens per language in the data mix.
LANGUAGE_TARGETS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled high quality, holding out 20% of labels for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    texts = _read_texts(spark, sf_dir)
    model = train_classifier(
        texts,
        read_table(spark, sf_dir, "labels").filter(~held_out),
        "quality",
        classes=[0, 1],
    )
    score = F.col("posterior")[1]
    predicted = (score >= QUALITY_CUTOFF).cast("int")
    return model.predict(texts).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count, its cluster, and whether it is the cluster's representative."""
    return cluster_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(_read_texts(spark, sf_dir), bpe.load_ranks()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return cluster_near_duplicates(_read_texts(spark, sf_dir))


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how often to sample each document (at most 4x) to meet the language targets at the same corpus size."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, documents, "lang", LANGUAGE_TARGETS, max_rate=4)
    posteriors = {
        f"posterior_{lang}": F.col("posteriors")[lang] for lang in LANGUAGE_TARGETS
    }
    return plan.withColumns(posteriors).drop("posteriors")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their locations."""
    return scan_licenses(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "licenses",
        F.array_max("notices.coverage").alias("best_coverage"),
        "notices",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule type, and ``kept`` flag."""
    return evaluate_quality(_read_texts(spark, sf_dir)).drop("text", "clean_text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document substring deduplication removes, with a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_read_texts(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
