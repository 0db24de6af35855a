"""Convert raw documents to token IDs: filter, deduplicate, remove repeated passages, mix languages, tokenize.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read back, so losing an
executor only recomputes tasks of the current stage.

The first stage rejects null or empty text; later stages treat both as empty text. There is no limit on text length.
Ties between duplicates resolve to the lowest ``doc_id``, and repeated rows for that ID collapse to one. Rows with a
null ``doc_id`` are dropped during deduplication. Nulls in other columns pass through, columns outside the document
schema are dropped regardless of name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm import bpe
from siftwell.llm.mixing import sample_mix, plan_mix
from siftwell.llm.near_dedup import cluster_near_duplicates
from siftwell.llm.quality_rules import evaluate_quality
from siftwell.llm.queries import LANGUAGE_TARGETS, read_table
from siftwell.llm.repeats import remove_repeats
from siftwell.session import build_session
from siftwell.sources.files import (
    FileStore,
    file_reader,
    file_writer,
    glob_escape,
    create_scratch_folder,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _apply_clean_text(docs: DataFrame, is_changed: Column) -> DataFrame:
    """Replace ``text`` with ``clean_text`` and update ``n_chars`` for changed rows only."""
    text = F.when(is_changed, F.col("clean_text")).otherwise(F.col("text"))
    n_chars = F.when(is_changed, F.length("clean_text")).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed."""
    return _apply_clean_text(
        evaluate_quality(docs.select(*COLUMNS)).filter("kept"), F.col("lost_chars") > 0
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    retained_df = docs.join(
        cluster_near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "semi"
    )
    return (
        retained_df.groupBy("doc_id")
        .agg(F.min(F.struct(*COLUMNS[1:])).alias("row"))
        .select("doc_id", "row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that are repeated in the corpus, and drop documents left blank as a result."""
    is_changed = F.size("removed_spans") > 0
    cleaned_df = remove_repeats(docs.select(*COLUMNS)).filter(
        ~is_changed | F.col("clean_text").rlike(r"\S")
    )
    return _apply_clean_text(cleaned_df, is_changed)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, that matches the target language proportions."""
    return sample_mix(
        docs.select(*COLUMNS),
        plan_mix(docs, docs, "lang", LANGUAGE_TARGETS, max_rate=1),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token IDs."""
    return bpe.encode_texts(docs.select(*COLUMNS), bpe.load_ranks())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_languages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the final result.

    Each stage writes to a subdirectory of ``output_dir``, and a rerun skips completed stages. Without ``output_dir``,
    files are written to the shared scratch directory and kept until the program exits.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus-")
    store = FileStore(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.exists(f"{output_dir}/{name}"):
            with store.draft_folder(output_dir) as staging_dir:
                file_writer(stage(spark, docs, sf_dir)).parquet(staging_dir)
                store.move(staging_dir, f"{output_dir}/{name}")
        docs = file_reader(spark).parquet(glob_escape(f"{output_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
