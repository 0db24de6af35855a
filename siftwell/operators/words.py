"""Word counts. Map-side aggregation prevents common words from skewing the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import with_columns_once
from siftwell.functions.text import words
from siftwell.operators.ordered import top_n_per_group

_COUNT_SEPARATOR = ": "

# Pre-merge sketches into this many groups so the final merge does not receive one sketch per task.
_SKETCH_GROUPS = 256


def _explode_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    return lines.select(*keep_cols, F.explode(words("raw_line")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word in ``raw_line``."""
    return _explode_words(lines).groupBy("word").count()


def format_counts(counts: DataFrame) -> DataFrame:
    """Format word counts as ``word: n`` lines."""
    return counts.select(
        F.concat_ws(_COUNT_SEPARATOR, "word", "count").alias("raw_line")
    )


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse ``word: n`` lines into word counts, keeping the original text as ``output_line``."""
    return lines.select(
        F.substring_index("raw_line", _COUNT_SEPARATOR, 1).alias("word"),
        F.substring_index("raw_line", _COUNT_SEPARATOR, -1)
        .cast("bigint")
        .alias("count"),
        F.col("raw_line").alias("output_line"),
    )


def count_words_and_files(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word and the distinct files containing it."""
    return (
        _explode_words(lines, "file_path")
        .groupBy("word")
        .agg(
            F.count("*").alias("count"),
            F.count_distinct("file_path").alias("num_files"),
        )
    )


def top_words_by_language(documents: DataFrame, count: int = 100) -> DataFrame:
    """Return the most frequent words per language, with their share of occurrences and document frequency."""
    # Explode each document's words followed by its distinct words, to count documents without a shuffle by ID.
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "index", "word"
    )
    is_occurrence = F.col("index") < F.col("length")
    # Include each language's total as a null-word subtotal row that ranks first, to avoid a second scan.
    with_totals = (
        with_columns_once(documents, words=words("text"))
        .select("lang", "words", F.size("words").alias("length"))
        .select("lang", "length", exploded_words)
        .groupBy("lang", "word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("num_documents"),
        )
        .groupingSets([["lang", "word"], ["lang"]], "lang", "word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("num_documents").alias("num_documents"),
        )
    )
    top_words = top_n_per_group(
        with_totals,
        ["lang"],
        [F.desc("occurrences"), F.asc_nulls_first("word")],
        count + 1,
    )
    total = F.max("occurrences").over(Window.partitionBy("lang"))
    return top_words.select(
        "lang",
        (F.col("position") - 1).alias("position"),
        "word",
        "occurrences",
        "num_documents",
        (F.col("occurrences") / total).alias("share"),
    ).filter(F.col("position") > 0)


def frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find words with an estimated share of at least ``1 / inverse_support``, without shuffling the vocabulary.

    A frequent-items sketch with m counters never undercounts and overcounts by at most 3.5 / m of the total.
    Using eight counters per possible heavy hitter keeps the error below half the threshold.
    """
    num_counters = F.lit(8 * inverse_support)
    sketches = (
        _explode_words(lines)
        .withColumn(
            "sketch_group", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS))
        )
        .groupBy("sketch_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), num_counters
            ).alias("sketch"),
            F.count("*").alias("total_words"),
        )
    )
    # Group by a constant so that input with no words yields no rows instead of an empty sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total_words").alias("total_words"),
    )
    return (
        merged.select(
            "total_words",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), num_counters)
            ),
        )
        .filter(F.col("count") * inverse_support >= F.col("total_words"))
        .select(
            F.col("item").alias("word"),
            F.col("count").alias("estimated_count"),
            "total_words",
        )
    )
