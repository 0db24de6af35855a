"""Word count job."""

from pyspark.sql import SparkSession

from siftwell.operators.words import count_words, format_counts
from siftwell.sources.text import read_lines, write_lines


def write_word_counts(spark: SparkSession, pattern: str, output: str) -> None:
    """Count the words in the matching text files and write ``word: n`` lines to the new folder ``output``."""
    write_lines(format_counts(count_words(read_lines(spark, pattern))), output)
