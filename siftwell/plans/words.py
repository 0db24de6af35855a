"""Query plans for word counts."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.jobs.words import write_word_counts
from siftwell.operators import words
from siftwell.plans.shared_sql import unnest_words
from siftwell.sources import tables
from siftwell.sources.sandbox import Sandbox, original_file_path
from siftwell.sources.snapshot import Snapshot
from siftwell.sources.text import read_lines, stream_lines
from siftwell.streaming.runner import Run, monitor_query
from siftwell.streaming.words import start_word_totals


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in the text files, write them as ``word: n`` lines, and return the parsed output."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_texts()
        write_word_counts(spark, f"{sandbox.texts}/**/*", sandbox.output)
        return words.parse_counts(read_lines(spark, sandbox.output))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count, word || ': ' || count(*) AS output_line
FROM (SELECT {unnest_words("raw_line")} AS word FROM text_lines)
GROUP BY word
"""


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text files across a query restart and return the word count table."""
    with Sandbox(spark, folder) as sandbox:
        for _ in sandbox.deliver_texts():
            df = stream_lines(spark, f"{sandbox.texts}/**/*").withColumn(
                "file_path", original_file_path("file_path")
            )
            monitor_query(start_word_totals(df, Run(sandbox.checkpoint), sandbox.table))
        return tables.word_totals(spark, sandbox.table).read()


STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count, count(DISTINCT file_path) AS num_files
FROM (SELECT file_path, {unnest_words("raw_line")} AS word FROM text_lines)
GROUP BY word
"""


def top_words_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent words per language in the document collection."""
    return words.top_words_by_language(Snapshot(spark, folder).documents())


TOP_WORDS_BY_LANGUAGE_SQL = f"""
WITH counted AS (
    SELECT lang, word, count(*) AS occurrences, count(DISTINCT doc_id) AS num_documents
    FROM (SELECT lang, doc_id, {unnest_words("text")} AS word FROM documents)
    GROUP BY lang, word
)
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, word))::INT AS position, word,
       occurrences, num_documents, occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
FROM counted
QUALIFY position <= 100
"""


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts for words that account for at least 0.1% of all word occurrences."""
    return words.frequent_words(Snapshot(spark, folder).text_lines())
