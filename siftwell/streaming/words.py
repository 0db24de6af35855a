"""Streaming word count over incoming files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siftwell.operators.words import count_words_and_files
from siftwell.sources import tables
from siftwell.streaming.runner import Run, start_incremental_aggregation


def start_word_totals(lines: DataFrame, run: Run, output_table: str) -> StreamingQuery:
    """Maintain occurrence and file counts per word. All lines of a ``file_path`` must arrive in the same batch."""
    table = tables.word_totals(lines.sparkSession, output_table)
    return start_incremental_aggregation(lines, run, table, count_words_and_files)
