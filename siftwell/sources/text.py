"""Read and write line-delimited text files, plain or compressed."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.sources.files import FILE_OPTIONS, FileStore, file_writer, glob_escape

# By default Spark also treats a lone carriage return as a line separator, which would split records.
TEXT_OPTIONS = {**FILE_OPTIONS, "lineSep": "\n"}

_BYTE_ORDER_MARK = "\ufeff"


def from_stored_line(value: Column) -> Column:
    """Decode a stored line. If it ended in CRLF, strip the carriage return and unescape leading byte order marks."""
    unescaped = F.regexp_replace(
        F.left(value, F.length(value) - 1),
        rf"\G{_BYTE_ORDER_MARK}{{2}}",
        _BYTE_ORDER_MARK,
    )
    return F.when(value.endswith("\r"), unescaped).otherwise(value)


def to_stored_line(line: Column) -> Column:
    """Escape only the lines that a reader would otherwise alter. Inverse of ``from_stored_line``.

    Lines that end in a carriage return or start with a BOM (U+FEFF) get a CRLF ending. Readers strip one BOM at
    the start of a file, so leading BOMs are also doubled on write and halved, rounding up, on read.
    """
    escaped = F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}+", "$0$0")
    needs_escaping = line.endswith("\r") | line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escaping, F.concat(escaped, F.lit("\r"))).otherwise(line)


def to_single_line(value: Column) -> Column:
    """Encode a value as a space plus a JSON string if it contains a line feed or already looks encoded."""
    quoted = F.concat(F.lit(" "), F.btrim(F.to_json(F.array(value)), F.lit("[]")))
    return F.when(value.contains("\n") | value.startswith(' "'), quoted).otherwise(
        value
    )


def from_single_line(line: Column) -> Column:
    """Decode a line produced by ``to_single_line``."""
    return F.when(line.startswith(' "'), F.parse_json(line).cast("string")).otherwise(
        line
    )


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_path`` and the decoded ``raw_line`` from a text scan."""
    return text_df.select(
        "_metadata.file_path", from_stored_line(F.col("value")).alias("raw_line")
    )


def _resolve_glob(spark: SparkSession, pattern: str) -> tuple[str, dict[str, str]]:
    """Split a pattern into a path and reader options; Hadoop's own globbing fails on names with colons."""
    if FileStore(spark, pattern).exists(pattern):
        return glob_escape(pattern), TEXT_OPTIONS
    folder, file_glob = posixpath.split(pattern)
    recursive = posixpath.basename(folder) == "**"
    options = {
        **TEXT_OPTIONS,
        "pathGlobFilter": file_glob,
        "recursiveFileLookup": str(recursive).lower(),
    }
    return (posixpath.dirname(folder) if recursive else folder) or ".", options


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines from a file, folder or glob. ``root/**/name`` matches at any depth below ``root``."""
    path, options = _resolve_glob(spark, pattern)
    return as_lines(spark.read.options(**options).text(path))


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a ``line_id`` that is unique within the DataFrame.

    IDs depend on how files are split into partitions. If the executor count can vary, set
    ``spark.sql.files.minPartitionNum`` to keep them stable across reads, as the CLI does.
    """
    return read_lines(spark, pattern).select(
        F.monotonically_increasing_id().alias("line_id"), "*"
    )


def stream_lines(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from matching files. Each file must be complete when it appears and is read in one micro-batch."""
    path, options = _resolve_glob(spark, pattern)
    reader = spark.readStream.options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return as_lines(reader.text(path))


def write_lines(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write ``raw_line`` as text files to a folder, which must not exist yet.

    A value containing a line feed fails the job to avoid splitting the record; encode it with ``to_single_line`` first.
    """
    line = F.col("raw_line")
    encoded = F.when(
        line.contains("\n"), F.raise_error("a line holds a line feed")
    ).otherwise(to_stored_line(line))
    file_writer(lines.select(encoded)).text(folder, compression=compression)
