"""Extract metadata from file paths and build safe directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.times import parse_hour_label

# Matches the file name prefix of an hourly staged category list and captures the hour.
STAGED_LIST_PREFIX = r"\Acategories-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.txt"

_SAFE_FOLDER_NAME = r"\A[A-Za-z0-9][A-Za-z0-9 ._/-]{0,62}\z"
SANITIZED_NAME_MARKER = "~"


def _extract_date_path(path: Column | str) -> Column:
    return F.regexp_extract(
        F.substring_index(path, "/", -4), r"\A\d{4}/\d\d/\d\d/\d\d", 0
    )


def export_hour(path: Column | str) -> Column:
    """Parse the hour from a log file path of the form ``.../YYYY/MM/DD/HH*``; null for any other path."""
    return parse_hour_label(_extract_date_path(path))


def export_hour_label(path: Column | str) -> Column:
    """Extract the date and hour from a log file path as YYYY-MM-DD-HH; empty if the path does not match."""
    return F.replace(_extract_date_path(path), F.lit("/"), F.lit("-"))


def relative_path(uri: Column | str, root: str) -> Column:
    """Convert a file URI reported by a scan to a path relative to a fully qualified root."""
    return F.substr(uri, F.length(F.substring_index(uri, "/", root.count("/") + 1)) + 2)


def decoded_path(path: Column) -> Column:
    """Decode a percent-encoded path."""
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def staged_hour(file_name: Column | str) -> Column:
    """Parse the hour from a file name of the form ``categories-YYYY-MM-DD-HH.txt*``; null for any other name."""
    return parse_hour_label(F.regexp_extract(file_name, STAGED_LIST_PREFIX, 1))


def archive_day(path: Column | str) -> Column:
    """Extract the day partition from a path relative to the archive root."""
    return F.substring_index(path, "/", 1)


def service_folder(category: Column) -> Column:
    """Return a safe directory name for a category.

    Categories come from the data, so they may be empty, too long for the file system or contain invalid
    characters. Safe names are used unchanged. The rest are sanitized to a readable prefix followed by
    ``~`` and a hash, so that a malformed label can neither fail a job nor collide with another category.
    """
    prefix = F.left(F.regexp_replace(category, "[^A-Za-z0-9.-]", "_"), F.lit(40))
    sanitized_name = F.concat(
        prefix, F.lit(SANITIZED_NAME_MARKER), F.left(F.sha2(category, 256), F.lit(24))
    )
    return F.when(category.rlike(_SAFE_FOLDER_NAME), category).otherwise(sanitized_name)
