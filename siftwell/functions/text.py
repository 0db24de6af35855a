"""Tokenize text into words and category names, and extract hosts from URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of ASCII letters and apostrophes.
WORD = "[A-Za-z']+"

# Names in a category list are delimited by Unicode whitespace and the separators U+001C to U+001F.
LISTABLE_NAME_PATTERN = r"(?U)[^\s\x1c-\x1f]+"

NO_SITE = "(none)"


def words(text: Column | str) -> Column:
    """Extract the words from text, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def listed_names(text: Column | str) -> Column:
    """Extract the names from the text of a category list."""
    return F.regexp_extract_all(text, F.lit(LISTABLE_NAME_PATTERN), 0)


def is_listable(name: Column) -> Column:
    """Check whether the name can be stored in a category list unchanged."""
    return name.rlike(rf"\A{LISTABLE_NAME_PATTERN}\z")


def message_template(message: Column | str) -> Column:
    """Return the first line with numbers and IDs masked as ``#``: tokens containing a digit, or of 8+ letters a-f."""
    number_or_id = (
        "(?<![A-Za-z0-9])(?:[A-Za-z]*+[0-9][A-Za-z0-9]*+|[a-f]{8,}+(?![A-Za-z]))"
    )
    return F.regexp_replace(F.substring_index(message, "\n", 1), number_or_id, "#")


def message_pattern(message: Column | str) -> Column:
    """Return the first line of a message, dropping any stack trace, with every number masked as ``#``."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")


def site_of(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info, port or ``www.``; ``(none)`` if missing."""
    normalized_url = F.translate(
        F.trim(url), string.ascii_uppercase, string.ascii_lowercase
    )
    authority = F.regexp_extract(normalized_url, r"\Ahttps?://([^/?#]*)", 1)
    host = F.regexp_replace(
        F.substring_index(authority, "@", -1), r"\Awww\.|:[0-9]+\z", ""
    )
    return F.coalesce(F.nullif(host, F.lit("")), F.lit(NO_SITE))
