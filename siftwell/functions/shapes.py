"""Log message shapes: messages with their variable parts, such as numbers, IDs and stack traces, masked."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "<*>"

# A match never starts inside a word, which keeps matching time linear. Java's lookbehind sees only the low surrogate
# of a letter above U+FFFF, so surrogates are treated as letters.
_TOKEN_START = r"(?<![\w\p{Cs}])(?<![\w\p{Cs}][.-])"
_API_VERSION = r"v\d+\b"
_QUANTITY = r"\d++(?:\.\d++)?(?=(?:[num]?s|[kKMGT]i?B)\b)"
_TOKEN_WITH_DIGIT = r"(?:[^\W\d]++[.-]?+)*+\d\w*+(?:[.-]\w++)*+"
_NUMBER_OR_ID = rf"{_TOKEN_START}(?!{_API_VERSION})(?:{_QUANTITY}|{_TOKEN_WITH_DIGIT})"
_STACK_TRACE = r"(?<=\n)[ \t][^\n]*+(?:\n[ \t][^\n]*+)*+"
_SERIALIZED_OBJECT = r"""\A ?\[?\{["'](?s:.*+)"""

# A literal placeholder in the message is treated as a variable, so every placeholder in a shape maps to a variable.
_VARIABLE = rf"(?U)<\*>|{_NUMBER_OR_ID}|{_STACK_TRACE}|{_SERIALIZED_OBJECT}"
_WORD = r"\w++(?:['.-]\w++)*+"
_TOKEN = rf"{_VARIABLE}|({_WORD}|[^\w<\n]++|[<\n])"


def shape_of(message: Column | str) -> Column:
    """Replace each variable in the message with ``<*>``."""
    return F.regexp_replace(message, _VARIABLE, PLACEHOLDER)


def shape_words(shape: Column | str) -> Column:
    """Extract the distinct words from a shape, in any Unicode script."""
    return F.array_distinct(F.regexp_extract_all(shape, F.lit(rf"(?U){_WORD}"), 0))


def tokens(message: Column | str) -> Column:
    """Tokenize the message into variables, words and separators. Concatenating them reproduces the message."""
    return F.regexp_extract_all(message, F.lit(_TOKEN), 0)


def constant_tokens(message: Column | str) -> Column:
    """Like ``tokens``, but each variable is replaced with an empty string."""
    return F.regexp_extract_all(message, F.lit(_TOKEN), 1)


def is_word(token: Column) -> Column:
    """Check whether a token from ``constant_tokens`` is a word rather than a variable, whitespace or punctuation."""
    return token.rlike(r"(?U)\A\w")
