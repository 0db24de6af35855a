"""Line-level quality filtering: drop the lines that fail a rule, then reject documents that lose too much text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from siftwell.llm import arrays
from siftwell.llm.frames import column, with_arrow_columns

# Symbols that are rare in prose, and the separators used in menus and breadcrumbs.
SYMBOLS = b"#*$%&|<>"
_SEPARATOR = r"\||\s[>»›•·]\s"

# Sentence-ending punctuation anywhere in the line, or trailing punctuation that continues onto the next line.
_PUNCTUATED = r"[.!?…。！？।؟۔]|[:;,]\s*$"

_NAVIGATION_LINE = (
    r"^\W*(?:home|menu|search|sign (?:in|up)|log ?(?:in|out)|skip to (?:main )?content|back to top|read more"
    r"|click here|(?:next|previous)(?: page| post)?|page \d+ of \d+|share(?: this)?)\W*$"
)

BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_chars long, kept boolean, "
    "clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Character counts are in code points and exclude ASCII whitespace."""

    # Minimum document word count, checked both before and after line filtering.
    min_words: int = 20
    # Maximum percentage of a document's words covered by duplicate n-grams of ``repeat_window`` words.
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # A line fails the punctuation rule if it has none, or if symbols, ! and ? reach this count and exceed this ratio.
    min_noise_marks: int = 4
    max_noise_share: float = 0.1
    # A line is navigation if it is a standalone link label, or has 3+ delimited items of at most this mean length.
    max_item_words: float = 4
    # A line is boilerplate if it duplicates an earlier line, or has at most this many words and a listed phrase.
    max_notice_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document is rejected if failed lines account for more than this fraction of its characters.
    max_lost_share: float = 0.5


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in byte_values])


def _flag_duplicate_lines(lines: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    _, first_indices = np.unique(
        doc_ids << 32 | lines.dictionary_encode().indices.to_numpy(), return_index=True
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def _count_repeat_words(
    words: pa.Array, word_counts: np.ndarray, window: int
) -> np.ndarray:
    """Count the words in each document covered by an n-gram that occurs more than once in that document."""
    covered = np.zeros(len(words), bool)
    if len(words) >= window:
        word_ids = words.dictionary_encode().indices.to_numpy()
        doc_ids = arrays.segment_ids(word_counts).astype(np.int32)
        n_windows = len(words) - window + 1
        # Hashing cheaply filters out nearly all n-grams. The remaining candidates are compared exactly.
        hashes = doc_ids[:n_windows].astype(np.uint64)
        word_ids_u64 = word_ids.astype(np.uint64)
        for shift in range(window):
            hashes = arrays.mix64(hashes) + word_ids_u64[shift : shift + n_windows]
        sorted_hashes = np.sort(hashes)
        is_candidate = pc.is_in(
            hashes, pa.array(sorted_hashes[~arrays.run_start_mask(sorted_hashes)])
        ).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            is_candidate & (doc_ids[:n_windows] == doc_ids[window - 1 :])
        )
        rows = np.column_stack(
            [doc_ids[starts], sliding_window_view(word_ids, window)[starts]]
        )
        ngrams = arrays.from_byte_view(
            rows.ravel().view(np.uint8), np.arange(len(rows) + 1) * 4 * (window + 1)
        )
        ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
        covered[
            starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(window)
        ] = True
    return arrays.count_per_segment(covered, arrays.sizes_to_offsets(word_counts))


def _evaluate_rules(rules: QualityRules, texts: pa.Array) -> list:
    doc_lines = pc.split_pattern(texts.fill_null(""), "\n")
    lines = doc_lines.flatten()
    line_offsets = doc_lines.offsets.to_numpy()
    sum_per_doc = partial(arrays.sums, offsets=line_offsets)

    data, offsets = arrays.byte_view(lines)
    _, word_sizes, word_offsets = arrays.find_words(data, offsets)
    word_counts = np.diff(word_offsets)
    char_counts = arrays.sums(word_sizes, word_offsets) - arrays.count_per_segment(
        arrays.is_continuation(data), offsets
    )
    symbol_counts = arrays.count_per_segment(_is_any_of(data, SYMBOLS), offsets)
    noise_counts = symbol_counts + arrays.count_per_segment(
        _is_any_of(data, b"!?"), offsets
    )
    separator_counts = pc.count_substring_regex(lines, _SEPARATOR).to_numpy()
    is_duplicate = (word_counts > 0) & _flag_duplicate_lines(
        lines, arrays.segment_ids(np.diff(line_offsets))
    )

    is_noisy = (noise_counts >= rules.min_noise_marks) & (
        noise_counts > rules.max_noise_share * char_counts
    )
    fails_punctuation = is_noisy | (word_counts > 0) & ~_matches(lines, _PUNCTUATED)
    is_menu = (separator_counts >= 2) & (
        word_counts - separator_counts <= rules.max_item_words * (separator_counts + 1)
    )
    is_navigation = is_menu | _matches(lines, _NAVIGATION_LINE)
    is_boilerplate = is_duplicate.copy()
    if rules.boilerplate_phrases:
        phrase_pattern = "|".join(
            rf"\Q{phrase}\E" for phrase in rules.boilerplate_phrases
        )
        is_boilerplate |= (word_counts <= rules.max_notice_words) & _matches(
            lines, phrase_pattern
        )
    failed = fails_punctuation | is_navigation | is_boilerplate

    n_words = sum_per_doc(word_counts)
    word_chars = sum_per_doc(char_counts)
    lost_chars = sum_per_doc(char_counts * failed)
    all_words = arrays.from_byte_view(
        data[~arrays.is_space(data)], arrays.sizes_to_offsets(word_sizes)
    )
    n_repeat_words = _count_repeat_words(all_words, n_words, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    has_enough_text = (lost_chars <= rules.max_lost_share * word_chars) & (
        sum_per_doc(word_counts * ~failed) >= rules.min_words
    )
    clean_lines = arrays.lists(
        arrays.sizes_to_offsets(sum_per_doc(~failed)), lines.filter(~failed)
    )
    return [
        n_words,
        word_chars,
        sum_per_doc(symbol_counts),
        sum_per_doc(is_duplicate),
        n_repeat_words,
        base_failed,
        sum_per_doc(fails_punctuation),
        sum_per_doc(is_navigation),
        sum_per_doc(is_boilerplate),
        lost_chars,
        has_enough_text & ~base_failed,
        pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    ]


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` with failed lines removed, and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` describe the original text; ``base_failed`` flags it as too short or too
    repetitive. ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` count the lines failing
    each type of rule, and ``lost_chars`` counts the characters removed with them. Blank lines never fail.

    Null text is treated as empty and fails. Each row is evaluated in full and independently, so duplicate rows are
    preserved and empty input gives empty output. The added columns overwrite existing columns of the same name;
    other columns pass through unchanged, including nulls.
    """
    return with_arrow_columns(
        documents,
        column(text).cast("string"),
        partial(_evaluate_rules, rules),
        _QUALITY_RESULT_SCHEMA,
    )
