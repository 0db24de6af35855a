"""Detect license notices in documents by aligning them with templates using patience diff."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.arrays import to_python_strings
from siftwell.llm.frames import column, with_arrow_columns
from siftwell.llm.license_texts import TEMPLATES, LicenseTemplate

# Treat a version number as a single token.
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")

# The search window is 1.5 times the template length, padded by this many words on each side.
_SLACK_WORDS = 2

Pair = tuple[int, int]


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with strictly increasing second values, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[pos] for pos in positions)
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def align_words(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> list[Pair]:
    """Align a text span with a template span and return the sorted index pairs of matching words.

    The common prefix and suffix are matched first. Among the remaining words that are unique on both sides, the longest
    common subsequence provides anchors. The process repeats on the gaps between anchors, where more words are unique.
    """
    pairs, gaps = [], [(text_span, template_span)]
    while gaps:
        text_span, template_span = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_span
                and template_span
                and text[text_span[end]] == template[template_span[end]]
            ):
                pairs.append((text_span[end], template_span[end]))
                text_span, template_span = text_span[rest], template_span[rest]
        template_positions = _unique_word_positions(template, template_span)
        unique_pairs = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, text_span).items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(unique_pairs):
            pairs += anchors
            before, after = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
            ], [*anchors, (text_span.stop, template_span.stop)]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in zip(before, after)
            ]
    return sorted(pairs)


class _Match(NamedTuple):
    """A candidate match. ``merit`` is the alignment score: matched words minus missing and inserted words."""

    merit: int
    license: str
    coverage: float
    words: range


class LicenseScanner:
    """Detects license notices in individual texts."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._templates = [
            (entry.license, _tokenize(entry.key_words), _tokenize(entry.text))
            for entry in templates
        ]
        if not all(
            keywords and set(keywords) <= set(words)
            for _, keywords, words in self._templates
        ):
            raise ValueError("each template needs key words, and must hold them")
        self._key_words = {
            word for _, keywords, _ in self._templates for word in keywords
        }
        self._min_coverage = min_coverage

    def _candidates(self, words: list[str]) -> Iterator[_Match]:
        """Yield matches by aligning each template around every occurrence of its rarest keyword in the text."""
        keyword_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in self._key_words:
                keyword_positions[word].append(pos)
        for license_id, keywords, template in self._templates:
            seed = min(keywords, key=lambda word: len(keyword_positions[word]))
            for i, j in (
                (i, j)
                for i in keyword_positions[seed]
                for j, word in enumerate(template)
                if word == seed
            ):
                start = max(i - 3 * j // 2 - _SLACK_WORDS, 0)
                stop = min(i + 3 * (len(template) - j) // 2 + _SLACK_WORDS, len(words))
                while i and j and words[i - 1] == template[j - 1]:
                    i, j = i - 1, j - 1
                pairs = align_words(words, template, range(start, i), range(j))
                pairs += align_words(
                    words, template, range(i, stop), range(j, len(template))
                )
                coverage = len(pairs) / len(template)
                span = range(pairs[0][0], pairs[-1][0] + 1)
                if coverage >= self._min_coverage and set(keywords) <= {
                    template[pos] for _, pos in pairs
                }:
                    yield _Match(
                        3 * len(pairs) - len(template) - len(span),
                        license_id,
                        coverage,
                        span,
                    )

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (license, coverage, begin, end) for each notice, keeping the best-scoring of overlapping matches."""
        matched_positions: set[int] = set()
        selected = []
        for match in sorted(
            self._candidates(_tokenize(text)),
            key=lambda m: (-m.merit, m.license, m.words.start),
        ):
            if matched_positions.isdisjoint(match.words):
                matched_positions.update(match.words)
                selected.append(match)
        spans = [word.span() for word in _WORD.finditer(text)] if selected else []
        selected.sort(key=lambda match: match.words.start)
        return [
            (m.license, m.coverage, spans[m.words[0]][0], spans[m.words[-1]][1])
            for m in selected
        ]

    def scan_all(self, texts: pa.Array) -> list[list]:
        """Scan a batch of texts, prefiltering on each template's longest keyword since a match must contain it."""
        pattern = "|".join(
            sorted(
                {
                    re.escape(max(keywords, key=len))
                    for _, keywords, _ in self._templates
                }
            )
        )
        has_keyword = pc.match_substring_regex(texts, pattern, ignore_case=True)
        notices: list[list] = [[] for _ in range(len(texts))]
        for row, text in zip(
            pc.indices_nonzero(has_keyword).to_pylist(),
            to_python_strings(texts.filter(has_keyword)),
        ):
            notices[row] = self.scan(text)
        return notices


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``notices`` column in document order and a sorted, deduplicated ``licenses`` column.

    Each notice has a ``license``, a ``coverage`` (the fraction of template words matched, at least ``min_coverage``)
    and ``begin`` and ``end`` offsets in code points. Matching ignores case, punctuation and line breaks.
    Ties between overlapping matches are broken by license name.

    Null text is treated as empty, and long texts are not truncated. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. The added columns overwrite any with the same names; other
    columns pass through unchanged, including nulls.
    """
    scanner = LicenseScanner(templates, min_coverage)
    schema = "notices array<struct<license: string, coverage: double, begin: long, end: long>>"
    scanned = with_arrow_columns(
        documents,
        column(text).cast("string"),
        lambda texts: [scanner.scan_all(texts)],
        schema,
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("notices.license"))
    )
