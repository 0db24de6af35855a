"""Tests for word counts."""

import random
import string
from collections import Counter

from siftwell import schemas
from siftwell.jobs.words import write_word_counts
from siftwell.operators.words import frequent_words, top_words_by_language
from siftwell.sources.text import read_lines
from siftwell.streaming.words import start_word_totals
from tests.support import assert_rows, write_file


def test_word_counts_are_written_as_text_lines(spark, tmp_path):
    write_file(tmp_path / "in/a.txt", "The the don't", "", "the x2y")
    write_word_counts(spark, str(tmp_path / "in/*.txt"), str(tmp_path / "out"))
    output_df = read_lines(spark, str(tmp_path / "out")).select("raw_line")
    assert_rows(output_df, zip(["The: 1", "the: 2", "don't: 1", "x: 1", "y: 1"]))


def test_top_words_by_language(frame):
    docs = [
        ("b a b C", "en"),
        ("b a b C", "en"),
        (None, "en"),
        ("only only", None),
        ("123", "de"),
    ]
    result_df = top_words_by_language(
        frame([(n, *doc) for n, doc in enumerate(docs)], schemas.DOCUMENT), count=2
    )
    assert_rows(
        result_df,
        [
            ("en", 1, "b", 4, 2, 0.5),
            ("en", 2, "C", 2, 2, 0.25),
            (None, 1, "only", 2, 1, 1.0),
        ],
    )


def test_frequent_words_error_bounds_hold_when_vocabulary_exceeds_sketch_capacity(
    lines,
):
    rng = random.Random(9)
    vocabulary = [
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(100_000)
    ]
    words = rng.choices(
        vocabulary, [1 / rank**0.9 for rank in range(1, 100_001)], k=400_000
    )
    counts, total = Counter(words), len(words)
    lines_df = lines(
        [" ".join(words[start : start + 100]) for start in range(0, total, 100)]
    ).repartition(3)
    rows = frequent_words(lines_df).collect()
    assert {row.word for row in rows} >= {
        word for word, count in counts.items() if count * 1000 >= total
    }
    for row in rows:
        assert row.total_words == total
        assert (
            counts[row.word] * 2000
            >= total
            >= abs(row.estimated_count - counts[row.word]) * 2000
        )


def test_frequent_words_is_empty_when_input_has_no_words(lines):
    assert (
        frequent_words(lines(["", "123"])).collect()
        == frequent_words(lines([])).collect()
        == []
    )
