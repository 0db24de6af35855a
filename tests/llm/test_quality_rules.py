import random
import re
from collections import Counter

from pyspark.sql import functions as F

from siftwell.llm.quality_rules import QualityRules, evaluate_quality
from siftwell.llm.queries import quality_verdicts, read_table
from tests.llm.support import collect_by_key, make_text, words
from tests.support import data_folder, get_physical_plan

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_statistics(text: str | None) -> list:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_statistics_match_python_reference(documents):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "a ",
        "é ",
        "#",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        " ",
        "\x1f",
        "\x00",
        "😀 ",
        "| ",
        "a a a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        make_text(1),
        make_text(1),
        make_text(2, 150_000) + "\n" + make_text(2, 30),
    ]
    rows = collect_by_key(evaluate_quality(documents(texts)))
    assert [[rows[n][name] for name in STATISTICS] for n in range(len(texts))] == list(
        map(plain_statistics, texts)
    )


def test_failed_lines_are_removed_and_counted(documents):
    first, second = make_text(1, 80), make_text(2, 10)
    lines = [
        "Home | News | About us | Contact.",
        first,
        "",
        "a heading without a full stop",
        "BUY!! NOW!! CHEAP!!",
        second,
        "We use cookies to improve this site.",
        second,
        "Read more...",
    ]
    (row,) = evaluate_quality(documents(["\n".join(lines)])).collect()
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 2, 2)
    assert row.kept and row.clean_text == f"{first}\n\n{second}"
    assert row.word_chars - row.lost_chars == len("".join(row.clean_text.split()))


def test_rejects_document_when_too_much_text_is_removed(documents):
    texts = [
        make_text(1, 40) + "\n" + " | ".join(words(2, 60)),
        make_text(1, 19) + "\nno stop",
    ]
    assert [
        (row.base_failed, row.kept)
        for row in evaluate_quality(documents(texts)).collect()
    ] == [(False, False)] * 2
    assert (
        evaluate_quality(documents(texts[:1]), QualityRules(max_lost_share=0.9))
        .first()
        .kept
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    schema = "doc_id long, text string, Kept string, `a.b` int"
    rows = [
        (None, make_text(1), "old", 1),
        (1, None, None, None),
        (1, None, None, None),
    ]
    result = evaluate_quality(frame(rows, schema))
    assert Counter((row.doc_id, row.kept, row["a.b"]) for row in result.collect()) == {
        (None, True, 1): 1,
        (1, False, None): 2,
    }
    assert evaluate_quality(frame([], schema)).collect() == []


def test_quality_verdicts_match_labels_without_shuffle(spark):
    folder = data_folder("sf0.01")
    quality_df = quality_verdicts(spark, folder)
    assert "Exchange" not in get_physical_plan(quality_df)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
