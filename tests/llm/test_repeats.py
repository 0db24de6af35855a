import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm.arrays import byte_view
from siftwell.llm.queries import read_table, repeated_passages
from siftwell.llm.repeats import remove_repeats
from siftwell.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.support import collect_by_key, make_text
from tests.support import data_folder, simulate_executor_loss


def reference_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded_texts
        for start in range(len(data) - min_bytes + 1)
    )
    spans = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def collect_removed_spans(df) -> list[list[tuple[int, int]]]:
    return [
        list(map(tuple, row.removed_spans))
        for _, row in sorted(collect_by_key(df).items())
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_return_longest_repeat_at_each_offset(seed):
    rng = random.Random(seed)
    alphabet = b"\x00\xffa"[: 1 + seed % 3]
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(1 + seed % 7)
    ]
    copy_counts = [rng.choice([1, 1, 1, 2, 10**9]) for _ in strings]

    def get_longest_repeat_length(string: bytes, start: int) -> int:
        def count_occurrences(substring: bytes) -> int:
            return sum(
                n * other.startswith(substring, i)
                for other, n in zip(strings, copy_counts)
                for i in range(len(other))
            )

        return max(
            (
                n
                for n in range(1, len(string) - start + 1)
                if count_occurrences(string[start : start + n]) > 1
            ),
            default=0,
        )

    index = RunLengthIndex.build(*byte_view(pa.array(strings)), np.array(copy_counts))
    assert index.matching_statistics().tolist() == [
        get_longest_repeat_length(s, start) for s in strings for start in range(len(s))
    ]


def test_suffixes_are_sorted_and_duplicates_add_no_runs():
    text = (make_text(1, 20) * 3).encode()
    symbols = np.frombuffer(text, np.uint8).astype(np.uint16)
    assert suffix_array(symbols).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    single_copy_index, multi_copy_index = (
        RunLengthIndex.build(*byte_view(pa.array([text])), np.array([n]))
        for n in (1, 1000)
    )
    assert (
        len(single_copy_index.targets) == len(multi_copy_index.targets) < len(text) / 2
    )
    assert multi_copy_index.run_starts[-1] == 1000 * (len(text) + 1)


def test_repeats_match_brute_force_on_edge_case_texts(documents):
    passage = make_text(1, 40)
    long_text = make_text(2, 35_000)
    at_threshold = make_text(3).encode("ascii", "ignore").decode()[:200]
    below_threshold = "q" + "rs" * 99
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "cd" * 5000,
        long_text,
        long_text[130_900:131_400],
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        passage[:150],
        passage[150:],
    ]
    texts += [
        f"{make_text(4)} {passage} {make_text(5)} {passage}",
        make_text(6),
        make_text(6),
        make_text(7),
    ]
    assert collect_removed_spans(remove_repeats(documents(texts))) == reference_spans(
        texts, 200
    )


def test_splitting_skewed_anchor_groups_preserves_result(spark, documents, as_if_large):
    rng = random.Random(5)
    shared_text = make_text(1, 10)
    texts = [
        make_text(10 + n, 5)
        + shared_text[rng.randint(0, 30) : rng.randint(40, 70)]
        + make_text(500 + n % 50, 5)
        for n in range(150)
    ]
    texts += ["".join(rng.choices(["ab" * 7, "abb" * 4, "a"], k=12)) for _ in range(50)]
    result = remove_repeats(documents(texts), min_bytes=50, max_group=4)
    simulate_executor_loss(spark)
    assert collect_removed_spans(result) == reference_spans(texts, 50)


def test_handles_split_utf8_characters_edge_case_keys_and_column_name_collisions(frame):
    schema = (
        "doc_id long, text string, removed_spans string, id string, spans int, row int"
    )
    # é and è share their first UTF-8 byte, so the match ends inside a character.
    rows = [(1, "1 shared é!", "old", "a", 1, 2), (1, "2 shared è?", None, "b", 3, 4)]
    rows += [(None, "twice over", None, None, None, None)] * 2
    result = remove_repeats(frame(rows, schema), min_bytes=6).collect()
    assert Counter(
        (row.doc_id, bytes(row.kept_bytes), row.clean_text, row.id, row.spans)
        for row in result
    ) == {
        (1, b"1\xa9!", "1!", "a", 1): 1,
        (1, b"2\xa8?", "2?", "b", 3): 1,
        (None, b"", "", None, None): 2,
    }
    assert remove_repeats(frame([], schema)).collect() == []


def test_repeated_passages_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    doc_ids, texts = zip(
        *read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    rows = collect_by_key(repeated_passages(spark, folder))
    for doc_id, text, spans in zip(doc_ids, texts, reference_spans(texts, 200)):
        kept_bytes = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        assert rows[doc_id] == (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
