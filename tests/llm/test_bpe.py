import hashlib
import random
import string
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from siftwell.llm import bpe
from siftwell.llm.queries import read_table, token_round_trip
from tests.llm.support import collect_by_key, make_text
from tests.support import data_folder


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(ranks):
    rng = random.Random(2)
    fragments = [
        *" \n\t\r\x0b\x1c\x00\x85\xa0  　'aés1²٣.©—漢😀́",
        "  ",
        "'ll",
        "'S",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        "a" * 100_001,
        " " * 3000 + "x",
        "=" * 777,
        "ab" * 501,
        make_text(1, 20_000),
    ]
    for alphabet in ("ao", string.ascii_letters):
        texts += ["".join(rng.choices(alphabet, k=size)) for size in (64, 65, 400)]
    codec = bpe.BytePairCodec(ranks)
    expected = list(map(reference_encoder(ranks), texts))
    assert codec.encode(pa.array(texts[:700])).to_pylist() == expected[:700]
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids) == [text.encode() for text in texts]


def test_merges_leftmost_pair_on_rank_tie():
    codec = bpe.BytePairCodec(
        {bytes([value]): value for value in range(256)}
        | {b"bc": 256, b"aa": 257, b"ab": 258}
    )
    assert codec.encode(pa.array(["aaa", "abc", "a" * 101])).to_pylist() == [
        [257, 97],
        [97, 256],
        [257] * 50 + [97],
    ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(ranks, documents):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.BytePairCodec(ranks).decode(pa.array([[1, 10**6]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode_texts(documents(["a"]), {b"a": 0})


def test_handles_edge_case_rows_and_column_name_collisions(frame, ranks):
    schema = "doc_id long, text string, n_tokens string, decoded int"
    rows = [
        (None, None, "old", 1),
        (1, "", None, None),
        (2, "héllo", "old", 1),
        (2, "héllo", "old", 1),
    ]
    result = bpe.decode_tokens(
        bpe.encode_texts(frame(rows, schema).coalesce(1), ranks), ranks
    ).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, bytes(row.decoded)) for row in result
    ) == {
        (None, 0, b""): 1,
        (1, 0, b""): 1,
        (2, 3, "héllo".encode()): 2,
    }
    assert bpe.round_trip(frame([], schema), ranks).collect() == []


def test_round_trip_query_hashes_token_ids_and_text(spark, ranks):
    folder = data_folder("sf0.001")
    encode = reference_encoder(ranks)
    rows = collect_by_key(token_round_trip(spark, folder))
    for doc_id, text in (
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    ):
        ids = encode(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert rows[doc_id] == (doc_id, len(ids), *digests)
