"""Byte-level byte-pair encoding (BPE) and decoding, implemented as DuckDB queries that run locally in each task."""

import base64
import os
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from siftwell.llm import arrays
from siftwell.llm.frames import column, with_arrow_columns

RANK_FILE = "byte_bpe_50k.tiktoken"

# GPT-2 pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per encoding batch, and the size limit of each worker's token cache.
_TEXT_BATCH_BYTES = 3 * 2**20
_MEMORY_BYTES = 32 * 2**20
# A recursive query keeps every iteration in memory, so limit its input rows.
_ROWS_PER_QUERY = 2**17
_LONG_WORD_BYTES = 64

# One row per token per word. Each iteration merges the word's leftmost lowest-rank pair, i.e. the minimum
# ``rank << 32 | pos``: the left row is dropped and the right row becomes the new token. A word with no merges left is done.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, pos, token, following, done) AS (
    SELECT word, pos, token, following, false FROM symbols
    UNION ALL
    SELECT word, pos - coalesce(pos > place, false)::INTEGER,
           CASE WHEN pos = place + 1 THEN merged ELSE token END,
           CASE WHEN pos = place - 1 THEN merged ELSE following END,
           place IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS place
        FROM (
            SELECT word, min(priority | pos) AS best
            FROM state JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND pos IS DISTINCT FROM place
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

# Variant for long words, which would otherwise need one iteration per byte. Ranks only increase as a word is merged, so
# the next iterations would merge the pair's other occurrences from left to right. This query merges them all at once.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE state(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM symbols
    UNION ALL (
        WITH ranked AS (
            SELECT word, pos, token, rank, min(rank) OVER (PARTITION BY word) AS best
            FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following FROM state WHERE NOT done)
            LEFT JOIN merges USING (token, following)
        ), counted AS (
            SELECT *, pos - coalesce(max(pos) FILTER (rank IS DISTINCT FROM best) OVER earlier, -1) AS in_run
            FROM ranked
            WINDOW earlier AS (PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
        SELECT word, (row_number() OVER (PARTITION BY word ORDER BY pos) - 1)::INTEGER,
               CASE WHEN rank = best THEN best ELSE token END, best IS NULL
        FROM counted
        WHERE best IS NULL OR in_run % 2 = 1
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, pos
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT text, count(*) AS known, unhex(string_agg(digits, '' ORDER BY pos)) AS content
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
"""


def _find_split_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of segment boundaries that no ``SPLIT_PATTERN`` match can cross.

    A space followed by non-whitespace always starts a match. Non-ASCII whitespace has a UTF-8 lead byte
    of C2 or E1 to E3, so a space followed by one of those bytes is not used as a boundary.
    """
    next_bytes = data[1:]
    maybe_space = (
        arrays.is_space(next_bytes)
        | (next_bytes == 0xC2)
        | ((next_bytes >= 0xE1) & (next_bytes <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(next_bytes)] = (data[:-1] == 0x20) & ~maybe_space
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_selected_lists(
    list_array: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group defined by ``offsets``."""
    selected = list_array.take(indices)
    return arrays.lists(selected.offsets.to_numpy()[offsets], selected.values)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a rank file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class BytePairCodec:
    """Per-worker BPE codec backed by DuckDB. Caches tokens for the first segments seen, which include the common ones."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._contents = pa.array(ranks, pa.large_binary())
        self._tokens = pa.array(ranks.values(), pa.int32())
        self._known = pa.array([], pa.large_binary())
        self._known_tokens = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _connection(self) -> duckdb.DuckDBPyConnection:
        """DuckDB connection with a ``vocabulary`` table and a ``merges`` table of all pairs that form a token."""
        ranks = self._ranks
        merges = [
            (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
            for token_bytes, rank in ranks.items()
            for split in range(1, len(token_bytes))
            if token_bytes[:split] in ranks and token_bytes[split:] in ranks
        ]
        merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "rank"],
        )
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.register(
            "given_tokens", pa.table({"content": self._contents, "token": self._tokens})
        )
        connection.register("given_merges", merges)
        connection.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(content) AS digits FROM given_tokens"
        )
        connection.execute(
            "CREATE TABLE merges AS SELECT *, rank::BIGINT << 32 AS priority FROM given_merges"
        )
        return connection

    def _query(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._connection.register(name, table)
        return self._connection.sql(statement).to_arrow_table()

    def _merge(self, words: pa.Array, statement: str) -> list[pa.ListArray]:
        """Apply BPE merges to non-empty words and return their token ids, one list array per chunk."""
        results = []
        for chunk in arrays.iter_chunk_slices(
            arrays.byte_view(words)[1], _ROWS_PER_QUERY
        ):
            data, offsets = arrays.byte_view(words[chunk])
            sizes = np.diff(offsets)
            tokens = self._byte_tokens[data]
            next_tokens = np.roll(tokens, -1)
            next_tokens[offsets[1:] - 1] = -1
            word_ids = arrays.segment_ids(sizes).astype(np.int32)
            pos = arrays.concat_ranges(0, sizes).astype(np.int32)
            symbols = pa.table(
                {
                    "word": word_ids,
                    "pos": pos,
                    "token": tokens,
                    "following": next_tokens,
                }
            )
            merged = self._query(statement, symbols=symbols)
            counts = np.bincount(merged["word"].to_numpy())
            results.append(
                arrays.lists(
                    arrays.sizes_to_offsets(counts), merged["token"].to_numpy()
                )
            )
        return results

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by direct vocabulary lookup, falling back to BPE merges over its bytes."""
        vocab_indices = pc.index_in(words, self._contents)
        in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        groups = [
            np.flatnonzero(mask)
            for mask in (in_vocab, ~in_vocab & ~is_long, ~in_vocab & is_long)
        ]
        encoded = [
            arrays.lists(
                np.arange(len(groups[0]) + 1),
                self._tokens.take(vocab_indices.drop_null()),
            ),
            *self._merge(words.take(groups[1]), MERGE_PAIRS_SQL),
            *self._merge(words.take(groups[2]), MERGE_ALL_OCCURRENCES_SQL),
        ]
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(groups)))

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Encode distinct text segments. Only those missing from this worker's cache are split and merged."""
        cache_hits = pc.index_in(self._known, segments)
        indices = np.full(len(segments), -1)
        indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))

        matches = map(
            regex.compile(SPLIT_PATTERN).findall, arrays.to_python_strings(uncached)
        )
        matches = pa.array(matches, pa.list_(pa.string()), size=len(uncached))
        words = matches.values.cast(pa.large_binary()).dictionary_encode()
        new_tokens = _concat_selected_lists(
            self._encode_words(words.dictionary),
            words.indices,
            matches.offsets.to_numpy(),
        )
        all_tokens = pa.concat_arrays([self._known_tokens, new_tokens])
        if self._known.nbytes + uncached.nbytes + all_tokens.nbytes <= _MEMORY_BYTES:
            self._known, self._known_tokens = (
                pa.concat_arrays([self._known, uncached]),
                all_tokens,
            )
        return all_tokens.take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = arrays.byte_view(texts)
        boundaries = _find_split_boundaries(data, offsets)
        segments = arrays.from_byte_view(data, boundaries).dictionary_encode()
        segment_tokens = self._encode_stretches(segments.dictionary)
        return _concat_selected_lists(
            segment_tokens, segments.indices, np.searchsorted(boundaries, offsets)
        )

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes. Raises ValueError if an id is null or not in the vocabulary."""
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        decoded = [b""] * len(sizes)
        for chunk in arrays.iter_chunk_slices(
            arrays.sizes_to_offsets(sizes), _ROWS_PER_QUERY
        ):
            tokens = token_ids[chunk].flatten()
            text_ids = chunk.start + arrays.segment_ids(sizes[chunk])
            pos = np.arange(len(tokens), dtype=np.int32)
            joined = self._query(
                JOIN_TOKEN_BYTES_SQL,
                encoded=pa.table({"text": text_ids, "pos": pos, "token": tokens}),
            )
            if joined["known"].to_numpy().sum() != len(tokens):
                raise ValueError("a token id is not in the vocabulary")
            for text_id, content in zip(
                joined["text"].to_pylist(), joined["content"].to_pylist()
            ):
                decoded[text_id] = content
        return decoded


def _broadcast_codec(
    df: DataFrame, ranks: Mapping[bytes, int]
) -> Callable[[], BytePairCodec]:
    """Broadcast the fixed-size vocabulary and return a codec getter. Each worker reuses its copy and codec across tasks."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    broadcast = df.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def get_codec() -> BytePairCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = BytePairCodec(broadcast.value["ranks"])
        return broadcast.value["codec"]

    return get_codec


def encode_texts(
    documents: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``token_ids`` and their count, ``n_tokens``. No special tokens are added.

    A token's rank is both its id and the order in which it was learned; see ``load_ranks``.

    Null texts are treated as empty and produce no tokens; texts and words may have any length. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Output columns overwrite existing
    columns of the same name; other columns pass through unchanged, including nulls.
    """
    get_codec = _broadcast_codec(documents, ranks)

    def encode_batch(texts: pa.Array) -> list:
        token_ids = get_codec().encode(texts)
        return [token_ids, token_ids.value_lengths()]

    source = column(text_col).cast("string")
    return with_arrow_columns(
        documents,
        source,
        encode_batch,
        "token_ids array<int>, n_tokens long",
        [text_col],
        _TEXT_BATCH_BYTES,
    )


def decode_tokens(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is valid UTF-8 unless the ids end mid-character.

    Null lists are treated as empty, and a null or out-of-vocabulary id fails the job. Rows and other columns are
    handled as in ``encode_texts``.
    """
    get_codec = _broadcast_codec(encoded_df, ranks)
    return with_arrow_columns(
        encoded_df,
        column(token_ids_col).cast("array<int>"),
        lambda ids: [get_codec().decode(ids)],
        "decoded binary",
    )


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Encode and then decode each text in the same task, for verifying that a vocabulary is lossless.

    Replaces the text column with ``n_tokens``, ``packed_ids`` (little-endian uint32, as stored in training
    shards) and ``decoded``. Edge cases and other columns are handled as in ``encode_texts``.
    """
    get_codec = _broadcast_codec(documents, ranks)

    def round_trip_batch(texts: pa.Array) -> list:
        token_ids = get_codec().encode(texts)
        packed = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        offsets = 4 * token_ids.offsets.to_numpy().astype(np.int64)
        return [
            token_ids.value_lengths(),
            arrays.from_byte_view(packed, offsets),
            get_codec().decode(token_ids),
        ]

    source = column(text_col).cast("string")
    return with_arrow_columns(
        documents,
        source,
        round_trip_batch,
        "n_tokens long, packed_ids binary, decoded binary",
        [text_col],
        _TEXT_BATCH_BYTES,
    )
