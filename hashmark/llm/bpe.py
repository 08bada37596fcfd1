"""Byte-level byte-pair encoding (BPE) by backtracking over an Aho-Corasick automaton.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes alone yields the same two tokens. The encoder therefore takes the longest token that is compatible with
the previous one, and backtracks when there is none. Dead-end positions are never revisited, so the running time is
linear in the length of the text.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    WorkerCache,
    lengths_to_offsets,
    list_array,
    map_slices,
    struct_array,
)
from hashmark.llm.documents import valid_utf8_text, with_struct_fields
from hashmark.sources import filesystem

# Pre-tokenization pattern of common byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limits: entries for token pair compatibility, and bytes for encoded pieces.
_MEMO_PAIRS, _MEMO_BYTES = 1 << 18, 48 << 20
_NO_RANK = 1 << 62


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary. Each line has a Base64-encoded token and its rank, which is also its id."""
    content = filesystem.read_text(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} must have a token for every byte.")
    return ranks


def _is_valid_token_pair(ranks: Mapping[str, int], left: str, right: str) -> bool:
    """Return whether BPE-merging two tokens' bytes reproduces them. ``left`` is empty at the start of a piece."""
    parts = list(left + right)
    while len(parts) > 1:
        merge_ranks = [
            ranks.get(first + second, _NO_RANK) for first, second in pairwise(parts)
        ]
        min_rank = min(merge_ranks)
        if min_rank == _NO_RANK:
            break
        index = merge_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == ([left, right] if left else [right])


class Encoder:
    """Encodes texts as lists of token ids. The automaton works on strings, so tokens are stored as Latin-1."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._compatible = lru_cache(_MEMO_PAIRS)(
            partial(_is_valid_token_pair, self._ranks)
        )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            prefixes = (token[:length] for length in range(len(token), 0, -1))
            self._automaton.add_word(
                token, tuple(prefix for prefix in prefixes if prefix in self._ranks)
            )
        self._automaton.make_automaton()

    def _backtrack(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so the last write to each position holds all its tokens, longest first.
        candidates = [()] * len(piece)
        for end_index, matches in self._automaton.iter(piece):
            candidates[end_index + 1 - len(matches[0])] = matches

        tokens = [""]
        position = 0
        is_dead_end = bytearray(len(piece) + 1)
        while position < len(piece):
            for token in candidates[position]:
                if not is_dead_end[position + len(token)] and self._compatible(
                    tokens[-1], token
                ):
                    tokens.append(token)
                    position += len(token)
                    break
            else:
                is_dead_end[position] = True
                position -= len(tokens.pop())
        return tokens[1:]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        latin1 = (
            piece.decode("latin-1")
            for piece in pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        ids, offsets = [], [0]
        for piece in latin1:
            ids += map(
                self._ranks.__getitem__,
                [piece] if piece in self._ranks else self._backtrack(piece),
            )
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.int32))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces with caching. The cache is two Arrow arrays, a fifth of the size of a dict."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Evict the newer half, since the pieces seen first tend to be the most common.
            older_half = slice(len(self._known) // 2)
            self._known, self._known_ids = (
                self._known[older_half],
                self._known_ids[older_half],
            )
        piece_indices = pc.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_pieces))
        new_ids = self._encode_pieces(new_pieces)
        self._known, self._known_ids = map(
            pa.concat_arrays, ([self._known, new_pieces], [self._known_ids, new_ids])
        )
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        split_texts = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pieces = [pa.array(row, pa.large_string()) for row in split_texts]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            ids.offsets.to_numpy()[lengths_to_offsets([len(row) for row in pieces])],
            ids.values,
        )


class Decoder:
    """Decodes lists of token ids back into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            chain(map(id_to_token.get, range(max(id_to_token) + 1)), [None]),
            pa.binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if any of its ids is null or not in the vocabulary."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(list_array(lengths_to_offsets(lengths), tokens), b"")


def with_token_ids(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle.

    Each match of ``pattern``, which must have no capture groups, is encoded separately. There are no special tokens.
    Null or empty text produces no tokens.
    """
    encoder = WorkerCache(docs.sparkSession, Encoder, dict(ranks), pattern)
    token_ids = map_slices(
        lambda texts: encoder.get().encode(texts), "array<int>", valid_utf8_text()
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decoded(
    spark: SparkSession, token_ids: Column | str, ranks: Mapping[bytes, int]
) -> Column:
    """Decode ``token_ids`` to a binary column: empty for a null list, null if any id is null or unknown."""
    decoder = WorkerCache(spark, Decoder, dict(ranks))
    return map_slices(
        lambda id_lists: decoder.get().decode(id_lists), "binary", token_ids
    )


def with_round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the ``with_token_ids`` columns plus the ``decoded`` bytes, encoding and decoding in a single UDF."""
    codec = WorkerCache(
        docs.sparkSession,
        lambda vocab: (Encoder(vocab, pattern), Decoder(vocab)),
        dict(ranks),
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.get()
        ids = encoder.encode(texts)
        return struct_array(
            token_ids=ids,
            n_tokens=pc.list_value_length(ids),
            decoded=decoder.decode(ids),
        )

    return_type = "token_ids array<int>, n_tokens long, decoded binary"
    return with_struct_fields(
        docs, map_slices(encode_and_decode, return_type, valid_utf8_text())
    )
