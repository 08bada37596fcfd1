"""64-bit hashing of words and word sequences. Text is ASCII-lowercased and tokenized on ASCII whitespace."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hashmark.llm.batches import byte_view, concat_ranges, find_run_starts

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Text ``i`` starts at byte ``offsets[i]`` of ``data`` and at word ``bounds[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks, each hashed with its distance to the word's end."""
        n_blocks = (self.ends - self.starts + 7) // 8
        block_offsets = np.repeat(self.starts, n_blocks) + 8 * concat_ranges(
            0, n_blocks
        )
        bytes_left = (np.repeat(self.ends, n_blocks) - block_offsets).astype(np.uint64)
        windows = sliding_window_view(np.pad(self.data, (0, 8)), 8).view("<u8")[:, 0]
        blocks = windows[block_offsets] << 64 - 8 * np.minimum(bytes_left, 8)
        prefix_sums = np.cumsum(sequence_hashes([bytes_left, blocks]))
        return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts into words."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a uniformly distributed hash for each row of the unsigned integer ``columns``."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = hashes + _GOLDEN_GAMMA + column
        hashes *= _FIRST_FACTOR
        hashes ^= hashes >> 32
    hashes *= _SECOND_FACTOR
    hashes ^= hashes >> 31
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    # Zero-pad after each text to keep shingles from crossing text boundaries and to complete those of short texts.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = sequence_hashes(
        padded[shift : len(padded) - width + shift] for shift in range(width)
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts, n_shingles, strict=True)
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]
