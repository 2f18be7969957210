"""Vectorised tokenization of texts into 64-bit word hashes, without a Python object per word.

A word is a run of characters other than ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Process texts in chunks of about this many bytes so that working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


class TokenizedTexts(NamedTuple):
    """Word hashes and line offsets for a contiguous chunk of texts in a batch."""

    rows: slice  # position of the chunk within the batch
    hashes: np.ndarray
    line_bounds: np.ndarray  # line i has the words line_bounds[i]:line_bounds[i + 1]
    text_lines: np.ndarray  # text i has the lines text_lines[i]:text_lines[i + 1]
    stems: Sequence[
        np.ndarray
    ]  # hashes of each word's prefix, one array per prefix length

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.line_bounds[self.text_lines])


def tokenize_texts(
    texts: pa.Array, stem_bytes: Sequence[int] = ()
) -> Iterator[TokenizedTexts]:
    """Tokenize ``texts``, which must not contain nulls, yielding chunks of whole texts.

    Each chunk has one ``stems`` array per prefix length in ``stem_bytes``.
    """
    for rows in chunk_by_weight(pc.binary_length(texts).to_numpy() + 1, _CHUNK_BYTES):
        encoded = texts[rows].cast(pa.large_binary()).to_pylist()
        # Newlines delimit every text, and the padding makes an eight-byte read safe at any word.
        data = np.frombuffer(b"\n".join([b"", *encoded, b" " * 8]).lower(), np.uint8)
        is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts, ends = boundaries[0::2] + 1, boundaries[1::2] + 1
        newline_offsets = np.flatnonzero(data == 0x0A)
        text_offsets = counts_to_offsets(np.array([len(text) + 1 for text in encoded]))
        yield TokenizedTexts(
            rows,
            _hash_spans(data, starts, ends),
            np.searchsorted(starts, newline_offsets),
            np.searchsorted(newline_offsets, text_offsets),
            [
                mix64(_hash_spans(data, starts, np.minimum(ends, starts + n)) + n)
                for n in stem_bytes
            ],
        )


def mask_non_letters(text: str) -> bytes:
    """Encode ``text`` as UTF-8, replacing every non-letter ASCII character with a space."""
    return text.encode().translate(_LETTERS_ONLY_TABLE)


def hash_ngrams(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and the n-gram count of each text.

    A text with fewer than ``n`` words yields one n-gram of all its words, or none if it has none.
    """
    counts = words.counts
    padded = np.insert(words.hashes, np.repeat(np.cumsum(counts), n - 1), 0)
    n_windows = len(padded) - n + 1
    hashes = padded[:n_windows].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + n_windows]
    ngram_counts = np.maximum(counts - n + 1, counts > 0)
    return (
        mix64(
            hashes[concat_ranges(counts_to_offsets(counts + n - 1)[:-1], ngram_counts)]
        ),
        ngram_counts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to an index in a table of ``2 ** bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``; empty ones sum to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each weigh at most ``limit``, excluding their last item."""
    chunk_ids = counts_to_offsets(weights)[:-1] // limit
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        value = uint64_view[offsets] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(value + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * concat_ranges(
        1, extra_blocks
    )
    hashes[long_spans] += segment_sums(
        hash_blocks(offsets, np.repeat(ends[long_spans], extra_blocks) - offsets),
        extra_blocks,
    )
    return hashes
