"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# In Java regular expressions, \s matches exactly the six delimiters listed above.
WORD_PATTERN = r"\S+"

# Odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


class Words:
    """A tokenized batch of texts. Nulls are treated as empty strings.

    ``data`` holds the texts' UTF-8 bytes, each followed by a line feed. Word ``i`` is ``data[starts[i]:ends[i]]``,
    and text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). ``lower`` lowercases
    ASCII letters. With ``bare``, ASCII punctuation is also treated as a delimiter.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, bare: bool = False):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.text_starts = get_bytes_and_offsets(terminated_texts)
        self.data = data + (data - np.uint8(65) < 26) * np.uint8(32) if lower else data
        if bare:
            self.in_word = is_letter(data) | is_digit(data) | (data > 127)
        else:
            self.in_word = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def between(self, start: int, stop: int) -> bytes:
        """Return the bytes from word ``start`` to word ``stop`` (exclusive), keeping the original delimiters."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII letters."""
    return (data | np.uint8(32)) - np.uint8(97) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(48) < 10


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and value offsets, including the end offset. The array must have no nulls."""
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def distinct_per_run(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, the new bounds, and counts. Sorts ``values`` in place."""
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    first_indices = np.flatnonzero(is_new)
    return (
        values[first_indices[:-1]],
        np.searchsorted(first_indices, bounds),
        np.diff(first_indices),
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, starting with 0."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix(
            hashes[pending]
            + (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` values, zero-padding past the end. ``seed`` selects the hash function."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    multiplier = _GOLDEN + np.uint64(2 * seed)
    result = hashes.copy()
    for step in range(1, width):
        result *= multiplier
        result ^= result >> np.uint64(32)
        result += padded[step : step + len(hashes)]
    return mix(result)
