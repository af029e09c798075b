"""Vectorized text processing on flat NumPy arrays: bytes, words and word n-gram hashes.

Segment `i` of a flat array spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def as_binary(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert string or binary values to a single binary array, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = as_binary(texts)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array with one value per segment of a flat array."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def add_prefix_and_suffix(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> pa.LargeBinaryArray:
    """Prepend `before` and append `after` to each text."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(before, as_binary(texts), after, separator)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all of the equal-length key arrays are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[has_gap[:-1]], stops[has_gap[1:]]


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.LargeBinaryArray:
    """Remove sorted, non-overlapping spans from a flat array and return its segments."""
    edges = np.concatenate(
        [[0], np.stack([starts, stops], axis=1).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_prior = np.searchsorted(starts, offsets)
    new_offsets = (
        np.maximum(offsets, np.append(0, stops)[n_prior])
        - lengths_to_offsets(stops - starts)[n_prior]
    )
    return binary_array(data[keep_mask], new_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    hashes = first * _FIRST_MULTIPLIER
    hashes ^= hashes >> 29
    hashes += second
    return hashes


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; the two halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    `data` holds the concatenated texts, each followed by a space. `starts` and `ends` are the byte
    offsets of the words in `data`. Text `i` contains words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = flatten_bytes(
            add_prefix_and_suffix(texts, after=b" ")
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = word_boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def text_of_words(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_at(offsets, ends):
            remaining = (ends - offsets).astype(np.uint64)
            word_bytes = uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(word_bytes + remaining * _SECOND_MULTIPLIER)

        hashes = hash_at(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        indices, chunks = element_indices(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        words = long_words[indices]
        np.add.at(
            hashes,
            words,
            hash_at(self.starts[words] + 8 * (chunks + 1), self.ends[words]),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram of `width` words within a text."""
        hashes = rolling_reduce(self.hashes(), width)
        text_ids = self.text_of_words()
        window_starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[width - 1 :])
        return window_starts, hashes[window_starts]
