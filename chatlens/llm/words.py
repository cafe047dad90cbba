"""Vectorized tokenization and hashing of text batches with NumPy, avoiding per-word Python loops in tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables that flag which byte values are word characters.
NOT_WHITESPACE = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)
LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``max_bytes`` of ``text``. Longer texts are not split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        offsets = np.flatnonzero(
            run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        ).tolist()
        for start, end in zip(offsets, [*offsets[1:], len(sizes)]):
            yield batch.slice(start, end - start)
        # Arrow's pool retains freed memory, and Python workers are reused by all later jobs of the application.
        pa.default_memory_pool().release_unused()
    release_heap()


def release_heap() -> None:
    """Return freed glibc heap memory to the OS. Reallocating it is slow, so call this at the end of a task."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``counts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Convert a non-empty list of rows to an Arrow record batch."""
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


class WordBatch:
    """Tokenized texts with batch-wide word indices. Text ``i`` has ``counts[i]`` words starting at ``firsts[i]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the concatenated, space-padded texts.
    """

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes, lower_ascii: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if lower_ascii else data
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(
            chunks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, tail_chunk_counts)
        offsets = concat_ranges(1, tail_chunk_counts) << 3
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64_mix(splitmix64_mix(tail_chunks) + offsets.view(np.uint64)),
        )
        return splitmix64_mix(hashes)

    def grams(
        self, size: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's n-grams of ``size`` words, in order, and the n-gram count per text.

        With ``whole_if_short``, a text with at least one word but fewer than ``size`` yields one hash of all its words.
        """
        counts = np.maximum(
            self.counts - size + 1, np.minimum(self.counts, int(whole_if_short))
        )
        starts = concat_ranges(self.firsts, counts)
        ends = starts + np.repeat(np.minimum(self.counts, size), counts)
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        return (
            splitmix64_mix(
                (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
            ),
            counts,
        )
