"""Arrow text utilities for Python tasks: size-bounded chunking and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.sqltext import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2**20

# Per-row overhead added to each text's size, so that chunks of empty texts are bounded too.
ROW_BYTES = 64

MAX_CACHE_ENTRIES = 600_000
MAX_CACHE_KEY_LENGTH = 64

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

Kernel = Callable[[pa.Array], pa.Array]


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to Python strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def apply_text_kernel(
    text: Column, make_kernel: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel, created once per task, to the UTF-8 bytes of a column, one chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk_slice in iter_chunk_slices(
                get_offsets(texts) + ROW_BYTES * np.arange(len(texts) + 1)
            ):
                yield kernel(texts[chunk_slice])

    return F.arrow_udf(apply, return_type)(encode_utf8(text))


def iter_chunk_slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole items with a total size of at most `limit`; an oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], name: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes, or list items, of column `name`."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(get_offsets(batch[name]), limit):
            yield batch[chunk_slice]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each text or list in the underlying buffer, plus the final end offset."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based offsets."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert counts to offsets: a cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True within each item, and the number of runs before each offset."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(flags & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters in each text."""
    data, offsets = unpack_binary_array(texts)
    return binary_array(
        data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5), offsets
    )


class WordIndex:
    """Flat index of the words in a batch of texts: text `t` spans words `bounds[t]` to `bounds[t + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, offsets = unpack_binary_array(texts)
        non_whitespace = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        self.starts, self.ends, self.bounds = find_true_runs(non_whitespace, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64_finalize(
            windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            block_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, block_counts)
            byte_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
            tail_blocks = (
                windows[self.starts[word_idx] + byte_offsets]
                & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                splitmix64_finalize(
                    tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
                ),
                counts_to_offsets(block_counts)[:-1],
            )
        return splitmix64_finalize(hashes)


class BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key: Sized):
        value = self.function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value
