"""Shared executor-side helpers for Arrow batch splitting, tokenization, hashing and ragged arrays.

A ragged array is a flat array of values plus ``offsets``: row ``i`` contains the values from
``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. Longer documents are not split.
BLOCK_BYTES = 2 << 20

# Lookup tables of word bytes: all but ASCII whitespace, or all but ASCII non-alphanumerics.
NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    # Start and end byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_values(self.vocabulary)[self.ids]


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = True
) -> Words:
    """Tokenize each text into runs of ``word_bytes``. ``lower`` affects ASCII letters only."""
    data, text_offsets = to_ragged_bytes(pc.ascii_lower(texts) if lower else texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = binary_array(
        data[is_word_byte], offsets_of(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_ragged_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array. Nulls are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), offsets_of(sizes)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_little_endian_bytes(lists: pa.Array) -> pa.Array:
    """Serialize each Arrow list of ids to a binary value of little-endian 32-bit integers."""
    ids, offsets = to_ragged_values(lists)
    return binary_array(ids.astype("<i4", copy=False), 4 * offsets)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def offsets_of(sizes: Iterable[int]) -> np.ndarray:
    """Compute ragged array offsets from row sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts that exceed ``block_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(offsets_of(sizes)[:-1] // block_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches with a ``text`` column into blocks of bounded size."""
    for batch in batches:
        for block in block_slices(batch["text"], block_bytes):
            yield batch[block]


def blockwise_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF applied in blocks to a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = block_slices(columns[0], block_bytes)
        return pa.concat_arrays(
            [func(*(c[block] for c in columns)) for block in blocks]
        )

    apply.__name__ = func.__name__
    return lambda text, *cols: F.arrow_udf(apply, return_type)(
        F.make_valid_utf8(text), *cols
    )
