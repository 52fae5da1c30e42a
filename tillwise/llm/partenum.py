"""Shingle sets and their PartEnum signatures, computed for a block of texts at a time.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Similar sets have
similar sizes, so within a size band they differ in at most k shingles. The shingle domain is
partitioned into groups, and each group into ``PARTS_PER_GROUP`` parts. Each leave-one-out subset
of a group's parts gives a signature: a hash of the set's shingles in those parts. It takes two
differences to change all signatures of a group, so with more than k / 2 groups, two similar sets
must share a signature.

This implementation uses twice the required groups per band and applies prefix filtering. All sets
rank their signatures by the same rule, highest rare-shingle count first, and keep just enough that
k differences cannot change them all. Two similar sets both keep the first signature they share, so
there are no false negatives. Empty or boilerplate-only signatures, which unrelated documents would
share, are rarely kept.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm.arrays import (
    offsets_of,
    row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    splitmix64,
    split_words,
)

PARTS_PER_GROUP = 3

_MIN_GROUPS = 8
_FILTER_BYTES_PER_SHINGLE = 4


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, as a ragged array."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.ids) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    rolling_hashes = padded[:-shingle_words].copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift - shingle_words]

    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = splitmix64(rolling_hashes[concat_ranges(starts, counts)])
    offsets = offsets_of(counts)
    for row in np.split(shingles, offsets[1:-1]):
        row.sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], offsets_of(row_sums(distinct_mask, offsets))


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit hash of each set, as a row of two integers."""
    digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def build_rarity_filter(frequent_shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap that marks rare shingles. False negatives only affect performance."""
    bitmap = np.full(
        _FILTER_BYTES_PER_SHINGLE << len(frequent_shingles).bit_length(), 255, np.uint8
    )
    byte_indices, bit_indices = _bitmap_positions(frequent_shingles, bitmap)
    np.bitwise_and.at(bitmap, byte_indices, ~(1 << bit_indices).astype(np.uint8))
    return bitmap


def compute_signatures(
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    rarity_filter: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix signature's row index and value, negative if it has no rare shingle."""
    rows, bands, num_groups, max_differences = _assign_size_bands(
        np.diff(offsets), threshold
    )
    sizes = np.diff(offsets)[rows]
    part_offsets = offsets_of(num_groups * PARTS_PER_GROUP)
    entry_shingles = shingles[concat_ranges(offsets[rows], sizes)]
    part_indices = (entry_shingles >> 33).view(np.int64) * np.repeat(
        num_groups * PARTS_PER_GROUP, sizes
    ) >> 31
    part_indices += np.repeat(part_offsets[:-1], sizes)

    def sum_leave_one_out(values: np.ndarray) -> np.ndarray:
        part_sums = np.zeros(part_offsets[-1], values.dtype)
        np.add.at(part_sums, part_indices, values)
        return _reduce_per_group(np.add, part_sums) - part_sums

    hash_sums = sum_leave_one_out(entry_shingles)
    byte_indices, bit_indices = _bitmap_positions(entry_shingles, rarity_filter)
    rare_counts = sum_leave_one_out(rarity_filter[byte_indices] >> bit_indices & 1)
    counts = sum_leave_one_out(np.ones(len(entry_shingles), np.int64))

    # Pack the sort key into one integer: entry, rare count (desc), total count (desc), position.
    entry_indices = row_indices(part_offsets)
    rarity_ranks = 255 - (np.minimum(rare_counts, 15) << 4 | np.minimum(counts, 15))
    sort_keys = entry_indices << 40 | rarity_ranks << 32 | np.arange(len(entry_indices))
    # Changing a group's first signature takes one difference, and changing all takes another.
    needs_difference = (sort_keys == _reduce_per_group(np.minimum, sort_keys)) | (
        sort_keys == _reduce_per_group(np.maximum, sort_keys)
    )
    ranked_indices = np.sort(sort_keys) & 0xFFFFFFFF
    cumulative_differences = offsets_of(needs_difference[ranked_indices])
    prefix_indices = ranked_indices[
        cumulative_differences[:-1]
        <= (cumulative_differences[part_offsets[:-1]] + max_differences)[entry_indices]
    ]

    entry_indices = entry_indices[prefix_indices]
    position_hashes = splitmix64(
        bands[entry_indices] << 40 | prefix_indices - part_offsets[entry_indices]
    )
    signatures = (splitmix64(hash_sums[prefix_indices] + position_hashes) >> 1).view(
        np.int64
    )
    return rows[entry_indices], np.where(
        rare_counts[prefix_indices] > 0, signatures, ~signatures
    )


def _bitmap_positions(
    shingles: np.ndarray, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = shingles.view(np.int64)
    return hashes >> 3 & len(bitmap) - 1, hashes & 7


def _reduce_per_group(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce the values of each group's parts, and repeat the result for every part."""
    reduced = values[::PARTS_PER_GROUP]
    for part in range(1, PARTS_PER_GROUP):
        reduced = operation(reduced, values[part::PARTS_PER_GROUP])
    return np.repeat(reduced, PARTS_PER_GROUP)


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Assign each set to its own size band, and to the next if a similar set could be that large.

    Return each entry's row index, band, number of groups, and maximum differences from a match.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_match_sizes = sizes * denominator // numerator
    band_bounds = [1]
    while band_bounds[-1] <= max_match_sizes.max(initial=0):
        band_bounds.append(max(2 * band_bounds[-1], ceil(band_bounds[-1] / threshold)))
    primary_bands, max_bands = np.searchsorted(
        band_bounds, [sizes, max_match_sizes], "right"
    )
    primary_rows = np.flatnonzero(sizes)
    replicated_rows = np.flatnonzero(max_bands > primary_bands)
    rows = np.append(primary_rows, replicated_rows)
    bands = np.append(primary_bands[primary_rows], max_bands[replicated_rows])

    band_max_sizes = np.array(band_bounds)[bands] - 1
    max_pair_sizes = sizes[rows] + np.minimum(max_match_sizes[rows], band_max_sizes)
    num_groups = np.maximum(
        2 * band_max_sizes * (denominator - numerator) // (denominator + numerator) + 1,
        _MIN_GROUPS,
    )
    return (
        rows,
        bands,
        num_groups,
        max_pair_sizes * (denominator - numerator) // (denominator + numerator),
    )
