"""FM-index built within a task over one shard of word ids.

It follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). Rank
queries on the Burrows-Wheeler transform use a wavelet tree, stored level by level as in Claude and
Navarro, "The Wavelet Matrix" (2012). Every method is vectorized over an array of queries.
"""

import numpy as np

from tillwise.llm.arrays import offsets_of, run_start_mask

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = offsets_of(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )

    def descend(self, positions: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, a stable partition with zeros before ones."""
        ones = self.rank(positions)
        return np.where(branch_bits, self.zeros + ones, positions - ones)


class FmIndex:
    """Counts and locates phrases in a sequence of positive integers without storing the original."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

        # Partitioning by the least significant bit first puts the leaves in symbol order. A
        # traversal then ends at the rank of a symbol plus the number of smaller symbols.
        self._levels = []
        bwt = text[suffix_array - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search, returning each phrase's first suffix array row and match count.

        A phrase is ``symbols[start : start + size]``. Negative symbols match nothing.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.flatnonzero(sizes > 0)
        remaining = sizes.copy()
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            new_bounds = bounds[:, active]
            for level, bits in enumerate(self._levels):
                new_bounds = bits.descend(new_bounds, symbol >> level & 1)
            new_bounds[:, symbol >> len(self._levels) != 0] = 0
            bounds[:, active] = new_bounds
            active = active[(new_bounds[0] < new_bounds[1]) & (remaining[active] > 0)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array rows by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.get(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel, using prefix doubling.

    The first pass sorts by as many symbols as fit in an integer. Each later pass doubles the
    prefix length and sorts only the suffixes that are still tied.
    """
    bit_width = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // bit_width, len(text))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: len(text) - offset] |= text[offset:]

    suffix_array = np.arange(len(text), dtype=np.int32)
    tied = np.arange(len(text))
    ranks = np.zeros(len(text), np.int32)
    while len(tied):
        order = np.argsort(keys)
        positions = suffix_array[tied][order]
        is_run_start = run_start_mask(keys[order])
        suffix_array[tied], ranks[positions] = positions, np.maximum.accumulate(
            tied * is_run_start
        )
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = (
            ranks[positions].astype(np.int64) << 32 | ranks[positions + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
