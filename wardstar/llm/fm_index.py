"""An FM-index over the words of one shard, with vectorized phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000. The wavelet
tree stores the nodes of each level in one bit vector, as in Claude and Navarro, "The wavelet
matrix", SPIRE 2012.
"""

import numpy as np

from wardstar.llm import arrays


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0."""
    size = len(text)
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = text.astype(np.int64)
    radix = max(size, int(text.max()) + 1)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * radix + ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_group_start = arrays.mark_run_starts(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence that supports rank and access queries."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((shift, BitVector(bits), len(left)))
            symbols = np.concatenate([left, right])
        starts = np.flatnonzero(arrays.mark_run_starts(symbols))
        self._leaf_start = np.zeros(int(symbols.max()) + 1, np.int64)
        self._leaf_start[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, bits, n_zeros in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position, in a single traversal."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_zeros in self._levels:
            is_right = bits.at(positions)
            n_ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A phrase search index over positive symbols that does not store the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._smaller = arrays.lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase.

        ``phrases`` is a matrix with one phrase per row, left-padded with -1.
        """
        bounds = np.tile([0, self._smaller[-1]], (len(phrases), 1))
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            active = active[
                (column[active] >= 0) & (bounds[active, 0] < bounds[active, 1])
            ]
            symbols = column[active, None]
            bounds[active] = self._smaller[symbols] + self._preceding.rank(
                symbols, bounds[active]
            )
        return bounds[:, 0], bounds[:, 1] - bounds[:, 0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
