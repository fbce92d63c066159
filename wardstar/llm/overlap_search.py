"""T-occurrence search: finds the indexed sets that share at least T elements with a query.

DivideSkip splits the query's posting lists into long and short ones. A match must reach a reduced
threshold in the short lists alone, which are merged with a heap that skips sets unable to reach it.
Each candidate is then looked up in the long lists by binary search (Li, Lu and Lu, "Efficient
merging and filtering algorithms for approximate string searches", ICDE 2008).

Near-duplicates produce many identical, dense posting lists. Identical lists are therefore
deduplicated and weighted, and each list is encoded as ranges of consecutive set ids.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from wardstar.llm import arrays

# The cost of a binary search relative to a heap operation, as fitted in the paper.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 2**20


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    start: int,
    stop: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield the runs ``(first, end, weight)`` in ``[start, stop)`` that reach ``threshold``.

    A run's weight is the total weight of the posting lists that contain it. Each list alternates
    between run starts and exclusive run ends.
    """
    heap = [(start, 0, list_id) for list_id in range(len(posting_lists))]
    active_weight, position = 0, start
    while heap:
        # No set before the last popped bound can reach the threshold, so popped lists skip to it.
        popped, max_weight = [], active_weight
        while heap and (not popped or max_weight < threshold or heap[0][0] == position):
            position, in_run, list_id = heapq.heappop(heap)
            popped.append(list_id)
            if in_run:
                active_weight -= weights[list_id]
            else:
                max_weight += weights[list_id]
        if max_weight < threshold or position >= stop:
            return
        for list_id in popped:
            bounds = posting_lists[list_id]
            next_index = bisect_right(bounds, position)
            if next_index < len(bounds):
                heapq.heappush(heap, (bounds[next_index], next_index & 1, list_id))
                active_weight += weights[list_id] * (next_index & 1)
        if active_weight >= threshold:
            yield position, min(heap[0][0], stop), active_weight


class InvertedIndex:
    """Maps each element to the sets containing it. Sets are sorted arrays, identified by position."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = arrays.lengths_to_segment_ids([len(s) for s in sets])[order]
        starts = np.flatnonzero(arrays.mark_run_starts(elements))
        self._elements = elements[starts]

        set_hashes = np.random.default_rng(0).integers(
            2**64, size=len(sets), dtype=np.uint64
        )
        signatures = np.add.reduceat(set_hashes[set_ids], starts)
        _, unique_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(starts, append=len(elements))[unique_indices]

        # Offset each list into its own range of one sorted array, so probes can be vectorized.
        self._stride = len(sets) + 1
        postings = set_ids[arrays.concat_ranges(starts[unique_indices], self._lengths)]
        postings += arrays.lengths_to_segment_ids(self._lengths) * self._stride
        is_run_start = arrays.mark_run_starts(postings - np.arange(len(postings)))
        self._bounds = np.column_stack(
            [postings[is_run_start], postings[np.roll(is_run_start, -1)] + 1]
        ).ravel()
        list_offsets = np.searchsorted(
            self._bounds, np.arange(len(unique_indices) + 1) * self._stride
        ).tolist()
        bounds = (self._bounds % self._stride).tolist()
        self._lists = [bounds[start:end] for start, end in pairwise(list_offsets)]

    def search(
        self, query: np.ndarray, min_overlap: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of the sets in ``[start, stop)`` that reach ``min_overlap``."""
        positions = np.searchsorted(self._elements, query)
        positions = positions[self._elements.take(positions, mode="clip") == query]
        if len(positions) < min_overlap or start >= stop:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        list_ids, weights = np.unique(self._list_of[positions], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]

        max_long_weight = min(
            min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
            min_overlap - 1,
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        short_lists = [self._lists[list_id] for list_id in list_ids[n_long:].tolist()]
        short_threshold = min_overlap - int(weights[:n_long].sum())
        runs = list(
            merge_skip(
                short_lists, weights[n_long:].tolist(), short_threshold, start, stop
            )
        )
        starts, ends, counts = np.array(runs, np.int64).reshape(-1, 3).T
        candidates = arrays.concat_ranges(starts, ends - starts)
        overlaps = np.repeat(counts, ends - starts)

        lists_per_batch = max(_PROBE_BATCH_SIZE // max(len(candidates), 1), 1)
        for batch_start in range(0, n_long, lists_per_batch):
            batch = slice(batch_start, min(batch_start + lists_per_batch, n_long))
            probes = list_ids[batch, None] * self._stride + candidates
            overlaps += weights[batch] @ (
                np.searchsorted(self._bounds, probes, "right") & 1
            )
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
