"""T-occurrence search within one tile of sets, using DivideSkip (Li, Lu and Lu, ICDE 2008).

A set that is similar to the query occurs in at least T of the query's inverted lists. The short
lists are merged with a heap, and only the sets that occur in enough of them are looked up in the
long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

# Cost of a probe relative to a merge step. Determines how many lists are treated as long.
PROBE_COST = 0.0085


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield each value found in at least ``min_count`` of the sorted ``lists``, with its count."""
    heap = [(values[0], list_id) for list_id, values in enumerate(lists) if values]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= min_count:
            yield min_value, len(popped)
            skip_to = min_value + 1
        else:
            # No value below the head of the ``min_count``-th list can occur in enough lists.
            popped += [
                heapq.heappop(heap)[1] for _ in range(min_count - 1 - len(popped))
            ]
            skip_to = heap[0][0]
        for list_id in popped:
            position = bisect_left(lists[list_id], skip_to)
            if position < len(lists[list_id]):
                heapq.heappush(heap, (lists[list_id][position], list_id))


class InvertedLists:
    """An inverted index over sets that supports excluding sets from later search results.

    All posting lists are stored in one sorted array of ``list id * number of sets + set id``.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        self.sizes = np.array([len(members) for members in sets])
        self.live = np.ones(len(sets), bool)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = lengths[list_ids] > 1
        set_ids = set_ids[is_shared]
        base_keys = list_ids[is_shared] * len(sets)
        self.shared = np.bincount(set_ids, minlength=len(sets))
        self.origins_of = np.split(base_keys, np.cumsum(self.shared)[:-1])
        self.entries = np.sort(base_keys + set_ids)

    def retire(self, set_ids: Sequence[int]) -> None:
        """Exclude ``set_ids`` from all later results. They can still be used as queries."""
        self.live[set_ids] = False
        if 2 * self.shared[self.live].sum() < len(self.entries):
            self.entries = self.entries[self.live[self.entries % len(self.live)]]

    def search(self, query_id: int) -> list[tuple[int, int]]:
        """Return the id and overlap size of each live set that is similar to set ``query_id``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        required_overlap = -(
            -numerator
            * (self.sizes + self.sizes[query_id])
            // (numerator + denominator)
        )
        is_candidate = self.live & (
            np.minimum(self.shared, self.shared[query_id]) >= required_overlap
        )
        if not is_candidate.any():
            return []
        min_overlap = int(required_overlap[is_candidate].min())
        short_lists, long_base_keys = self._divide(
            self.origins_of[query_id], min_overlap, is_candidate
        )
        matches = []
        for candidate_id, count in merge_skip(
            short_lists, min_overlap - len(long_base_keys)
        ):
            if count + len(long_base_keys) >= required_overlap[candidate_id]:
                overlap = count + self._probe(long_base_keys + candidate_id)
                if overlap >= required_overlap[candidate_id]:
                    matches.append((candidate_id, overlap))
        return matches

    def _divide(
        self, base_keys: np.ndarray, min_overlap: int, is_candidate: np.ndarray
    ) -> tuple[list[list[int]], np.ndarray]:
        """Return the candidate set ids in each short list and the base keys of the long lists."""
        starts = np.searchsorted(self.entries, base_keys)
        lengths = np.searchsorted(self.entries, base_keys + len(self.live)) - starts
        long_count = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max() + 1) + 1)),
        )
        short_indices, long_indices = np.split(
            np.argsort(lengths), [len(base_keys) - long_count]
        )
        starts = starts[short_indices]
        lengths = lengths[short_indices]
        ends = np.cumsum(lengths)
        positions = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        set_ids = self.entries[positions] % len(self.live)
        candidate_mask = is_candidate[set_ids]
        candidate_ids = set_ids[candidate_mask].tolist()
        offsets = [0, *np.append(0, np.cumsum(candidate_mask))[ends].tolist()]
        return [
            candidate_ids[a:b] for a, b in zip(offsets, offsets[1:]) if a < b
        ], np.sort(base_keys[long_indices])

    def _probe(self, entries: np.ndarray) -> int:
        """Count how many of ``entries`` are in the index, using binary search."""
        found = self.entries.take(np.searchsorted(self.entries, entries), mode="clip")
        return int(np.count_nonzero(found == entries))


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    groups: Sequence[int],
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield the two ids and overlap size of each pair of similar sets from different ``groups``.

    If ``spanning``, a group is excluded from searches after its first match. The resulting edges
    give the same connected components as all pairs, and a near-duplicate cluster takes one search.
    """
    index = InvertedLists(sets, threshold)
    unvisited_groups = defaultdict(list)
    for set_id, group in enumerate(groups):
        unvisited_groups[group].append(set_id)
    for group in list(unvisited_groups):
        query_ids = unvisited_groups.pop(group, [])
        index.retire(query_ids)
        while query_ids and unvisited_groups:
            query_id = query_ids.pop()
            discovered_ids = []
            for match_id, overlap in index.search(query_id):
                if groups[match_id] in unvisited_groups:
                    yield query_id, match_id, overlap
                    if spanning:
                        discovered_ids += unvisited_groups.pop(groups[match_id])
            index.retire(discovered_ids)
            query_ids += discovered_ids
