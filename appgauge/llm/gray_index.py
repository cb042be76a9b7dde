"""A Hamming-distance index over fingerprints in Gray code order (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share many bits. Each node covers a contiguous range and
stores the bits common to that range, excluding those stored by its ancestors. A search accumulates
the distance as it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_MAX_FRONTIER_SIZE = 1 << 16
_ALL_BITS = np.uint64(2**64 - 1)


class GrayIndex:
    """Search tree over one page of distinct unsigned fingerprints, presorted in Gray code order."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels = []
        set_in_all = set_in_any = fingerprints
        shared_mask = np.full(len(fingerprints), _ALL_BITS)
        while len(shared_mask) > 1:
            pattern = set_in_all
            group_starts = np.arange(0, len(shared_mask), _FAN_OUT)
            set_in_all = np.bitwise_and.reduceat(set_in_all, group_starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
            parent_mask = set_in_all | ~set_in_any
            self._levels.append(
                (
                    shared_mask & ~np.repeat(parent_mask, _FAN_OUT)[: len(shared_mask)],
                    pattern,
                )
            )
            shared_mask = parent_mask
        self._levels.append((shared_mask, set_in_all))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and fingerprint indices of all matching pairs, in batches of bounded size.

        A pair matches if it differs in at most ``max_distance`` bits, none in ``exact_match_mask``.
        """
        num_queries = len(queries)
        root_level = len(self._levels) - 1
        stack = [
            (
                root_level,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            level, query_indices, node_indices, distance = stack.pop()
            mask, pattern = self._levels[level]
            diff_bits = (queries[query_indices] ^ pattern[node_indices]) & mask[
                node_indices
            ]
            distance = distance + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(exact_match_mask) == 0
            )
            matches = np.flatnonzero(is_match)
            if level == 0:
                yield query_indices[matches], node_indices[matches]
                continue
            for start in range(0, len(matches), _MAX_FRONTIER_SIZE):
                parents = np.repeat(
                    matches[start : start + _MAX_FRONTIER_SIZE], _FAN_OUT
                )
                children = (
                    node_indices[parents] * _FAN_OUT
                    + np.arange(len(parents)) % _FAN_OUT
                )
                in_bounds = children < len(self._levels[level - 1][0])
                parents = parents[in_bounds]
                stack.append(
                    (
                        level - 1,
                        query_indices[parents],
                        children[in_bounds],
                        distance[parents],
                    )
                )
