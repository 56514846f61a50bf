"""Set similarity join within a single tile, using a path-compressed prefix tree."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from flightstar.llm.arrays import lengths_to_offsets, segment_ids


class TrieNode:
    """A trie node for the sets that share a token prefix. `members` lists the sets that end at this node.

    `smallest` is the minimum set size in the subtree, and `longest` is the maximum suffix length, including this edge.
    """

    def __init__(self, edge: np.ndarray, min_size: int, max_suffix_length: int) -> None:
        self.edge = edge
        self.smallest = min_size
        self.longest = max_suffix_length
        self.children: dict[int, TrieNode] = {}
        self.members: list[int] = []

    def insert(self, set_id: int, tokens: np.ndarray, size: int) -> None:
        """Insert a set into this subtree. `tokens` must be sorted."""
        node = self
        while True:
            prefix_length = min(len(node.edge), len(tokens))
            mismatches = np.flatnonzero(
                node.edge[:prefix_length] != tokens[:prefix_length]
            )
            prefix_length = int(mismatches[0]) if len(mismatches) else prefix_length
            if prefix_length < len(node.edge):
                node._split(prefix_length)
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(tokens)
            )
            tokens = tokens[prefix_length:]
            if not len(tokens):
                node.members.append(set_id)
                return
            node = node.children.setdefault(
                int(tokens[0]), TrieNode(tokens, size, len(tokens))
            )

    def _split(self, prefix_length: int) -> None:
        child = TrieNode(
            self.edge[prefix_length:], self.smallest, self.longest - prefix_length
        )
        child.children, child.members = self.children, self.members
        self.edge, self.children, self.members = (
            self.edge[:prefix_length],
            {int(child.edge[0]): child},
            [],
        )


def find_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(set id, probe ids, overlaps)` for each build-side set that meets the Jaccard threshold with any probe.

    Self-matches are excluded. `tokens` concatenates the sorted tokens of each set, and `lengths` gives the count per
    set. `sizes` also counts tokens that were omitted for being unique to one set. All probes traverse the tree
    together. The overlap with a path is computed once for all sets below it, and a probe is pruned from a subtree as
    soon as either side has too few tokens left to reach the threshold.
    """
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    set_ids = segment_ids(lengths)[is_shared]
    ranks = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bounds = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
    token_count = np.count_nonzero(counts > 1)
    membership = np.zeros((token_count, len(sizes)), np.uint8)
    membership[ranks, set_ids] = 1
    sorted_keys = set_ids * token_count + ranks

    def meets_threshold(
        overlaps: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (sizes[probes] + size - overlaps) * threshold.numerator
        )

    root = TrieNode(ranks[:0], int(sizes.max()), 0)
    for set_id in build_ids.tolist():
        root.insert(
            set_id, ranks[bounds[set_id] : bounds[set_id + 1]], int(sizes[set_id])
        )

    stack = [
        (child, probe_ids, np.zeros(len(probe_ids), np.int64))
        for child in root.children.values()
    ]
    while stack:
        node, probes, overlaps = stack.pop()
        remaining = bounds[probes + 1] - np.searchsorted(
            sorted_keys, probes * token_count + node.edge[0]
        )
        is_candidate = meets_threshold(
            overlaps + np.minimum(remaining, node.longest), probes, node.smallest
        )
        if not is_candidate.any():
            continue
        probes = probes[is_candidate]
        overlaps = (
            overlaps[is_candidate]
            + membership[node.edge].sum(axis=0, dtype=np.int32)[probes]
        )
        for set_id in node.members:
            is_similar = meets_threshold(overlaps, probes, sizes[set_id]) & (
                probes != set_id
            )
            if is_similar.any():
                yield set_id, probes[is_similar], overlaps[is_similar]
        stack.extend((child, probes, overlaps) for child in node.children.values())
