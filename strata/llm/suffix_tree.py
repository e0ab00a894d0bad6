"""Build a subtree of a word-level suffix tree from its sorted suffixes."""

from collections.abc import Sequence

import numpy as np


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right)) // 8
    mismatches = np.frombuffer(left, np.uint64, size) != np.frombuffer(
        right, np.uint64, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size


class Subtree:
    """A compact trie of distinct suffixes, each encoded as 8 bytes per word.

    Node i is the leaf for suffix i; the root and internal nodes follow the leaves. `depth` is the
    number of words from the root, and `first` is the minimum document ID under a node. An internal
    node represents a right-maximal repeat: a word sequence that occurs more than once with
    different continuations.
    """

    def __init__(self, suffixes: Sequence[bytes], doc_ids: Sequence[int]):
        self.root = len(suffixes)
        self.depth = [len(suffix) // 8 for suffix in suffixes] + [0]
        self.first = [*doc_ids, min(doc_ids)]
        self.parent = [self.root] * len(self.depth)
        self._path = [self.root]
        self._bottom_up: list[int] = []

        previous = None
        for leaf in sorted(range(self.root), key=suffixes.__getitem__):
            if previous is not None:
                self._branch_at(
                    _common_prefix_length(suffixes[previous], suffixes[leaf]), previous
                )
            previous = leaf
        self._branch_at(0, previous)

    def _branch_at(self, depth: int, node: int) -> None:
        """Finalize the last leaf's path below `depth`, leaving a node at `depth` on the stack."""
        while self.depth[self._path[-1]] > depth:
            self._attach(node)
            node = self._path.pop()
        if self.depth[self._path[-1]] < depth:
            self._path.append(len(self.depth))
            self.depth.append(depth)
            self.first.append(self.first[node])
            self.parent.append(self.root)
        self._attach(node)

    def _attach(self, node: int) -> None:
        parent = self.parent[node] = self._path[-1]
        self.first[parent] = min(self.first[parent], self.first[node])
        self._bottom_up.append(node)

    def earlier_repeats(self, min_depth: int) -> list[int]:
        """Return the length of each suffix's longest prefix shared with an earlier document.

        This is the depth of its deepest ancestor with a leaf from an earlier document, or 0 if no
        such prefix has at least `min_depth` words.
        """
        repeat_lengths = [0] * len(self.depth)
        for node in reversed(self._bottom_up):
            parent = self.parent[node]
            if self.depth[parent] >= min_depth:
                in_earlier_doc = self.first[parent] < self.first[node]
                repeat_lengths[node] = (
                    self.depth[parent] if in_earlier_doc else repeat_lengths[parent]
                )
        return repeat_lengths[: self.root]
