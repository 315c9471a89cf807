"""A frequent-pattern tree of documents, searched by depth-first branch and bound inside a task."""

import numpy as np
import pyarrow.compute as pc

from rollbook.llm.arrays import to_binary_array, lengths_to_offsets, ragged_indices

# Number of nodes popped from the stack per step; batching keeps the traversal vectorised.
_NODES_PER_STEP = 256


def bm25_tf_saturation(counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
    """Compute BM25's term frequency component for k1 = 1.2, scaled by 1e6.

    Length factors are percentages. The result is non-decreasing in the count and non-increasing in
    the length factor.
    """
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * length_factors)


class TopKRanking:
    """The running top ``k`` documents with a positive score; ties are broken by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    def admits(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the documents that qualify for the current top ``k``."""
        if len(self.ids) < self.k:
            return scores > 0
        return (scores > self.scores[-1]) | (
            (scores == self.scores[-1]) & (ids < self.ids[-1])
        )

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge documents that have passed :meth:`admits` into the top ``k``."""
        if len(ids):
            scores = np.append(self.scores, scores)
            ids = np.append(self.ids, ids)
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[top_indices], ids[top_indices]


class DocumentTree:
    """A compressed trie of documents, each keyed by its terms in descending frequency order.

    Term ids follow that order, and ``offsets`` delimits each document's ``terms`` and their
    ``counts``. Non-branching paths collapse into one edge, so there is one leaf per document and
    fewer branch nodes than leaves. Each node stores its subtree's maximum count per term, minimum
    length factor and minimum id. Scoring these gives an upper bound for all documents in the
    subtree, and the exact score at a leaf.
    """

    def __init__(
        self,
        ids: np.ndarray,
        length_factors: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        n_terms: int,
    ):
        doc_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))
        paths = np.sort(doc_indices * n_terms + terms) - doc_indices * n_terms
        leaves = pc.sort_indices(
            to_binary_array(paths.astype(">u4"), offsets)
        ).to_numpy()
        branches = _build_branch_nodes(
            leaves.tolist(), _common_prefix_lengths(paths, offsets, leaves).tolist()
        )

        self.n_leaves = len(ids)
        n_nodes = len(ids) + len(branches)
        self.children = np.array(
            [child for branch in branches for child in branch], np.int64
        )
        self.first_child = lengths_to_offsets(
            [0] * len(ids) + [len(branch) for branch in branches]
        )
        self.max_count = np.zeros(
            (n_nodes, n_terms), np.min_scalar_type(counts.max(initial=0))
        )
        self.max_count[doc_indices, terms] = counts
        min_factor = length_factors.tolist()
        min_id = ids.tolist()
        for node, children in enumerate(branches, self.n_leaves):
            for child in children:
                np.maximum(
                    self.max_count[node],
                    self.max_count[child],
                    out=self.max_count[node],
                )
            min_factor.append(min(min_factor[child] for child in children))
            min_id.append(min(min_id[child] for child in children))
        self.min_factor = np.array(min_factor)
        self.min_id = np.array(min_id)

    def bounds(
        self, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the scores in each node's subtree for the weighted terms."""
        counts = self.max_count.take(nodes[:, None] * self.max_count.shape[1] + terms)
        return bm25_tf_saturation(counts, self.min_factor[nodes, None]) @ weights

    def search(
        self, terms: np.ndarray, weights: np.ndarray, ranking: TopKRanking
    ) -> int:
        """Update ``ranking`` with this tree's documents and return the number of nodes visited.

        Subtrees with the highest upper bounds are expanded first. A subtree is pruned when its
        bound, paired with its minimum id, would not qualify for the ranking.
        """
        stack = np.empty((2, 0), np.int64)
        nodes = np.array([len(self.min_id) - 1])
        n_visited = 0
        while len(nodes):
            n_visited += len(nodes)
            bounds = self.bounds(nodes, terms, weights)
            is_leaf = nodes < self.n_leaves
            is_candidate = is_leaf & ranking.admits(bounds, self.min_id[nodes])
            ranking.add(bounds[is_candidate], self.min_id[nodes[is_candidate]])

            branches = np.stack([nodes, bounds])[:, ~is_leaf]
            stack = np.hstack([stack, branches[:, np.argsort(branches[1])]])
            stack = stack[:, ranking.admits(stack[1], self.min_id[stack[0]])]
            nodes = self._below(stack[0, -_NODES_PER_STEP:])
            stack = stack[:, :-_NODES_PER_STEP]
        return n_visited

    def _below(self, branches: np.ndarray) -> np.ndarray:
        starts = self.first_child[branches]
        branch_indices, positions = ragged_indices(
            self.first_child[branches + 1] - starts
        )
        return self.children[starts[branch_indices] + positions]


def _common_prefix_lengths(
    paths: np.ndarray, offsets: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of adjacent leaf paths."""
    starts = offsets[:-1][leaves]
    lengths = np.diff(offsets)[leaves]
    prefix_lengths = np.minimum(lengths[:-1], lengths[1:])
    pair_indices, positions = ragged_indices(prefix_lengths)
    differs = (
        paths[starts[pair_indices] + positions]
        != paths[starts[pair_indices + 1] + positions]
    )
    np.minimum.at(prefix_lengths, pair_indices[differs], positions[differs])
    return prefix_lengths


def _build_branch_nodes(
    leaves: list[int], prefix_lengths: list[int]
) -> list[list[int]]:
    """Return each branch node's children. Branch ids follow the leaf ids, with the root last."""
    branches, stack = [], []
    for node, depth in zip(leaves, [*prefix_lengths, -1]):
        while stack and stack[-1][0] > depth:
            branches.append([*stack.pop()[1], node])
            node = len(leaves) + len(branches) - 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return branches
