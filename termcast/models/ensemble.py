"""A regression tree ensemble stored as flat arrays for serialization to tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Tree nodes indexed globally across all trees. A leaf is its own child, so extra traversal steps are no-ops.

    Methods take a batch of rows as `columns`, an array of shape (n_features, n_rows).
    """

    features: tuple[str, ...]
    tree_numbers: np.ndarray
    roots: np.ndarray
    depths: np.ndarray
    split_feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    n_damaged: int

    def used_features(self) -> np.ndarray:
        """Return the indices of the features used in at least one split."""
        return np.unique(self.split_feature[self.left != self.right])

    def tree_outputs(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's weighted output. Traversal is vectorized over rows; a value <= threshold goes left."""
        n_rows = columns.shape[1]
        values = columns.ravel()
        row_idx = np.arange(n_rows)
        feature_offsets = self.split_feature * n_rows
        children = np.column_stack([self.right, self.left]).ravel()
        for root, depth in zip(self.roots, self.depths):
            node = take_unchecked(
                children,
                2 * root + (columns[self.split_feature[root]] <= self.threshold[root]),
            )
            for _ in range(depth - 1):
                goes_left = take_unchecked(
                    values, take_unchecked(feature_offsets, node) + row_idx
                ) <= take_unchecked(self.threshold, node)
                node = take_unchecked(children, node + node + goes_left)
            yield take_unchecked(self.value, node)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return sum(self.tree_outputs(columns))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` for indices known to be in bounds. Skipping the bounds check halves the run time."""
    return values.take(indices, mode="clip")


def build_ensemble(table: pa.Table, features: Sequence[str]) -> TreeEnsemble:
    """Build an ensemble from one model's rows of a node table.

    Incomplete models are loaded on a best-effort basis. A split without a threshold sends every row right, and
    a tree contributes zero for any row that reaches a missing feature, child or leaf value.
    """
    nodes = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    nodes = nodes.sort_values(["tree_no", "node_depth", "node_id"], ignore_index=True)
    feature_idx = pd.Index([name.upper() for name in features]).get_indexer(
        nodes.feature
    )
    is_split = feature_idx >= 0
    unknown = nodes.feature[~is_split & nodes.feature.notna()].unique()
    if len(unknown):
        raise ValueError(f"The model splits on unknown features: {', '.join(unknown)}")

    def build_node_keys(column: str) -> pd.MultiIndex:
        return pd.MultiIndex.from_frame(nodes[["tree_no", column]])

    def resolve_children(child_col: str) -> np.ndarray:
        child_idx = build_node_keys("node_id").get_indexer(build_node_keys(child_col))
        return np.where(
            is_split,
            np.where(child_idx < 0, sentinel_leaf, child_idx),
            np.arange(len(nodes)),
        )

    # All missing children point to one extra zero-valued sentinel leaf.
    sentinel_leaf = len(nodes)
    left = resolve_children("left_id")
    right = resolve_children("right_id")
    incomplete_split = (
        (left == sentinel_leaf) | (right == sentinel_leaf) | nodes.threshold.isna()
    )
    tree_numbers, roots = np.unique(nodes.tree_no.to_numpy(), return_index=True)
    return TreeEnsemble(
        features=tuple(features),
        tree_numbers=tree_numbers,
        roots=roots,
        depths=np.maximum.reduceat(nodes.node_depth.to_numpy(), roots),
        split_feature=np.append(feature_idx.clip(0), 0),
        threshold=np.append(nodes.threshold.fillna(-np.inf), 0.0),
        left=np.append(left, sentinel_leaf),
        right=np.append(right, sentinel_leaf),
        value=np.append((nodes.tree_weight * nodes.leaf_value).fillna(0.0), 0.0),
        cover=np.append(nodes.cover.to_numpy(dtype=float), 1.0),
        n_damaged=int(
            np.where(is_split, incomplete_split, nodes.leaf_value.isna()).sum()
        ),
    )
