"""Boosted-tree models and the node table in which they are stored.

The table has one row per node. `fold` identifies the model and `tree` the boosting round; node 1 is the root and
node k has children 2k and 2k + 1. A model's margin is the sum of `node_value` over the leaves that a
row reaches, in log-odds. Both locally trained and imported models use this format.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanweave.functions.batches import Columns

FULL_MODEL = -1
NODE_TABLE = "model_nodes"
# Spark broadcasts a job's models to its tasks. At 41 bytes per node, this limit keeps them under 500 MB.
MAX_NODES = 10_000_000

# In-memory node layout. `feature` is an index into a list of feature names, or LEAF.
NODE_RECORD = np.dtype(
    [
        ("node", np.int32),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("gain", np.float64),
        ("cover", np.int64),
        ("node_value", np.float64),
    ]
)
LEAF = -1
# Leaf values quantized to this step sum exactly, so floating-point error never breaks a tie between two rows.
LOG_ODDS_STEP = 2.0**-32


class ModelsTooLarge(ValueError):
    """Raised when models are too large to broadcast together."""


def check_model_size(n_nodes: int) -> None:
    """Raise ModelsTooLarge if `n_nodes` exceeds MAX_NODES."""
    if n_nodes > MAX_NODES:
        raise ModelsTooLarge(
            f"The models have more than {MAX_NODES} nodes; use fewer or shallower trees"
        )


class Node(NamedTuple):
    """A split node, or a leaf if `feature` is None. `cover` counts the training rows that reached it."""

    feature: str | None
    threshold: float
    missing_left: bool
    gain: float
    cover: int
    node_value: float

    def goes_left(self, columns: Columns) -> np.ndarray:
        """Return a mask of the rows that take the left branch. NaN represents null and fails both comparisons."""
        values = columns[self.feature]
        return (
            ~(values > self.threshold)
            if self.missing_left
            else values <= self.threshold
        )


class Tree(Mapping[int, Node]):
    """Mapping from position to node for one tree, backed by a NODE_RECORD array."""

    def __init__(self, records: np.ndarray, feature_names: Sequence[str]):
        self.records = records[np.argsort(records["node"])]
        self.names = feature_names

    @classmethod
    def of(cls, nodes: Mapping[int, Node]) -> "Tree":
        """Convert a mapping of nodes to an array-backed tree."""
        if isinstance(nodes, cls):
            return nodes
        names = sorted({node.feature for node in nodes.values()} - {None})
        feature_indices = {name: index for index, name in enumerate(names)} | {
            None: LEAF
        }
        return cls(
            np.array(
                [
                    (pos, feature_indices[node.feature], *node[1:])
                    for pos, node in nodes.items()
                ],
                NODE_RECORD,
            ),
            names,
        )

    def __getitem__(self, position: int) -> Node:
        index = min(self.records["node"].searchsorted(position), len(self) - 1)
        found_position, feature, *fields = self.records[index].item()
        if found_position != position:
            raise KeyError(position)
        return Node(None if feature == LEAF else self.names[feature], *fields)

    def __iter__(self) -> Iterator[int]:
        return iter(self.records["node"].tolist())

    def __len__(self) -> int:
        return len(self.records)

    @property
    def features(self) -> list[str | None]:
        """The split feature of each node, or None for leaves."""
        return [
            None if feature == LEAF else self.names[feature]
            for feature in self.records["feature"].tolist()
        ]


class _TreeTraverser:
    """Traverses trees level by level for a batch of rows, so cost scales with tree depth rather than node count."""

    def __init__(self, columns: Columns, n_rows: int):
        values = np.concatenate([np.zeros(n_rows), *columns.values()])
        # Missing values are NaN in the first half, which routes them right, and -inf in the second, which routes left.
        self._values = np.concatenate([values, np.fmax(values, -np.inf)])
        self._starts = {
            name: index * n_rows for index, name in enumerate([None, *columns])
        }
        self._rows = np.arange(n_rows)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        nodes = tree.records
        positions = nodes["node"].astype(np.int64)
        is_leaf = nodes["feature"] == LEAF
        offsets = [self._starts[name] for name in tree.features] + nodes[
            "missing_left"
        ] * (len(self._values) // 2)
        # A leaf is its own right child and has a NaN threshold, so rows that reach it stay there.
        right_child = np.where(
            is_leaf, np.arange(len(nodes)), positions.searchsorted(2 * positions + 1)
        )
        thresholds = np.where(is_leaf, np.nan, nodes["threshold"])
        node_idx = right_child[0] - (
            self._values[offsets[0] :][: len(self._rows)] <= thresholds[0]
        )
        for _ in range(int(positions[-1]).bit_length() - 2):
            node_idx = right_child[node_idx] - (
                self._values[offsets[node_idx] + self._rows] <= thresholds[node_idx]
            )
        return np.ascontiguousarray(nodes["node_value"])[node_idx]


@dataclass
class TreeModel:
    """An ensemble of trees in boosting order. Any mapping from positions to nodes is accepted as a tree."""

    trees: Sequence[Tree]

    def __post_init__(self) -> None:
        self.trees = tuple(map(Tree.of, self.trees))

    @property
    def rounds(self) -> int:
        return len(self.trees)

    @property
    def features(self) -> list[str]:
        """The sorted names of the features that the model splits on."""
        return sorted(set().union(*(tree.features for tree in self.trees)) - {None})

    def first(self, rounds: int) -> "TreeModel":
        """Return the model truncated to its first `rounds` boosting rounds."""
        return TreeModel(self.trees[:rounds])

    def margins(self, columns: Columns, n_rows: int) -> np.ndarray:
        """Predict log-odds for a batch of rows."""
        return sum(
            map(_TreeTraverser(columns, n_rows).leaf_values, self.trees),
            np.zeros(n_rows),
        )

    def staged_margins(self, columns: Columns, n_rows: int) -> Iterator[np.ndarray]:
        """Yield the log-odds for a batch of rows after each boosting round."""
        traverser = _TreeTraverser(columns, n_rows)
        margins = np.zeros(n_rows)
        for tree in self.trees:
            margins = margins + traverser.leaf_values(tree)
            yield margins


def get_required_columns(models: Iterable[TreeModel], *extra_cols: str) -> list[str]:
    """Return the models' feature columns and `extra_cols`, sorted. Raise if the models are too large to broadcast."""
    models = list(models)
    check_model_size(sum(len(tree) for model in models for tree in model.trees))
    return sorted(
        {name for model in models for name in model.features}.union(extra_cols)
    )


def iter_model_batches(models: Sequence[TreeModel]) -> Iterator[slice]:
    """Yield consecutive slices of `models` with at most MAX_NODES nodes each. An oversized model gets its own slice."""
    start = n_nodes = 0
    for index, model in enumerate(models):
        size = sum(map(len, model.trees))
        if index > start and n_nodes + size > MAX_NODES:
            yield slice(start, index)
            start, n_nodes = index, 0
        n_nodes += size
    if models:
        yield slice(start, len(models))


def load_models(nodes: DataFrame) -> dict[int, TreeModel]:
    """Load the models from a node table, keyed by fold."""
    table = (
        nodes.select("fold", "tree", *NODE_RECORD.names).limit(MAX_NODES + 1).toArrow()
    )
    check_model_size(table.num_rows)
    if not table.num_rows:
        raise ValueError("The node table holds no model")
    table = table.sort_by(
        [("fold", "ascending"), ("tree", "ascending"), ("node", "ascending")]
    )
    features = table["feature"].combine_chunks().dictionary_encode()
    records = np.empty(table.num_rows, NODE_RECORD)
    feature_names = features.dictionary.to_pylist()
    for field in NODE_RECORD.names:
        records[field] = (
            features.indices.fill_null(LEAF) if field == "feature" else table[field]
        ).to_numpy()

    root_indices = np.flatnonzero(records["node"] == 1)
    trees_by_fold = defaultdict(list)
    for fold, tree_records in zip(
        table["fold"].take(root_indices).to_pylist(),
        np.split(records, root_indices[1:]),
    ):
        trees_by_fold[fold].append(Tree(tree_records, feature_names))
    return {fold: TreeModel(trees) for fold, trees in trees_by_fold.items()}


def get_fold_models(models: Mapping[int, TreeModel]) -> dict[int, TreeModel]:
    """Return the cross-validation models, excluding the model trained on all rows."""
    return {fold: model for fold, model in models.items() if fold != FULL_MODEL}


def to_node_table(spark: SparkSession, models: Mapping[int, TreeModel]) -> DataFrame:
    """Serialize models to a node table. This is the inverse of `load_models`."""
    entries = [
        (fold, tree_id, tree)
        for fold in sorted(models)
        for tree_id, tree in enumerate(models[fold].trees, 1)
    ]
    folds, tree_ids, trees = zip(*entries)
    records = np.concatenate([tree.records for tree in trees])
    sizes = list(map(len, trees))
    columns = {
        "node_id": np.arange(len(records)) + 1,
        "fold": np.repeat(np.int32(folds), sizes),
        "tree": np.repeat(np.int32(tree_ids), sizes),
        **{field: np.ascontiguousarray(records[field]) for field in NODE_RECORD.names},
        "feature": pa.array(
            [name for tree in trees for name in tree.features], pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns))
