"""MLlib trees as arrays, so that Python workers can apply a small trained model to a batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Nodes by number: an inner node's feature, threshold and children; a leaf has feature -1 and its value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        while len(inner := np.flatnonzero(self.feature[node] >= 0)):
            at = node[inner]
            goes_left = rows[inner, self.feature[at]] <= self.threshold[at]
            node[inner] = np.where(goes_left, self.left[at], self.right[at])
        return self.value[node]


def tree_of(model) -> Tree:
    """The tree of a fitted MLlib decision tree (continuous features only)."""
    nodes: list[list] = []

    def visit(node) -> int:
        at = len(nodes)
        nodes.append([-1, 0.0, 0, 0, node.prediction()])
        if node.subtreeDepth():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2] = visit(node.leftChild())
            nodes[at][3] = visit(node.rightChild())
        return at

    visit(model._call_java("rootNode"))
    feature, threshold, left, right, value = zip(*nodes, strict=True)
    return Tree(np.array(feature), np.array(threshold, float), np.array(left), np.array(right), np.array(value, float))
