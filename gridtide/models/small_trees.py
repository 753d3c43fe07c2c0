"""Boosted trees for one short series, fitted inside a task by `gridtide.models.per_key`.

The model regresses one-hot labels on binned features (L2 boosting; Bühlmann and Yu, 2003). Trees
are complete and stored in level order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.
"""

import numpy as np

_BINS = 256


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    depth: int,
    rate: float,
    rounds: int,
) -> dict:
    """Fit a model with ``rounds`` boosting rounds, treating ``weights`` as row frequencies."""
    classes, class_indices = np.unique(labels, return_inverse=True)
    edges = np.array([_compute_bin_edges(values, weights) for values in features.T])
    bins = np.column_stack(list(map(np.searchsorted, edges, features.T)))
    one_hot = np.eye(len(classes))[class_indices]
    scores = np.zeros_like(one_hot)
    trees = []
    for _ in range(rounds):
        split_features, split_bins, leaves, nodes = _grow_tree(
            bins, one_hot - scores, weights, depth
        )
        tree = {
            "features": split_features.tolist(),
            "thresholds": edges[split_features, split_bins].tolist(),
            "leaves": (rate * leaves).ravel().tolist(),
        }
        trees.append(tree)
        scores += (rate * leaves)[nodes]
    return {"classes": classes.tolist(), "trees": trees}


def predict(classes: list[int], trees: list[dict], features: np.ndarray) -> np.ndarray:
    """Predict the class of each row using a model returned by `fit`."""
    return np.asarray(classes)[
        sum(_predict_tree(tree, features) for tree in trees).argmax(axis=1)
    ]


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted quantile bin edges, each midway between two adjacent distinct values."""
    probabilities = np.arange(1, _BINS) / _BINS
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, probabilities, weights=weights, method="inverted_cdf"
    )
    return (
        quantiles / 2
        + distinct.take(np.searchsorted(distinct, quantiles) + 1, mode="clip") / 2
    )


def _predict_tree(tree: dict, features: np.ndarray) -> np.ndarray:
    split_features = np.asarray(tree["features"])
    thresholds = np.asarray(tree["thresholds"])
    n_splits = len(thresholds)
    rows = np.arange(len(features))
    nodes = np.zeros(len(features), dtype=np.int64)
    for _ in range(n_splits.bit_length()):
        nodes = (
            2 * nodes + 1 + (features[rows, split_features[nodes]] > thresholds[nodes])
        )
    return np.reshape(tree["leaves"], (n_splits + 1, -1))[nodes - n_splits]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, weights: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each split's feature and last left bin, each leaf's mean residual and each row's leaf.

    If a node sends all its rows to one child, that child inherits its split, so the split search
    only runs on sibling nodes that are both non-empty.
    """
    rows, nodes = np.arange(len(bins)), np.zeros(len(bins), dtype=np.int64)
    terms = np.vstack([weights, weights * residuals.T])
    level_splits = np.zeros(1, dtype=np.int64)
    is_active = np.ones(1, dtype=bool)
    splits = []
    for level in range(depth):
        if is_active.any():
            active_rows = np.flatnonzero(is_active[nodes])
            dense_ids = is_active.cumsum() - 1
            level_splits[is_active] = _best_splits(
                bins[active_rows],
                terms.take(active_rows, axis=1),
                dense_ids[nodes[active_rows]],
            )
        splits.append(level_splits)
        feature, last_bin = np.divmod(level_splits, _BINS - 1)
        nodes = 2 * nodes + (
            bins.take(rows * bins.shape[1] + feature[nodes]) > last_bin[nodes]
        )
        has_rows = np.bincount(nodes, minlength=2 << level) > 0
        level_splits = level_splits.repeat(2) * has_rows
        is_active = (has_rows[::2] & has_rows[1::2]).repeat(2)
    leaf_sums = np.array([np.bincount(nodes, term, 1 << depth) for term in terms])
    return (
        *np.divmod(np.concatenate(splits), _BINS - 1),
        (leaf_sums[1:] / (leaf_sums[0] + 1)).T,
        nodes,
    )


def _best_splits(bins: np.ndarray, terms: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's best split as a flat (feature, bin) index. Node ids must be contiguous."""

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return (sums[1:] ** 2).sum(axis=0) / (sums[0] + 1)

    n_nodes = nodes.max() + 1
    n_features = bins.shape[1]
    flat_bins = (
        (nodes * n_features + np.arange(n_features)[:, None]) * _BINS + bins.T
    ).ravel()
    histograms = [
        np.bincount(flat_bins, term, n_nodes * n_features * _BINS)
        for term in np.tile(terms, n_features)
    ]
    left_sums = np.reshape(histograms, (-1, n_nodes, n_features, _BINS)).cumsum(axis=3)
    gains = (compute_score(left_sums) + compute_score(left_sums[..., -1:] - left_sums))[
        ..., :-1
    ]
    return gains.reshape(n_nodes, -1).argmax(axis=1)
