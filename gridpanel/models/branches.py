"""Regression subtrees (branches), each grown within one task using exact squared-error splits."""

import zlib
from typing import NamedTuple

import numpy as np

# Labels are quantized to this many levels. Integer sums are exact, so splits that partition the
# rows identically tie exactly, and only the seed breaks the tie.
_LABEL_QUANTIZATION_LEVELS = 2**24


class Branch(NamedTuple):
    """A subtree's node arrays, root first. Leaves have ``feature`` -1; ``gain`` is SSE reduction."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    mean: np.ndarray
    gain: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the mean label of the leaf that each feature row reaches."""
        nodes = np.zeros(len(values), np.int64)
        active_rows = np.arange(len(values))
        while len(active_rows := active_rows[self.feature[nodes[active_rows]] >= 0]):
            current = nodes[active_rows]
            goes_left = (
                values[active_rows, self.feature[current]] <= self.threshold[current]
            )
            nodes[active_rows] = np.where(
                goes_left, self.left[current], self.right[current]
            )
        return self.mean[nodes]

    def pack(self) -> bytes:
        """Serialize what `predict` needs: split thresholds or leaf means, then feature indices."""
        node_values = np.where(self.feature >= 0, self.threshold, self.mean)
        return zlib.compress(
            node_values.tobytes() + self.feature.astype(np.int32).tobytes(), 1
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Branch":
        """Deserialize a branch for prediction. Gains and internal node means are not restored."""
        buffer = zlib.decompress(packed)
        node_values = np.frombuffer(buffer, np.float64, count=len(buffer) // 12)
        feature = np.frombuffer(buffer, np.int32, offset=node_values.nbytes)
        # Each level stores the previous level's left children, followed by its right children.
        (left, right), start, end = np.empty((2, len(feature)), np.int64), 0, 1
        while start < end:
            split_counts = (feature[start:end] >= 0).cumsum()
            left[start:end] = end + split_counts - 1
            right[start:end] = left[start:end] + split_counts[-1]
            start, end = end, end + 2 * split_counts[-1]
        return cls(
            feature, node_values, left, right, node_values, np.zeros(len(feature))
        )


def _find_best_splits(
    columns: np.ndarray,
    orders: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature, the sorted position to split after, and the gain."""
    starts = sizes.cumsum() - sizes
    ends = sizes.cumsum() - 1
    totals = [
        np.add.reduceat(terms[orders[0]], starts)
        for terms in (weights, weighted_labels)
    ]
    node_weight, node_label_sum = (
        np.repeat(total, sizes).astype(float) for total in totals
    )

    # If both sums fit in one int64, pack the weight into the low bits so one cumsum computes both.
    weight_bits = int(totals[0].sum()).bit_length()
    can_pack = weight_bits + int(totals[1].sum()).bit_length() < 63
    packed = (weighted_labels << weight_bits) + weights
    packed_totals = (totals[1] << weight_bits) + totals[0]

    def cumsum_by_node(
        terms: np.ndarray, order: np.ndarray, node_totals: np.ndarray
    ) -> np.ndarray:
        terms.take(order, out=int_buffer, mode="clip")
        int_buffer[starts[1:]] -= node_totals[:-1]
        return int_buffer.cumsum(out=int_buffer)

    # Reuse these buffers across features, since allocating them costs more than filling them.
    best_gains, gain, left_weight, scratch = np.zeros((4, len(node_weight)))
    int_buffer = np.empty(len(node_weight), np.int64)
    feature_order = rng.permutation(len(columns))
    best_indices = np.zeros(len(node_weight), np.min_scalar_type(len(feature_order)))
    for i, feature in zip(
        np.arange(len(feature_order), dtype=best_indices.dtype), feature_order
    ):
        order = orders[feature]
        if can_pack:
            sums = cumsum_by_node(packed, order, packed_totals)
            np.bitwise_and(sums, (1 << weight_bits) - 1, out=left_weight)
            np.right_shift(sums, weight_bits, out=gain)
        else:
            left_weight[:] = cumsum_by_node(weights, order, totals[0])
            gain[:] = cumsum_by_node(weighted_labels, order, totals[1])
        gain *= node_weight
        gain -= np.multiply(node_label_sum, left_weight, out=scratch)
        gain *= gain
        left_weight *= np.subtract(node_weight, left_weight, out=scratch)
        left_weight[ends] = 1
        gain /= left_weight
        sorted_values = columns[feature].take(order, mode="clip")
        gain[:-1] *= sorted_values[:-1] < sorted_values[1:]
        np.maximum(best_indices, (gain > best_gains) * i, out=best_indices)
        np.maximum(best_gains, gain, out=best_gains)

    candidates = np.flatnonzero(
        best_gains == np.repeat(np.maximum.reduceat(best_gains, starts), sizes)
    )
    positions = candidates[np.searchsorted(candidates, starts)]
    return (
        feature_order[best_indices[positions]],
        positions,
        best_gains[positions] / totals[0],
    )


def grow_branch(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: float,
    rng: np.random.Generator,
) -> Branch:
    """Grow a subtree level by level until no split has positive gain or ``max_depth`` is reached.

    Weights must be positive integers. Rows are sorted once per feature, and splitting preserves
    that order within each node.
    """
    step = (np.ptp(labels) or 1) / _LABEL_QUANTIZATION_LEVELS
    weighted_labels = weights * np.round((labels - labels.min()) / step).astype(
        np.int64
    )
    columns = np.ascontiguousarray(values.T)
    orders, sizes = np.argsort(columns, axis=1, kind="stable"), np.array([len(labels)])
    row_sides = np.zeros(len(labels), np.int8)
    levels = []
    n_nodes = 0
    while len(sizes):
        starts, n_nodes = sizes.cumsum() - sizes, n_nodes + len(sizes)
        feature, split_pos, gain = _find_best_splits(
            columns, orders, sizes, weights, weighted_labels, rng
        )
        is_split = (gain > 0) & (len(levels) < max_depth)
        boundary_rows = orders[
            feature, np.minimum([split_pos, split_pos + 1], orders.shape[1] - 1)
        ]
        sums = [
            np.add.reduceat(terms[orders[0]], starts)
            for terms in (weights * labels, weights)
        ]
        left = n_nodes + is_split.cumsum() - 1
        levels.append(
            Branch(
                feature=np.where(is_split, feature, -1),
                threshold=columns[feature, boundary_rows].mean(axis=0, dtype=float),
                left=left,
                right=left + is_split.sum(),
                mean=np.divide(*sums),
                gain=is_split * gain * step**2,
            )
        )

        positions = np.arange(orders.shape[1])
        side = np.where(
            np.repeat(is_split, sizes), positions > np.repeat(split_pos, sizes), -1
        )
        row_sides[orders[np.repeat(feature, sizes), positions]] = side
        n_remaining = sizes[is_split].sum()
        for order in orders:
            side = row_sides.take(order, mode="clip")
            child_rows = order.compress(side == 0), order.compress(side == 1)
            np.concatenate(child_rows, out=order[:n_remaining])
        orders = orders[:, :n_remaining]
        left_sizes = (split_pos + 1 - starts)[is_split]
        sizes = np.concatenate([left_sizes, sizes[is_split] - left_sizes])
    return Branch(*map(np.concatenate, zip(*levels)))
