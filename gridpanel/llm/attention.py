"""A single-layer causal self-attention model over subword ids, with backpropagation, in NumPy.

Each position attends to the embeddings at and before it, with a learned relative position bias,
and adds the result to its own embedding as a residual. With a single head, the key projection is
absorbed into the query projection and the output projection into the value projection.

The next token is predicted by a two-level hierarchical softmax with one leaf per id. This gives a
normalized distribution over the vocabulary at a cost of 2 * sqrt(vocabulary size) logits.

Attention is computed as one batched matrix product per band of a window's targets, skipping the
tokens after that band. Batches are processed in blocks that fit in a core's cache, and updates are
sparse: a step touches only the embeddings and softmax nodes used by its batch.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from math import e, isqrt, log2, prod
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view

from gridpanel.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Logits are clipped to this magnitude to keep their exponentials finite.
_LOGIT_LIMIT = 30.0

# Sizes of an attention band, an attention block, a softmax block and an optimizer update block.
# They affect only speed and floating-point rounding.
_BAND_TARGETS = 48
_BLOCK_WINDOWS = 8
_BLOCK_TARGETS = 128
_BLOCK_WEIGHTS = 1 << 15

_CACHE_LINE_BYTES = 64

# Adding the rounding bias rounds a float32 to an integer, stored in the low mantissa bits. These
# constants are arrays because NumPy would convert Python scalars on every call.
_FRACTION_BITS = np.array(23, np.uint32)
_ROUNDING_BIAS = np.array(1.5 * 2**23, np.float32)

# For |x| <= 1/2, ((x + shift)^2 + offset) / ((x - shift)^2 + offset) approximates 2^x within 5e-7.
_EXP2_SHIFT = np.array(4.33892057, np.float32)
_EXP2_OFFSET = np.array(6.21288164, np.float32)
_EXP2_SCALE = np.array(1 / (4 * _EXP2_SHIFT))

# A sparse gradient: ascending row indices into a weight array, and the gradient for those rows.
_Gradient = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AttentionConfig:
    """Model dimensions and batch size.

    A window holds ``window`` token ids and predicts the next token at the last ``stride``
    positions. The other positions overlap with the previous window and serve only as context.

    By default each id has its own embedding and softmax leaf. If ``embeddings`` is set, ids ranked
    beyond that limit share the embeddings in the less frequent half of the table. If ``branching``
    is set and its square is below the vocabulary size, rare ids share leaves, splitting a leaf's
    probability in proportion to their counts.
    """

    window: int = 128
    stride: int = 96
    width: int = 32
    embeddings: int | None = None
    branching: int | None = None
    batch_windows: int = 128

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must fit the window")
        if self.branching is not None and self.branching < 2:
            raise ValueError("the branching must be at least 2")
        if self.width % 2:
            raise ValueError("the width must be even")


class _AttentionBand(NamedTuple):
    """A contiguous slice of a window's ``targets``.

    ``seen`` is the number of keys visible to the last target, and ``cells`` is the band's slice of
    the flattened attention scores.
    """

    targets: slice
    seen: int
    cells: slice

    def of(self, scores: np.ndarray) -> np.ndarray:
        """Return this band's view of the flattened scores, shaped (windows, targets, keys)."""
        return scores[:, self.cells].reshape(len(scores), -1, self.seen)


class _AttentionCache(NamedTuple):
    """Activations saved for the backward pass. A band's attention weights are ``odds * scales``."""

    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    odds: np.ndarray
    scales: np.ndarray
    gathered: np.ndarray


class _HierarchicalSoftmaxCache(NamedTuple):
    """Softmax activations for a span of sorted targets.

    ``odds`` holds the unnormalized probabilities at the root and then at each target's own node.
    """

    span: slice
    nodes: list[tuple[int, slice]]
    states: np.ndarray
    odds: np.ndarray
    sums: np.ndarray
    taken: np.ndarray


def _allocate_aligned(size: int, kind: np.dtype) -> np.ndarray:
    """Allocate an uninitialized vector, aligned so that no SIMD load or store spans cache lines."""
    storage = np.empty(size * kind.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return storage[-storage.ctypes.data % _CACHE_LINE_BYTES :][
        : size * kind.itemsize
    ].view(kind)


class _BufferPool:
    """Named scratch buffers, reused to avoid reallocation. Each is overwritten by its next use."""

    def __init__(self, kind: np.dtype):
        self._kind, self._arrays = kind, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        storage, array = self._arrays.get(name, (None, None))
        if array is None or array.shape != shape:
            if storage is None or len(storage) < prod(shape):
                storage = _allocate_aligned(prod(shape), self._kind)
            array = storage[: prod(shape)].reshape(shape)
            self._arrays[name] = storage, array
        return array


@cache
def _constant_array(value: float, shape: tuple[int, ...], kind: np.dtype) -> np.ndarray:
    """Return a cached constant array. Sizes that round up to the same power of two share memory."""
    storage_shape = (1 << (prod(shape) - 1).bit_length(),)
    if shape != storage_shape:
        return _constant_array(value, storage_shape, kind)[: prod(shape)].reshape(shape)
    array = _allocate_aligned(prod(shape), kind)
    array[:] = value
    return array


@cache
def _has_vector_code(function: str) -> bool:
    """Return whether NumPy has a float32 SIMD implementation of ``function`` on this CPU."""
    loops = opt_func_info(f"^{function}$", "float32").get(function, {}).values()
    return not all(loop["current"].startswith("baseline") for loop in loops)


@cache
def _logit_scale() -> float:
    """Return the factor that converts logits to the exponents `_unnormalized_softmax` expects.

    ``exp2`` is faster than ``exp``, unless only ``exp`` has a SIMD implementation.
    """
    return 1.0 if _has_vector_code("exp") and not _has_vector_code("exp2") else log2(e)


def _scaled_exp2(exponents: np.ndarray, pool: _BufferPool) -> None:
    """Approximate 2^x times `_EXP2_SCALE` in place, for float32 exponents in [-100, 100].

    Basic arithmetic uses SIMD, so these steps together take half the time of a scalar ``exp2``.
    """
    rounded = pool("rounded", *exponents.shape)
    scratch = pool("spare", *exponents.shape)
    np.add(exponents, _ROUNDING_BIAS, out=rounded)
    exponents -= np.subtract(rounded, _ROUNDING_BIAS, out=scratch)
    np.square(np.subtract(exponents, _EXP2_SHIFT, out=scratch), out=scratch)
    scratch += _EXP2_OFFSET
    exponents /= scratch
    exponents += _EXP2_SCALE
    result_bits = exponents.view(np.uint32)
    exponent_bits = rounded.view(np.uint32)
    exponent_bits <<= _FRACTION_BITS
    result_bits += exponent_bits


def _unnormalized_softmax(exponents: np.ndarray, pool: _BufferPool) -> np.ndarray:
    """Clip and exponentiate logits pre-scaled by `_logit_scale`, in place, up to a constant factor."""
    scale = _logit_scale()
    limit = _LOGIT_LIMIT * scale
    # This takes half the time of ``clip``.
    np.maximum(
        exponents,
        _constant_array(-limit, exponents.shape, exponents.dtype),
        out=exponents,
    )
    if exponents.max() > limit:
        np.minimum(exponents, limit, out=exponents)
    if scale == 1:
        np.exp(exponents, out=exponents)
    elif exponents.dtype != np.float32 or _has_vector_code("exp2"):
        np.exp2(exponents, out=exponents)
    else:
        _scaled_exp2(exponents, pool)
    return exponents


def _block_slices(count: int, block_size: int) -> list[slice]:
    return [
        slice(start, min(start + block_size, count))
        for start in range(0, count, block_size)
    ]


def _bands(shape: AttentionConfig) -> list[_AttentionBand]:
    """Split a window's targets into bands whose attention scores are stored contiguously."""
    bands, start = [], 0
    for targets in _block_slices(shape.stride, _BAND_TARGETS):
        num_keys = shape.window - shape.stride + targets.stop
        end = start + (targets.stop - targets.start) * num_keys
        bands.append(_AttentionBand(targets, num_keys, slice(start, end)))
        start = end
    return bands


def _flatten_leading_dims(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by index and return the distinct indices and the sum of each group."""
    unique_indices = np.flatnonzero(np.bincount(indices))
    group_ids = np.empty(unique_indices[-1] + 1, np.intp)
    group_ids[unique_indices] = np.arange(len(unique_indices))
    # View the rows as complex numbers to add two elements at a time.
    complex_rows = rows.view(np.result_type(rows, np.complex64))
    sums = np.zeros((len(unique_indices), complex_rows.shape[1]), complex_rows.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(group_ids.take(indices), 0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), complex_rows.ravel())
    return unique_indices, sums.view(rows.dtype)


def _assign_leaves(mass: np.ndarray, num_leaves: int) -> np.ndarray:
    """Assign descending masses to leaves, giving each leaf an equal share of the remaining mass."""
    if len(mass) <= num_leaves:
        return np.arange(len(mass))
    cum_mass = np.concatenate([[0], mass.cumsum()])
    leaves = np.full(len(mass), num_leaves - 1)
    start = 0
    for leaf in range(num_leaves - 1):
        cutoff = cum_mass[start] + (cum_mass[-1] - cum_mass[start]) / (
            num_leaves - leaf
        )
        end = min(
            max(np.searchsorted(cum_mass, cutoff, side="right") - 1, start + 1),
            len(mass),
        )
        leaves[start:end], start = leaf, end
    return leaves


class AttentionModel:
    """A language model initialized to the unigram distribution. The last id is the end-of-text token.

    All weights are views into the flat ``parameters`` vector, so replicas are easy to average.
    """

    def __init__(
        self,
        id_counts: np.ndarray,
        shape: AttentionConfig,
        parameters: np.ndarray | None = None,
    ):
        self.shape = shape
        self.end_id = len(id_counts) - 1
        self.pad_id = len(id_counts)
        branching = shape.branching or isqrt(len(id_counts) - 1) + 1
        width = shape.width
        num_embeddings = shape.embeddings or len(id_counts)
        num_unshared = num_embeddings // 2 if shape.embeddings else num_embeddings
        mass = id_counts + 0.01
        ids_by_frequency = np.argsort(-mass, kind="stable")
        ranks = np.argsort(ids_by_frequency)
        leaves = _assign_leaves(mass[ids_by_frequency], branching * branching)[ranks]
        leaf_mass = np.bincount(leaves, mass, branching * branching)
        self._leaves = np.append(leaves, branching * branching).astype(
            np.min_scalar_type(branching * branching)
        )
        self._log_shares = np.append(np.log(mass / leaf_mass[leaves]), 0)
        self._embedding_of = np.append(
            np.minimum(ranks, num_unshared + ranks % num_unshared), 0
        )
        self._bands = _bands(shape)
        rel_positions = np.arange(shape.window)[-shape.stride :, None] - np.arange(
            shape.window
        )
        distances = np.concatenate(
            [rel_positions[band.targets, : band.seen] for band in self._bands], None
        )
        self._visible = distances >= 0
        self._distances = distances.clip(0)

        # A node's last column is its bias.
        weight_shapes = {
            "embedding": (num_embeddings, width),
            "query": (width, width),
            "value": (width, width),
            "distance": (shape.window,),
            "node": (branching + 1, branching, width + 1),
        }
        offsets = lengths_to_offsets([prod(dims) for dims in weight_shapes.values()])
        needs_init = parameters is None
        if needs_init:
            parameters = (
                np.random.default_rng(0).normal(0, 0.1, offsets[-1]).astype(np.float32)
            )
        self._layout = list(zip(weight_shapes.items(), pairwise(offsets)))
        self.parameters = parameters.copy()
        self.weights = self._named(self.parameters)
        self._buffer = _BufferPool(parameters.dtype)
        if needs_init:
            child_mass = np.maximum(leaf_mass, 1e-30).reshape(branching, branching)
            prior = np.vstack([child_mass.sum(axis=1), child_mass])
            self.weights["node"][..., -1] = np.log(
                prior / prior.sum(axis=1, keepdims=True)
            )
            self.weights["distance"][:] = -np.log1p(np.arange(shape.window))

    @cached_property
    def _squares(self) -> dict[str, np.ndarray]:
        """Adagrad's squared-gradient accumulators, allocated lazily as scoring does not need them."""
        return self._named(np.ones_like(self.parameters))

    def _named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: vector[slice(*span)].reshape(dims)
            for (name, dims), span in self._layout
        }

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the texts, each including its next token, and per-text offsets.

        Every token is a target exactly once. Each text is prefixed with end ids and right-padded.
        """
        window = self.shape.window
        stride = self.shape.stride
        lengths = np.diff(offsets)
        prefix_len = window - stride + 1
        window_counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(prefix_len + window_counts * stride)
        padded_ids = np.full(
            padded_offsets[-1], self.pad_id, np.min_scalar_type(self.pad_id)
        )
        for dest, (start, end) in zip(
            (padded_offsets + prefix_len).tolist(), pairwise(offsets.tolist())
        ):
            padded_ids[dest - prefix_len : dest] = self.end_id
            padded_ids[dest : dest + end - start] = ids[start:end]
        starts = (
            np.repeat(padded_offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        return sliding_window_view(padded_ids, window + 1)[starts], lengths_to_offsets(
            window_counts
        )

    def _attend(
        self, windows: np.ndarray, states: np.ndarray, keep: bool = False
    ) -> Iterator[tuple[slice, _AttentionCache]]:
        """Run the attention forward pass into ``states``, yielding each block and its activations.

        Hidden states and keys both end in a constant 1 for the bias term. Unless ``keep`` is set,
        each block's activations are overwritten by the next block.
        """
        weights, pool = self.weights, self._buffer
        window = self.shape.window
        stride = self.shape.stride
        width = self.shape.width
        embedding_indices = self._embedding_of.take(windows[:, :-1])
        position_weights = pool("nearness", len(self._distances))
        np.multiply(
            np.exp(weights["distance"])[self._distances],
            self._visible,
            out=position_weights,
        )
        query_proj = weights["query"] * _logit_scale()
        capacity = len(windows) if keep else _BLOCK_WINDOWS
        buffers = _AttentionCache(
            pool("inputs", capacity, window, width),
            pool("keys", capacity, width + 1, window),
            pool("queries", capacity, stride, width),
            pool("odds", capacity, len(position_weights)),
            pool("scales", capacity, stride, 1),
            pool("gathered", capacity, stride, width),
        )
        for block in _block_slices(len(windows), _BLOCK_WINDOWS):
            buffer_slice = block if keep else slice(block.stop - block.start)
            activations = _AttentionCache(*(buffer[buffer_slice] for buffer in buffers))
            inputs, keys, queries, scores, scales, context = activations
            weights["embedding"].take(
                embedding_indices[block], 0, out=inputs, mode="clip"
            )
            keys[:, :-1], keys[:, -1] = inputs.mT, 1
            residual = inputs[:, -stride:]
            np.matmul(residual, query_proj, out=queries)
            band_views = [
                (band.targets, band.seen, band.of(scores)) for band in self._bands
            ]
            for targets, num_keys, band_scores in band_views:
                np.matmul(queries[:, targets], keys[:, :-1, :num_keys], out=band_scores)
            _unnormalized_softmax(scores, pool)
            scores *= position_weights
            for targets, num_keys, band_scores in band_views:
                np.matmul(
                    band_scores,
                    _constant_array(1, (num_keys, 1), scores.dtype),
                    out=scales[:, targets],
                )
                np.matmul(band_scores, inputs[:, :num_keys], out=context[:, targets])
            np.reciprocal(scales, out=scales)
            context *= scales
            outputs = np.matmul(
                context, weights["value"], out=pool("mixed", *residual.shape)
            )
            outputs += residual
            states[block, :, :-1], states[block, :, -1] = outputs, 1
            yield block, activations

    def _blank_states(self, windows: np.ndarray) -> np.ndarray:
        return self._buffer(
            "states", len(windows), self.shape.stride, self.shape.width + 1
        )

    def _sorted_targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return non-padding target positions and leaves, sorted so each node's are contiguous."""
        leaves = self._leaves.take(windows[:, -self.shape.stride :]).ravel()
        num_targets = np.count_nonzero(leaves != self._leaves[self.pad_id])
        order = np.argsort(leaves, kind="stable")[:num_targets]
        return order, leaves.take(order)

    def _turns(
        self, states: np.ndarray, order: np.ndarray, leaves: np.ndarray
    ) -> Iterator[_HierarchicalSoftmaxCache]:
        """Evaluate both softmax levels for each block of sorted targets, one column per target."""
        weights = self.weights["node"]
        branching = len(self.weights["node"]) - 1
        pool = self._buffer
        states, ones = _flatten_leading_dims(states), _constant_array(
            1, (branching,), states.dtype
        )
        labels = np.array(np.divmod(leaves, branching), np.intp)
        spans = _block_slices(len(leaves), _BLOCK_TARGETS)
        nodes_by_block = [[] for _ in spans]
        for node, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(labels[0])).tolist())
        ):
            while start < end:
                block_index, offset = divmod(start, _BLOCK_TARGETS)
                nodes_by_block[block_index].append(
                    (node + 1, slice(offset, offset + end - start))
                )
                start = spans[block_index].stop
        block_sizes = np.array([span.stop - span.start for span in spans], np.intp)
        label_indices = (labels + [[0], [branching]]) * block_sizes.repeat(
            block_sizes
        ) + concat_ranges(0, block_sizes)
        for span, nodes in zip(spans, nodes_by_block):
            hidden = states.take(order[span], 0)
            hidden_t = pool("columns", *hidden.T.shape)
            logits = pool("logits", 2, branching, len(hidden))
            hidden_t[:] = hidden.T
            hidden_t *= _logit_scale()
            np.matmul(weights[0], hidden_t, out=logits[0])
            for node, targets in nodes:
                np.matmul(
                    weights[node], hidden_t[:, targets], out=logits[1, :, targets]
                )
            exp_logits = _unnormalized_softmax(logits, pool)
            yield _HierarchicalSoftmaxCache(
                span,
                nodes,
                hidden,
                exp_logits,
                ones @ exp_logits,
                label_indices[:, span],
            )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, per window, with 0 for padding."""
        states = self._blank_states(windows)
        deque(self._attend(windows, states), maxlen=0)
        order, leaves = self._sorted_targets(windows)
        level_probs = np.empty((2, len(order)), states.dtype)
        for softmax in self._turns(states, order, leaves):
            np.divide(
                softmax.odds.take(softmax.taken),
                softmax.sums,
                out=level_probs[:, softmax.span],
            )
        log_probs = self._log_shares.take(windows[:, -self.shape.stride :])
        log_probs.ravel()[order] += np.log(level_probs).sum(0)
        return log_probs

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        windows, window_offsets = self.windows(ids, offsets)
        window_log_probs = [
            self.log_probabilities(batch).sum(axis=1)
            for batch in self._batches(windows)
        ]
        return row_sums(np.concatenate(window_log_probs), window_offsets) / np.log(10)

    def _softmax_slopes(
        self, windows: np.ndarray, states: np.ndarray
    ) -> tuple[_Gradient, np.ndarray]:
        """Return the gradients with respect to the softmax nodes and each target's hidden state."""
        order, leaves = self._sorted_targets(windows)
        weights = self.weights["node"]
        width = self.shape.width
        pool = self._buffer
        active_nodes = np.append(
            0, np.flatnonzero(np.bincount(leaves // (len(weights) - 1))) + 1
        )
        grad_nodes = pool("by_used", *weights.shape)[: len(active_nodes)]
        grad_by_node = dict(zip(active_nodes.tolist(), grad_nodes))
        grad_partial = pool("by_part", *weights[0].shape)
        # Padding positions index the extra last row, so their gradient is zero.
        grad_sorted = pool("by_sorted", len(_flatten_leading_dims(states)) + 1, width)[
            : len(order) + 1
        ]
        grad_nodes[:], grad_sorted[-1] = 0, 0
        for span, nodes, hidden, errors, sums, label_indices in self._turns(
            states, order, leaves
        ):
            # Normalize the smaller factors to avoid dividing the much wider error matrix by the sums.
            errors.ravel()[label_indices.ravel()] -= sums.ravel()
            scales = 1 / sums[..., None]
            scaled_hidden = np.multiply(
                hidden, scales, out=pool("scaled", 2, *hidden.shape)
            )
            grad_levels = pool("by_level", *sums.shape, width)
            for node, targets in [(0, slice(None)), *nodes]:
                level = min(node, 1)
                node_errors = errors[level, :, targets]
                grad_by_node[node] += np.matmul(
                    node_errors, scaled_hidden[level, targets], out=grad_partial
                )
                np.matmul(
                    node_errors.T,
                    weights[node, :, :-1],
                    out=grad_levels[level, targets],
                )
            grad_levels *= scales
            np.add(grad_levels[0], grad_levels[1], out=grad_sorted[span])
        inverse_order = np.full(states.shape[:2], len(order))
        inverse_order.ravel()[order] = np.arange(len(order))
        grad_states = pool("by_states", *inverse_order.shape, width)
        return (active_nodes, grad_nodes), grad_sorted.take(
            inverse_order, 0, out=grad_states, mode="clip"
        )

    def _slopes(self, windows: np.ndarray) -> dict[str, _Gradient]:
        """Return the sparse gradient of each weight array, covering the rows the windows use."""
        weights = self.weights
        config = self.shape
        states = self._blank_states(windows)
        forward_blocks = list(self._attend(windows, states, keep=True))
        pool = self._buffer
        grad_nodes, grad_states = self._softmax_slopes(windows, states)
        query_proj_t = weights["query"].T.copy()
        value_proj_t = weights["value"].T.copy()
        grad_inputs = pool("by_inputs", len(windows), config.window, config.width)
        grad_projections = pool(
            "by_projections", 2, len(windows), config.width, config.width
        )
        grad_position_bias = np.zeros(self._distances.size, states.dtype)

        def pooled_matmul(name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.matmul(
                left, right, out=pool(name, *left.shape[:-1], right.shape[-1])
            )

        for block, activations in reversed(forward_blocks):
            grad_state = grad_states[block]
            block_size = block.stop - block.start
            grad_context = pooled_matmul("by_gathered", grad_state, value_proj_t)
            grad_context *= activations.scales
            # The keys end in a row of ones, so the same matmul also subtracts each target's mean.
            means = np.vecdot(grad_context, activations.gathered)[..., None]
            grad_augmented = np.concatenate([grad_context, -means], -1)
            grad_scores = pool("by_score", *activations.odds.shape)
            band_views = [
                (b.targets, b.seen, b.of(activations.odds), b.of(grad_scores))
                for b in self._bands
            ]
            for targets, num_keys, _, grad_band in band_views:
                np.matmul(
                    grad_augmented[:, targets],
                    activations.keys[..., :num_keys],
                    out=grad_band,
                )
            grad_scores *= activations.odds
            grad_query = pool("by_query", *grad_state.shape)
            grad_input = grad_inputs[block]
            queries = np.multiply(
                activations.queries, 1 / _logit_scale(), out=activations.queries
            )
            # The last band attends to the whole window, so it initializes the accumulated gradient.
            for targets, num_keys, band_scores, grad_band in reversed(band_views):
                np.matmul(
                    grad_band,
                    activations.inputs[:, :num_keys],
                    out=grad_query[:, targets],
                )
                is_last_band = num_keys == config.window
                grad_kv = (
                    grad_input
                    if is_last_band
                    else pool("by_seen", block_size, num_keys, config.width)
                )
                np.matmul(grad_band.mT, queries[:, targets], out=grad_kv)
                grad_kv += pooled_matmul(
                    "by_values", band_scores.mT, grad_context[:, targets]
                )
                if not is_last_band:
                    grad_input[:, :num_keys] += grad_kv
            grad_residual = pooled_matmul("by_own", grad_query, query_proj_t)
            grad_residual += grad_state
            grad_input[:, -config.stride :] += grad_residual
            np.matmul(
                activations.inputs[:, -config.stride :].mT,
                grad_query,
                out=grad_projections[0, block],
            )
            np.matmul(
                activations.gathered.mT, grad_state, out=grad_projections[1, block]
            )
            grad_position_bias += _constant_array(
                1, (block_size,), states.dtype
            ) @ grad_scores.reshape(block_size, -1)

        embedding_indices = self._embedding_of.take(windows[:, :-1]).ravel()
        grad_distance = np.bincount(self._distances.ravel(), grad_position_bias)
        return {
            "embedding": _sum_rows_by_index(
                embedding_indices, _flatten_leading_dims(grad_inputs)
            ),
            "query": (np.arange(config.width), grad_projections[0].sum(axis=0)),
            "value": (np.arange(config.width), grad_projections[1].sum(axis=0)),
            "distance": (np.arange(config.window), grad_distance.astype(states.dtype)),
            "node": grad_nodes,
        }

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the targets' negative log-likelihood, laid out like ``parameters``."""
        gradient = np.zeros_like(self.parameters)
        for name, (rows, grads) in self._slopes(windows).items():
            self._named(gradient)[name][rows] = grads
        return gradient

    def learn(self, ids: np.ndarray, offsets: np.ndarray, rate: float) -> None:
        """Train for one epoch with Adagrad over the texts' deterministically shuffled windows."""
        windows, _ = self.windows(ids, offsets)
        shuffled = windows.take(
            np.random.default_rng(0).permutation(len(windows)), axis=0
        )
        for batch in self._batches(shuffled):
            for name, (rows, grads) in self._slopes(batch).items():
                # Projection updates sum over a whole vector, so wider ones use a lower learning rate.
                learning_rate = (
                    rate / self.shape.width**0.5 if name in ("query", "value") else rate
                )
                for block in _block_slices(
                    len(rows), -(-_BLOCK_WEIGHTS // grads[0].size)
                ):
                    self._step(name, rows[block], grads[block], learning_rate)

    def _step(
        self, name: str, rows: np.ndarray, grads: np.ndarray, rate: float
    ) -> None:
        is_contiguous = rows[-1] - rows[0] < len(rows)
        index = slice(rows[0], rows[-1] + 1) if is_contiguous else rows
        self._squares[name][index] += grads**2
        grads /= np.sqrt(self._squares[name][index])
        grads *= rate
        self.weights[name][index] -= grads

    def _batches(self, windows: np.ndarray) -> list[np.ndarray]:
        return [
            windows[block]
            for block in _block_slices(len(windows), self.shape.batch_windows)
        ]
