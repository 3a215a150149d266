"""Bags of shingles and their BagMinHash signatures (Ertl, 2018).

Weights are discretized into the unit levels (0, 1], (1, 2], ..., which is exact for counts. Each
(shingle, level) pair has its own Poisson process, whose points are assigned to random slots, and a
bag includes the levels up to each shingle's count. A signature holds the bag's minimum point per
slot, so two bags collide in a slot with probability equal to their weighted Jaccard similarity.

The levels are never enumerated. One process represents a whole range of them and is bisected only
while its next point is small enough to affect the signature, so the cost barely grows with the
counts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridpanel.llm.arrays import (
    GOLDEN_GAMMA,
    count_values_per_row,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from gridpanel.llm.words import split_words

# When few processes remain, each draws several points per step, up to this many in total.
_DRAWS_PER_STEP = 1 << 14

# Elements shared by more bags than the threshold are counted by matrix products, in chunks.
_RARE_ELEMENT_THRESHOLD = 8
_ELEMENTS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Bags:
    """Non-empty multisets, stored as (``bag``, ``shingle``, ``count``) entries sorted by bag."""

    bag: np.ndarray
    shingle: np.ndarray
    count: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of hashed shingles of ``shingle_size`` lowercased words.

        A text with fewer words is padded to a single shingle.
        """
        words = split_words(pc.utf8_lower(texts))
        offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            shingles = mix(
                shingles + GOLDEN_GAMMA + padded_hashes[i : i + len(shingles)]
            )
        sizes = np.diff(offsets) - shingle_size + 1
        return cls(
            *count_values_per_row(
                shingles[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
            ),
            sizes,
        )

    def elements(self) -> np.ndarray:
        """Expand bags into sets with one id per shingle occurrence, preserving intersection sizes."""
        return (
            np.repeat(self.shingle, self.count)
            + concat_ranges(0, self.count).view(np.uint64) * GOLDEN_GAMMA
        )

    def digests(self) -> np.ndarray:
        """Return two 64-bit content hashes for each bag."""
        hashes = mix(self.elements())
        offsets = lengths_to_offsets(self.sizes)
        return np.column_stack(
            [row_sums(hashes, offsets), row_sums(mix(hashes), offsets)]
        )


class _Processes(NamedTuple):
    """Poisson processes for the levels (low, low + rate], each with its next point and RNG state."""

    bag: np.ndarray
    count: np.ndarray
    low: np.ndarray
    rate: np.ndarray
    point: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Sample an exponential waiting time with rate 1 from each RNG state."""
    return -np.log(((state >> 12) + 0.5) * 2.0**-52)


def _init_dyadic_ranges(bags: Bags, entries: np.ndarray) -> _Processes:
    """Create top-level processes for the ranges (0, 1], (1, 2], (2, 4], ... that cover each count."""
    num_ranges = np.frexp(bags.count[entries] - 1)[1] + 1
    entries = np.repeat(entries, num_ranges)
    range_index = concat_ranges(0, num_ranges)
    low = (1 << range_index) >> 1
    rate = np.maximum(low, 1)
    state = mix(bags.shingle[entries] + range_index.view(np.uint64) * GOLDEN_GAMMA)
    return _Processes(
        bags.bag[entries],
        bags.count[entries],
        low,
        rate,
        _sample_exponential(state) / rate,
        state,
    )


def _split_ranges(parent: _Processes) -> _Processes:
    """Bisect each range. A random half inherits the pending point and the other draws a later one."""
    rate = parent.rate // 2
    in_upper = (parent.state & 1).view(np.int64)
    selected_state = mix(parent.state + 1)
    sibling_state = mix(parent.state + 2)
    children = (
        parent._replace(
            low=parent.low + rate * in_upper, rate=rate, state=selected_state
        ),
        parent._replace(
            low=parent.low + rate * (1 - in_upper),
            rate=rate,
            point=parent.point + _sample_exponential(sibling_state) / rate,
            state=sibling_state,
        ),
    )
    return _Processes(*map(np.concatenate, zip(*children)))


def _record_points(
    levels: _Processes, horizon: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the slot minima in place with all single-level points before their bag's horizon."""
    bag = levels.bag
    point = levels.point
    state = levels.state
    num_slots = signatures.shape[1]
    while len(bag):
        num_draws = min(max(_DRAWS_PER_STEP // len(bag), 1), num_slots)
        states = (
            state + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        random_bits = mix(states)
        points = np.vstack([point, _sample_exponential(random_bits)])
        for draw in range(num_draws):
            points[draw + 1] += points[draw]
        flat_indices = bag * num_slots + (mix(random_bits) % num_slots).view(np.int64)
        within_horizon = points[:-1] < horizon[bag]
        np.minimum.at(
            signatures.ravel(),
            flat_indices[within_horizon],
            points[:-1][within_horizon],
        )
        active = np.flatnonzero(points[-1] < horizon[bag])
        bag = bag[active]
        point = points[-1, active]
        state = states[-1, active]


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute each bag's BagMinHash signature: its minimum point in every slot.

    Points are sampled up to a time horizon that fills all slots with high probability. A bag with
    an empty slot is retried with twice the horizon, so the result does not depend on the horizon.
    """
    signatures = np.full((len(bags.sizes), num_slots), np.inf)
    horizon = num_slots * (np.log(num_slots) + 2.5) / bags.sizes
    while (has_empty_slot := np.isinf(signatures).any(axis=1)).any():
        pending = _init_dyadic_ranges(bags, np.flatnonzero(has_empty_slot[bags.bag]))
        while len(pending.bag):
            is_active = (pending.point < horizon[pending.bag]) & (
                pending.low < pending.count
            )
            _record_points(
                pending.where(is_active & (pending.rate == 1)), horizon, signatures
            )
            pending = _split_ranges(pending.where(is_active & (pending.rate > 1)))
        horizon *= 2
    # Cast to float32 to drop the low-order bits of the logarithm, which can differ between CPUs.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature into an LSH bucket key."""
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for slot in (
        signatures.view(np.uint32)
        .reshape(len(signatures), -1, num_bands)
        .transpose(1, 0, 2)
    ):
        keys = mix(keys + slot)
    return keys.view(np.int64)


def weighted_jaccard_similarities(
    elements: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix for a bounded number of bags."""
    order = np.argsort(elements)
    elements = elements[order]
    bag_ids = lengths_to_row_indices(sizes)[order]
    doc_freqs = np.diff(run_offsets(elements))
    is_common = np.repeat(doc_freqs > _RARE_ELEMENT_THRESHOLD, doc_freqs)
    intersection = np.zeros((len(sizes), len(sizes)))

    rare_elements = elements[~is_common]
    rare_bag_ids = bag_ids[~is_common]
    for lag in range(1, min(_RARE_ELEMENT_THRESHOLD, len(sizes))):
        matches = np.flatnonzero(rare_elements[lag:] == rare_elements[:-lag])
        np.add.at(
            intersection.ravel(),
            rare_bag_ids[matches] * len(sizes) + rare_bag_ids[matches + lag],
            1.0,
        )
    intersection += intersection.T

    columns = lengths_to_row_indices(doc_freqs[doc_freqs > _RARE_ELEMENT_THRESHOLD])
    common_bag_ids = bag_ids[is_common]
    chunk_offsets = run_offsets(columns // _ELEMENTS_PER_PRODUCT)
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[common_bag_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)
