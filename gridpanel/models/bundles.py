"""Group a forest's branches into shared tasks to reduce shuffle volume.

Trees grown on samples of the same data partition it in similar ways. Branches whose rows mostly
overlap form a *bundle*, and each row is shuffled once per bundle rather than once per branch.
Bundling only affects task placement, never the fitted model.
"""

import numpy as np

# A branch joins a bundle only if the bundle already holds more than this fraction of its rows.
_MIN_OVERLAP_FRACTION = 1 / 4


def bundle_branches(
    leaf_ids: np.ndarray, leaf_counts: list[int], max_rows: float, max_branches: int
) -> list[list[int]]:
    """Return a bundle ID for each leaf of each tree, given a sample's ``leaf_ids`` (row, tree).

    Each branch is greedily assigned to the bundle with the largest row overlap, among those that
    stay within ``max_rows`` and ``max_branches``.
    """
    row_counts, branch_counts = np.zeros((2, sum(leaf_counts)), np.int64)
    # Track the distinct bundles each row is assigned to so far. Unused slots are -1.
    row_bundles = np.full(leaf_ids.shape, -1)
    n_bundles = 0
    bundles = [[] for _ in leaf_counts]
    for tree, n_leaves in enumerate(leaf_counts):
        order = np.argsort(leaf_ids[:, tree])
        for rows in np.split(
            order, np.searchsorted(leaf_ids[order, tree], range(1, n_leaves))
        ):
            overlap = np.bincount(
                row_bundles[rows].ravel() + 1, minlength=len(row_counts) + 1
            )[1:]
            overlap *= row_counts + len(rows) - overlap <= max_rows
            overlap *= branch_counts < max_branches
            bundle = int(overlap.argmax())
            if overlap[bundle] <= _MIN_OVERLAP_FRACTION * len(rows):
                bundle, n_bundles = n_bundles, n_bundles + 1
            new_rows = rows[(row_bundles[rows] != bundle).all(axis=1)]
            row_bundles[new_rows, tree] = bundle
            row_counts[bundle] += len(new_rows)
            branch_counts[bundle] += 1
            bundles[tree].append(bundle)
    return bundles
