"""Block-parallel implementation of the moving-average filter ``f[t] = z[t] - theta * f[t - 1]``.

The recurrence is linear, so blocks can be processed independently. Each block is filtered from a
zero initial state, with an extra column tracking the decay of the incoming state. The block is
then reduced to its R factor and last row, and these summaries are corrected with the true states
in block order. No task holds more than one block of a market's rows, and the result matches a
single sequential pass.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import year

from gridpanel.models.factors import Factor, qr_r_factor

BLOCK_KEY = ("iso", "block")
SUMMARY_SCHEMA = (
    "iso string, block int, n bigint, thetas array<double>, triangles array<double>, "
    "last_rows array<double>"
)

# Number of rows filtered at a time across all thetas. Bounds each task's working memory.
_CHUNK_ROWS = 512


def block_id() -> Column:
    """Return the calendar year as the block ID, limiting each block to 8,784 hourly rows."""
    return year("timestamp")


def apply_filter(
    values: np.ndarray, theta: np.ndarray | float, state: np.ndarray | float
) -> np.ndarray:
    """Filter ``values`` along the first axis, with ``state`` as the previous filtered value."""
    filtered = np.empty((len(values), *np.shape(state)))
    for step, value in enumerate(values):
        filtered[step] = state = value - theta * state
    return filtered


def summarize_block(
    block_pdf: pd.DataFrame, columns: Sequence[str], thetas: np.ndarray
) -> pd.DataFrame:
    """Summarise a block's filtered ``[state decay, 1, columns]`` for all thetas in one row."""
    values = block_pdf.sort_values("timestamp")[list(columns)].to_numpy(float)
    values = np.column_stack([np.zeros(len(values)), np.ones(len(values)), values])
    state = np.zeros((len(thetas), values.shape[1]))
    state[:, 0] = 1
    r_factors = np.zeros((len(thetas), 0, values.shape[1]))
    for start in range(0, len(values), _CHUNK_ROWS):
        filtered = apply_filter(
            values[start : start + _CHUNK_ROWS], thetas[:, None], state
        )
        r_factors = qr_r_factor(
            np.concatenate([r_factors, filtered.swapaxes(0, 1)], axis=1)
        )
        state = filtered[-1]
    key = block_pdf.iloc[0][list(BLOCK_KEY)]
    return pd.DataFrame([(*key, len(values), thetas, r_factors.ravel(), state.ravel())])


def chain_blocks(summaries_pdf: pd.DataFrame) -> dict[float, Factor]:
    """Merge a market's block summaries into one QR factor of the filtered series per theta."""
    thetas = summaries_pdf["thetas"].iloc[0]
    width = len(summaries_pdf["last_rows"].iloc[0]) // len(thetas)
    state = np.zeros((len(thetas), 1, width - 1))
    merged = np.zeros((len(thetas), 0, width - 1))
    for block in summaries_pdf.sort_values("block").itertuples():
        block_r = np.reshape(block.triangles, (-1, width, width))
        last_rows = np.reshape(block.last_rows, (-1, 1, width))
        merged = qr_r_factor(
            np.concatenate(
                [merged, block_r[..., 1:] + block_r[..., :1] * state], axis=1
            )
        )
        state = last_rows[..., 1:] + last_rows[..., :1] * state
    n = int(summaries_pdf["n"].sum())
    return {float(theta): Factor(n, r) for theta, r in zip(thetas, merged)}
