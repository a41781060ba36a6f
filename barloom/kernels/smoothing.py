"""Exponential moving average (EMA) of a single series."""

import numpy as np
import pandas as pd


def exponential_moving_average(
    values: np.ndarray, span: int, seed: float | None = None, gap: int = 0
) -> np.ndarray:
    """Compute the EMA from the first value, forward-filling over NaN; longer gaps give the next value more weight.

    To resume from earlier rows, pass their last EMA as ``seed`` and their number of trailing NaNs as ``gap``.
    """
    prefix = np.array([seed, *[None] * gap], dtype=float)
    return (
        pd.Series(np.concatenate([prefix, values]))
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[len(prefix) :]
    )
