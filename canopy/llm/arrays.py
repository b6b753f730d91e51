"""Small helpers on numpy arrays."""

from __future__ import annotations

import numpy as np


def distinct(*values: np.ndarray) -> np.ndarray:
    """The distinct values of all arrays together, in order."""
    merged = np.sort(np.concatenate(values))
    return merged[np.append(True, merged[1:] != merged[:-1])] if len(merged) else merged


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value occurs in ``known``, which is in order.

    Unlike ``np.isin`` this does not go through all of ``known``, so that many short
    lists can be looked up in one long list.
    """
    return np.searchsorted(known, values, "left") < np.searchsorted(known, values, "right")


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays of distinct values share."""
    merged = np.sort(np.concatenate([a, b]))
    return int((merged[1:] == merged[:-1]).sum())
