"""Exact integer inner products of scaled vectors."""

from __future__ import annotations

import math

import numpy as np

EXACT = 2.0**53   # up to here sums of whole numbers are exact in doubles
_LONG = 2**63


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of finite doubles: as doubles, or as Python integers where a product would overflow."""
    with np.errstate(over="ignore"):
        whole = np.floor(scale * values)
    if np.isfinite(whole).all():
        return whole
    return np.array([int(x) * scale if abs(x) >= EXACT else math.floor(x * scale) for x in values.flat],
                    object).reshape(values.shape)


def peak(values: np.ndarray) -> float:
    """The largest absolute value, infinite if it exceeds all doubles."""
    if values.dtype == object:
        return math.inf
    return float(np.abs(values).max(initial=0))


def exact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers, whose sums never round."""
    return np.array([int(x) for x in values.flat], object).reshape(values.shape)


def as_longs(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; what lies beyond their range is held at its ends."""
    if scores.dtype == object:
        return np.array([min(max(x, -_LONG), _LONG - 1) for x in scores.tolist()], np.int64)
    return scores.astype(np.int64)
