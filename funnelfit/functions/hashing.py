"""Mixing of 64-bit keys inside tasks."""

from __future__ import annotations

import numpy as np


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit keys: the finaliser of SplitMix64."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31
