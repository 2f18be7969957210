"""A Jaccard threshold stored as an exact fraction, so rounding never drops a boundary pair."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Counts = TypeVar("Counts", int, np.ndarray, Column)


class JaccardThreshold(NamedTuple):
    """Two sets are similar if their Jaccard similarity is at least ``shared / total``."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap: Counts, size_sum: Counts) -> Counts:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return overlap * (self.shared + self.total) >= size_sum * self.shared

    def least_overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required of two sets whose sizes add up to ``size_sum``."""
        return -(-size_sum * self.shared // (self.shared + self.total))

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of ``size`` items."""
        return -(-size * self.shared // self.total)

    def greatest_size(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match one of ``size`` given ``overlap``."""
        return overlap * (self.shared + self.total) // self.shared - size
