"""Jaccard similarity checks in exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

Counts = TypeVar("Counts")


def exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction using its decimal representation."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    return Fraction(str(similarity)).limit_denominator()


def is_similar(overlap: Counts, size_sum: Counts, threshold: Fraction) -> Counts:
    """Check the Jaccard threshold, given columns or arrays of overlaps and summed set sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
