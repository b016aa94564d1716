"""Finiteness checks, safe division and binning for numeric values."""

from __future__ import annotations

from plumbline.functions.literals import literal

LOG_BINS_PER_DOUBLING = 16


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. False for NaN, which Spark sorts above infinity, and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(f'double({value})')}, double({value}), NULL)"


def safe_divide(numerator: str, denominator: str, scale: int = 1) -> str:
    """Compute ``scale * numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return f"try_divide({scale} * double({numerator}), {denominator})"


def right_closed_bin(value: str, low: float, width: float, bins: int) -> str:
    """Return the zero-based index of the bin ``(edge, edge + width]`` containing ``value``, or null if out of range.

    The first bin also includes ``low``.
    """
    in_range = f"{value} >= {literal(low)} AND {value} <= {literal(low + width * bins)}"
    return f"IF({in_range}, int(greatest(ceil(({value} - {literal(low)}) / {literal(width)}), 1) - 1), NULL)"


def log_scale_bin(value: str) -> str:
    """Assign ``value`` to a fixed log-scale bin, about 4% wide, without needing to know the data's range.

    The bin index is monotonically non-decreasing, and all finite doubles map to fewer than 70,000 bins.
    """
    magnitude_bin = f"floor((log2(abs({value})) + 1075) * {LOG_BINS_PER_DOUBLING})"
    return f"IF({value} = 0, 0, int(signum({value}) * {magnitude_bin}))"
