"""Arithmetic, rule scoring and binning expressions that handle nulls, NaN and division by zero."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column


def is_finite(*values: ColumnOrName) -> Column:
    """Check that all floating-point values are neither NaN nor infinite. Never true if any value is null."""
    return reduce(operator.and_, (F.abs(value) < math.inf for value in values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null so that aggregates skip them."""
    number = as_column(value).cast("double")
    return F.when(is_finite(number), number)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Infinities are preserved."""
    return F.nanvl(value, F.lit(None))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the quotient, or ``default`` where it is undefined."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def total(terms: Iterable[Column]) -> Column:
    """Sum the expressions row-wise."""
    return reduce(operator.add, terms)


def row_sum(*values: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return total(F.coalesce(value, F.lit(0)) for value in values)


def rule_score(*rules: tuple[Column, int]) -> Column:
    """Sum the points of all (condition, points) rules whose condition is true."""
    return total(F.when(condition, points).otherwise(0) for condition, points in rules)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Nulls are preserved."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def band(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence,
    limit_in_lower: bool = False,
) -> Column:
    """Bin the value by ascending ``edges`` and return the bin's label. Nulls are preserved.

    A value equal to an edge falls in the upper bin, unless ``limit_in_lower`` is set.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more label than limits")
    value = as_column(value)
    case_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(
            value <= edge if limit_in_lower else value < edge, label
        )
    return case_expr.otherwise(labels[-1])


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Return the zero-based index of the value's equal-width bin in ``[low, high]``. The last bin includes ``high``."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    bin_index = F.floor(safe_divide(num_bins * (value - low), high - low, 0.0))
    return F.when(value.isNotNull(), F.least(bin_index, F.lit(num_bins - 1))).cast(
        "int"
    )


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small mapping. Unmapped values become null."""
    value = as_column(value)
    return F.coalesce(
        *(F.when(value == key, mapped) for key, mapped in mapping.items())
    )


def replace_value(value: ColumnOrName, old: object, new: object) -> Column:
    """Replace ``old`` with ``new``, leaving other values unchanged."""
    value = as_column(value)
    return F.when(value == old, new).otherwise(value)


def logistic(logit: ColumnOrName) -> Column:
    """Compute the sigmoid, 1 / (1 + exp(-logit))."""
    return 1 / (1 + F.exp(-as_column(logit)))


def log_scale(value: ColumnOrName, gain: float = 100.0) -> Column:
    """Compute log10(gain * value + 1) to spread out small values. Negative values become null."""
    value = as_column(value)
    return F.when(value >= 0, F.log10(value * gain + 1))


def inverse_log_scale(value: ColumnOrName, gain: float = 100.0) -> Column:
    """Invert :func:`log_scale`."""
    return (F.pow(10.0, value) - 1) / gain


def cyclical_encode(value: ColumnOrName, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the start and end of the period are adjacent."""
    angle = 2 * math.pi * as_column(value) / period
    return F.sin(angle), F.cos(angle)


def quadratic_terms(x: ColumnOrName, y: ColumnOrName) -> list[Column]:
    """Return the degree-2 polynomial features x, y, x*x, y*y and x*y."""
    x, y = as_column(x), as_column(y)
    return [x, y, x * x, y * y, x * y]


def is_below_line(x: Column, y: Column, slope: float, intercept: float) -> Column:
    """Return 1 if the point lies strictly below the line, else 0."""
    return flag(slope * x + intercept > y)


def format_decimal(value: ColumnOrName, decimals: int) -> Column:
    """Format the number in fixed-point notation with exactly ``decimals`` decimal places and no negative zero."""
    value = as_column(value).cast("double")
    formatted = F.regexp_replace(
        F.format_string(f"%.{decimals}f", value), r"^-(?=[0.]+$)", ""
    )
    return F.when(value.isNotNull(), formatted)
