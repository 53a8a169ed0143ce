"""Vector operations on array columns. Arithmetic uses double precision regardless of the element type."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, let
from sparkathlon.functions.numeric import format_decimal, flag
from sparkathlon.functions.text import escape_regex


def as_doubles(vector: ColumnOrName) -> Column:
    """Cast the vector to ``array<double>``."""
    return as_column(vector).cast("array<double>")


def is_finite_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that the vector has exactly ``size`` elements, all finite. Never returns null."""
    # array_contains returns null rather than false when there is no match and the array contains a null.
    no_missing = F.array_contains(vector, math.nan).eqNullSafe(False)
    return (
        no_missing
        & (F.size(vector) == size)
        & (F.array_max(vector) < math.inf)
        & (F.array_min(vector) > -math.inf)
    )


def is_finite_nonzero_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that the vector has ``size`` finite elements and is nonzero, so it has a direction. Never returns null."""
    return is_finite_vector(vector, size) & (
        (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
    )


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def elementwise_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two vectors element-wise."""
    return F.zip_with(as_doubles(left), as_doubles(right), lambda a, b: a * b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    return array_sum(elementwise_product(left, right))


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(as_doubles(vector), F.lit(0.0), lambda acc, x: acc + x * x)
    )


def divide_by_scalar(vector: ColumnOrName, divisor: Column) -> Column:
    """Divide each element by ``divisor``. Elements become null if it is 0."""
    # Avoid a nested lambda: Spark can fail to plan a Python UDF whose argument contains one.
    return F.zip_with(
        vector,
        F.array_repeat(divisor, F.array_size(vector)),
        lambda a, b: F.try_divide(a, b),
    )


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale the vector to unit length, leaving a zero vector unchanged."""
    return divide_by_scalar(
        as_doubles(vector), F.greatest(norm(vector), F.lit(sys.float_info.min))
    )


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity, or null if either vector is zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to probabilities, subtracting the maximum logit first to avoid overflow."""
    exps = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    return let(exps, lambda values: divide_by_scalar(values, array_sum(values)))


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def elementwise_mean(*vectors: ColumnOrName) -> Column:
    """Return the element-wise mean of several vector columns within each row."""
    total = as_column(vectors[0])
    for vector in vectors[1:]:
        total = F.zip_with(total, vector, lambda a, b: a + b)
    return F.transform(total, lambda value: value / len(vectors))


def bits_to_signed_int(bits: ColumnOrName) -> Column:
    """Decode a boolean array as a two's complement integer, sign bit first."""
    sign_extension = -flag(F.get(bits, 0)).cast("long")
    return F.aggregate(
        bits, sign_extension, lambda acc, bit: acc * 2 + bit.cast("long")
    )


def vector_to_text(vector: ColumnOrName, separator: str, decimals: int = 6) -> Column:
    """Format the vector as a delimited string with a fixed number of decimal places."""
    return F.array_join(
        F.transform(vector, lambda value: format_decimal(value, decimals)), separator
    )


def text_to_vector(text: ColumnOrName, separator: str) -> Column:
    """Parse a delimited string as a vector. Empty tokens are skipped and invalid ones become null."""
    return F.array_remove(F.split(text, escape_regex(separator)), "").try_cast(
        "array<double>"
    )


def deinterleave(values: ColumnOrName) -> tuple[Column, Column]:
    """Split the array into the elements at even and at odd zero-based indices."""
    return F.filter(values, lambda _, index: index % 2 == 0), F.filter(
        values, lambda _, index: index % 2 == 1
    )


def vector_to_columns(vector: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements as one column per name."""
    return [F.get(vector, index).alias(name) for index, name in enumerate(names)]


def pad_or_truncate(values: ColumnOrName, size: int, padding: int = 0) -> Column:
    """Right-pad or truncate the array to exactly ``size`` elements."""
    return F.slice(F.concat(values, F.array_repeat(F.lit(padding), size)), 1, size)


def mask_prefix(values: ColumnOrName, count: ColumnOrName, mask: int) -> Column:
    """Replace the first ``count`` elements with ``mask``."""
    count = F.least(count, F.size(values))
    return F.concat(
        F.array_repeat(F.lit(mask), count), F.slice(values, count + 1, F.size(values))
    )
