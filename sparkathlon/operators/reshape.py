"""Helpers for selecting columns by type or name and reshaping between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.numeric import is_finite, nan_to_null


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def to_single_precision(df: DataFrame) -> DataFrame:
    """Cast all double columns to float to halve their memory usage."""
    return df.withColumns(
        {name: F.col(name).cast("float") for name in columns_of_type(df, DoubleType)}
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values have a single representation."""
    return df.withColumns(
        {name: nan_to_null(name) for name in columns_of_type(df, DoubleType, FloatType)}
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row.

    Catalyst inlines a regular projection into every filter and lambda that uses it, but does not inline generator output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[ColumnOrName], keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot to one row per finite value: the ``keep`` columns, the index in ``columns`` (``place``) and the ``value``.

    Grouping the result by ``place`` aggregates any number of columns while keeping the generated code small.
    """
    values = F.array(*(as_column(column).cast("double") for column in columns))
    return df.select(*keep, F.posexplode(values).alias("place", "value")).filter(
        is_finite("value")
    )


def name_at_index(names: Sequence[str], index: ColumnOrName) -> Column:
    """Look up a name in a constant list by its 0-based index."""
    return F.get(constant(list(names), "array<string>"), as_column(index))
