"""Numeric encodings for categories, lists, characters and tokens."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant, let
from sparkathlon.functions.numeric import flag
from sparkathlon.functions.text import characters
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import materialize

# Indicator arrays store one element per level in every row, so the practical cardinality limit is far lower.
MAX_LEVELS = 100_000

_SURROGATES = range(0xD800, 0xE000)


def collect_sorted_levels(
    df: DataFrame, value: ColumnOrName, limit: int = MAX_LEVELS
) -> list:
    """Collect the distinct non-null values in ascending order, with strings sorted by code point.

    Raises ``ValueError`` if there are more than ``limit`` distinct values.
    """
    distinct_df = (
        df.select(as_column(value).alias("level"))
        .filter(F.isnotnull("level"))
        .distinct()
    )
    levels = [
        row.level for row in distinct_df.orderBy("level").limit(limit + 1).collect()
    ]
    if len(levels) > limit:
        raise ValueError(
            f"{value} has more than {limit} distinct values; number them with numbered_values instead"
        )
    return levels


def numbered_values(
    df: DataFrame, column: str, index_col: str, start: int = 0
) -> DataFrame:
    """Index the distinct non-null values in ascending order, without collecting the vocabulary to the driver."""
    distinct_df = materialize(df.select(column).filter(F.isnotnull(column)).distinct())
    return materialize(
        with_row_number(distinct_df, index_col, [column], start=start).withColumn(
            index_col, F.col(index_col).cast("int")
        )
    )


def _encode_indicators(value: ColumnOrName, levels: Sequence[str], predicate) -> Column:
    levels_array = constant(list(levels), "array<string>")
    return let(
        as_column(value),
        lambda col: F.transform(
            levels_array, lambda level: flag(predicate(col, level))
        ),
    )


def one_hot(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """One-hot encode a value against ``levels``. Null and unseen values encode as all zeros."""
    return _encode_indicators(value, levels, lambda col, level: col == level)


def multi_hot(array_col: ColumnOrName, levels: Sequence[str]) -> Column:
    """Multi-hot encode an array column, with 1 for each level that the array contains."""
    return _encode_indicators(array_col, levels, F.array_contains)


def substring_multi_hot(text: ColumnOrName, levels: Sequence[str]) -> Column:
    """Multi-hot encode a text column, with 1 for each level that occurs as a substring."""
    return _encode_indicators(text, levels, F.contains)


def collect_alphabet(df: DataFrame, text: ColumnOrName, always: str = "") -> str:
    """Collect the sorted distinct code points in a text column and ``always``. Unicode bounds the result size."""
    observed_chars = collect_sorted_levels(
        df, F.explode(F.array_distinct(characters(text))), limit=sys.maxunicode
    )
    return "".join(sorted({*observed_chars, *always}))


def character_ids(text: ColumnOrName, alphabet: str) -> Column:
    """Map each character to its 1-based index in ``alphabet``, which must contain every character in the text.

    A map literal would need a linear search, whereas ``translate`` uses a hash lookup. Each character is therefore
    translated to the code point equal to its ID, skipping the surrogate range, which has no valid characters.
    """
    ids = range(1, len(alphabet) + 1)
    encoded_ids = "".join(
        chr(id_ if id_ < _SURROGATES.start else id_ + len(_SURROGATES)) for id_ in ids
    )

    def decode_id(char: Column) -> Column:
        code_point = F.ascii(char)
        return F.when(
            code_point >= _SURROGATES.stop, code_point - len(_SURROGATES)
        ).otherwise(code_point)

    return F.transform(characters(F.translate(text, alphabet, encoded_ids)), decode_id)


def encode_classes(
    df: DataFrame, label_col: str, row_id_col: str, min_rows: int = 1
) -> DataFrame:
    """Return the row count (``rows``), label encodings and weights of each class with at least ``min_rows`` rows.

    Classes are indexed from 0 in three ways: in sorted order, by first appearance in ``row_id_col`` order and by
    descending frequency. ``balanced_weight`` gives every class the same total weight; ``normalised_weight`` does
    too, but is scaled to a mean of 1 across classes.
    """
    counts_df = (
        df.filter(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("rows"), F.min(row_id_col).alias("_first"))
    )
    classes_df = materialize(counts_df.filter(F.col("rows") >= min_rows))
    row_count = F.col("rows")
    mean_count, mean_inverse_count = classes_df.agg(
        F.avg(row_count), F.avg(1 / row_count)
    ).first()
    sort_orders = {
        "sorted_code": [label_col],
        "first_seen_code": ["_first", label_col],
        "frequency_code": [-row_count, label_col],
    }
    for name, order_by in sort_orders.items():
        classes_df = materialize(with_row_number(classes_df, name, order_by, start=0))
    weights = {
        "balanced_weight": F.lit(mean_count) / row_count,
        "normalised_weight": 1 / row_count / F.lit(mean_inverse_count),
    }
    return classes_df.withColumns(
        {name: F.col(name).cast("int") for name in sort_orders} | weights
    ).drop("_first")
