"""Row numbers, running totals, predecessors and ordered lists that never put a whole group into one task.

A plain window runs each group in one task, and a table without groups in a single one. Here the sort key
(group, order) is cut into slices of about equal size at sampled bounds. Windows run inside a slice, and the few
groups that cross a bound carry their partial results across it. There are at most two such carries per bound,
whatever the data, so they are broadcast. The bounds are fixed in the plan, so a task that is run again
after a failure gives the same rows.

All keys sort rising with nulls first; negate a number for a falling order. The order should be unique within a
group. The input is scanned several times, so materialize it first if it is costly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.numeric import flag, row_sum
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.runtime import materialize, parallelism

UNSLICED_ROWS = 2_500
SLICES_PER_TASK = 4
ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
MAX_SAMPLE_FRACTION = 0.2

_GROUP = "_group"
_KEY = "_key"
_SLICE = "_slice"


@dataclass(frozen=True)
class _SlicedFrame:
    """A table with its group, order keys and slice number as extra columns, and the keys at the bounds as JSON."""

    rows: DataFrame
    order: list[str]
    bounds: list[str]

    def window(self, falling: bool = False) -> WindowSpec:
        order = [F.desc(key) for key in self.order] if falling else self.order
        return Window.partitionBy(_SLICE, _GROUP).orderBy(*order)

    def at_bounds(self, *aggregates: Column) -> DataFrame:
        """Aggregates per slice of the groups that touch one of its two bounds."""
        own_bounds = F.slice(
            _key_array_literal(self.rows, self.bounds), F.greatest(_SLICE, F.lit(1)), 2
        )
        touching = self.rows.filter(F.array_contains(own_bounds[_GROUP], F.col(_GROUP)))
        return materialize(touching.groupBy(_SLICE, _GROUP).agg(*aggregates))


def _join_carry_values(rows: DataFrame, carries: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(carries), [_SLICE, _GROUP], "left")


def _cross_slice_window(falling: bool = False) -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(F.desc(_SLICE) if falling else _SLICE)


def _key_array_literal(keyed: DataFrame, keys: list[str]) -> Column:
    """Keys written as JSON, as an array literal."""
    return F.from_json(
        F.lit(f"[{','.join(keys)}]"), ArrayType(keyed.schema[_KEY].dataType)
    )


def _sample_bounds(keyed: DataFrame) -> list[str]:
    """Every n-th key of a sorted sample, as JSON. A tiny table needs no bounds."""
    if (rows := keyed.count()) <= UNSLICED_ROWS:
        return []
    wanted = max(
        SLICES_PER_TASK * parallelism(keyed.sparkSession),
        math.ceil(rows / ROWS_PER_SLICE),
    )
    sample = keyed.select(_KEY).sample(
        min(SAMPLES_PER_SLICE * min(wanted, MAX_SLICES) / rows, MAX_SAMPLE_FRACTION),
        seed=0,
    )
    chosen = F.filter(
        F.sort_array(F.collect_list(_KEY)),
        lambda _, place: (place + 1) % SAMPLES_PER_SLICE == 0,
    )
    # JSON may shorten a time. Any sorted bounds cut correctly, so they are sorted again as they will be read.
    as_read = F.sort_array(
        F.from_json(F.to_json(chosen), ArrayType(keyed.schema[_KEY].dataType))
    )
    return sample.agg(F.transform(as_read, lambda key: F.to_json(key))).first()[0]


def _with_slice_id(keyed: DataFrame, bounds: list[str]) -> DataFrame:
    """Add the number of bounds at or below the row's key. Each projection of the binary search finds one bit of it."""
    # The key takes the bounds' nullable type once, rather than in every comparison.
    key = F.col(_KEY).cast(keyed.schema[_KEY].dataType.toNullable())
    searched = keyed.withColumns({_KEY: key, "_found": F.lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = _key_array_literal(keyed, bounds[2**bit - 1 :: 2 ** (bit + 1)])
        searched = searched.withColumn(
            "_found",
            2 * F.col("_found") + flag(F.get(midpoints, "_found") <= F.col(_KEY)),
        )
    return with_columns_evaluated_once(searched, {_SLICE: F.col("_found")})


def _slice(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_by: Sequence[str]
) -> _SlicedFrame:
    order = {f"_order{place}": as_column(key) for place, key in enumerate(order_by)}
    group = F.struct(*group_by) if group_by else F.lit(0)
    keyed = df.withColumns({_GROUP: group, **order}).withColumn(
        _KEY, F.struct(_GROUP, *order)
    )
    bounds = _sample_bounds(keyed)
    return _SlicedFrame(_with_slice_id(keyed, bounds), list(order), bounds)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    *,
    so_far: Mapping[str, ColumnOrName] | None = None,
    remaining: Mapping[str, ColumnOrName] | None = None,
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add sums along each group's order; each mapping goes from a new column's name to the summed value.

    ``so_far`` sums from the group's first row to this one, ``remaining`` from this one to its last, and ``overall``
    over the whole group. Nulls count 0.
    """
    slices = _slice(df, order_by, group_by)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    # A frame from a row to the last is summed anew for every row, so later rows are reached in falling order.
    earlier, later = (
        _cross_slice_window(falling).rowsBetween(first, -1) for falling in (False, True)
    )
    frames = (
        (so_far, slices.window().rowsBetween(first, 0), [earlier]),
        (remaining, slices.window(falling=True).rowsBetween(first, 0), [later]),
        (overall, slices.window().rowsBetween(first, last), [earlier, later]),
    )
    partial = []
    carried = []
    inside = {}
    combined = []
    for sums, inside_frame, other_slices in frames:
        for name, value in (sums or {}).items():
            summed = F.sum(value)
            partial.append(summed.alias(name))
            carried.append(
                row_sum(*map(F.sum(name).over, other_slices)).alias(f"_carry_{name}")
            )
            inside[name] = summed.over(inside_frame)
            combined.append(
                (F.zeroifnull(name) + F.zeroifnull(f"_carry_{name}")).alias(name)
            )
    within_slices = slices.rows.withColumns(inside)
    if not slices.bounds:
        return within_slices.select(
            *df.columns, *(F.zeroifnull(name).alias(name) for name in inside)
        )
    carries = slices.at_bounds(*partial).select(_SLICE, _GROUP, *carried)
    return _join_carry_values(within_slices, carries).select(*df.columns, *combined)


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    *,
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add each row's place in its group's order and, if ``size`` names a column, the group's row count."""
    one = F.lit(1)
    numbered = with_running_totals(
        df,
        order_by,
        group_by,
        so_far={name: one},
        overall={size: one} if size else None,
    )
    return (
        numbered if start == 1 else numbered.withColumn(name, F.col(name) + (start - 1))
    )


def with_previous_row(
    df: DataFrame,
    name: str,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a struct with the ``columns`` of the row just before in the group's order; null on its first row."""
    slices = _slice(df, order_by, group_by)
    values = F.struct(*columns)
    within_slices = slices.rows.withColumn(name, F.lag(values).over(slices.window()))
    if not slices.bounds:
        return within_slices.select(*df.columns, name)
    last_rows = slices.at_bounds(
        F.max_by(values, F.struct(*slices.order)).alias("_last")
    )
    carries = last_rows.select(
        _SLICE, _GROUP, F.lag("_last").over(_cross_slice_window()).alias("_carry")
    )
    return _join_carry_values(within_slices, carries).select(
        *df.columns, F.coalesce(name, "_carry").alias(name)
    )


def concat_ordered(
    df: DataFrame,
    name: str,
    item: ColumnOrName,
    separator: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """One row per group, with its non-null items as one text in order and, if ``count`` names it, their number.

    Items are sorted and joined slice by slice. Only the finished pieces of a group's cell meet in one task.
    """

    def joined(order: Sequence[str], text: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(*order, text.alias("text"))))["text"],
            separator,
        )

    slices = _slice(df, order_by, group_by)
    piece = joined(slices.order, as_column(item).cast("string"))
    pieces = slices.rows.groupBy(_SLICE, *group_by).agg(
        piece.alias(name), F.count(item).alias("_items")
    )
    cell = joined([_SLICE], F.when(F.col("_items") > 0, F.col(name))).alias(name)
    return pieces.groupBy(*group_by).agg(
        cell, *([F.sum("_items").alias(count)] if count else [])
    )


def top_n_rows(
    df: DataFrame, count: int, order_by: Sequence[ColumnOrName], place: str = "place"
) -> DataFrame:
    """The first ``count`` rows in order, with their place from 1. Each task passes on only its own best."""
    keys = [as_column(key).alias(f"key{number}") for number, key in enumerate(order_by)]
    best = df.orderBy(*order_by).limit(count)
    ranked = best.agg(
        F.sort_array(
            F.collect_list(F.struct(*keys, F.struct(*df.columns).alias("row")))
        ).alias("ranked")
    )
    return ranked.select(F.posexplode("ranked.row")).select(
        "col.*", (F.col("pos") + 1).alias(place)
    )


def first_per_group(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_by: Sequence[str]
) -> DataFrame:
    """Each group's first row in order, found by an aggregate that combines before the shuffle."""
    others = [column for column in df.columns if column not in group_by]
    first = F.min_by(F.struct(*others), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*group_by)
        .agg(first)
        .select(*group_by, "_first.*")
        .select(*df.columns)
    )
