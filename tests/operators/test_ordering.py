"""Test that sliced windows match plain window functions without overloading a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkathlon.operators import ordering
from tests.support import assert_same_rows, settings

ORDER_COLUMNS = ["key", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a hot group (half the rows), a null group and many small ones, with tied/null/NaN keys and null values."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('é', id % 101) END AS name",
        "CASE id % 13 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE hash(id) % 50 / 4 END AS key",
        "IF(id % 5 = 0, NULL, hash(id, 1) % 100) AS value",
    )


@pytest.fixture(params=[0, 10_000], ids=["sliced", "unsliced"])
def any_size(request, monkeypatch):
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", request.param)


@pytest.mark.parametrize("group_by", [["name"], []])
def test_running_totals_match_plain_windows(rows, group_by, any_size):
    window = Window.partitionBy(*group_by).orderBy(*ORDER_COLUMNS)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    frames = ((first, 0), (0, last), (first, last))
    expected = rows.select(
        "*",
        *(
            F.zeroifnull(F.sum("value").over(window.rowsBetween(*frame)))
            for frame in frames
        ),
    )
    sums = {
        "so_far": {"a": "value"},
        "remaining": {"b": "value"},
        "overall": {"c": "value"},
    }
    assert_same_rows(
        ordering.with_running_totals(rows, ORDER_COLUMNS, group_by, **sums),
        expected.collect(),
    )


def test_previous_row_matches_lag_across_slice_boundaries(rows, any_size):
    expected = rows.select(
        "id", F.lag("id").over(Window.partitionBy("name").orderBy(*ORDER_COLUMNS))
    )
    lagged_df = ordering.with_previous_row(
        rows.repartition(5), "before", ["id", "value"], ORDER_COLUMNS, ["name"]
    )
    assert_same_rows(
        lagged_df.selectExpr("id", "before.id AS earlier"), expected.collect()
    )


def test_concat_ordered_follows_sort_order(rows, any_size):
    expected = {}
    for row in rows.orderBy(*ORDER_COLUMNS).collect():
        expected.setdefault(row.name, []).append(str(row.id))
    concatenated_df = ordering.concat_ordered(
        rows, "ids", "id", "|", ORDER_COLUMNS, ["name"]
    )
    assert_same_rows(
        concatenated_df, ((name, "|".join(ids)) for name, ids in expected.items())
    )


@pytest.mark.parametrize(
    "key",
    [
        "timestamp_ntz '2025-03-09 02:00:00' + make_dt_interval(0, 0, 0, id / 1e5)",
        "concat(chr(id % 200), '🔥\"', chr(id % 7))",
        "element_at(array(-0D, 0D, double('-inf'), double('inf'), 4.9e-324D), int(id % 5) + 1)",
    ],
    ids=["microseconds", "control characters", "extreme numbers"],
)
def test_row_number_handles_keys_that_do_not_round_trip_through_json(spark, key):
    df = spark.range(4000).selectExpr("id", f"{key} AS key")
    expected = df.withColumn(
        "place", F.row_number().over(Window.orderBy(*ORDER_COLUMNS))
    ).select("id", "place")
    assert_same_rows(
        ordering.with_row_number(df, "place", ORDER_COLUMNS).select("id", "place"),
        expected.collect(),
    )


def test_hot_group_is_spread_across_partitions(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 10 > 0, 0, id) AS name")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.with_row_number(df, "place", ["id"], ["name"]).filter(
            "place > 0"
        )
        partition_sizes = [
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 24_000


@pytest.mark.parametrize("count", [0, 1])
def test_row_number_handles_empty_and_single_row_input(spark, count):
    numbered_df = ordering.with_row_number(
        spark.range(count), "place", ["id"], start=0, size="rows"
    )
    assert_same_rows(numbered_df, [(0, 0, 1)] * count)


def test_top_n_rows_and_first_per_group(spark):
    df = spark.sql(
        "VALUES (1, 'a', 5), (2, 'a', 7), (3, NULL, 7), (4, 'b', 1) AS t(id, name, score)"
    )
    order_by = [-F.col("score"), "id"]
    assert_same_rows(
        ordering.top_n_rows(df, 2, order_by), [(2, "a", 7, 1), (3, None, 7, 2)]
    )
    assert_same_rows(
        ordering.first_per_group(df, order_by, ["name"]),
        [(2, "a", 7), (3, None, 7), (4, "b", 1)],
    )


def test_concat_ordered_skips_nulls_including_all_null_slices(spark):
    df = spark.range(6000).selectExpr(
        "id", "id div 5000 AS part", "if(id IN (7, 2500, 4000), id, NULL) AS item"
    )
    concatenated_df = ordering.concat_ordered(
        df, "items", "item", "|", ["id"], ["part"], count="size"
    )
    assert_same_rows(concatenated_df, [(0, "7|2500|4000", 3), (1, "", 0)])
