"""Test that broadcast and salted lookup joins return the same rows as a plain join."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sparkathlon.operators.joins import (
    BROADCAST_BYTES_KEY,
    skewed_lookup_join,
    lookup_join,
    measure_table_bytes,
    tiled_join,
    with_cumulative_totals,
)
from sparkathlon.runtime import materialize
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id % 500 END AS key"
    return spark.range(0, 8000, 1, 16).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(300).selectExpr("int(id) AS key", "concat('item ', id) AS name")


def get_join_types_and_first_keys(df, capsys) -> set[tuple[str, str]]:
    df.explain()
    return set(re.findall(r"(\w+Join) \[(\w+)", capsys.readouterr().out))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, how, no_broadcasts):
    assert_same_rows(
        lookup_join(rows, table, "key", how), rows.join(table, "key", how).collect()
    )


def test_salting_spreads_hot_key_across_partitions(spark, rows, table, no_broadcasts):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = (
            lookup_join(rows, table, "key")
            .select("name", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert len({row.task for row in joined if row.name == "item 7"}) >= 4


def test_lookup_broadcasts_only_tables_within_size_threshold(
    rows, table, capsys, request
):
    assert get_join_types_and_first_keys(lookup_join(rows, table, "key"), capsys) == {
        ("BroadcastHashJoin", "key")
    }
    request.getfixturevalue("no_broadcasts")
    # With table broadcasts disabled, only the small list of hot key hashes is broadcast.
    salted_df = lookup_join(rows, table, "key")
    assert get_join_types_and_first_keys(salted_df, capsys) == {
        ("SortMergeJoin", "key"),
        ("BroadcastHashJoin", "_hash"),
    }


@pytest.mark.parametrize(
    ("limit", "joins"),
    [
        ("1000000", {("BroadcastHashJoin", "key")}),
        ("1000", {("BroadcastHashJoin", "key"), ("SortMergeJoin", "key")}),
        ("0", {("BroadcastHashJoin", "_hash"), ("SortMergeJoin", "key")}),
    ],
    ids=["all keys fit", "the frequent keys fit", "no key fits"],
)
def test_skewed_lookup_matches_plain_join(spark, rows, table, capsys, limit, joins):
    lookup_df = materialize(table.join(rows.groupBy("key").count(), "key"))
    with settings(spark, {BROADCAST_BYTES_KEY: limit}):
        joined_df = skewed_lookup_join(rows, lookup_df, "key", "count")
    assert get_join_types_and_first_keys(joined_df, capsys) == joins
    assert_same_rows(joined_df, rows.join(table, "key").collect())


def test_lookup_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, table, "key", "full")


def test_measured_size_includes_nested_values(spark):
    nested_exprs = "array(struct(repeat('x', 1000)), NULL)", "map(1, repeat('y', 500))"
    wide_df = spark.range(10).selectExpr(*nested_exprs, "string(NULL)")
    assert 15_000 < measure_table_bytes(wide_df.toDF("a", "b", "c")) < 17_000
    assert measure_table_bytes(spark.range(0)) == 0


def test_cumulative_totals_match_inequality_join(spark):
    items = spark.range(400).selectExpr(
        "IF(id = 3, NULL, hash(id) % 40) AS key", "id AS value"
    )
    upper_bounds = [None, -100, -3, 0, 0, 39, 100]
    non_null_rows = items.dropna().collect()
    probes = spark.createDataFrame(list(enumerate(upper_bounds)), "id int, upper int")
    expected = [
        (
            index,
            bound,
            (
                None
                if bound is None
                else sum(value for key, value in non_null_rows if key <= bound)
            ),
        )
        for index, bound in enumerate(upper_bounds)
    ]
    totals = with_cumulative_totals(probes, "upper", items, "key", {"total": "value"})
    assert_same_rows(totals.select("id", "upper", "total"), expected)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_tiled_join_matches_plain_join_and_balances_two_sided_skew(
    spark, rows, broadcast_bytes
):
    left = rows.where("id < 600")
    right = rows.where("id < 200").withColumnRenamed("id", "other")
    with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        actual = (
            tiled_join(left, right, "key", side=20)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert_same_rows(
        left.join(right, "key"), actual.drop(columns="task").values.tolist()
    )
    assert (actual.key == 7).mean() > 0.99 and actual.task.value_counts(
        normalize=True
    ).max() < 0.25


def test_tiled_join_handles_rare_keys_and_empty_input(table):
    assert_same_rows(tiled_join(table.select("key"), table, "key"), table.collect())
    assert tiled_join(table.select("key").limit(0), table, "key").isEmpty()
