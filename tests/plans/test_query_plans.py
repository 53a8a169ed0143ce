"""Test that physical plans prune columns, push down filters and avoid unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from sparkathlon.cli import find_queries

QUERIES = find_queries()


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("regression_metrics")
    assert "ReadSchema: struct<split:string,guide_price:double,price:double>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)


@pytest.mark.parametrize(
    "name",
    ["listing_cleanup", "feature_scaling", "character_encoding", "reply_stop_cut"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize("name", ["running_speed_totals", "score_metrics"])
def test_ordered_and_pairwise_queries_avoid_cross_joins_and_single_partition(
    plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan_of(name)
    )
