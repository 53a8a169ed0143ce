"""Test that queries handle empty tables and are independent of row order, partitioning and the broadcast threshold."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkathlon.cli import find_queries
from sparkathlon.operators.joins import BROADCAST_BYTES_KEY
from sparkathlon.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, assert_same_rows, settings, write_table

QUERIES = find_queries()


@pytest.fixture(scope="module")
def reshuffled(tables, tmp_path_factory) -> str:
    """Copy each table into five Parquet files with the rows in random order, and return the directory."""
    output_dir = tmp_path_factory.mktemp("reshuffled")
    for file in Path(tables).glob("*.parquet"):
        table = pq.read_table(file)
        (output_dir / file.name).mkdir()
        for part_id, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 5)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / file.name / f"part-{part_id}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "feature_importance",
        "masked_cluster_job",
        "negative_pairs",
        "robust_surface_job",
        "synthetic_record_job",
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, tables, reshuffled, name
):
    assert_same_rows(
        QUERIES[name](spark, reshuffled), QUERIES[name](spark, tables).collect()
    )


def test_token_blocks_with_vocabulary_above_broadcast_threshold(spark, tables):
    with settings(spark, {BROADCAST_BYTES_KEY: "20000"}):
        assert_matches_sql(spark, tables, QUERIES["token_block_job"])


@pytest.mark.parametrize(
    "name",
    [
        "author_cluster_job",
        "text_cluster_job",
        "token_block_job",
        "topic_text_job",
        "tabular_baseline_job",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    for table_name in SCHEMAS:
        write_table(tmp_path, table_name, [])
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()
