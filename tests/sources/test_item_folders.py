"""Tests that trees of many small directories are handled without a task or process per directory."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkathlon.plans.files.inventory import build_folder_inventory
from sparkathlon.runtime import parallelism, create_local_df
from sparkathlon.sources.item_folders import (
    LISTING_PARALLELISM_KEY,
    write_metadata_tree,
)


def test_direct_write_matches_spark_writer_output(spark, tmp_path, monkeypatch):
    items_df = create_local_df(
        spark, [[name] for name in ("", "a b+c", "50%*~", "../é=1")], "name string"
    )
    write_metadata_tree(items_df, str(tmp_path / "own"), "name", F.struct("name"))
    monkeypatch.setattr(
        "sparkathlon.sources.item_folders.mounted_path", lambda *_: None
    )
    write_metadata_tree(items_df, str(tmp_path / "spark"), "name", F.struct("name"))
    direct_output, spark_output = (
        {
            file.parent.name: file.read_bytes()
            for file in tmp_path.glob(f"{root}/*/part-*")
        }
        for root in ("own", "spark")
    )
    assert (
        direct_output == spark_output
        and len(direct_output) == 4
        and not list(tmp_path.glob("own/*/*.crc"))
    )


def test_inventory_stages_use_fewer_tasks_than_directories(spark, tmp_path):
    num_dirs = parallelism(spark) + 40
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    items_df = spark.range(num_dirs).selectExpr(
        "concat('text_', id) AS name", "id AS readings"
    )
    write_metadata_tree(items_df, str(tmp_path / "tree"), "name", F.struct("readings"))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "inventory")
    try:
        rows = build_folder_inventory(spark, str(tmp_path / "tree")).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((row.place, row.readings) for row in rows) == list(
        enumerate(range(num_dirs), 1)
    )
    stages = (
        stage
        for job in tracker.getJobIdsForGroup("inventory")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < num_dirs
    )
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism
