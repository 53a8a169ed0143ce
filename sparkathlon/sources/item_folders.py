"""Directory trees with one folder per item, named either ``<name>`` or Hive-style ``item=<percent-encoded name>``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.text import null_to_empty
from sparkathlon.runtime import parallelism, create_local_df
from sparkathlon.sources.folders import (
    SUCCESS_MARKER,
    parent_folder_name,
    mounted_path,
    find_any_subfolder,
)

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _read_tree(
    spark: SparkSession, folder: str, file_format: str, schema: str, **options
) -> DataFrame:
    subfolder = find_any_subfolder(spark, folder)
    if subfolder is None:
        return create_local_df(spark, [], f"{schema}, item string")
    if not subfolder.startswith("item="):
        files_df = spark.read.load(
            folder, file_format, schema, recursiveFileLookup=True, **options
        )
        return files_df.withColumn("item", parent_folder_name())
    files_df = spark.read.load(folder, file_format, f"{schema}, item string", **options)
    # Spark reads an empty partition value back as null.
    return files_df.withColumn("item", F.url_decode(null_to_empty("item")))


def _coalesce_small_files(files_df: DataFrame) -> DataFrame:
    """Coalesce partitions, since Spark's per-file open cost of several MB creates too many tasks for small files."""
    return files_df.coalesce(parallelism(files_df.sparkSession))


def write_metadata_tree(
    items_df: DataFrame, folder: str, name: ColumnOrName, metadata: Column
) -> None:
    """Write one folder per row, containing the ``metadata`` struct as a pretty-printed JSON file."""
    files_df = items_df.select(
        F.url_encode(name).alias("item"),
        F.to_json(metadata, {"pretty": "true"}).alias("value"),
    )
    spark = items_df.sparkSession
    # Write cost scales with file count rather than data size, so repartition even small inputs across all cores.
    files_df = files_df.repartition(spark.sparkContext.defaultParallelism, "item")
    if (root := mounted_path(spark, folder)) is None:
        files_df.write.partitionBy("item").text(folder)
        return
    # On a local file system, Hadoop may fork a process per folder, file and checksum just to set permissions, and the
    # driver then moves the folders sequentially. Avoid this by writing the same layout directly from the tasks.
    root.mkdir(parents=True)
    files_df.sortWithinPartitions("item").foreachPartition(partial(_write_files, root))
    (root / SUCCESS_MARKER).touch()


def _write_files(root: Path, rows: Iterable[Row]) -> None:
    """Write one file per item. This is idempotent: a retried task rewrites the same files."""
    for item, item_rows in groupby(
        rows, lambda row: row.item or _HIVE_DEFAULT_PARTITION
    ):
        (folder := root / f"item={quote(item, safe='+')}").mkdir(exist_ok=True)
        (folder / "part-00000.txt").write_text(
            "".join(f"{row.value}\n" for row in item_rows), encoding="utf-8"
        )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at ``parallelism(spark)`` to avoid running one task per folder."""
    previous_value = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.set(
        LISTING_PARALLELISM_KEY, min(int(previous_value), parallelism(spark))
    )
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, previous_value)


def list_item_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``item``, ``path`` and ``length`` of every file without opening it."""
    return _coalesce_small_files(
        _read_tree(spark, folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "item", "path", "length"
        )
    )


def read_metadata_tree(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all metadata files, deriving ``item`` from the folder name. Other files, such as images, are ignored."""
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "pathGlobFilter": "{*.json,part-*}",
    }
    return _coalesce_small_files(_read_tree(spark, folder, "json", schema, **options))
