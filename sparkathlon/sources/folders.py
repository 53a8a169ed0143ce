"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local file system path, or None if the path does not resolve to a ``file:`` URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_any_subfolder(spark: SparkSession, folder: str) -> str | None:
    """Return the name of any subfolder, or None if there is none. Used to detect the directory layout."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (entry := entries.next()).isDirectory():
            return entry.getPath().getName()
    return None


def parent_folder_name(levels_up: int = 1) -> Column:
    """Return the name of the folder ``levels_up`` levels above each row's source file."""
    encoded = F.element_at(F.split("_metadata.file_path", "/"), -1 - levels_up)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def listing_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file under ``paths`` for change detection."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def write_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a single small file, such as a report or model. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def concat_part_files(
    spark: SparkSession, folder: str, path: str, trim_bytes: int = 0
) -> None:
    """Concatenate a folder's part files, in order, into a new file for consumers that require a single file.

    The last ``trim_bytes`` bytes of each part, such as a trailing newline added by the writer, are dropped.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for name in list_dir(spark, folder):
            if name.startswith("part-"):
                part_fs, part_path = _get_fs_and_path(spark, f"{folder}/{name}")
                length = max(part_fs.getFileStatus(part_path).getLen() - trim_bytes, 0)
                with closing(part_fs.open(part_path)) as input_stream:
                    spark._jvm.org.apache.commons.io.IOUtils.copyLarge(
                        input_stream, output_stream, 0, length
                    )


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a report or model, into driver memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(length))


def _list_runs(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_dir(spark, folder) if re.fullmatch(r"run-\d{6}", name)
    ]


def next_run_path(spark: SparkSession, folder: str) -> str:
    """Return the next run's output path. Readers only see a run once it is complete, and earlier runs are retained."""
    runs = _list_runs(spark, folder)
    return f"{folder}/run-{int(runs[-1].removeprefix('run-')) + 1 if runs else 0:06d}"


def list_complete_runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the folder's completed runs, oldest first."""
    return [
        path
        for name in _list_runs(spark, folder)
        if is_complete(spark, path := f"{folder}/{name}")
    ]


def find_latest_run(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest completed run, or None if there is none."""
    return max(list_complete_runs(spark, folder), default=None)
