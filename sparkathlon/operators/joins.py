"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sparkathlon.functions.columns import ColumnOrName, as_column, named
from sparkathlon.functions.numeric import total
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.runtime import materialize, parallelism

BROADCAST_BYTES_KEY = "spark.sparkathlon.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 24
HOT_KEY_SAMPLE_FRACTION = 0.01
SPLITS_PER_TASK = 4
TILE_SIZE = 1_000


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return an expression for the bytes a value uses beyond its 8-byte slot, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(data_type, MapType):
        return _variable_bytes(F.to_json(value), StringType())
    if isinstance(data_type, StructType):
        field_sizes = (
            _variable_bytes(value[field.name], field.dataType) for field in data_type
        )
        return total(
            [
                F.lit(8 * len(data_type)).cast("long"),
                *(size for size in field_sizes if size is not None),
            ]
        )
    if isinstance(data_type, ArrayType):
        slot_bytes = F.zeroifnull(F.array_size(value)).cast("long") * 8
        element_type = data_type.elementType
        if not isinstance(
            element_type, (StringType, BinaryType, MapType, StructType, ArrayType)
        ):
            return slot_bytes
        return F.zeroifnull(
            F.aggregate(
                value,
                slot_bytes,
                lambda size, element: size + _variable_bytes(element, element_type),
            )
        )
    return None


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the size, in bytes, of each row in a hash table."""
    variable_sizes = (
        _variable_bytes(named(field.name), field.dataType) for field in df.schema
    )
    fixed_size = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.schema))
    return total([fixed_size, *(size for size in variable_sizes if size is not None)])


def measure_table_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to measure its in-memory size. Spark's estimates are unreliable after an explode or a UDF."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key; ``how`` is left, inner, left_semi or left_anti.

    ``lookup_df`` is broadcast if its measured size is within the broadcast limit. Otherwise both sides are shuffled
    and the hot keys of ``df`` are salted. Either side may be scanned twice, so materialize expensive inputs first.
    If :func:`measure_table_bytes` has already been run on ``lookup_df``, pass the result as ``size`` to save a scan.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if (
        measure_table_bytes(lookup_df) if size is None else size
    ) <= get_broadcast_limit(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    return salted_join(df, lookup_df, join_keys, how)


def _find_hot_keys(hashed_df: DataFrame) -> DataFrame:
    """Return the ``_hash`` and salt count (``_salts``) of each key whose sampled rows exceed the target split size.

    There cannot be more hot keys than splits, so the result is safe to broadcast.
    """
    counts_df = materialize(
        hashed_df.select("_hash")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_hash")
        .count()
    )
    sample_size = counts_df.agg(F.sum("count")).first()[0] or 0
    rows_per_split = max(
        sample_size / (SPLITS_PER_TASK * parallelism(hashed_df.sparkSession)), 1
    )
    num_salts = F.ceil(F.col("count") / rows_per_split).cast("int")
    return materialize(
        counts_df.filter(num_salts > 1).select("_hash", num_salts.alias("_salts"))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows once per salt."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_keys_df = F.broadcast(_find_hot_keys(df.withColumn("_hash", key_hash)))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        annotated_df = side.withColumn("_hash", key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return annotated_df.withColumn("_salt", salt).drop("_hash", "_salts")

    # Salt by input partition ID: it also spreads exact duplicates and is reproducible when a task is retried.
    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, side: int = TILE_SIZE
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, where salting one side would not bound task size.

    Each hot key's join matrix is split into tiles of about ``side`` by ``side`` rows, which are distributed across
    tasks (Okcan and Riedewald, 2011). Rows are assigned to tiles by hashing their values, so exact duplicates stay
    together. Other keys are joined without splitting. Both sides are scanned at least twice.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / side).alias(output_col))

    hot_keys_df = materialize(
        count_buckets(left, "_row")
        .join(count_buckets(right, "_column"), key)
        .filter("_row > 1 OR _column > 1")
    )
    if not (size := measure_table_bytes(hot_keys_df)):
        return left.join(right.hint("merge"), key)
    tile_keys = [key, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        annotated_df = lookup_join(df, hot_keys_df, key, size=size).fillna(
            1, [bucket_col, replica_col]
        )
        bucketed_df = annotated_df.withColumn(
            bucket_col, F.pmod(F.xxhash64(*map(named, df.columns)), F.col(bucket_col))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        # Set the partition count explicitly: tiles are small but expensive to join, so AQE would coalesce them.
        return replicated_df.repartition(parallelism(df.sparkSession), *tile_keys)

    return (
        partition_by_tile(left, "_row", "_column")
        .join(partition_by_tile(right, "_column", "_row").hint("merge"), tile_keys)
        .drop(*tile_keys[1:])
    )


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Perform an inner :func:`lookup_join` on heavily skewed keys, such as words, where a few keys cover most rows.

    ``lookup_df`` has one row per key, with the key's frequency in ``df`` in ``frequency_col``. The most frequent
    keys are broadcast-joined, up to the broadcast limit, so only rows with rare keys are shuffled. Rare keys need no
    salting: for each one, the keys that are at least half as frequent already exceed the broadcast limit.
    """
    frequency_bucket = F.floor(F.log2(frequency_col))
    bytes_by_bucket = dict(
        lookup_df.groupBy(frequency_bucket).agg(F.sum(row_bytes(lookup_df))).collect()
    )
    buckets = sorted(bytes_by_bucket, reverse=True)
    num_broadcast_buckets = sum(
        size <= get_broadcast_limit(lookup_df)
        for size in accumulate(map(bytes_by_bucket.get, buckets))
    )
    if num_broadcast_buckets == len(buckets):
        return df.join(F.broadcast(lookup_df.drop(frequency_col)), key)
    if not num_broadcast_buckets:
        return salted_join(df, lookup_df.drop(frequency_col), [key], "inner")
    is_frequent = frequency_bucket > buckets[num_broadcast_buckets]
    frequent_lookup_df = lookup_df.filter(is_frequent).drop(frequency_col)
    rare_lookup_df = lookup_df.filter(~is_frequent).drop(frequency_col)
    rare_rows_df = df.join(
        F.broadcast(frequent_lookup_df.select(key)), key, "left_anti"
    )
    return df.join(F.broadcast(frequent_lookup_df), key).unionByName(
        rare_rows_df.join(rare_lookup_df.hint("merge"), key)
    )


def lookup_both_sides(
    pairs_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` on both ``left_<key>`` and ``right_<key>``, adding its other columns with those prefixes."""
    size = measure_table_bytes(lookup_df)
    for side in ("left", "right"):
        pairs_df = lookup_join(
            pairs_df,
            lookup_df.toDF(*(f"{side}_{name}" for name in lookup_df.columns)),
            f"{side}_{key}",
            how,
            size,
        )
    return pairs_df


def with_group_totals(
    df: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task. Null keys get nulls."""
    return lookup_join(
        df, materialize(df.groupBy(*group_by).agg(*aggregates)), group_by
    )


def with_cumulative_totals(
    probes_df: DataFrame,
    limit_col: str,
    items_df: DataFrame,
    key: ColumnOrName,
    sums: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add to each probe row the ``sums`` over all items with ``key <= limit_col``, or null if its limit is null.

    This is equivalent to an inequality join followed by an aggregation, but avoids generating row pairs by
    computing running totals over the sorted union of the distinct keys and limits.
    """
    keyed_df = items_df.select(
        as_column(key).alias(limit_col),
        *(as_column(value).alias(name) for name, value in sums.items()),
    )
    combined_df = keyed_df.unionByName(
        probes_df.select(limit_col), allowMissingColumns=True
    ).filter(F.col(limit_col).isNotNull())
    increments_df = materialize(
        combined_df.groupBy(limit_col).agg(
            *(F.sum(name).alias(f"_step_{name}") for name in sums)
        )
    )
    totals_df = with_running_totals(
        increments_df, [limit_col], so_far={name: f"_step_{name}" for name in sums}
    )
    return lookup_join(
        probes_df, materialize(totals_df.select(limit_col, *sums)), limit_col
    )


def with_range_totals(
    ranges_df: DataFrame,
    start_col: str,
    end_col: str,
    sequence_df: DataFrame,
    position_col: str,
    sums: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add the ``sums`` over each inclusive range as a difference of two prefix sums. Positions must be contiguous."""
    boundaries_df = ranges_df.select(
        F.explode(F.array(F.col(start_col) - 1, end_col)).alias(position_col)
    )
    prefix_sums_df = with_running_totals(sequence_df, [position_col], so_far=sums)
    prefix_sums_df = materialize(
        lookup_join(
            prefix_sums_df,
            materialize(boundaries_df.distinct()),
            position_col,
            "left_semi",
        )
    )

    def build_boundary_lookup(name: str, join_key: Column) -> DataFrame:
        return prefix_sums_df.select(
            join_key.alias(name), F.struct(*sums).alias(f"_at_{name}")
        )

    joined_df = lookup_join(
        lookup_join(
            ranges_df, build_boundary_lookup(end_col, F.col(position_col)), end_col
        ),
        build_boundary_lookup(start_col, F.col(position_col) + 1),
        start_col,
    )
    totals = (
        (
            F.col(f"_at_{end_col}.{name}") - F.zeroifnull(f"_at_{start_col}.{name}")
        ).alias(name)
        for name in sums
    )
    return joined_df.select(*ranges_df.columns, *totals)
