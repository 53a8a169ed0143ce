"""Bin packing of document pieces into as few training sequences as possible, without splitting any piece.

Spark computes a histogram of piece lengths and :mod:`bin_patterns` packs that histogram. Each piece is then assigned a
sequence and offset based on its rank among the pieces of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.llm.bin_patterns import PackingPattern, pack_histogram
from sparkathlon.llm.frames import ROW_COL, attach, materialize, unpack_row, pack_row
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import create_local_df

SEQUENCE_LENGTH = 2048
SLOTS_SCHEMA = "length long, slots array<struct<first_rank: long, end_rank: long, sequence: long, each: long, offset: long>>"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each row's zero-based ``sequence_id`` and its ``offset`` in that sequence, overwriting any such columns.

    ``length`` must be at most ``capacity``. Sequences are filled contiguously from offset 0. Duplicate rows are placed
    separately, and rows whose length is null or below 1 get nulls. The result is deterministic, and the input is
    evaluated once. Empty input returns no rows.
    """
    length = F.when(F.col("length") > 0, F.col("length").cast("long")).alias("length")
    rows = materialize(
        pieces.select(pack_row(), length).withColumn(
            "content", F.xxhash64(F.col(ROW_COL).cast("string"))
        )
    )
    length_counts = (
        rows.dropna(subset="length")
        .groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
    )
    slots = create_local_df(
        pieces.sparkSession,
        _assign_slots(pack_histogram(dict(length_counts.collect()), capacity)).items(),
        SLOTS_SCHEMA,
    )

    # The file name and row index break ties between duplicate rows and are stable across task retries.
    rows = rows.withColumn(
        "origin", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    ranked = with_row_number(rows, "rank", ["content", "origin"], ["length"], start=0)
    rank = F.col("rank")
    matching_slot = F.get(
        F.filter(
            "slots",
            lambda slot: (slot["first_rank"] <= rank) & (rank < slot["end_rank"]),
        ),
        0,
    )
    assigned = attach(ranked, slots, "length").select(
        ROW_COL, "length", "rank", F.inline(F.array(matching_slot))
    )
    index_in_slot = rank - F.col("first_rank")
    output_columns = {
        "sequence_id": F.col("sequence")
        + F.call_function("div", index_in_slot, F.col("each")),
        "offset": F.col("offset") + index_in_slot % F.col("each") * F.col("length"),
    }
    return unpack_row(assigned, output_columns)


def _assign_slots(patterns: list[PackingPattern]) -> dict[int, list[tuple]]:
    """Map each length to its slots, one per pattern that uses it.

    A slot is (first rank, exclusive end rank, first sequence id, pieces per sequence, starting offset).
    """
    slots = defaultdict(list)
    next_rank = Counter()
    sequence_id = 0
    for runs, num_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            slots[length].append(
                (
                    next_rank[length],
                    next_rank[length] + per_bin * num_bins,
                    sequence_id,
                    per_bin,
                    offset,
                )
            )
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    return slots


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and each piece's document id and offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
