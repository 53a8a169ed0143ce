"""Pack documents into full training windows with minimal padding and few splits.

Spark tokenizes the corpus and builds a histogram of piece lengths. :mod:`length_mixtures` turns the histogram into
patterns that fill a window exactly, and the residual pieces are packed greedily. Each piece's position is then derived
from its rank among pieces of the same length, so document rows are never collected to the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.llm.bin_patterns import best_fit_decreasing
from sparkathlon.llm.frames import attach, materialize, text_or_empty
from sparkathlon.llm.length_mixtures import MAX_PACKING_DEPTH, solve_length_mixture
from sparkathlon.llm.subwords import (
    ID_BYTES,
    UnitMemo,
    bytes_of,
    share_tokenizer,
    strings_of,
)
from sparkathlon.llm.words import concat_ranges
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import create_local_df

WINDOW_SIZE = 2048

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, seats array<struct<first_rank: long, end_rank: long, position: long, each: long>>"


def pack_windows(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = WINDOW_SIZE,
    depth: int = MAX_PACKING_DEPTH,
    cut_residuals: bool = True,
    content: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per piece with its position in a packed sequence.

    Output columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, a zero-based ``sequence_id`` and the ``offset`` in that sequence, where pieces are
    contiguous. ``content`` can map the IDs to a smaller value, such as a checksum, before the shuffle. Use
    ``packing.assemble_sequences`` to concatenate the pieces. ``tokenizer_file`` is a ``tokenizers`` JSON file; special
    token strings in the text are encoded as special tokens.

    Documents are split every ``window`` tokens. Up to ``depth`` pieces are combined to fill a sequence exactly, and
    the rest are packed by best fit. With ``cut_residuals``, pieces from sequences that are still underfilled are
    concatenated and split at sequence boundaries, so only the final sequence needs padding.

    A null or empty text produces only the end ID. Every row is treated as a document, including duplicates and rows
    with a null ID. Other columns are not read. Pieces of equal length are ordered by content hash, so the output is
    deterministic. Task memory is about 20 bytes per byte of the longest text. Empty input returns no rows.
    """
    spark = documents.sparkSession
    pieces_df = _tokenize_to_pieces(documents, tokenizer_file, end_id, window)
    pieces_df = materialize(
        pieces_df.withColumn("lot", F.xxhash64("doc_id", "start", "ids"))
    )
    # The file name and row index distinguish even duplicate rows and are stable across task retries.
    pieces_df = pieces_df.withColumn(
        "origin", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    slots = plan_slots(
        dict(pieces_df.groupBy("length").count().collect()),
        window,
        depth,
        cut_residuals,
    )

    payload_df = pieces_df.withColumn("ids", content(F.col("ids")))
    ranked_df = with_row_number(
        payload_df, "rank", ["lot", "origin"], ["length"], start=0
    )
    rank, length = F.col("rank"), F.col("length")
    slot_range = F.get(
        F.filter("seats", lambda x: (x["first_rank"] <= rank) & (rank < x["end_rank"])),
        0,
    )
    assigned_df = attach(
        ranked_df, create_local_df(spark, slots.items(), _SLOTS_SCHEMA), "length"
    ).select("*", F.inline(F.array(slot_range)))
    slot_index = rank - F.col("first_rank")
    position = (
        F.col("position")
        + _int_div(slot_index, F.col("each")) * window
        + slot_index % F.col("each") * length
    )
    assigned_df = materialize(
        assigned_df.select(*pieces_df.columns, position.alias("position"))
    )

    remaining = window - F.col("position") % window
    overflow_df = assigned_df.filter(length > remaining).select(
        "lot", "origin", "position"
    )
    split_ranges = F.array(
        F.struct(F.lit(0).cast("long"), remaining),
        F.struct(remaining, length - remaining),
    )
    split_df = attach(pieces_df, overflow_df, ["lot", "origin"], "inner")
    split_df = split_df.select(
        "*", F.inline(split_ranges.cast("array<struct<skip: long, size: long>>"))
    )
    skip, size = F.col("skip"), F.col("size")
    shifted_cols = {name: F.col(name) + skip for name in ("start", "position")}
    ids = content(
        F.substring(
            "ids", (ID_BYTES * skip + 1).cast("int"), (ID_BYTES * size).cast("int")
        )
    )
    split_df = split_df.withColumns(shifted_cols | {"length": size, "ids": ids}).drop(
        "skip", "size"
    )
    return (assigned_df.filter(length <= remaining).unionByName(split_df)).select(
        *("doc_id", "start", "length", "ids", "doc_tokens"),
        _int_div(F.col("position"), F.lit(window)).alias("sequence_id"),
        (F.col("position") % window).alias("offset"),
    )


def plan_slots(
    histogram: Mapping[int, int],
    window: int,
    depth: int = MAX_PACKING_DEPTH,
    cut_residuals: bool = True,
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each piece length to its slot ranges: (first rank, exclusive end rank, start position, pieces per block).

    Positions are global token offsets across all sequences. Pieces in a block are contiguous, and consecutive blocks
    in a range start one window apart.
    """
    patterns, residual = solve_length_mixture(histogram, window, depth)
    slots = defaultdict(list)
    leftover_counts = Counter()
    position = 0

    def allocate_slots(
        length: int, num_pieces: int, start_position: int, block_size: int
    ) -> None:
        first_rank = slots[length][-1][1] if slots[length] else 0
        slots[length].append(
            (first_rank, first_rank + num_pieces, start_position, block_size)
        )

    for pattern, num_windows in patterns + best_fit_decreasing(residual, window):
        if cut_residuals and sum(length * count for length, count in pattern) < window:
            for length, count in pattern:
                leftover_counts[length] += count * num_windows
            continue
        offset = 0
        for length, count in pattern:
            allocate_slots(length, count * num_windows, position + offset, count)
            offset += length * count
        position += num_windows * window
    for length, num_pieces in sorted(leftover_counts.items(), reverse=True):
        allocate_slots(length, num_pieces, position, num_pieces)
        position += length * num_pieces
    return slots


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _tokenize_to_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = UnitMemo(
            tokenizer.value.parted,
            lambda units: pa.record_batch({"ids": tokenizer.value.encode(units)}),
        )
        for batch in batches:
            for rows, units, unit_offsets in cache.read(batch["text"]):
                data, byte_offsets = bytes_of(cache.described["ids"].take(units))
                ends = byte_offsets[unit_offsets[1:]].astype(np.int64) // ID_BYTES
                ids = np.insert(data.view("<u4"), ends, end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, np.diff(ends, prepend=0) + 1, window
                )

    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // window)
    doc_indices = np.repeat(np.arange(len(counts)), piece_counts)
    starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(counts[doc_indices] - starts, window)
    packed_ids = strings_of(
        ids, ID_BYTES * np.append(0, np.cumsum(lengths)), pa.binary()
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": counts[doc_indices],
    }
    return pa.record_batch(columns | {"ids": packed_ids})
