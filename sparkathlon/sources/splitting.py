"""Parallel reads of large files whose record boundaries can only be found by parsing from the start.

Whether a newline ends a CSV row, or a comma ends a JSON array element, depends on all preceding quotes and brackets, so
Spark reads such a file in a single task. This module splits it like any text file and makes three passes:

1. Each split computes its parser state transition for both start states, quoted and unquoted (Ge et al., 2019).
   Chaining these small summaries gives the actual start state of every split.
2. Each split counts its complete records and emits the two fragments at its boundaries. Only the fragments are shuffled
   and reassembled, and the counts are used to assign row numbers.
3. Each split emits its complete records without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkathlon.runtime import materialize
from sparkathlon.sources.folders import exists, size_in_bytes

# Below this file size, the cost of finding record boundaries outweighs the benefit of splitting.
SPLIT_BYTES = 8 * 2**20
RECORDS_PER_BATCH = 2_048

_QUOTE, _BACKSLASH = b'"\\'


class ParserState(NamedTuple):
    """The parser's quote state and nesting depth, and whether all quotes so far were in valid positions."""

    is_quoted: bool = False
    depth: int = 0
    is_regular: bool = True


class Grammar(Protocol):
    """Rules for finding record boundaries in a file format.

    Files are split after a ``boundary`` byte, and an extra one is appended. Segments containing only ``blanks`` are
    not records.
    """

    boundary: bytes
    blanks: bytes

    def advance(
        self, data: np.ndarray, state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        """Return the record delimiter positions and the parser state after ``data``, which ends in a boundary byte."""

    def accepts(self, first_byte: bytes, end: ParserState) -> bool:
        """Return whether a file with this first non-blank byte and final parser state is well formed."""


def _filter_unquoted_positions(
    positions: np.ndarray, quotes: np.ndarray, state: ParserState
) -> tuple[np.ndarray, bool]:
    """Return the positions outside quotes, and whether the data ends inside a quoted string."""
    is_outside = (np.searchsorted(quotes, positions) + state.is_quoted) % 2 == 0
    return positions[is_outside], (len(quotes) + state.is_quoted) % 2 == 1


@dataclass(frozen=True)
class CsvGrammar:
    """Grammar for CSV rows, which end at unquoted newlines. Doubled quotes preserve parity, so counting is enough."""

    separator: bytes
    boundary = b"\n"
    blanks = b" \r"

    def advance(
        self, data: np.ndarray, state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        quotes = np.flatnonzero(data == _QUOTE)
        opening_quotes = quotes[int(state.is_quoted) :: 2]
        closing_quotes = quotes[int(not state.is_quoted) :: 2]
        is_valid = np.isin(
            data[opening_quotes - 1], [*b'"\n', self.separator[-1]]
        ).all()
        is_valid &= np.isin(
            data[closing_quotes + 1], [*b'"\r\n', self.separator[0]]
        ).all()
        delimiters, is_quoted = _filter_unquoted_positions(
            np.flatnonzero(data == self.boundary[0]), quotes, state
        )
        return delimiters, ParserState(
            is_quoted, 0, state.is_regular and bool(is_valid)
        )

    def accepts(self, first_byte: bytes, end: ParserState) -> bool:
        return end == ParserState()


class JsonArrayGrammar:
    """Grammar for a JSON array, whose elements are delimited by top-level commas. The array may be on a single line."""

    boundary = b"}"
    blanks = b" \t\r\n"

    def advance(
        self, data: np.ndarray, state: ParserState
    ) -> tuple[np.ndarray, ParserState]:
        backslashes = np.flatnonzero(data == _BACKSLASH)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
        )
        is_quote = data == _QUOTE
        is_quote[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
        is_structural = np.isin(np.arange(256), [*b"[]{},"])[data]
        positions, is_quoted = _filter_unquoted_positions(
            np.flatnonzero(is_structural), np.flatnonzero(is_quote), state
        )
        deltas = np.isin(data[positions], [*b"[{"]).astype(int) - np.isin(
            data[positions], [*b"]}"]
        )
        depths = state.depth + np.cumsum(deltas)
        return positions[np.maximum(depths, depths - deltas) == 1], ParserState(
            is_quoted, state.depth + int(deltas.sum())
        )

    def accepts(self, first_byte: bytes, end: ParserState) -> bool:
        return first_byte == b"[" and end == ParserState(depth=-1)


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or under the path, which may be a glob, is large enough to split."""
    if exists(spark, path) and size_in_bytes(spark, path) < SPLIT_BYTES:
        return False
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return not files_df.filter(F.col("length") >= SPLIT_BYTES).isEmpty()


def read_records(spark: SparkSession, path: str, grammar: Grammar) -> DataFrame | None:
    """Read each UTF-8 ``record`` with its zero-based ``row_no`` within the file. Return None if any file is malformed.

    ``origin`` contains the file's ``_path`` and partition values. A record may span multiple splits.
    """
    lines = spark.read.text(path, lineSep=grammar.boundary.decode())
    lines = lines.select(
        F.struct(F.col("_metadata.file_path").alias("_path"), *lines.columns[1:]).alias(
            "origin"
        ),
        F.col("_metadata.file_block_start").alias("start"),
        F.concat(F.col("value").cast("binary"), F.lit(grammar.boundary)).alias("data"),
    )
    if (start_states := _compute_split_start_states(lines, grammar)) is None:
        return None
    start_states_bc = spark.sparkContext.broadcast(start_states)

    def with_origin(columns: str) -> StructType:
        return StructType(
            [lines.schema["origin"], *StructType.fromDDL(columns)]
        ).toNullable()

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _iter_splits(batches):
            segments = split.stretches(
                grammar, ParserState(*start_states_bc.value[split.key])
            )
            head, tail, num_complete = next(segments), None, 0
            for segment in segments:
                num_complete = num_complete + bool(tail and tail.strip(grammar.blanks))
                tail = segment
            fragments = pa.array([head, tail], pa.binary())
            yield split.rows(
                {
                    "start": [split.key[1]],
                    "head": fragments[:1],
                    "tail": fragments[1:],
                    "whole": [num_complete],
                }
            )

    boundary_df = _reassemble_boundary_records(
        lines.mapInArrow(
            extract_fragments,
            with_origin("start long, head binary, tail binary, whole long"),
        ),
        grammar,
    )
    row_offsets = boundary_df.select(
        "origin._path", "start", F.col("row_no") + F.col("is_filled").cast("int")
    ).collect()
    row_offsets_bc = spark.sparkContext.broadcast(
        {(file, start): row_no for file, start, row_no in row_offsets}
    )

    def extract_complete_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _iter_splits(batches):
            segments = split.stretches(
                grammar, ParserState(*start_states_bc.value[split.key])
            )
            next(segments)
            non_blank = (
                segment
                for segment, _ in pairwise(segments)
                if segment.strip(grammar.blanks)
            )
            for batch in batched(
                enumerate(non_blank, row_offsets_bc.value.get(split.key, 0)),
                RECORDS_PER_BATCH,
            ):
                yield split.rows(
                    dict(zip(("row_no", "record"), map(list, zip(*batch))))
                )

    records_df = lines.mapInArrow(
        extract_complete_records, with_origin("row_no long, record binary")
    )
    records_df = records_df.union(
        boundary_df.filter("is_filled").select(*records_df.columns)
    )
    return records_df.withColumn("record", F.col("record").cast("string"))


@dataclass(frozen=True)
class _Split:
    """The lines of one input split, in file order. ``key`` is the file path and the split's starting byte offset."""

    key: tuple[str, int]
    origin: pa.Scalar
    parts: Iterable[pa.RecordBatch]

    def chunks(self) -> Iterator[bytes]:
        return (
            b"".join(part["data"].to_numpy(zero_copy_only=False)) for part in self.parts
        )

    def stretches(self, grammar: Grammar, state: ParserState) -> Iterator[bytes]:
        """Yield the byte segments before, between and after the record delimiters."""
        buffer = []
        for data in self.chunks():
            delimiters, state = grammar.advance(np.frombuffer(data, np.uint8), state)
            start = 0
            for position in delimiters.tolist():
                yield b"".join([*buffer, data[start:position]])
                buffer, start = [], position + 1
            buffer.append(data[start:])
        yield b"".join(buffer)

    def rows(self, columns: dict) -> pa.RecordBatch:
        batch = pa.record_batch(columns)
        return batch.add_column(0, "origin", pa.repeat(self.origin, len(batch)))


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[_Split]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_ids = pc.dictionary_encode(
            pc.struct_field(batch["origin"], "_path")
        ).indices.to_numpy()
        offsets = np.flatnonzero(
            np.diff(file_ids, prepend=-1)
            | np.diff(batch["start"].to_numpy(), prepend=-1)
        )
        return (
            batch[offset:end]
            for offset, end in pairwise([*offsets.tolist(), len(batch)])
        )

    parts = (part for batch in batches for part in slice_by_split(batch))
    for (origin, start), split_parts in groupby(
        parts, lambda part: (part["origin"][0], part["start"][0].as_py())
    ):
        yield _Split((origin["_path"].as_py(), start), origin, split_parts)


def _compute_split_start_states(
    lines: DataFrame, grammar: Grammar
) -> dict[tuple[str, int], tuple] | None:
    """Return the parser state at the start of each split, or None if any file is malformed.

    The result is held in driver memory, like the list of splits itself.
    """

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _iter_splits(batches):
            first_byte, end_states = b"", [
                ParserState(is_quoted=False),
                ParserState(is_quoted=True),
            ]
            for data in split.chunks():
                first_byte = first_byte or data.lstrip(grammar.blanks)[:1]
                end_states = [
                    grammar.advance(np.frombuffer(data, np.uint8), state)[1]
                    for state in end_states
                ]
            transition = [
                *split.key,
                first_byte,
                np.array(end_states, np.int64).tolist(),
            ]
            yield pa.record_batch(
                [[value] for value in transition], ["file", "start", "opening", "exits"]
            )

    transitions = lines.mapInArrow(
        compute_transitions,
        "file string, start long, opening binary, exits array<array<long>>",
    ).collect()
    start_states = {}
    for file, splits in groupby(sorted(transitions), lambda split: split.file):
        first_byte, state = b"", ParserState()
        for split in splits:
            start_states[file, split.start] = tuple(state)
            is_quoted, depth_delta, is_valid = split.exits[state.is_quoted]
            state = ParserState(
                bool(is_quoted),
                state.depth + depth_delta,
                state.is_regular and bool(is_valid),
            )
            first_byte = first_byte or bytes(split.opening)
        if not grammar.accepts(first_byte, state):
            return None
    return start_states


def _reassemble_boundary_records(
    fragments_df: DataFrame, grammar: Grammar
) -> DataFrame:
    """Reassemble and number each ``record`` that ends at the first delimiter of the split at ``start``.

    The record may begin in any earlier split.
    """
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exploded_df = fragments_df.withColumn(
        "seam", F.count("tail").over(preceding_rows)
    ).select("*", F.posexplode(F.array("head", "tail")))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "col")))["col"]
    end_split = F.when(
        (F.col("pos") == 0) & F.isnotnull("tail"), F.struct("start", "whole")
    )
    boundary_df = exploded_df.filter(F.isnotnull("col")).groupBy(
        "origin", F.col("seam") + F.col("pos")
    )
    record = F.aggregate(sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x))
    boundary_df = boundary_df.agg(
        record.alias("record"), F.max(end_split).alias("closer")
    ).filter(F.isnotnull("closer"))
    is_non_blank = (
        F.btrim(F.col("record").cast("string"), F.lit(grammar.blanks.decode())) != ""
    )
    boundary_df = boundary_df.select(
        "origin", "record", "closer.*", is_non_blank.alias("is_filled")
    )
    preceding_count = F.sum(F.col("whole") + F.col("is_filled").cast("int")).over(
        preceding_rows
    )
    return materialize(boundary_df.withColumn("row_no", F.zeroifnull(preceding_count)))
