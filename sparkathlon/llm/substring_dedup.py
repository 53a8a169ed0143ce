"""Exact substring deduplication: remove long passages found in an earlier document, using sharded suffix automata.

Documents are streamed through the automata to compute matching statistics, and maximal matches of at least
``min_words`` are removed. Matching every document against every shard would be quadratic, so hashes first route
each document's segments to the relevant shards. Hashes only select candidates; they never determine what is removed.

1. Each window of ``min_words`` gets an *anchor* (a minimizer), the minimum hash of its shorter n-grams. Equal windows
   have equal anchors, and adjacent windows usually share one, so one row represents a whole *segment* of windows.
2. A segment whose anchor occurs in several documents is matched against the earliest one's segment, its *reference*.
   This suffices if the anchor occurs twice, or always in the same context. Other segments are routed window by window.
3. References are hash-partitioned into shards of bounded size. The automata of the most heavily queried shards are
   broadcast. Every other shard is replicated only to the tasks that query it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import random_index
from sparkathlon.llm.frames import (
    DOCUMENT_KEY_COLS,
    ROW_COL,
    attach,
    document_key,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sparkathlon.llm.suffix_automaton import SuffixAutomaton
from sparkathlon.llm.words import (
    Words,
    chunk_batches,
    hash_strings,
    concat_ranges,
    word_bounds,
)
from sparkathlon.operators.joins import salted_join
from sparkathlon.runtime import parallelism

MIN_WORDS = 50
ANCHOR_FRACTION = 0.4
SHARD_WORDS = 20_000
MAX_BROADCAST_SHARDS = 8
BROADCAST_BYTES_PER_WORD = 32
# A long document's references are assigned to shards in sections of this many words.
SECTION_WORDS = 4_096
TASK_WORDS = 500_000
# The multiplier must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

SEGMENTS_SCHEMA = (
    "doc_id long, version long, start int, end int, anchor long, context long"
)
PASSAGES_SCHEMA = "doc_id long, version long, origin long, is_reference boolean, start int, words int, text binary"
MATCHES_SCHEMA = "doc_id long, version long, start int, end int"
CLEANED_TEXT_SCHEMA = (
    "text string, spans array<struct<start: int, end: int>>, words long"
)

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_KEY_FIELDS = {"doc_id": pa.int64(), "version": pa.int64()}


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_shards: int = MAX_BROADCAST_SHARDS,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` that also occurs in a document with a smaller ``doc_id``.

    Every row is returned with its other columns, plus ``removed_spans`` (zero-based word positions, end exclusive) and
    ``n_removed``, which overwrite columns of the same name. Matching uses the original input and ignores whitespace;
    repeats within a document are kept. A span is removed with its trailing whitespace, and all other text is preserved.

    Null and empty texts are unchanged. Rows with equal ids are not deduplicated against each other, and rows with a
    null id are excluded from matching. ``shard_words`` and ``broadcast_shards`` never affect the result.
    Texts are never truncated, so memory use is proportional to text length. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = documents.select(*document_key(), text_or_empty().alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    matches = _find_matches(
        _build_passages(texts, min_words), min_words, shard_words, broadcast_shards
    )
    rows = documents.select(*document_key(), pack_row()).join(
        materialize(_collect_spans_by_document(matches)), DOCUMENT_KEY_COLS, "left"
    )

    text = F.col(ROW_COL)["text"].cast("string")
    cleaned = rows.select(
        ROW_COL,
        F.arrow_udf(_remove_matched_spans, CLEANED_TEXT_SCHEMA)(
            F.when(F.col("spans").isNotNull(), text), "spans"
        ).alias("cut"),
    )
    new_cols = {
        "text": F.coalesce("cut.text", text),
        "removed_spans": "cut.spans",
        "n_removed": "cut.words",
    }
    return unpack_row(cleaned, new_cols)


def _collect_spans_by_document(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each document's segments into a ``spans`` array, whose size is bounded by the document's length."""
    return segments.groupBy(*DOCUMENT_KEY_COLS).agg(
        F.collect_list(F.struct("start", "end", *extra_cols)).alias("spans")
    )


def _build_passages(texts: DataFrame, window: int) -> DataFrame:
    """Build the reference passages and the query passages to match against them, co-located by their ``origin`` key."""
    routed = materialize(
        _route_to_first_occurrence(
            materialize(
                texts.mapInArrow(
                    partial(_extract_anchored_segments, window=window), SEGMENTS_SCHEMA
                )
            )
        )
    )
    ambiguous_spans = F.collect_list(
        F.when(~F.col("is_sure"), F.struct("start", "end"))
    ).alias("spans")
    candidate_docs = materialize(
        texts.join(
            routed.groupBy(*DOCUMENT_KEY_COLS).agg(ambiguous_spans), DOCUMENT_KEY_COLS
        )
    )
    windows = candidate_docs.filter(F.size("spans") > 0).mapInArrow(
        partial(_hash_windows, window=window), SEGMENTS_SCHEMA
    )
    segments = routed.filter("is_sure").unionByName(
        _route_to_first_occurrence(materialize(windows))
    )
    docs_with_spans = candidate_docs.drop("spans").join(
        _collect_spans_by_document(segments, "origin", "is_reference"),
        DOCUMENT_KEY_COLS,
    )
    return docs_with_spans.mapInArrow(_extract_passages, PASSAGES_SCHEMA)


def _route_to_first_occurrence(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs in several documents, keyed by its location in the earliest document."""
    source_doc_id = F.min("doc_id")
    section = F.floor(F.min_by("start", "doc_id") / SECTION_WORDS)
    anchors = segments.groupBy("anchor").agg(
        source_doc_id.alias("source"),
        F.xxhash64(source_doc_id, section).alias("origin"),
        ((F.count("*") == 2) | (F.min("context") == F.max("context"))).alias("is_sure"),
        (F.max("doc_id") > source_doc_id).alias("is_shared"),
    )
    shared_segments = salted_join(
        segments,
        materialize(anchors.filter("is_shared").drop("is_shared")),
        ["anchor"],
        "inner",
    )
    is_reference = (F.col("doc_id") == F.col("source")).alias("is_reference")
    return shared_segments.select(
        *DOCUMENT_KEY_COLS, "start", "end", "origin", is_reference, "is_sure"
    )


def _find_matches(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_shards: int
) -> DataFrame:
    """Find the maximal matches of each query passage in the shard that holds its references."""
    is_reference = F.col("is_reference")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    passages = materialize(passages)
    num_shards = max(
        math.ceil(
            passages.agg(sum_if(F.col("words"), is_reference)).first()[0] / shard_words
        ),
        1,
    )
    passages = passages.withColumn("shard", F.pmod("origin", F.lit(num_shards)))
    shard_stats = materialize(
        passages.groupBy("shard").agg(
            sum_if(F.col("words"), is_reference).alias("held"),
            sum_if(F.length("text"), is_reference).alias("bytes"),
            sum_if(F.col("words"), ~is_reference).alias("streamed"),
        )
    )
    can_broadcast = (F.col("held") <= 2 * shard_words) & (
        F.col("bytes") <= BROADCAST_BYTES_PER_WORD * shard_words
    )
    hot_shards = [
        row.shard
        for row in shard_stats.filter(can_broadcast)
        .orderBy(F.desc("streamed"), "shard")
        .take(broadcast_shards)
    ]
    is_broadcast = F.col("shard").isin(hot_shards)
    return _match_with_broadcast(passages.filter(is_broadcast), min_words).unionByName(
        _match_with_shuffle(
            attach(passages.filter(~is_broadcast), shard_stats, "shard"), min_words
        )
    )


def _match_with_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Broadcast the automata of a few size-checked shards and match their query passages without a shuffle."""
    references = passages.filter("is_reference").toArrow()
    automata = {
        shard: tuple(_build_automaton(references.filter(pc.field("shard") == shard)))
        for shard in references["shard"].unique().to_pylist()
    }
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            for shard, automaton in broadcast_automata.value.items():
                yield _match_passages(
                    SuffixAutomaton(*automaton),
                    batch.filter(pc.equal(batch["shard"], shard)),
                    min_words,
                )

    return passages.filter(~F.col("is_reference")).mapInArrow(
        match_partition, MATCHES_SCHEMA
    )


def _match_with_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    """Replicate each shard once per ``TASK_WORDS`` of query text, and salt the query passages across the replicas."""
    num_replicas = F.greatest(F.ceil(F.col("streamed") / TASK_WORDS), F.lit(1))
    query_replica = F.array(
        random_index(num_replicas, "copy", *DOCUMENT_KEY_COLS, "start")
    )
    replica_id = F.explode(
        F.when(F.col("is_reference"), F.sequence(F.lit(0), num_replicas - 1)).otherwise(
            query_replica
        )
    )

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard.filter(shard["is_reference"]))
        return pa.table(
            _match_passages(
                automaton, shard.filter(pc.invert(shard["is_reference"])), min_words
            )
        )

    salted = passages.withColumn("copy", replica_id).repartition(
        parallelism(passages.sparkSession), "shard", "copy"
    )
    return salted.groupBy("shard", "copy").applyInArrow(match_shard, MATCHES_SCHEMA)


def _values(rows: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(rows[column].to_pylist() for column in columns))


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    sorted_references = sorted(set(_values(references, "doc_id", "text")))
    return SuffixAutomaton.of(
        (doc_id, text.split()) for doc_id, text in sorted_references
    )


def _match_passages(
    automaton: SuffixAutomaton, queries: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    matches = [
        (doc_id, version, offset + start, offset + end)
        for doc_id, version, offset, text in _values(
            queries, *DOCUMENT_KEY_COLS, "start", "text"
        )
        for start, end in automaton.maximal_matches(text.split(), doc_id, min_words)
    ]
    return _batch(matches, _KEY_FIELDS | {"start": pa.int32(), "end": pa.int32()})


class _RollingHashes:
    """Polynomial rolling hashes, modulo 2**64, of arbitrary word ranges."""

    def __init__(self, words: Words) -> None:
        num_words = len(words.strings)
        self._prefix = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            hash_strings(words.strings)
            * np.cumprod(np.full(num_words, HASH_BASE, np.uint64)),
            out=self._prefix[1:],
        )
        self._unshift = np.cumprod(
            np.full(num_words, pow(HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (
            (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]
        ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_segment_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    contexts: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(np.cumsum(words.counts), starts, side="right")
    doc_offsets = words.starts[doc_indices]
    positions = {
        "start": (starts - doc_offsets).astype(np.int32),
        "end": (ends - doc_offsets).astype(np.int32),
    }
    keys = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLS}
    return pa.record_batch(keys | positions | {"anchor": anchors, "context": contexts})


def _extract_anchored_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows with the same anchor into segments, with the hash of all their words as ``context``."""
    ngram_size = math.ceil(ANCHOR_FRACTION * window)
    for batch in chunk_batches(batches, "text"):
        words = Words.of(batch["text"])
        window_starts = concat_ranges(
            words.starts, np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            continue
        hasher = _RollingHashes(words)
        ngram_hashes = hasher(
            slice(0, len(words.strings) - ngram_size + 1), slice(ngram_size, None)
        )
        anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[window_starts]
        doc_indices = words.owners[window_starts]
        is_boundary = (anchors[1:] != anchors[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        first_windows = np.flatnonzero(np.append(True, is_boundary))
        starts = window_starts[first_windows]
        ends = window_starts[np.append(is_boundary, True)] + window
        yield _build_segment_batch(
            batch, words, starts, ends, anchors[first_windows], hasher(starts, ends)
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one segment per window within each document's ``spans``, using the window's own hash as its anchor."""
    for batch in chunk_batches(batches, "text"):
        words = Words.of(batch["text"])
        span_starts, span_ends = (
            field.to_numpy().astype(np.int64)
            for field in batch["spans"].flatten().flatten()
        )
        doc_offsets = np.repeat(words.starts, batch["spans"].value_lengths().to_numpy())
        starts = np.unique(
            concat_ranges(
                doc_offsets + span_starts, span_ends - span_starts - window + 1
            )
        )
        anchors = _RollingHashes(words)(starts, starts + window)
        yield _build_segment_batch(
            batch, words, starts, starts + window, anchors, np.zeros_like(anchors)
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _iter_spans(spans: pa.ListScalar) -> Iterator[tuple]:
    return zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in spans.values.flatten()
        )
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of each document's ``spans``, merging overlapping spans with the same origin into one passage."""
    fields = {
        "origin": pa.int64(),
        "is_reference": pa.bool_(),
        "start": pa.int32(),
        "words": pa.int32(),
    }
    for batch in chunk_batches(batches, "text"):
        passages = []
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for key, text, spans in zip(
            _values(batch, *DOCUMENT_KEY_COLS), texts, batch["spans"]
        ):
            starts, ends = word_bounds(text)
            segments_by_route = defaultdict(list)
            for start, end, origin, is_reference in _iter_spans(spans):
                segments_by_route[origin, is_reference].append((start, end))
            passages += [
                (*key, *route, start, end - start, text[starts[start] : ends[end - 1]])
                for route, segments in segments_by_route.items()
                for start, end in _merge_spans(segments)
            ]
        yield _batch(passages, _KEY_FIELDS | fields | {"text": pa.binary()})


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Return each cleaned text with its merged spans and removed word count; the text is null if nothing matched."""
    results = []
    for text, spans in zip(texts.cast(pa.large_binary()), matches):
        if not spans.is_valid:
            results.append((None, [], 0))
            continue
        text = text.as_py()
        removed_spans = _merge_spans(_iter_spans(spans))
        starts = np.append(word_bounds(text)[0], len(text))
        boundaries = [0, *starts[np.ravel(removed_spans)], len(text)]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (
                cleaned_text.decode(errors="replace"),
                removed_spans,
                sum(end - start for start, end in removed_spans),
            )
        )
    return pa.array(
        results,
        pa.struct(
            {"text": pa.string(), "spans": pa.list_(_SPAN_TYPE), "words": pa.int64()}
        ),
    )
