"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Two tokens are *linked* if their byte ranges overlap. A *group* is a connected component of the link graph, i.e. the
span between two consecutive token boundaries shared by both tokenizers. Groups are found by pointer jumping
(Wyllie, 1979): each token points to the overlapping token that extends farthest right, and pointer doubling resolves
every token to its group's terminal token in a logarithmic number of vectorized steps.

Groups never cross a boundary that both tokenizers enforce, so each task aligns each distinct text unit only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.llm.frames import (
    BROADCAST_BYTES,
    DOCUMENT_KEY_COLS,
    attach,
    document_key,
    materialize,
    text_or_empty,
)
from sparkathlon.llm.subwords import (
    ID_BYTES,
    Subwords,
    UnitMemo,
    bytes_of,
    joined,
    share_tokenizer,
    sums_between,
)
from sparkathlon.llm.words import concat_ranges
from sparkathlon.operators.joins import get_broadcast_limit

METRIC_COLS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Delimiters that follow an ID in the serialized groups: within a side, between the two sides, and between groups.
GROUP_DELIMITERS = ",|;"
# An ID pair is packed into one integer, with the second tokenizer's ID in this many low bits.
ID_BITS = 32
PAIR_BYTES = 17


def align_tokenizers(
    documents: DataFrame, first_file: str, second_file: str
) -> DataFrame:
    """Align two tokenizations of each ``text``, returning ``doc_id``, ``groups`` and link frequency metrics.

    Each file is a byte-level ``tokenizers`` JSON file or a SentencePiece model. Both encode the full text with a
    prefix space, add no special tokens, and treat special token strings as plain text. ``groups`` has the format
    ``a1,a2|b1;a3|b2,b3``, with IDs from the first (a) and second (b) tokenizer; :func:`parse_group_ids` parses it into
    arrays. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the tokens, groups and links. ``count_sum`` sums the
    corpus-wide counts of the links' ID pairs, and ``n_best`` counts the links whose pair is the most frequent for its
    b ID, including ties.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers gets zero metrics and an
    empty ``groups``. Every row is counted and returned, including duplicates and rows with a null ID. Other columns
    are not read. Task memory is about 100 bytes per byte of the longest text. Empty input returns no rows.
    """
    tokenizers = _broadcast_tokenizers(documents, first_file, second_file)
    counts_df = _count_pairs(documents, tokenizers)
    # Broadcast the frequent pairs for map-side lookup. Only links whose pairs don't fit in the broadcast are shuffled.
    max_pairs = min(get_broadcast_limit(counts_df), BROADCAST_BYTES) // PAIR_BYTES
    min_count = _find_count_threshold(counts_df, max_pairs)
    frequent_pairs = (
        counts_df.filter(F.col("count") >= min_count)
        .toArrow()
        .sort_by("pair")
        .combine_chunks()
    )
    broadcast_pairs = documents.sparkSession.sparkContext.broadcast(frequent_pairs)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(tokenizers, broadcast_pairs.value)
        for batch in batches:
            yield from aligner.documents(batch)

    metrics_ddl = ", ".join(f"{name} long" for name in METRIC_COLS)
    schema = (
        f"doc_id long, version long, {metrics_ddl}, groups string, rare array<long>"
    )
    aligned_df = documents.select(
        *document_key(), _text_with_prefix_space()
    ).mapInArrow(align_partition, schema)
    if min_count > 1:
        aligned_df = _add_rare_pair_scores(
            materialize(aligned_df), counts_df.filter(F.col("count") < min_count)
        )
    return aligned_df.select("doc_id", *METRIC_COLS, "groups")


def count_token_links(
    documents: DataFrame, first_file: str, second_file: str
) -> DataFrame:
    """Build the vocabulary mapping table, with columns ``a_id``, ``b_id``, ``count`` and ``is_best``.

    Texts are handled as in :func:`align_tokenizers`.
    """
    tokenizers = _broadcast_tokenizers(documents, first_file, second_file)
    id_cols = F.shiftright("pair", ID_BITS).alias("a_id"), (
        F.col("pair") % 2**ID_BITS
    ).alias("b_id")
    return _count_pairs(documents, tokenizers).select(*id_cols, "count", "is_best")


def parse_group_ids(groups: ColumnOrName) -> Column:
    """Parse a document's serialized groups into an array of structs with ID arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(*map(Column.alias, ids, "ab"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group label of each token in two tokenizations, given their ascending end offsets.

    A token's successor is its farthest overlapping token: the first one on the other side that ends no earlier. Two
    tokens with the same end offset would form a cycle, so the first side's token is terminal and points to itself.
    """
    a_indices = np.arange(len(a_ends))
    a_to_b = np.searchsorted(b_ends, a_ends)
    is_terminal = b_ends[a_to_b] == a_ends
    successors = np.concatenate(
        [
            np.where(is_terminal, a_indices, len(a_indices) + a_to_b),
            np.searchsorted(a_ends, b_ends),
        ]
    )
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    labels = (np.cumsum(is_terminal) - 1)[successors]
    return labels[: len(a_indices)], labels[len(a_indices) :]


def _broadcast_tokenizers(
    documents: DataFrame, *files: str
) -> list[Broadcast[Subwords]]:
    return [
        share_tokenizer(documents.sparkSession, file, special_as_text=True)
        for file in files
    ]


def _text_with_prefix_space() -> Column:
    return (
        F.when(text_or_empty() != "", F.concat(F.lit(" "), text_or_empty()))
        .otherwise("")
        .alias("text")
    )


def _count_pairs(
    documents: DataFrame, tokenizers: list[Broadcast[Subwords]]
) -> DataFrame:
    """Count each linked ID ``pair``, flagging the most frequent pairs for each b ID with ``is_best``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(tokenizers)
        for batch in batches:
            yield from aligner.pair_counts(batch["text"])

    partial_df = documents.select(_text_with_prefix_space()).mapInArrow(
        count_partition, "pair long, count long"
    )
    counts_df = materialize(
        partial_df.groupBy("pair").agg(F.sum("count").alias("count"))
    )
    counts_df = counts_df.withColumn("b_id", F.col("pair") % 2**ID_BITS)
    max_counts_df = materialize(
        counts_df.groupBy("b_id").agg(F.max("count").alias("highest"))
    )
    is_best = (F.col("count") == F.col("highest")).alias("is_best")
    return materialize(
        attach(counts_df, max_counts_df, "b_id").select("pair", "count", is_best)
    )


def _find_count_threshold(counts_df: DataFrame, capacity: int) -> int:
    """Return the smallest power of two such that at most ``capacity`` pairs have a count at or above it."""
    histogram = (
        counts_df.groupBy((F.length(F.bin("count")) - 1).alias("band"))
        .agg(F.count("*"))
        .collect()
    )
    for exponent, num_pairs in sorted(histogram, reverse=True):
        if (capacity := capacity - num_pairs) < 0:
            return 2 ** (exponent + 1)
    return 1


def _add_rare_pair_scores(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Update the scores with the ``rare`` links, whose pairs were left out of the broadcast."""
    deduped_df = (
        aligned_df.filter(F.size("rare") > 0)
        .select(*DOCUMENT_KEY_COLS, "rare")
        .dropDuplicates(DOCUMENT_KEY_COLS)
    )
    links_df = materialize(
        deduped_df.select(*DOCUMENT_KEY_COLS, F.explode("rare").alias("pair"))
    )
    agg_exprs = F.count_if("is_best").alias("rare_best"), F.sum("count").alias(
        "rare_sum"
    )
    scores_df = (
        attach(links_df, counts_df, "pair", "inner")
        .groupBy(F.struct(*DOCUMENT_KEY_COLS).alias("key"))
        .agg(*agg_exprs)
    )
    joined_df = aligned_df.withColumn("key", F.struct(*DOCUMENT_KEY_COLS)).join(
        scores_df.hint("merge"), "key", "left"
    )
    rare_cols = {"n_best": "rare_best", "count_sum": "rare_sum"}
    return joined_df.withColumns(
        {
            name: F.col(name) + F.zeroifnull(rare_col)
            for name, rare_col in rare_cols.items()
        }
    )


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's output for a batch of text units: token ``ids``, per-unit offsets (``bounds``) and token bytes."""

    ids: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, tokenizer: Subwords, units: pa.Array) -> _Tokens:
        data, byte_offsets = bytes_of(tokenizer.encode(units))
        ids = data.view("<u4").astype(np.int64)
        return cls(ids, byte_offsets // ID_BYTES, tokenizer.spellings.take(ids))

    def spell(self, units: pa.Array) -> np.ndarray:
        return pc.equal(
            joined(self.spellings, self.bounds), units.cast(pa.binary())
        ).to_numpy(zero_copy_only=False)

    def only(self, unit_mask: np.ndarray) -> _Tokens:
        counts = np.diff(self.bounds)
        token_mask = np.repeat(unit_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            np.append(0, np.cumsum(counts * unit_mask)),
            self.spellings.filter(token_mask),
        )

    @cached_property
    def ends(self) -> np.ndarray:
        return np.cumsum(pc.binary_length(self.spellings).to_numpy())


class _Aligner:
    """Per-task alignment state: both tokenizers, the broadcast pair counts, and a cache of aligned units."""

    def __init__(
        self,
        tokenizers: list[Broadcast[Subwords]],
        frequent_pairs: pa.Table | None = None,
    ) -> None:
        self._tokenizers = first, second = [tokenizer.value for tokenizer in tokenizers]
        self._known = frequent_pairs
        self._memo = UnitMemo(first.parted & second.parted, self._describe)

    @cached_property
    def _marked_ids(self) -> pa.Array:
        ids = range(max(len(tokenizer.spellings) for tokenizer in self._tokenizers))
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in ids
                for delimiter in GROUP_DELIMITERS
            ]
        )

    def _describe(self, units: pa.Array) -> pa.RecordBatch:
        """Compute each unit's round-trip failure flag and linked ID pairs.

        If pair counts are available, also compute its groups and metrics, and list only the rare pairs.
        """
        a, b = (_Tokens.of(tokenizer, units) for tokenizer in self._tokenizers)
        is_lossless = a.spell(units) & b.spell(units)
        a, b = a.only(is_lossless), b.only(is_lossless)
        # The span between two adjacent token boundaries falls within exactly one token on each side.
        boundaries = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")
        boundaries = boundaries[np.diff(boundaries, prepend=0) > 0]
        a_indices = np.searchsorted(a.ends, boundaries)
        pairs = a.ids[a_indices] << ID_BITS | b.ids[np.searchsorted(b.ends, boundaries)]
        offsets = np.searchsorted(a_indices, a.bounds)
        error_flags = {"faults": (~is_lossless).astype(np.int8)}
        if self._known is None:
            return pa.record_batch(
                error_flags | {"pairs": _to_list_array(pairs, offsets)}
            )
        return pa.record_batch(
            error_flags | self._groups(a, b) | self._scores(pairs, offsets)
        )

    def _groups(self, a: _Tokens, b: _Tokens) -> dict:
        a_labels, b_labels = label_groups(a.ends, b.ends)
        is_last_a, is_last_b = (
            np.diff(labels, append=-1) != 0 for labels in (a_labels, b_labels)
        )
        codes = np.concatenate(
            [
                len(GROUP_DELIMITERS) * a.ids + is_last_a,
                len(GROUP_DELIMITERS) * b.ids + 2 * is_last_b,
            ]
        )
        ordered_codes = codes[
            np.argsort(np.concatenate([a_labels, b_labels]), kind="stable")
        ]
        groups = joined(self._marked_ids.take(ordered_codes), a.bounds + b.bounds)
        counts = {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": sums_between(is_last_a, a.bounds),
        }
        return counts | {"groups": groups}

    def _scores(self, pairs: np.ndarray, offsets: np.ndarray) -> dict:
        frequent_pairs = self._known["pair"].to_numpy()
        encoded = pc.dictionary_encode(pairs)
        start, end = (
            np.searchsorted(frequent_pairs, encoded.dictionary, side)
            for side in ("left", "right")
        )
        matches = self._known.take(pa.array(start, mask=start == end)).take(
            encoded.indices
        )
        counts = matches["count"].fill_null(0).to_numpy()
        return {
            "n_links": np.diff(offsets),
            "n_best": sums_between(
                matches["is_best"].fill_null(False).to_numpy(), offsets
            ),
            "count_sum": sums_between(counts, offsets),
            "pairs": _to_list_array(
                pairs[counts == 0], np.append(0, np.cumsum(counts == 0))[offsets]
            ),
        }

    def _spelled_units(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Like :meth:`UnitMemo.read`, but drop all units of a text if any of them fails to round-trip."""
        for rows, units, offsets in self._memo.read(texts):
            is_valid = (
                sums_between(self._memo.described["faults"].to_numpy()[units], offsets)
                == 0
            )
            counts = np.diff(offsets)
            yield rows, units[np.repeat(is_valid, counts)], np.append(
                0, np.cumsum(counts * is_valid)
            )

    def _pairs_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the units' cached pairs as a flat array, and the number of pairs per unit."""
        pairs = self._memo.described["pairs"]
        offsets = pairs.offsets.to_numpy()
        sizes = np.diff(offsets)[units]
        nonempty = np.flatnonzero(sizes)
        return (
            pairs.values.to_numpy()[
                concat_ranges(offsets[units[nonempty]], sizes[nonempty])
            ],
            sizes,
        )

    def pair_counts(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield partial link counts per ID pair for each chunk of texts."""
        for _, units, _ in self._spelled_units(texts):
            unit_counts = np.bincount(units)
            distinct_units = np.flatnonzero(unit_counts)
            pairs, sizes = self._pairs_of(distinct_units)
            links = pa.table(
                {"pair": pairs, "count": np.repeat(unit_counts[distinct_units], sizes)}
            )
            totals = links.group_by("pair", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from totals.rename_columns(["pair", "count"]).to_batches()

    def documents(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the aligned rows, with the pairs of links that still need scoring in ``rare``."""
        for rows, units, offsets in self._spelled_units(batch["text"]):
            cached = self._memo.described
            columns = {name: batch[name][rows] for name in DOCUMENT_KEY_COLS}
            columns |= {
                name: sums_between(cached[name].to_numpy()[units], offsets)
                for name in METRIC_COLS
            }
            columns["groups"] = pc.ascii_rtrim(
                joined(cached["groups"].take(units), offsets), GROUP_DELIMITERS[-1]
            )
            rare_pairs, sizes = self._pairs_of(units)
            yield pa.record_batch(
                columns
                | {
                    "rare": _to_list_array(
                        rare_pairs, np.append(0, np.cumsum(sizes))[offsets]
                    )
                }
            )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
