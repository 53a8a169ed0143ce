"""Near-duplicate detection with SimHash and an exact Hamming search based on the generalised pigeonhole principle.

Only distinct fingerprints are searched, so a group of exact duplicates costs one row. Fingerprints are bucketed by each
bit partition, and oversized buckets are split into tiles. Each tile probes the buckets within the partition's threshold.
Verification compares two tiles at a time and emits a spanning forest of the matching pairs rather than every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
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
from sparkathlon.llm.pigeonhole import FINGERPRINT_BITS, BitPartition, plan_search
from sparkathlon.llm.words import chunks, hash_spans, concat_ranges, word_bounds
from sparkathlon.operators.components import connected_components, find_local_components
from sparkathlon.operators.joins import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 256
MAX_COMPARISONS_PER_CHUNK = 2**20


def simhash(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if it is set in over half of the word shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is a
    single shingle; a null text or one without words has fingerprint 0.
    """

    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in chunks(texts)
                ]
            )
        )

    return F.arrow_udf(fingerprint, "long")(text_or_empty(text_col))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = [text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()]
    word_counts = np.array([len(doc_words) for doc_words in words])
    joined = b" ".join(map(b" ".join, words))
    starts, ends = word_bounds(joined)

    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    hashes = hash_spans(
        joined,
        starts[shingle_starts],
        ends[shingle_starts + np.repeat(shingle_sizes, shingle_counts) - 1],
    )

    # Building a 256-bin histogram of each hash byte per text is much cheaper than summing 64 bits per shingle.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, its :func:`simhash` as ``fingerprint``, and its ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched normally. Duplicate
    rows are preserved. Rows with a null id are matched too, and a component of only such rows has a null id. Other
    columns are not read.
    Texts are never truncated, so memory use is proportional to text length. Empty input returns no rows.
    """
    members = materialize(_with_component_roots(documents, shingle_words, max_distance))
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members, component_ids, ["root"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_near_duplicate_groups` group: the one with the smallest id.

    A row with a null id is kept only if its group has no non-null id. Ties on id are broken by a hash.
    """
    canonical_key = F.min_by(
        F.struct(*DOCUMENT_KEY_COLS), F.struct(F.isnull("doc_id"), *DOCUMENT_KEY_COLS)
    ).alias("key")
    keys_to_keep = (
        _with_component_roots(documents, shingle_words, max_distance)
        .groupBy("root")
        .agg(canonical_key)
        .hint("merge")
    )
    rows = documents.select(F.struct(*document_key()).alias("key"), pack_row())
    # Spark also applies the window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col(ROW_COL).cast("string")))
    )
    return unpack_row(
        rows.withColumn("place", row_num)
        .filter("place = 1")
        .join(keys_to_keep, "key", "left_semi"),
        {},
    )


def _with_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``root``, the smallest fingerprint in its connected component."""
    fingerprinted = materialize(
        documents.select(
            *document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    edges = find_hamming_edges(
        materialize(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    with_roots = salted_join(
        fingerprinted,
        connected_components(edges).toDF("fingerprint", "root"),
        ["fingerprint"],
        "left",
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    plan: list[BitPartition] | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``left_node``, ``right_node``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    plan = plan or plan_search(fingerprints, max_distance)
    bucket_cols = ["part", "key"]
    bucket_keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(part.mask).cast("long"))
            for part in plan
        )
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(bucket_keys).alias(*bucket_cols)
    )
    large_buckets = materialize(
        entries.groupBy(*bucket_cols)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    tile_count = F.coalesce("tiles", F.lit(1))
    tiles = materialize(
        attach(entries, large_buckets, bucket_cols)
        .groupBy(
            *bucket_cols, random_index(tile_count, "tile", "fingerprint").alias("tile")
        )
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )

    # Probing is symmetric, so each pair of tiles is probed only from the one that sorts first.
    key, probe_key = F.col("key"), F.col("own_key")
    flip_masks = constant([part.flips for part in plan], "array<array<bigint>>")[
        F.col("part")
    ]
    probe_tiles = tiles.toDF("part", *(f"own_{name}" for name in tiles.columns[1:]))
    probes = probe_tiles.withColumn("flip", F.explode(flip_masks)).withColumn(
        "key", probe_key.bitwiseXOR(F.col("flip"))
    )
    has_multiple_members = (F.size("own_members") > 1) | (tile_count > 1)
    probes = attach(probes.filter(probe_key <= key), large_buckets, bucket_cols).filter(
        (probe_key < key) | has_multiple_members
    )
    first_tile = F.when(probe_key == key, F.col("own_tile")).otherwise(0)
    probes = probes.withColumn(
        "tile", F.explode(F.sequence(first_tile, tile_count - 1))
    )

    # Bits that are always set in one tile and never in the other give a lower bound on every pair's Hamming distance.
    probe_only_bits = F.col("own_in_all").bitwiseAND(F.bitwise_not("in_any"))
    target_only_bits = F.col("in_all").bitwiseAND(F.bitwise_not("own_in_any"))
    is_candidate = (
        F.bit_count(probe_only_bits.bitwiseOR(target_only_bits)) <= max_distance
    )
    candidates = probes.join(tiles.hint("merge"), [*bucket_cols, "tile"]).filter(
        is_candidate
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return candidates.select("own_members", "members").mapInArrow(
        verify, "left_node long, right_node long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each tile pair and yield, per batch, a spanning forest of the pairs within ``max_distance``."""
    for batch in batches:
        left, right = (
            column.flatten().to_numpy().view(np.uint64) for column in batch.columns
        )
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        pair_counts = np.repeat(right_sizes, left_sizes)
        right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(pair_counts) // MAX_COMPARISONS_PER_CHUNK, prepend=-1)
        )
        forest = np.zeros((2, 0), np.int64)
        for start, stop in pairwise([*chunk_starts, len(left)]):
            counts = pair_counts[start:stop]
            pairs = np.stack(
                [
                    np.repeat(left[start:stop], counts),
                    right[concat_ranges(right_offsets[start:stop], counts)],
                ]
            )
            edges = pairs[
                :, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance
            ].view(np.int64)
            forest = find_local_components(np.hstack([forest, edges]))
        forest = forest[:, forest[0] != forest[1]]
        yield pa.record_batch({"left_node": forest[0], "right_node": forest[1]})
