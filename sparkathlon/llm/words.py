"""Spark and NumPy utilities for splitting text into words on ASCII whitespace and hashing them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42
CHUNK_BYTES = 2**21


def split_words(text: ColumnOrName) -> Column:
    """Split a text column into words without normalizing them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each to limit task memory. Texts must be non-null and are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into :func:`chunks` based on the size of a text column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in chunks(batch[column], chunk_bytes))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span."""
    spans = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(HASH_SEED)), np.uint64, len(starts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string, hashing each distinct value only once."""
    encoded = pc.dictionary_encode(strings)
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct, repeat(HASH_SEED)),
        np.uint64,
        len(distinct),
    )
    return hashes[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as a flat array, with the word count per text."""

    strings: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
