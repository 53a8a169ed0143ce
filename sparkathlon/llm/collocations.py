"""Mine collocations, phrases whose words co-occur far more often than chance, using Rabin-Karp fingerprints.

Each task hashes every n-gram in a chunk of texts from a single array of polynomial prefix hashes. It compares
occurrences with the same fingerprint word by word and emits one row per matching group: the fingerprint, the count, a
pointer to one occurrence, and an independent checksum of the words. The shuffle sums counts by fingerprint and checksum
and keeps one pointer. Only pointers to frequent phrases are resolved against the texts, so rare phrases are never built
as strings. Two phrases are conflated only if both hashes collide, which has probability 2**-112.

Pointers account for most of a row's size, and nearly all n-grams are rare. Since a phrase cannot be more frequent than
any of its bigrams, a first pass shuffles bigram fingerprints without pointers to build a bitmap filter. Rows are
emitted only for n-grams whose bigrams all pass that filter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkathlon.llm.frames import (
    BROADCAST_BYTES,
    DOCUMENT_KEY_COLS,
    attach,
    broadcast_object,
    materialize,
    text_or_empty,
)
from sparkathlon.llm.subwords import bytes_of, strings_of
from sparkathlon.llm.words import chunk_batches, hash_strings
from sparkathlon.operators.joins import get_broadcast_limit
from sparkathlon.runtime import parallelism

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"
# Whitespace separates words, and phrases never span a delimiter.
WHITESPACE_BYTES = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Must be odd to have an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)
FINGERPRINT_BITS = 48
CHUNK_BYTES = 2**23
# A task aggregates and flushes its buffered bigram fingerprints once it has this many.
MAX_BUFFERED_FINGERPRINTS = 2**22
FILTER_BYTES_PER_FINGERPRINT = 32

_BATCH_ROWS = 2**16
_OCCURRENCES_SCHEMA = "fingerprint long, checksum long, count long, doc_id long, version long, start int, size int"


def mine_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP_PHRASES,
    covered_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Each row has ``lang``, a 1-based ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its left and
    right parts, the language's word count ``n``, and ``score`` = floor(1000 a n / (l r)), computed exactly. The parts
    come from the lowest-scoring split, the earliest on ties; ``cut`` is the number of words before it. A phrase is
    dropped if a longer frequent phrase contains it and has at least ``covered_percent`` of its count. Phrases are
    ranked by score, then count, then byte order. See :func:`frequent_phrases` for tokenization and null handling.
    """
    phrases = frequent_phrases(documents, min_count, max_words)
    words = F.split("phrase", " ")
    candidates = phrases.filter("words > 1").withColumnRenamed("count", "a")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # If a longer phrase covers a phrase, so does every intermediate one, so checking one-word extensions is enough.
    subphrase = F.explode(
        F.array(*(slice_phrase(start, F.col("words") - 1) for start in (1, 2)))
    ).alias("phrase")
    cover_counts = (
        candidates.filter("words > 2")
        .select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
        .max("a")
    )
    uncovered = candidates.join(
        cover_counts.toDF("lang", "phrase", "cover").hint("merge"),
        ["lang", "phrase"],
        "left",
    )
    uncovered = materialize(
        uncovered.filter(
            F.isnull("cover") | (100 * F.col("cover") < covered_percent * F.col("a"))
        )
    )

    split_pos = F.col("cut")
    splits = uncovered.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    splits = splits.withColumns(
        {
            "left": slice_phrase(1, split_pos),
            "right": slice_phrase(split_pos + 1, F.col("words") - split_pos),
        }
    )
    for side, count_col in (("left", "l"), ("right", "r")):
        part_counts = phrases.filter(F.col("words") < max_words).selectExpr(
            "lang", f"phrase AS `{side}`", f"count AS {count_col}"
        )
        splits = attach(splits, part_counts, ["lang", side], "inner")
    splits = attach(
        splits,
        phrases.filter("words = 0").selectExpr("lang", "count AS n"),
        "lang",
        "inner",
    )
    a, n, left, right = (F.col(name).cast("decimal(38, 0)") for name in "anlr")
    scored_splits = splits.withColumn(
        "score", F.call_function("div", 1000 * a * n, left * right)
    )
    min_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    scored_phrases = (
        scored_splits.groupBy("lang", "phrase", "a", "n")
        .agg(min_split)
        .select("lang", "phrase", "a", "n", "weakest.*")
    )

    def select_top_k(df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    # One language may contain most of the phrases, so rank within hash buckets first to avoid skew.
    ranked = select_top_k(
        select_top_k(
            scored_phrases,
            F.pmod(F.xxhash64("phrase"), parallelism(documents.sparkSession)),
        )
    )
    return ranked.select(
        "lang",
        F.col("rank").cast("long"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        split_pos.cast("long"),
    )


def frequent_phrases(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of up to ``max_words`` ``words`` with an exact ``count`` >= ``min_count``.

    ASCII letters are lowercased. Words are separated by spaces and tabs, and phrases end at ``.,;:!?`` and line breaks.
    Overlapping occurrences are all counted. The empty phrase occurs once per word, so its count is the language's total
    word count. Lowering ``fingerprint_bits`` gives the same result with more collisions to resolve.

    A null ``text`` is treated as empty and a null ``lang`` as ``und``. Every row is counted, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored. A task uses about 20 bytes of memory per byte of its longest
    text. Empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    version = F.xxhash64(lang, text_or_empty()).alias("version")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        version,
        lang.alias("lang"),
        text_or_empty().alias("text"),
    )
    bigram_filter = _BitmapFilter.of(
        _find_frequent_bigrams(texts, min_count, fingerprint_bits)
    )
    pointers = materialize(
        _find_frequent_phrases(
            texts, max_words, bigram_filter, min_count, fingerprint_bits
        )
    )
    word_count = F.when(
        F.col("phrase") != "", F.size(F.split("phrase", " "))
    ).otherwise(0)
    return materialize(
        _resolve_phrases(pointers, texts).select(
            "lang", "phrase", word_count.alias("words"), "count"
        )
    )


def _find_frequent_bigrams(
    texts: DataFrame, min_count: int, fingerprint_bits: int
) -> DataFrame:
    """Return the frequent bigram fingerprints, using a single scan."""

    def flush(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counts = pa.table(
            np.unique_counts(np.concatenate(buffer)), ["fingerprint", "count"]
        )
        buffer.clear()
        yield from counts.to_batches(_BATCH_ROWS)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in chunk_batches(batches, "text"):
            words = _HashedWords(batch, fingerprint_bits)
            buffer.append(words.fingerprints(np.flatnonzero(words.joints()), 2))
            if sum(map(len, buffer)) >= MAX_BUFFERED_FINGERPRINTS:
                yield from flush(buffer)
        yield from flush(buffer) if buffer else ()

    # Tasks have already pre-aggregated their counts, so repartition first to avoid a redundant map-side aggregation.
    partial_counts = (
        texts.select("lang", "text")
        .mapInArrow(count_bigrams, "fingerprint long, count long")
        .repartition("fingerprint")
    )
    totals = partial_counts.groupBy("fingerprint").agg(F.sum("count").alias("total"))
    return materialize(totals.filter(F.col("total") >= min_count).drop("total"))


def _find_frequent_phrases(
    texts: DataFrame,
    max_words: int,
    pairs: _BitmapFilter,
    min_count: int,
    fingerprint_bits: int,
) -> DataFrame:
    """Return each frequent phrase's ``count`` and a pointer to one of its occurrences, using a single scan."""
    broadcast_filter = broadcast_object(texts.sparkSession, pairs)

    def count_chunk_ngrams(words: _HashedWords) -> Iterator[pa.RecordBatch]:
        bigram_mask = words.joints(broadcast_filter.value)
        for length in range(max_words + 1):
            yield words.occurrences(_starts(bigram_mask, length), length)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            yield from count_chunk_ngrams(_HashedWords(batch, fingerprint_bits))

    # Any occurrence works. first() takes every column from the same row and, unlike a struct aggregate, needs no sort.
    pointer_cols = (
        F.first(name).alias(name) for name in (*DOCUMENT_KEY_COLS, "start", "size")
    )
    partial_counts = texts.mapInArrow(count_ngrams, _OCCURRENCES_SCHEMA).repartition(
        "fingerprint"
    )
    totals = partial_counts.groupBy("fingerprint", "checksum").agg(
        F.sum("count").alias("count"), *pointer_cols
    )
    return totals.filter(F.col("count") >= min_count).drop("fingerprint", "checksum")


def _resolve_phrases(pointers: DataFrame, texts: DataFrame) -> DataFrame:
    """Resolve each pointer to its ``lang`` and ``phrase``, keeping its ``count``."""
    join_key = F.struct(*DOCUMENT_KEY_COLS).alias("key")
    spans = pointers.groupBy(join_key).agg(
        F.collect_list(F.struct("start", "size", "count")).alias("spans")
    )
    sources = texts.select(join_key, "lang", F.col("text").cast("binary")).join(
        spans.hint("merge"), "key"
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    sources = sources.withColumn("copy_no", row_num).filter("copy_no = 1")

    def extract_phrase(span: Column) -> Column:
        raw_text = F.substring("text", span["start"] + 1, span["size"]).cast("string")
        lowercased = F.translate(
            raw_text, string.ascii_uppercase, string.ascii_lowercase
        )
        phrase = F.regexp_replace(lowercased, f"[{WHITESPACE_BYTES.decode()}]+", " ")
        return F.struct(phrase.alias("phrase"), span["count"].alias("count"))

    return sources.select("lang", F.inline(F.transform("spans", extract_phrase)))


@dataclass(frozen=True)
class _BitmapFilter:
    """A size-bounded filter of frequent fingerprints: no false negatives, few false positives until it saturates."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, frequent_df: DataFrame) -> _BitmapFilter:
        size_bytes = min(
            frequent_df.count() * FILTER_BYTES_PER_FINGERPRINT,
            get_broadcast_limit(frequent_df),
            BROADCAST_BYTES,
        )
        bitmap = np.zeros(2 ** max(size_bytes.bit_length() - 4, 0), np.int64)
        cell_index = (
            F.shiftright("fingerprint", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
        )
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.col("fingerprint").bitwiseAND(63).cast("int"),
        )
        nonzero_cells = (
            frequent_df.groupBy(cell_index)
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(bitmap)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[fingerprints >> 6 & len(self.bitmap) - 1] >> (fingerprints & 63)
            & 1
            == 1
        )


def _starts(bigram_mask: np.ndarray, length: int) -> np.ndarray:
    """Return the start indices of the n-grams of ``length`` words whose bigrams are all set in ``bigram_mask``."""
    start_indices = np.arange(len(bigram_mask))
    for offset in range(length - 1):
        start_indices = start_indices[bigram_mask[offset:][start_indices]]
    return start_indices


class _HashedWords:
    """A chunk of texts tokenized into a flat sequence of words, with polynomial prefix hashes."""

    def __init__(self, batch: pa.RecordBatch, fingerprint_bits: int) -> None:
        self._batch = batch
        self._dropped_bits = 64 - fingerprint_bits
        data, self._text_starts = bytes_of(pc.ascii_lower(batch["text"]))
        in_word = np.isin(
            np.arange(256), list(WHITESPACE_BYTES + PHRASE_DELIMITERS), invert=True
        )[data]
        word_bounds = np.flatnonzero(
            np.diff(in_word, prepend=False, append=False)
        ).astype(np.int32)
        # Split at text boundaries so that the last word of one text does not merge with the first word of the next.
        text_bounds = np.unique(
            self._text_starts[(self._text_starts > 0) & (self._text_starts < len(data))]
        )
        text_bounds = np.repeat(
            text_bounds[in_word[text_bounds - 1] & in_word[text_bounds]], 2
        )
        word_bounds = np.insert(
            word_bounds, np.searchsorted(word_bounds, text_bounds), text_bounds
        )
        self._starts = word_bounds[::2].copy()
        self._ends = word_bounds[1::2].copy()

        delimiter_offsets = np.flatnonzero(
            np.isin(np.arange(256), list(PHRASE_DELIMITERS))[data]
        ).astype(np.int32)
        first_words = np.searchsorted(self._starts, self._text_starts)
        self._opens_piece = np.zeros(len(self._starts) + 1, bool)
        self._opens_piece[np.searchsorted(self._starts, delimiter_offsets)] = (
            self._opens_piece[first_words]
        ) = True

        word_offsets = np.append(0, np.cumsum(self._ends - self._starts))
        words = pc.dictionary_encode(
            strings_of(data[in_word], word_offsets, pa.binary())
        )
        languages = pc.dictionary_encode(batch["lang"])
        self._vocabulary = words.dictionary
        self._codes = words.indices.to_numpy()
        self._languages = np.repeat(languages.indices.to_numpy(), np.diff(first_words))
        self._language_hashes = hash_strings(languages.dictionary) * np.uint64(
            INVERSE_BASE
        )
        terms = hash_strings(words.dictionary)[self._codes] * self._powers(BASE)
        self._prefixes = np.append(np.uint64(0), np.cumsum(terms))
        self._inverse_powers = self._powers(INVERSE_BASE)

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._codes), base, np.uint64))

    def fingerprints(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each start index, treating the language as a leading word."""
        hashes = (
            self._prefixes[length:][start_indices] - self._prefixes[start_indices]
        ) * self._inverse_powers[start_indices]
        return (hashes + self._language_hashes[self._languages[start_indices]]).view(
            np.int64
        ) >> self._dropped_bits

    @cached_property
    def _word_checksums(self) -> np.ndarray:
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                self._vocabulary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )

    def _checksums(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash n-grams like :meth:`fingerprints`, but with a different word hash and non-polynomial mixing."""
        checksums = self._language_hashes[self._languages[start_indices]]
        for offset in range(length):
            checksums = (checksums ^ checksums >> 29) * np.uint64(BASE)
            checksums ^= self._word_checksums[self._codes[offset:][start_indices]]
        return checksums.view(np.int64)

    def joints(self, pairs: _BitmapFilter | None = None) -> np.ndarray:
        """Return a mask of the words that start a bigram spanning no delimiter and passing ``pairs``, if given."""
        bigram_mask = ~self._opens_piece[1:]
        if pairs:
            start_indices = np.flatnonzero(bigram_mask)
            bigram_mask[start_indices] = pairs.passes(
                self.fingerprints(start_indices, 2)
            )
        return bigram_mask

    def occurrences(self, start_indices: np.ndarray, length: int) -> pa.RecordBatch:
        """Sort n-grams by fingerprint and return one row per run of identical n-grams, compared word by word."""
        fingerprints = self.fingerprints(start_indices, length)
        start_indices = start_indices[np.argsort(fingerprints)]
        is_run_start = np.diff(self._languages[start_indices], prepend=-1) != 0
        for offset in range(length):
            is_run_start |= (
                np.diff(self._codes[offset:][start_indices], prepend=-1) != 0
            )
        run_starts = np.flatnonzero(is_run_start)
        # Emit rows in text order so that pointers into the same document are adjacent and compress well.
        counts = np.zeros(len(self._codes), np.int64)
        counts[start_indices[run_starts]] = np.diff(
            run_starts, append=len(start_indices)
        )
        representatives = np.flatnonzero(counts)
        byte_starts = self._starts[representatives]
        doc_indices = np.searchsorted(self._text_starts, byte_starts, side="right") - 1
        columns = {
            "fingerprint": self.fingerprints(representatives, length),
            "checksum": self._checksums(representatives, length),
        }
        columns |= {"count": counts[representatives]} | {
            name: self._batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLS
        }
        byte_ends = self._ends[representatives + length - 1] if length else byte_starts
        return pa.record_batch(
            columns
            | {
                "start": byte_starts - self._text_starts[doc_indices],
                "size": byte_ends - byte_starts,
            }
        )
