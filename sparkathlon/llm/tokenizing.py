"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkathlon.llm.frames import text_or_empty
from sparkathlon.llm.words import Words, chunk_batches, chunks, concat_ranges
from sparkathlon.sources.folders import read_small_file

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Words are deduplicated before encoding within chunks of this many bytes.
VOCABULARY_BYTES = 2**25
ENCODE_BYTES = 2**17
_PUNCTUATION = "[.,;:!?#$%&*]"
_PROBE_TEXT = (
    "It's  a probe:\n\tof 12 words, é\u0301 -- DON'T\r\nsplit\x0bit\x0c wrongly. "
)


def tokenize_to_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``max_length`` (the last may be shorter).

    Output columns are ``doc_id``, a zero-based ``piece`` index, ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces only the end ID. Every row is treated as a
    document, including duplicates and rows with a null ID. Other columns are not read. ``tokenizer_file`` is a
    ``tokenizers`` JSON file, either local or on any file system Spark can access; executors do not need a copy.
    Texts are never truncated, so memory grows with text length. Empty input returns no rows.
    """
    spark = documents.sparkSession
    uri = (
        f"file://{os.path.abspath(tokenizer_file)}"
        if os.path.isfile(tokenizer_file)
        else tokenizer_file
    )
    broadcast_json = spark.sparkContext.broadcast(read_small_file(spark, uri).decode())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in chunk_batches(batches, "text", VOCABULARY_BYTES):
            tokenizer = tokenizer or _load_tokenizer(broadcast_json.value)
            for rows, ids, counts in _encode_texts(tokenizer, batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                    max_length,
                )

    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize, PIECES_SCHEMA)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core, so avoid oversubscribing the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs of all strings as a flat array, and the token count per string."""
    ids, counts = [np.zeros(0, "<u4")], []
    for chunk in chunks(strings, ENCODE_BYTES):
        encoded = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        counts += map(len, encoded)
    return np.concatenate(ids), np.array(counts, np.int64)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain ASCII words and insert a space before punctuation that follows a letter."""
    is_plain = pc.match_substring_regex(words, f"^[A-Za-z]+{_PUNCTUATION}*$")
    lowercased = pc.if_else(is_plain, pc.ascii_lower(words), words)
    return pc.replace_substring_regex(
        lowercased, f"([A-Za-z])({_PUNCTUATION})", r"\1 \2"
    )


def _encode_parts(
    tokenizer: Tokenizer, parts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_encode`, but a-z strings skip normalization and pre-tokenization if those leave them unchanged."""
    model_only = Tokenizer(tokenizer.model)
    probe = pa.array([string.ascii_lowercase, "a"])
    if not np.array_equal(_encode(model_only, probe)[0], _encode(tokenizer, probe)[0]):
        return _encode(tokenizer, parts)
    is_lowercase = pc.match_substring_regex(parts, "^[a-z]+$").to_numpy(
        zero_copy_only=False
    )
    results = _encode(model_only, parts.filter(is_lowercase)), _encode(
        tokenizer, parts.filter(~is_lowercase)
    )
    ids, counts = map(np.concatenate, zip(*results))
    indices = (
        np.where(
            is_lowercase,
            np.cumsum(is_lowercase),
            is_lowercase.sum() + np.cumsum(~is_lowercase),
        )
        - 1
    )
    return (
        ids[concat_ranges((np.cumsum(counts) - counts)[indices], counts[indices])],
        counts[indices],
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_encode`, but deduplicate word variants if the tokenizer is uncased and splits on punctuation."""
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return _encode(tokenizer, words)
    probe = pa.array(_PROBE_TEXT.split())
    if not np.array_equal(
        _encode(tokenizer, probe)[0], _encode(tokenizer, _normalize_words(probe))[0]
    ):
        return _encode(tokenizer, words)
    results = [
        (ids, counts)
        for _, ids, counts in _encode_texts(
            tokenizer, _normalize_words(words), _encode_parts
        )
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, encode_words: Callable = _encode_words
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, token IDs and per-text token counts for each chunk of texts.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words, so each distinct word
    is encoded only once.
    """
    if not np.array_equal(
        _encode(tokenizer, pa.array([_PROBE_TEXT]))[0],
        _encode(tokenizer, pa.array(_PROBE_TEXT.split()))[0],
    ):
        yield from ((rows, *_encode(tokenizer, texts[rows])) for rows in chunks(texts))
        return
    word_chunks = [(rows, Words.of(texts[rows])) for rows in chunks(texts)]
    encoded = pc.dictionary_encode(
        pa.chunked_array([words.strings for _, words in word_chunks])
    ).combine_chunks()
    ids, lengths = (encode_words if len(encoded.dictionary) else _encode)(
        tokenizer, encoded.dictionary
    )
    starts = np.cumsum(lengths) - lengths
    codes_by_chunk = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(words.strings) for _, words in word_chunks]),
    )
    for (rows, words), codes in zip(word_chunks, codes_by_chunk):
        token_counts = lengths[codes]
        offsets = np.append(0, np.cumsum(token_counts))
        yield rows, ids[concat_ranges(starts[codes], token_counts)], offsets[
            words.starts + words.counts
        ] - offsets[words.starts]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    doc_indices = np.repeat(np.arange(len(counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(counts[doc_indices] - piece_indices * max_length, max_length)
    offsets = (np.append(0, np.cumsum(lengths)) * ids.itemsize).astype(np.int32)
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
