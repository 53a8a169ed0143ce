"""Language-agnostic, document-level text features for the quality classifier, each scaled to [0, 1]."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkathlon.llm.words import Words, chunks, hash_strings
from sparkathlon.operators.batches import to_arrow

# ASCII character classes. All other bytes are treated as letters.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()-",
    "symbols": "#$%&*+=@^_`~",
    "markup": "<>[]{}/\\",
    "bars": "|",
    "controls": "".join(chr(code) for code in range(32) if not 9 <= code <= 13),
}
FEATURES = (
    *CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "huge_words",
    "doubled_words",
    "repeated_pairs",
    "repeated_phrases",
    "lines_per_word",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25
PHRASE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_features(texts: pa.Array) -> pa.Array:
    """Compute one feature vector per text, in ``FEATURES`` order. Texts must be non-null."""
    return to_arrow(
        np.concatenate(
            [_compute_features(texts[chunk]) for chunk in chunks(texts)]
        ).astype(np.float32)
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    text_indices = words.owners
    hashes = hash_strings(words.strings)
    word_lengths = pc.binary_length(words.strings).to_numpy()
    word_count = np.maximum(words.counts, 1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / word_count

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_text_indices = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    line_count = np.maximum(np.bincount(line_text_indices, minlength=len(texts)), 1)
    repeated_lines = _find_repeated_ngrams(
        hash_strings(lines.flatten())[is_nonblank], line_text_indices, 1
    )

    char_class_rates = _count_character_classes(texts) / word_count[:, None]
    return np.column_stack(
        [
            np.minimum(char_class_rates, 1),
            np.minimum(np.log1p(words.counts) / 10, 1),
            np.minimum(mean_per_word(text_indices, word_lengths) / LONG_WORD_BYTES, 1),
            mean_per_word(text_indices[word_lengths <= SHORT_WORD_BYTES]),
            mean_per_word(text_indices[word_lengths >= LONG_WORD_BYTES]),
            mean_per_word(
                text_indices[1:][
                    (hashes[1:] == hashes[:-1])
                    & (text_indices[1:] == text_indices[:-1])
                ]
            ),
            mean_per_word(_find_repeated_ngrams(hashes, text_indices, 2)),
            mean_per_word(_find_repeated_ngrams(hashes, text_indices, PHRASE_WORDS)),
            (line_count - 1) / word_count,
            np.bincount(repeated_lines, minlength=len(texts)) / line_count,
        ]
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    membership = np.zeros((256, len(CHARACTER_CLASSES)))
    for class_index, characters in enumerate(CHARACTER_CLASSES.values()):
        membership[list(characters.encode()), class_index] = 1
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (
        np.stack(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in encoded
            ]
        )
        @ membership
    )


def _find_repeated_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Return the text index of every n-gram that duplicates an earlier one in the same text."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes = (
            ngram_hashes + hashes[offset : offset + count]
        ) * _HASH_MULTIPLIER
    in_same_text = text_indices[:count] == text_indices[n - 1 : n - 1 + count]
    keys = np.sort(
        (text_indices[:count].astype(np.uint64) << 40 | ngram_hashes >> 24)[
            in_same_text
        ]
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64)
