"""The main text of web pages, by a recurrent labeller of their blocks.

A page is the sequence of its leaf blocks. Each block is a vector made of its tag path, its hashed words and its
shape. A bidirectional LSTM reads the whole sequence, so every block is judged in the light of all the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import DEFAULT_SEED, random_uniform
from sparkathlon.llm import lstm
from sparkathlon.llm.frames import text_or_empty, unpack_row, pack_row
from sparkathlon.llm.html_blocks import (
    NUM_LAYOUT_FEATURES,
    Block,
    parse_blocks,
    compute_layout_features,
)
from sparkathlon.llm.html_examples import (
    UNKNOWN,
    Example,
    generate_synthetic_examples,
    self_labelled,
)
from sparkathlon.llm.words import Words, chunks, hash_strings

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 2**18
SYNTHETIC_PAGES = 1_200
EPOCHS = 6
BATCH_PAGES = 24
LEARNING_RATE = 0.02
HIDDEN_SIZE = 24
CUE_BUCKETS, CUE_SIZE = 2**15, 16
WORD_BUCKETS, WORD_SIZE = 2**12, 4
# Words learn slowly, or the labeller would know the sample's texts by heart and neglect their layouts.
WORD_LEARNING_RATE_SCALE = 0.03
CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class _EmbeddingBags:
    """A non-empty bag of rows of an embedding table per block, with the factor for its sum."""

    rows: np.ndarray
    sizes: np.ndarray
    factors: np.ndarray

    def pooled(self, table: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(
                table.take(self.rows, axis=0), np.cumsum(self.sizes) - self.sizes
            )
            * self.factors
        )

    def gradient(self, by_pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table's rows that are in use, and the gradient of each."""
        used = np.flatnonzero(np.bincount(self.rows))
        by_sum = by_pooled * self.factors
        columns = (
            np.bincount(self.rows, np.repeat(column, self.sizes))[used]
            for column in by_sum.T
        )
        return used, np.column_stack(list(columns))


def _hash_feature(cue: str) -> int:
    return zlib.crc32(cue.encode()) % CUE_BUCKETS


class _PageBatch:
    """Pages, of which some have blocks, in the form that the network reads."""

    def __init__(self, pages: Sequence[list[Block]]) -> None:
        blocks = [block for page in pages for block in page]
        self.lengths = np.array([len(page) for page in pages])
        self._shapes = np.array(
            [shape for page in pages for shape in compute_layout_features(page)],
            np.float32,
        )

        leaves = [
            (block.path, block.element.tag, block.container.tag) for block in blocks
        ]
        buckets = {
            (path, tag, parent): sorted(
                map(_hash_feature, (*path, f">{tag}", f"^{parent}"))
            )
            for path, tag, parent in set(leaves)
        }
        cues = [buckets[leaf] for leaf in leaves]
        cue_rows = np.array([row for own in cues for row in own])
        words = Words.of(
            pc.ascii_lower(
                pa.array([block.text for block in blocks], pa.large_string())
            )
        )
        word_rows = (hash_strings(words.strings) % WORD_BUCKETS).astype(np.int32)
        self.bags = {
            "cues": _EmbeddingBags(
                cue_rows,
                np.array([len(own) for own in cues]),
                np.ones((len(blocks), 1), np.float32),
            ),
            "words": _EmbeddingBags(
                word_rows, words.counts, (1 / words.counts[:, None]).astype(np.float32)
            ),
        }

    def read_by(self, weights: lstm.Weights) -> lstm.ForwardPass:
        vectors = [bags.pooled(weights[name]) for name, bags in self.bags.items()]
        return lstm.ForwardPass(
            weights, np.hstack([*vectors, self._shapes]), self.lengths
        )


def train_labeller(
    examples: Sequence[Example], seed: int = DEFAULT_SEED
) -> lstm.Weights:
    """Fit the embeddings and the LSTM to labelled blocks by Adam. Cues that never occur keep a zero vector."""
    chance = np.random.default_rng(seed)
    weights = lstm.init_weights(
        CUE_SIZE + WORD_SIZE + NUM_LAYOUT_FEATURES, HIDDEN_SIZE, chance
    )
    weights["cues"] = np.zeros((CUE_BUCKETS, CUE_SIZE), np.float32)
    weights["words"] = np.zeros((WORD_BUCKETS, WORD_SIZE), np.float32)
    means, squares = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )

    # Pages of about the same length share a batch, since a batch takes as many steps as its longest page has blocks.
    by_length = sorted(
        examples, key=lambda example: len(example[0]) * chance.uniform(1, 2)
    )
    batches = []
    for start in range(0, len(by_length), BATCH_PAGES):
        pages, labels = zip(*by_length[start : start + BATCH_PAGES])
        batches.append((_PageBatch(pages), np.concatenate(labels).astype(np.float32)))

    schedule = np.concatenate([chance.permutation(len(batches)) for _ in range(EPOCHS)])
    for step, chosen in enumerate(schedule, 1):
        pages, labels = batches[chosen]
        network = pages.read_by(weights)
        errors = (lstm.sigmoid(network.logits) - labels) * (labels != UNKNOWN)
        dense, by_inputs = network.gradients(errors / len(labels))
        gradients = {name: (slice(None), gradient) for name, gradient in dense.items()}
        gradients["cues"] = pages.bags["cues"].gradient(by_inputs[:, :CUE_SIZE])
        gradients["words"] = pages.bags["words"].gradient(
            by_inputs[:, CUE_SIZE : CUE_SIZE + WORD_SIZE]
        )
        rate = (
            LEARNING_RATE
            * min(2 * (1 - step / len(schedule)), 1)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, (rows, gradient) in gradients.items():
            means[name][rows] = mean = 0.9 * means[name][rows] + 0.1 * gradient
            squares[name][rows] = square = (
                0.99 * squares[name][rows] + 0.01 * gradient**2
            )
            weights[name][rows] -= (
                rate
                * (WORD_LEARNING_RATE_SCALE if name == "words" else 1)
                * mean
                / (square**0.5 + 1e-6)
            )
    return weights


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    page_bytes: int = SAMPLE_PAGE_BYTES,
    seed: int = DEFAULT_SEED,
) -> lstm.Weights:
    """Train on up to ``sample_pages`` random pages of up to ``page_bytes`` each, and on layouts made from them."""
    html = text_or_empty("html")
    drawn = pages.select(
        html.alias("html"), random_uniform("page", html, seed=seed).alias("draw")
    )
    likely = F.col("draw") < 2 * sample_pages / max(pages.count(), 1)
    sample = (
        drawn.filter(likely & (F.octet_length("html") <= page_bytes))
        .distinct()
        .orderBy("draw")
    )
    read = [parse_blocks(row.html) for row in sample.take(sample_pages)]
    texts = [block.text for blocks in read for block in blocks]
    return train_labeller(
        [
            *filter(None, map(self_labelled, read)),
            *generate_synthetic_examples(texts, SYNTHETIC_PAGES, seed),
        ],
        seed,
    )


def predict_main_texts(labeller: lstm.Weights, htmls: Sequence[str]) -> list[str]:
    """For each page, the blocks that the labeller takes for its article, one per line."""
    pages = [parse_blocks(html) for html in htmls]
    verdicts = iter(
        (_PageBatch(pages).read_by(labeller).logits > 0).tolist() if any(pages) else ()
    )
    return [
        "\n".join([block.text for block in page if next(verdicts)]) for page in pages
    ]


def extract_main_text(
    pages: DataFrame, labeller: lstm.Weights | None = None
) -> DataFrame:
    """Add ``text``, the article in each row's whole ``html``, in place of any column of that name.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by line
    breaks; ``<br>`` ends a block. A null or empty page, or one without an article, gives the empty text. Rows are
    independent, so repeated ones get the same text and none is shuffled. Without a ``labeller``, one is fitted first.
    A page of any length is read whole, with memory in proportion to its blocks. An empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or fit_labeller(pages))

    def extract(htmls: pa.Array) -> pa.Array:
        parts = (
            predict_main_texts(shared.value, htmls[chunk].to_pylist())
            for chunk in chunks(htmls, CHUNK_BYTES)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in parts])

    extracted = pages.select(
        pack_row(), F.arrow_udf(extract, "string")(text_or_empty("html")).alias("text")
    )
    return unpack_row(extracted, {"text": "text"})
