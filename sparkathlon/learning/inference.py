"""Batch inference with pretrained models over DataFrames.

Spark distributes the rows. Each task loads the model once and runs it on mini-batches bucketed by length. Models are
ONNX files and tokenizers are ``tokenizer.json`` files; both require their optional dependency on the executors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.operators.batches import to_arrow
from sparkathlon.sources.folders import read_small_file

Network = Callable[..., np.ndarray]

# The size limit of a single ONNX file, which also bounds the broadcast size.
MAX_MODEL_BYTES = 2**31 - 1
ENCODER_BATCH_SIZE = 64
# A language model outputs logits over its whole vocabulary at every position, so its batches must be small.
GENERATOR_BATCH_SIZE = 16


@dataclass(frozen=True)
class ModelFile:
    """A model file broadcast to the executors, with a hash of its content."""

    content: Broadcast
    fingerprint: str

    @staticmethod
    def load(spark: SparkSession, path: str) -> ModelFile:
        content = read_small_file(spark, path)
        if len(content) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to be sent to the executors")
        return ModelFile(
            spark.sparkContext.broadcast(content),
            hashlib.sha256(content).hexdigest()[:16],
        )

    def network(self) -> Network:
        """Load the ONNX model as a callable that takes its inputs positionally and returns its first output."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.content.value, options)
        input_names = [input_spec.name for input_spec in session.get_inputs()]
        return lambda *inputs: session.run(None, dict(zip(input_names, inputs)))[0]

    def tokenizer(self):
        """Load the tokenizer with truncation and padding disabled."""
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self.content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class TextModel:
    """A tokenizer and a model that takes token ids, an attention mask and, optionally, token type or position ids."""

    tokenizer_file: ModelFile
    network_file: ModelFile

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> TextModel:
        """Load ``tokenizer.json`` and ``model.onnx`` from ``model_dir``."""
        return TextModel(
            *(
                ModelFile.load(spark, f"{model_dir}/{name}")
                for name in ("tokenizer.json", "model.onnx")
            )
        )

    @property
    def fingerprint(self) -> str:
        return f"{self.tokenizer_file.fingerprint}-{self.network_file.fingerprint}"

    def embed(self, text: ColumnOrName, window: int) -> Column:
        """Embed non-null text by mean pooling its hidden states. Long texts are split into ``window``-token chunks."""

        def embed_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = self.tokenizer_file.tokenizer()
            network = self.network_file.network()
            for texts in batches:
                yield to_arrow(
                    _mean_pool(network, _tokenize(tokenizer, texts), window).astype(
                        np.float32
                    )
                )

        return F.arrow_udf(embed_all, "array<float>")(text)

    def generate(
        self, prompt: ColumnOrName, end_token: str, max_new_tokens: int
    ) -> Column:
        """Complete a non-null prompt with greedy decoding, stopping at ``end_token`` or after ``max_new_tokens``."""

        def generate_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = self.tokenizer_file.tokenizer()
            network = self.network_file.network()
            end_token_id = tokenizer.token_to_id(end_token)
            if end_token_id is None:
                raise ValueError(
                    f"the tokenizer does not know the end token {end_token!r}"
                )
            for prompts in batches:
                completions = _greedy_decode(
                    network, _tokenize(tokenizer, prompts), end_token_id, max_new_tokens
                )
                yield pa.array(tokenizer.decode_batch(completions))

        return F.arrow_udf(generate_all, "string")(prompt)


def _tokenize(tokenizer, texts: pa.Array) -> list[list[int]]:
    return [encoded.ids for encoded in tokenizer.encode_batch_fast(texts.to_pylist())]


def _mean_pool(
    network: Network, sequences: Sequence[list[int]], window: int
) -> np.ndarray:
    """Return the mean token hidden state of each sequence, pooled across all of its windows."""
    window_starts = [
        (row, start)
        for row, ids in enumerate(sequences)
        for start in range(0, len(ids) or 1, window)
    ]
    window_to_row = np.array([row for row, _ in window_starts])
    windows = [sequences[row][start : start + window] for row, start in window_starts]
    sums = None
    for indices, ids, mask in _padded_batches(windows, ENCODER_BATCH_SIZE):
        hidden_states = network(ids, mask, np.zeros_like(ids))
        if sums is None:
            sums = np.zeros((len(sequences), hidden_states.shape[-1]))
        np.add.at(
            sums,
            window_to_row[indices],
            np.einsum("btd,bt->bd", hidden_states, mask.astype(np.float32)),
        )
    return sums / [[len(ids) or 1] for ids in sequences]


def _greedy_decode(
    network: Network,
    prompts: Sequence[list[int]],
    end_token_id: int,
    max_new_tokens: int,
) -> list[list[int]]:
    """Greedily decode each prompt until ``end_token_id``. Finished sequences are dropped from their batch."""
    completions = np.full((len(prompts), max_new_tokens), -1)
    for indices, ids, mask in _padded_batches(
        prompts, GENERATOR_BATCH_SIZE, pad_left=True
    ):
        for step in range(max_new_tokens):
            position_ids = np.maximum(mask.cumsum(axis=1) - 1, 0)
            next_tokens = network(ids, mask, position_ids)[:, -1].argmax(axis=1)
            is_active = next_tokens != end_token_id
            if not is_active.any():
                break
            indices = indices[is_active]
            ids = np.column_stack([ids, next_tokens])[is_active]
            mask = np.pad(mask[is_active], ((0, 0), (0, 1)), constant_values=1)
            completions[indices, step] = next_tokens[is_active]
    return [completion[completion >= 0].tolist() for completion in completions]


def _padded_batches(
    sequences: Sequence[list[int]], batch_size: int, pad_left: bool = False
) -> Iterator[tuple]:
    """Yield length-bucketed batches as (original indices, padded token ids, attention mask)."""
    lengths = np.array([len(ids) for ids in sequences])
    for indices in np.array_split(
        np.argsort(lengths, kind="stable"), math.ceil(len(sequences) / batch_size)
    ):
        positions = np.arange(max(lengths[indices].max(), 1))
        mask = (positions[::-1] if pad_left else positions) < lengths[indices, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate([sequences[i] for i in indices])
        yield indices, ids, mask.astype(np.int64)
