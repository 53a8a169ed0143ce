"""Tests for batching, padding and windowing during inference. The networks are simple arithmetic stubs."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from sparkathlon.learning.inference import TextModel
from sparkathlon.plans.inference.media_inference import run_inference
from sparkathlon.plans.inference.text_embedding import with_embeddings
from sparkathlon.runtime import create_local_df
from sparkathlon.sources.media import read_media_files
from tests.support import assert_same_rows

tokenizers = pytest.importorskip("tokenizers")


def make_digit_model(network) -> TextModel:
    """Build a model whose vocabulary is the digits 0-9, with each digit's value as its token id."""
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({str(digit): digit for digit in range(10)}, "0")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    model_files = SimpleNamespace(
        tokenizer=lambda: tokenizer, network=lambda: network, fingerprint="digits"
    )
    return TextModel(model_files, model_files)


def test_embeds_full_texts_once_and_reuses_cached_embeddings(spark, tmp_path):
    model = make_digit_model(
        lambda ids, *_: np.stack([ids, ids + 1], axis=2).astype(np.float32)
    )
    texts = [(1, "1 1 1 1 6"), (2, "4"), (3, "4"), (4, ""), (5, None), (6, "8 9")]
    texts_df = create_local_df(spark, texts, "id int, text string")
    assert (
        with_embeddings(texts_df.filter("id < 6"), "text", model, 2, str(tmp_path))[1]
        == 3
    )
    embeddings_df, num_encoded = with_embeddings(
        texts_df, "text", model, 2, str(tmp_path)
    )
    assert num_encoded == 1
    assert_same_rows(
        embeddings_df,
        [
            (1, [2, 3]),
            (2, [4, 5]),
            (3, [4, 5]),
            (4, [0, 0]),
            (5, None),
            (6, [8.5, 9.5]),
        ],
    )


def test_generation_stops_each_row_at_its_end_token(spark):
    next_digit_model = make_digit_model(lambda ids, *_: np.eye(10)[(ids + 1) % 10])
    prompts_df = create_local_df(
        spark, zip(["7 7 7 6", "8", "1"]), "prompt string"
    ).coalesce(1)
    replies_df = prompts_df.withColumn(
        "reply", next_digit_model.generate("prompt", end_token="9", max_new_tokens=4)
    )
    assert_same_rows(replies_df, [("7 7 7 6", "7 8"), ("8", ""), ("1", "2 3 4 5")])


def test_generation_rejects_unknown_end_token(spark):
    model = make_digit_model(lambda ids, *_: np.eye(10)[ids])
    prompts_df = create_local_df(spark, [("1",)], "prompt string")
    with pytest.raises(PythonException, match="does not know the end token"):
        prompts_df.select(
            model.generate("prompt", end_token="stop", max_new_tokens=1)
        ).collect()


def test_media_inference_handles_mixed_shapes_and_unreadable_files(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "grey_01.pgm").write_bytes(b"P5 2 1 255\n\xff\xff")
    (tmp_path / "colour_2.ppm").write_bytes(b"P6\n1 1\n255\n\xff\x00\xff")
    np.save(tmp_path / "array_3.npy", np.ones((2, 2)))
    (tmp_path / "notes_4.txt").write_text("not a picture")
    sum_model = SimpleNamespace(
        network=lambda: lambda batch: batch.reshape(*batch.shape[:2], -1).sum(axis=2)
    )
    results_df = (
        read_media_files(spark, str(tmp_path))
        .coalesce(1)
        .withColumn("one", run_inference("content", sum_model))
    )
    expected = [
        (1, [2], None),
        (2, [1, 0, 1], None),
        (3, [2, 2], None),
        (4, None, "the file is in no known format"),
    ]
    assert_same_rows(results_df.select("item_id", "one.*"), expected)
