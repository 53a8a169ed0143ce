"""Run batch inference with a pretrained network on every image or audio file in a directory."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.inference import ModelFile, Network
from sparkathlon.plans.job import JobResult
from sparkathlon.sources.media import decode_media, read_media_files

FILES_PER_BATCH = 32

_INFERENCE_RESULT_TYPE = pa.struct(
    [("output", pa.list_(pa.float32())), ("problem", pa.string())]
)


def _infer_batch(network: Network, contents: list[bytes]) -> pa.Array:
    """Decode the files and run one forward pass per distinct input shape."""
    results = [None] * len(contents)
    inputs_by_shape = defaultdict(dict)
    for index, content in enumerate(contents):
        try:
            decoded = decode_media(content)
            inputs_by_shape[decoded.shape][index] = decoded
        except ValueError as error:
            results[index] = (None, str(error))
    for group in inputs_by_shape.values():
        for index, output in zip(group, network(np.stack(list(group.values())))):
            results[index] = (output.ravel().astype(np.float32), None)
    return pa.array(results, _INFERENCE_RESULT_TYPE)


def run_inference(content_col: str, model: ModelFile) -> Column:
    """Return a struct with the network's flattened ``output`` for each file, or the decoding error in ``problem``."""

    def infer_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = model.network()
        for batch in batches:
            offsets = range(0, len(batch), FILES_PER_BATCH)
            yield pa.concat_arrays(
                [
                    _infer_batch(
                        network, batch.slice(offset, FILES_PER_BATCH).to_pylist()
                    )
                    for offset in offsets
                ]
            )

    return F.arrow_udf(infer_batches, "output array<float>, problem string")(
        content_col
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, model_file: str
) -> JobResult:
    """Read a directory of media files; write the Parquet table ``outputs`` and ``report.json``. Inference needs no shuffle."""
    result = run_inference("content", ModelFile.load(spark, model_file))
    outputs = (
        read_media_files(spark, input_dir)
        .withColumn("outcome", result)
        .select("item_id", "path", "outcome.*")
    )
    outputs.write.parquet(f"{output_dir}/outputs")
    saved_outputs = spark.read.schema(outputs.schema).parquet(f"{output_dir}/outputs")
    report = (
        saved_outputs.agg(
            F.count("*").alias("files"), F.count("problem").alias("unreadable")
        )
        .first()
        .asDict()
    )
    return JobResult(saved_outputs, report).reported(output_dir)
