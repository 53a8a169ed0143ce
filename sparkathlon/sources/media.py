"""Read and decode image and audio files."""

from __future__ import annotations

import io
import re
import wave

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NETPBM_HEADER = re.compile(rb"P([56])\s+(\d+)\s+(\d+)\s+255\s")


def read_media_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file's ``path`` and ``content``, with the filename's numeric suffix as ``item_id``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    item_id = F.regexp_extract("path", r"([0-9]+)\.\w+\z", 1).try_cast("bigint")
    return files_df.select(item_id.alias("item_id"), "path", "content")


def decode_media(content: bytes) -> np.ndarray:
    """Decode a binary PGM or PPM image, 16-bit WAV audio or a NumPy file into a channels-first float array."""
    if header := _NETPBM_HEADER.match(content):
        channels = 1 if header[1] == b"5" else 3
        width = int(header[2])
        height = int(header[3])
        pixels = np.frombuffer(
            content, np.uint8, height * width * channels, header.end()
        )
        return pixels.reshape(height, width, channels).transpose(2, 0, 1) / np.float32(
            255
        )
    if content.startswith(b"RIFF"):
        try:
            with wave.open(io.BytesIO(content)) as wav_file:
                if wav_file.getsampwidth() == 2:
                    samples = np.frombuffer(
                        wav_file.readframes(wav_file.getnframes()), "<i2"
                    )
                    return samples.reshape(-1, wav_file.getnchannels()).T / np.float32(
                        2**15
                    )
        except (wave.Error, EOFError) as error:
            raise ValueError("the recording is damaged") from error
    if content.startswith(np.lib.format.MAGIC_PREFIX):
        return np.load(io.BytesIO(content), allow_pickle=False).astype(np.float32)
    raise ValueError("the file is in no known format")
