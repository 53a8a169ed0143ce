"""Convert requests into chat training examples, masking the prompt so that only the reply contributes to the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import DEFAULT_SEED, seeded_hash
from sparkathlon.functions.text import code_points
from sparkathlon.functions.vectors import mask_prefix
from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.runtime import parallelism
from sparkathlon.sources.json_files import read_json_lines, write_json_lines
from sparkathlon.sources.tables import SCHEMAS, load_table

INSTRUCTION = "Output ONLY valid "
END_MARKER = "<|end|>"
# The conventional ignore index: standard loss functions skip tokens with this label.
IGNORED_LABEL = -100


def _request_messages() -> dict[str, Column]:
    return {
        "system": F.concat(F.lit(INSTRUCTION), F.upper("format_name")),
        "user": F.col("prompt_text"),
    }


def chat_prompt() -> Column:
    """Render a sample's chat template up to the start of the assistant's reply."""
    turns = (
        F.concat(F.lit(f"<|{role}|>\n"), content, F.lit("\n"))
        for role, content in _request_messages().items()
    )
    return F.concat(*turns, F.lit("<|assistant|>\n"))


def build_chat_examples(samples: DataFrame, context_tokens: int) -> DataFrame:
    """Build messages, token ids (code points) and prompt-masked labels for each sample with a target reply."""
    reply = F.concat("target_text", F.lit(END_MARKER))
    content_by_role = _request_messages() | {"assistant": reply}
    messages = (
        F.struct(F.lit(role).alias("role"), content.alias("content"))
        for role, content in content_by_role.items()
    )
    examples = samples.filter(F.isnotnull("target_text")).select(
        "sample_id",
        F.array(*messages).alias("messages"),
        F.slice(
            code_points(F.concat(chat_prompt(), reply, F.lit("\n"))), 1, context_tokens
        ).alias("input_ids"),
        F.least(F.length(chat_prompt()), F.lit(context_tokens)).alias("prompt_tokens"),
    )
    return examples.withColumn(
        "labels", mask_prefix("input_ids", "prompt_tokens", IGNORED_LABEL)
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context_tokens: int = 1024,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Read samples from JSON Lines and write ``examples`` as Parquet in a seeded random order."""
    samples = read_json_lines(spark, input_dir, SCHEMAS["format_samples"])
    # Shuffle before tokenising, while the data is still a tenth of its tokenised size.
    sort_keys = [seeded_hash("sample_id", seed), "sample_id"]
    shuffled = samples.repartitionByRange(
        parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    examples = build_chat_examples(shuffled, context_tokens)
    examples.write.parquet(f"{output_dir}/examples")
    return JobResult(
        spark.read.schema(examples.schema).parquet(f"{output_dir}/examples")
    )


def chat_example_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return three chat messages, token ids and masked labels for each sample with a target reply."""
    input_dir, output_dir = create_job_dirs(spark, "chats")
    write_json_lines(load_table(spark, tables_dir, "format_samples"), input_dir)
    return run(spark, input_dir, output_dir).rows
