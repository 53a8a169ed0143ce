"""Generate language model replies to the formatting prompts and save them for scoring."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sparkathlon.learning.inference import TextModel
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.job import JobResult
from sparkathlon.plans.records.chat_example import END_MARKER, chat_prompt
from sparkathlon.plans.records.samples import truncate_reply
from sparkathlon.runtime import materialize, spread
from sparkathlon.sources.json_files import write_json_lines
from sparkathlon.sources.tables import load_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    max_new_tokens: int = 256,
) -> JobResult:
    """Read ``format_samples.parquet``; write ``replies`` and ``truths``, the inputs of the structured scoring job.

    Greedy decoding is deterministic, so prompts are deduplicated before generation.
    """
    samples = load_table(spark, input_dir, "format_samples").withColumn(
        "prompt", chat_prompt()
    )
    prompts = spread(materialize(samples.select("prompt").distinct()), "prompt")
    generated = TextModel.load(spark, model_dir).generate(
        "prompt", END_MARKER, max_new_tokens
    )
    completions = lookup_join(
        samples, materialize(prompts.withColumn("generated", generated)), "prompt"
    )
    reply = truncate_reply("generated", "format_name").alias("model_text")
    replies = materialize(
        completions.select("sample_id", "format_name", "prompt", reply)
    )
    write_json_lines(replies.select("sample_id", "model_text"), f"{output_dir}/replies")
    write_json_lines(
        samples.select("sample_id", "format_name", "field_json"), f"{output_dir}/truths"
    )
    return JobResult(replies)
