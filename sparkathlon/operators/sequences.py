"""Operators on ordered sequences: interval merging, sessionization, block packing, range queries and pairwise sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.numeric import flag
from sparkathlon.operators.joins import (
    lookup_join,
    with_range_totals,
    with_cumulative_totals,
)
from sparkathlon.operators.ordering import with_row_number, with_running_totals
from sparkathlon.runtime import materialize

EXACT_INTEGER_TYPE = "decimal(38,0)"


def merge_intervals(
    intervals_df: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: Column | int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing the ``sums`` columns.

    All intervals for a key are processed in one task. To avoid skew, pre-aggregate events to one interval per day or
    time bucket, so the interval count depends on the time span rather than on the key's event volume.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = intervals_df.withColumn(
        "_opens", flag(F.col(start) > prev_max_end + gap)
    )
    numbered_df = flagged_df.withColumn("_run", F.sum("_opens").over(window))
    merged_df = numbered_df.groupBy(key, "_run").agg(
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sums),
    )
    return merged_df.drop("_run")


def concat_document_tokens(
    documents_df: DataFrame, shard: str, key: str, tokens: Column
) -> DataFrame:
    """Concatenate each shard's documents in unique key order, returning one row per ``token`` with its 0-based ``position``.

    Only keys and lengths are materialized and sorted to compute each document's start offset.
    """
    lengths_df = materialize(
        documents_df.select(shard, key, F.array_size(tokens).alias("_length"))
    )
    cumulative_df = with_running_totals(
        lengths_df.filter(F.col("_length") > 0),
        [key],
        [shard],
        so_far={"_through": "_length"},
    )
    offsets_df = materialize(
        cumulative_df.select(
            key, (F.col("_through") - F.col("_length")).alias("_start")
        )
    )
    tokens_df = lookup_join(documents_df, offsets_df, key, "inner").select(
        shard, "_start", F.posexplode(tokens)
    )
    return tokens_df.select(
        shard,
        (F.col("_start") + F.col("pos")).alias("position"),
        F.col("col").alias("token"),
    )


def pack_blocks(
    tokens_df: DataFrame, shard: str, token_id: str, block_size: int
) -> DataFrame:
    """Split each shard's sequence of non-negative int token IDs into numbered, fixed-size blocks.

    A trailing partial block is dropped unless it is the shard's only block.
    """
    # Pack the offset and ID into one long, which shuffles and sorts several times faster than a struct.
    packed_token = F.shiftleft(F.col("position") % block_size, 32) + F.col(token_id)
    input_ids = F.transform(
        F.sort_array(F.collect_list(packed_token)),
        lambda packed: packed.bitwiseAND(2**32 - 1).cast("int"),
    )
    blocks_df = tokens_df.groupBy(
        shard, F.expr(f"position div {block_size}").alias("block_no")
    ).agg(input_ids.alias("input_ids"))
    return blocks_df.filter(
        (F.size("input_ids") == block_size) | (F.col("block_no") == 0)
    )


def with_range_spread(sequence_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add each range's exact ``spread``: k * sum(x*x) - sum(x)^2 over its k values.

    ``sequence_df`` has an integer ``value`` at every 1-based ``position``; ``ranges_df`` has ``first_position`` and
    ``last_position``. Each range takes two prefix sum lookups, regardless of its length.
    """
    value = F.col("value").cast(EXACT_INTEGER_TYPE)
    sums = {"_sum": value, "_squares": value * value}
    sequence_df = sequence_df.select("position", "value")
    totals_df = with_range_totals(
        ranges_df, "first_position", "last_position", sequence_df, "position", sums
    )
    length = F.col("last_position") - F.col("first_position") + 1
    spread = length * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return totals_df.select(
        *ranges_df.columns, spread.cast(EXACT_INTEGER_TYPE).alias("spread")
    )


def with_capped_attention(tokens_df: DataFrame, cap: int) -> DataFrame:
    """Add the exact ``attention`` for each token i: the sum over all tokens j of min(q_i * k_j, cap) * v_j.

    ``q`` and ``k`` are non-negative integers and ``v`` is any integer. A product is uncapped if and only if k is
    at most cap div q, so prefix sums ordered by k replace the sum over all pairs.
    """
    query = F.col("q").cast(EXACT_INTEGER_TYPE)
    value = F.col("v").cast(EXACT_INTEGER_TYPE)
    # Any key at or above the cap saturates every positive query, so clamping it does not change the result.
    key = F.least(F.col("k"), F.lit(cap)).cast("long")
    queries_df = tokens_df.withColumn(
        "_limit", F.when(F.col("q") > 0, F.expr(f"{cap} div q")).otherwise(cap)
    )
    uncapped_df = with_cumulative_totals(
        queries_df,
        "_limit",
        tokens_df,
        key,
        {"_products": key * value, "_values": value},
    )
    capped_value_sum = tokens_df.agg(F.sum(value)).scalar() - F.col("_values")
    attention = query * F.col("_products") + cap * capped_value_sum
    return uncapped_df.select(
        *tokens_df.columns, attention.cast(EXACT_INTEGER_TYPE).alias("attention")
    )


def pairwise_ranking_loss(df: DataFrame, key: str, step: str, score: str) -> DataFrame:
    """Return each sequence's ordered pair count (``pairs``) and ``mean_loss``, the mean of max(earlier - later score, 0).

    Summed over all pairs, the loss equals the sum over items of score * (rank by score - rank by step). Two rankings
    therefore replace a self-join, and the cost is O(n log n) in the sequence length.
    """
    step_ranked_df = materialize(
        with_row_number(df.select(key, step, score), "_by_step", [step], [key])
    )
    ranked_df = with_row_number(step_ranked_df, "_by_score", [score, step], [key])
    pair_count = F.count("*") * (F.count("*") - 1)
    total_loss = F.greatest(
        F.sum(F.col(score) * (F.col("_by_score") - F.col("_by_step"))), F.lit(0.0)
    )
    return ranked_df.groupBy(key).agg(
        pair_count.alias("pairs"),
        F.try_divide(2 * total_loss, pair_count).alias("mean_loss"),
    )
