"""Resampling sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Of all sampling rates that give each source its target word count, the mixture uses those with the lowest relative
entropy from sampling every document once. They have the form ``min(exp(tilt * size), max_copies)``, with one tilt per
source. The tilts are the Lagrange multipliers of the convex dual, solved by Newton's method. The rates are then rounded
to integer copy counts.

Sources are never collected to the driver, so there can be any number of them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import DEFAULT_SEED, random_uniform
from sparkathlon.llm.frames import (
    ROW_COL,
    attach,
    document_key,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sparkathlon.llm.words import split_words
from sparkathlon.operators.ordering import with_row_number, with_running_totals

logger = logging.getLogger(__name__)

MAX_COPIES = 3
MAX_NEWTON_STEPS = 60
# Relative tolerance on each target. Rounding corrects the remaining error, so the rates need not be more precise.
TOLERANCE = 1e-3

# Adds a ``weight`` column to a DataFrame of distinct ``source`` values, preserving its other columns.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to ``otherwise``."""
    if min([otherwise, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(otherwise))))

    return assign_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, "place", [F.isnull("source"), "source"], start=0
        )
        weight = F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mixture(
    documents: DataFrame,
    weighting: Weighting,
    max_copies: int = MAX_COPIES,
    scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the sampling rate and number of copies for each document.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``rate`` and ``copies``.

    A budget of ``scale`` times the total word count is split across sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources by weight. A source's
    sampled word count is within about half a document of its target.

    A null source is treated like any other. Null and empty texts have size 0 and get no copies. Duplicate rows are each
    counted and split their copies evenly; rows with a null id are counted too. The result is deterministic. Other
    columns are not read. Texts are read in full, using memory proportional to length. Empty input returns no rows.
    """
    plan = _build_sampling_plan(documents, weighting, max_copies, scale, seed)
    duplicate_index = F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("repeat")
    copies = (
        F.floor((F.col("copies") + F.col("repeat")) / F.col("rows"))
        .cast("int")
        .alias("copies")
    )
    columns = ("key.doc_id", "group.source", "size", "source_size", "target", "rate")
    return plan.select("*", duplicate_index).select(*columns, copies)


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    max_copies: int = MAX_COPIES,
    scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample the documents, emitting each row with all its columns once per copy assigned by :func:`plan_mixture`.

    Among rows with the same id, source and text, a single representative is used for all of their copies.
    """
    plan = _build_sampling_plan(documents, weighting, max_copies, scale, seed).filter(
        "copies > 0"
    )
    sampled_keys = materialize(
        plan.select("key", "group", "copies", (F.col("rows") > 1).alias("is_repeated"))
    )
    rows = documents.select(*_document_join_keys(), pack_row()).join(
        sampled_keys.hint("merge"), ["key", "group"]
    )
    if not sampled_keys.filter("is_repeated").isEmpty():
        representative = F.min_by(
            ROW_COL, F.xxhash64(F.col(ROW_COL).cast("string"))
        ).alias(ROW_COL)
        deduplicated = (
            rows.filter("is_repeated")
            .groupBy("key", "group", "copies")
            .agg(representative)
        )
        rows = (
            rows.filter("not is_repeated").drop("is_repeated").unionByName(deduplicated)
        )
    return unpack_row(
        rows.select(ROW_COL, F.explode(F.sequence(F.lit(1), "copies"))), {}
    )


def _document_join_keys() -> list[Column]:
    """Return the document key and source, wrapped in structs to make joins null-safe."""
    source = F.col("source").cast("string").alias("source")
    return [F.struct(*document_key()).alias("key"), F.struct(source).alias("group")]


def _build_sampling_plan(
    documents: DataFrame, weighting: Weighting, max_copies: int, scale: float, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its number of input ``rows`` and their total ``copies``."""
    if max_copies < 1 or scale < 0:
        raise ValueError("max_copies must be at least 1, and scale cannot be negative")
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        documents.select(*_document_join_keys(), size)
        .groupBy("key", "group", "size")
        .agg(F.count("*").alias("rows"))
    )
    # A rate depends only on source and size, so the solver runs on word counts pre-aggregated by those two keys.
    size_buckets = materialize(
        doc_sizes.groupBy("group", "size").agg(
            F.sum(F.col("rows") * F.col("size")).alias("words")
        )
    )
    sources = (
        size_buckets.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "group.source")
    )
    targets = _allocate_targets(materialize(weighting(sources)), max_copies, scale)
    doc_rates = attach(
        doc_sizes, _solve_tilts(size_buckets, targets, max_copies), "group"
    ).withColumn("rate", _sampling_rate(max_copies))
    return _round(
        materialize(
            doc_rates.select(*doc_sizes.columns, "source_size", "target", "rate")
        ),
        seed,
    )


def _allocate_targets(sources: DataFrame, max_copies: int, scale: float) -> DataFrame:
    """Allocate target word counts by water-filling, redistributing the excess from capped sources by weight."""
    max_words = F.col("source_size") * max_copies
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "group",
                "source_size",
                F.least(F.col("weight") * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = (scale * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    size_buckets: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt``, solving the dual by Newton's method with a bisection fallback.

    The gradient of the dual is a source's expected word count minus its target. The Hessian is diagonal because each
    document has one source, so a step is a single aggregation. Steps use the log word count, which is nearly linear.
    """
    target, tilt, low, high = (
        F.col(name) for name in ("target", "tilt", "low", "high")
    )
    boundary_tilt = F.when(target <= 0, -math.inf).when(
        target >= max_copies * F.col("source_size"), math.inf
    )
    initial_state = {
        "tilt": boundary_tilt.otherwise(0.0),
        "high": F.lit(math.log(max_copies)),
    }
    # Every sampled document has at least one word, so the expected word count at this tilt cannot exceed the target.
    initial_state["low"] = F.least(
        F.log(F.try_divide(target, "source_size")), F.lit(0.0)
    )
    state = materialize(targets.withColumns(initial_state))

    rate = _sampling_rate(max_copies)
    is_uncapped = tilt * F.col("size") <= math.log(max_copies)
    expected_words = F.sum(F.col("words") * rate)
    curvature = F.sum(F.when(is_uncapped, F.col("words") * rate * F.col("size")))
    is_unconverged = F.abs(expected_words - target) > TOLERANCE * target
    new_low = F.when(expected_words < target, tilt).otherwise(low)
    new_high = F.when(expected_words > target, tilt).otherwise(high)
    newton_tilt = tilt + F.log(F.try_divide(target, expected_words)) * F.try_divide(
        expected_words, curvature
    )
    new_tilt = (
        F.when(~is_unconverged, tilt)
        .when(newton_tilt.between(new_low, new_high), newton_tilt)
        .otherwise((new_low + new_high) / 2)
    )
    update = F.struct(
        new_tilt.alias("tilt"),
        new_low.alias("low"),
        new_high.alias("high"),
        is_unconverged.alias("is_open"),
    )
    for _ in range(MAX_NEWTON_STEPS):
        source_updates = (
            attach(size_buckets, state, "group")
            .groupBy(*targets.columns, *initial_state)
            .agg(update.alias("update"))
        )
        state = materialize(source_updates.select(*targets.columns, "update.*"))
        if state.filter("is_open").isEmpty():
            break
    else:
        logger.warning(
            "the rates of some sources did not settle; rounding makes up for it where it can"
        )
    return state


def _round(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round expected copy counts up or down so that each source's word count is as close as possible to its target.

    Documents are ranked by the odds of a uniform draw divided by the odds of their fractional part (Rosén's Pareto
    sampling), and rounded up in that order until the target is reached. Running totals are computed in slices, so a
    large source does not become a bottleneck.
    """
    expected_copies = F.col("rate") * F.col("rows")
    base_copies = F.floor(expected_copies)
    fraction = expected_copies - base_copies
    draw = random_uniform("mix", "key", seed=seed)
    sort_key = F.try_divide(
        draw * (1 - fraction), (1 - draw) * fraction + draw * (1 - fraction)
    )
    running_totals = with_running_totals(
        doc_rates,
        [F.coalesce(sort_key, F.lit(1.0)), "key.doc_id", "key.version"],
        ["group"],
        so_far={"queued_words": F.when(fraction > 0, F.col("size"))},
        overall={"sure_words": base_copies * F.col("size")},
    )
    rounds_up = (fraction > 0) & (
        F.col("sure_words") + F.col("queued_words") - F.col("size") / 2
        <= F.col("target")
    )
    return running_totals.select(
        *doc_rates.columns, (base_copies + rounds_up.cast("long")).alias("copies")
    )
