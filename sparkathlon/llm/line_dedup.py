"""Line-level deduplication by template, using the fixed-depth parse tree from log mining (He et al., 2017).

A line's *shape* is its words with numbers and addresses masked. The tree branches first on word count and then on one
leading word per level, so a leaf is a grouping key. Within each leaf, templates are mined using only aggregations:

1. Within a node, compute the support of every *slot* (a word at a position): the number of texts that contain it.
2. A shape's *signature* is its highest-support slots, as many as a template needs fixed words. Shapes with the same
   signature form a template, with wildcards at the positions where they differ.
3. An infrequent template can be missed in a large node, so each shape descends to the child node of its rarest
   frequent slot and the process repeats, for a fixed number of levels.

There are no pairwise comparisons, so the cost is linear regardless of leaf size. Results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import let
from sparkathlon.llm.frames import (
    ROW_COL,
    attach,
    document_key,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sparkathlon.operators.reshape import with_columns_evaluated_once

WILDCARD = "<*>"
# Matches a number, or a whole word that is an email address or URL.
VARIABLE_PATTERN = (
    r"(?<![^ ])(?:www\.|[^ ]*?(?:@|://))[^ ]*+|[0-9]++(?:[.,:/-][0-9]++)*+"
)
OTHER_WHITESPACE = "\t\x0b\x0c\r"
MIN_DOCUMENTS = 5
LEADING_WORDS = 3
SIMILARITY_THRESHOLD = 0.7
NUM_LEVELS = 2
# Short lines of prose share a few common words by chance, so a learned template needs this many fixed words.
MIN_FIXED_WORDS = 5
# A shorter template instead needs this multiple of both the minimum document frequency and that expected by chance.
SHORT_LINE_SUPPORT = 10
# With fewer letters per wildcard than this, as in a table row, the variable fields are the actual content.
MIN_LETTERS_PER_WILDCARD = 3


@dataclass(frozen=True)
class _TemplateRules:
    min_documents: int
    similarity: float
    min_fixed_words: int

    def fixed_words(self, size: Column) -> Column:
        """Return the number of slots in the signature of a line with ``size`` words."""
        min_matching_words = F.ceil(F.round(size * self.similarity, 9)).cast("int")
        return F.greatest(
            min_matching_words,
            F.when(size > self.min_fixed_words, self.min_fixed_words).otherwise(1),
        )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_words: int = LEADING_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    keep_first: bool = True,
    min_fixed_words: int = MIN_FIXED_WORDS,
    levels: int = NUM_LEVELS,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` distinct texts.

    With ``keep_first``, the text with the smallest ``doc_id`` retains them, so no content is lost from the corpus.
    Every row is returned with its other columns plus ``n_lines``, ``n_dropped`` and the distinct ``dropped_templates``,
    which overwrite existing columns of the same names. Lines are split on ``\\n``, and blank lines are always kept.

    Lines form a template if a ``similarity`` fraction of their words match, including ``min_fixed_words`` unmasked
    words. A template with fewer fixed words must occur in ten times ``min_documents`` texts, and in ten times as many
    as expected by chance. Every template needs three letters per wildcard; a line whose shape has fewer is compared
    unmasked. A line that matches several recurring templates is assigned the one with the highest document frequency,
    with ties broken by fewest wildcards and then by byte order.

    Null and empty texts are unchanged and have zero lines. Identical texts, including duplicate rows, count once and
    get the same result: exact copies are left to document-level deduplication. Null ids sort last. Texts of any length
    are processed in full, and a task holds a few copies of its longest text in memory. Empty input returns no rows.
    """
    key = F.struct(*document_key()).alias("key")
    lines = materialize(
        _get_frequent_leaf_lines(
            documents.select(key, "text"), min_documents, leading_words
        )
    )
    shapes = materialize(_with_document_frequency(lines, "leaf", "shape_id", "shape"))
    shape_templates = (
        shapes.filter(F.col("texts") >= min_documents)
        .withColumnRenamed("shape", "template")
        .drop("leaf")
    )
    rules = _TemplateRules(min_documents, similarity, min_fixed_words)
    if (
        learned_templates := _learn_templates(documents, lines, shapes, rules, levels)
    ) is not None:
        sort_key = F.struct(
            -F.col("texts"), _count_wildcards(F.col("template")), "template", "first"
        )
        best_templates = (
            shape_templates.unionByName(learned_templates)
            .groupBy("shape_id")
            .agg(F.min(sort_key).alias("best"))
        )
        shape_templates = materialize(
            best_templates.select("shape_id", "best.template", "best.first")
        )
    dropped_lines = attach(
        lines,
        shape_templates.select("shape_id", "template", "first"),
        "shape_id",
        "inner",
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(
            F.col("key.version") != F.col("first.version")
        )
    drops_per_document = dropped_lines.groupBy("key").agg(
        F.sort_array(F.collect_set("line_no")).alias("cuts"),
        F.sort_array(F.collect_set("template")).alias("templates"),
    )

    rows = documents.select(key, pack_row()).join(
        drops_per_document.hint("merge"), "key", "left"
    )
    text = F.col(ROW_COL)["text"].cast("string")
    output_columns = {
        "text": F.when(F.isnull("cuts"), text).otherwise(
            _remove_lines(text, F.col("cuts"))
        ),
        "n_lines": F.when(text != "", _count_occurrences(text, "\n") + 1)
        .otherwise(0)
        .cast("long"),
        "n_dropped": F.zeroifnull(F.array_size("cuts")).cast("long"),
        "dropped_templates": F.coalesce("templates", F.array()),
    }
    return unpack_row(rows, output_columns)


def _count_occurrences(text: Column, ascii_substring: str) -> Column:
    """Count occurrences of an ASCII substring. Comparing byte lengths is several times faster than using a regex."""
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ascii_substring))))
        / len(ascii_substring)
    ).cast("int")


def _count_wildcards(template: Column) -> Column:
    return _count_occurrences(template, WILDCARD)


def _has_enough_letters(template: Column) -> Column:
    num_wildcards = _count_wildcards(template)
    return (num_wildcards == 0) | (
        F.length(F.regexp_replace(template, r"\P{L}+", ""))
        >= MIN_LETTERS_PER_WILDCARD * num_wildcards
    )


def _mask_variables(words: Column) -> Column:
    return F.when(
        words.rlike(r"[0-9@/]|www\."),
        F.regexp_replace(words, VARIABLE_PATTERN, WILDCARD),
    ).otherwise(words)


def _explode_lines(texts: DataFrame, *kept: str) -> DataFrame:
    """Return one row per non-blank ``line``, whitespace-normalized, with its ``line_no`` and word count (``size``)."""
    text = text_or_empty()
    needs_normalization = reduce(or_, map(text.contains, ["  ", *OTHER_WHITESPACE]))
    normalized = F.when(
        needs_normalization, F.regexp_replace(text, f"[ {OTHER_WHITESPACE}]+", " ")
    ).otherwise(text)
    lines = texts.select(
        *kept, F.posexplode(F.split(normalized, "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.trim("line")).filter(F.col("line") != "")
    return lines.withColumn("size", _count_occurrences(F.col("line"), " ") + 1)


def _get_frequent_leaf_lines(
    texts: DataFrame, min_documents: int, leading_words: int
) -> DataFrame:
    """Return the lines whose leaf occurs in at least ``min_documents`` distinct texts, with their leaf and shape."""
    leaf = F.xxhash64(
        "size", _mask_variables(F.substring_index("line", " ", leading_words))
    )
    lines = with_columns_evaluated_once(
        _explode_lines(texts, "key"), {"leaf": leaf}
    ).drop("size")
    leaf_counts = lines.groupBy("leaf").agg(
        F.count_distinct("key.version").alias("texts")
    )
    frequent_lines = attach(
        lines,
        materialize(leaf_counts.filter(F.col("texts") >= min_documents).select("leaf")),
        "leaf",
        "left_semi",
    )
    shape = let(
        _mask_variables(F.col("line")),
        lambda masked: F.when(_has_enough_letters(masked), masked).otherwise(
            F.col("line")
        ),
    )
    lines_with_shape = with_columns_evaluated_once(frequent_lines, {"shape": shape})
    return lines_with_shape.select(
        "key", "line_no", "leaf", "shape", F.xxhash64("shape").alias("shape_id")
    )


def _with_document_frequency(lines: DataFrame, *group: str) -> DataFrame:
    """Aggregate each group of lines to its number of distinct ``texts`` and the ``first`` of them by ``doc_id``."""
    distinct_texts = lines.groupBy(*group, "key.version").agg(
        F.min("key.doc_id").alias("doc_id")
    )
    first_document = F.min(
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "version")
    )
    return distinct_texts.groupBy(*group).agg(
        F.count("*").alias("texts"), first_document.alias("first")
    )


def _learn_templates(
    documents: DataFrame,
    lines: DataFrame,
    shapes: DataFrame,
    rules: _TemplateRules,
    levels: int,
) -> DataFrame | None:
    """Map each ``shape_id`` to the recurring templates it shares with other shapes.

    Returns None if no level has frequent slots to build signatures from.
    """
    level_signatures = list(_compute_signatures(shapes, rules, levels))
    if not level_signatures:
        return None
    members = materialize(
        _filter_mixed_groups(
            reduce(DataFrame.union, level_signatures), "signature", "shape_id", rules
        ).drop("texts")
    )
    signature_counts = _with_document_frequency(
        attach(lines.select("key", "shape_id"), members, "shape_id", "inner"),
        "signature",
    )
    templates = signature_counts.filter(F.col("texts") >= rules.min_documents).join(
        _merge_into_templates(members, shapes), "signature"
    )
    templates = materialize(templates.filter(_has_enough_letters(F.col("template"))))

    is_short = (
        F.size(F.array_remove(F.split("template", " "), WILDCARD))
        < rules.min_fixed_words
    )
    short_templates = templates.filter(
        is_short & (F.col("texts") >= SHORT_LINE_SUPPORT * rules.min_documents)
    )
    accepted = templates.filter(~is_short)
    if not short_templates.isEmpty():
        accepted = accepted.unionByName(
            _filter_significant_templates(short_templates, documents)
        )
    return attach(members, accepted, "signature", "inner").drop("signature")


def _filter_mixed_groups(
    shapes: DataFrame, group: str, value_col: str, rules: _TemplateRules
) -> DataFrame:
    """Keep the shapes whose group has multiple distinct values of ``value_col`` and may reach ``min_documents``."""
    is_mixed = (F.min(value_col) != F.max(value_col)) & (
        F.sum("texts") >= rules.min_documents
    )
    mixed_groups = (
        shapes.groupBy(group)
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
        .select(group)
    )
    return attach(shapes, materialize(mixed_groups), group, "left_semi")


def _compute_signatures(
    shapes: DataFrame, rules: _TemplateRules, levels: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per level with the ``signature`` of each shape that has enough frequent slots in its node."""
    slots = F.transform(
        F.split("shape", " "), lambda word, position: F.xxhash64(position, word)
    )
    nodes = _filter_mixed_groups(shapes, "leaf", "shape_id", rules).select(
        "shape_id",
        "texts",
        rules.fixed_words(_count_occurrences(F.col("shape"), " ") + 1).alias("needed"),
        F.col("leaf").alias("node"),
        slots.alias("slots"),
    )
    for level in range(1, levels + 1):
        shape_slots = nodes.select(
            "shape_id",
            "texts",
            "needed",
            "node",
            F.posexplode("slots").alias("place", "slot"),
        )
        shape_slots = shape_slots.withColumn("slot", F.xxhash64("node", "slot")).drop(
            "node"
        )
        slot_support = shape_slots.groupBy("slot").agg(F.sum("texts").alias("support"))
        frequent_slots = materialize(
            slot_support.filter(F.col("support") >= rules.min_documents)
        )
        if frequent_slots.isEmpty():
            return
        # Sort by descending support, breaking ties by earliest position.
        ranked_slots = F.sort_array(
            F.collect_list(
                F.struct((-F.col("support")).alias("rarity"), "place", "slot")
            )
        )
        per_shape = (
            attach(shape_slots, frequent_slots, "slot", "inner")
            .repartition("shape_id")
            .groupBy("shape_id", "texts", "needed")
        )
        per_shape = per_shape.agg(ranked_slots.alias("ranked")).filter(
            F.size("ranked") >= F.col("needed")
        )
        rarest_index = F.array_position(
            "ranked.rarity", F.element_at("ranked.rarity", -1)
        ).cast("int")
        slots_by_position = F.sort_array(
            F.arrays_zip(
                F.col("ranked.place").alias("place"), F.col("ranked.slot").alias("slot")
            )
        )
        per_shape = per_shape.withColumns(
            {
                "signature": F.xxhash64(F.slice("ranked.slot", 1, F.col("needed"))),
                "node": F.element_at("ranked.slot", rarest_index),
                "slots": slots_by_position["slot"],
            }
        )
        per_shape = materialize(
            per_shape.drop("ranked")
            if level < levels
            else per_shape.drop("ranked", "node", "slots")
        )
        yield per_shape.select("shape_id", "texts", "signature")
        if level < levels:
            nodes = _filter_mixed_groups(per_shape, "node", "signature", rules)


def _merge_into_templates(members: DataFrame, shapes: DataFrame) -> DataFrame:
    """Build one ``template`` per ``signature``: a representative member's words, with wildcards where members differ."""
    members = members.join(shapes.select("shape_id", "shape").hint("merge"), "shape_id")
    words = members.select("signature", "shape_id", F.posexplode(F.split("shape", " ")))
    differs = (F.min(F.xxhash64("col")) != F.max(F.xxhash64("col"))).alias("differs")
    positions = words.groupBy("signature", "pos").agg(
        differs, F.min("shape_id").alias("shape_id")
    )
    wildcard_mask = F.sort_array(F.collect_list(F.struct("pos", "differs")))[
        "differs"
    ].alias("fields")
    representatives = positions.groupBy("signature", "shape_id").agg(wildcard_mask)
    template = F.zip_with(
        F.split("shape", " "),
        "fields",
        lambda word, is_variable: F.when(is_variable, WILDCARD).otherwise(word),
    )
    representative_shapes = representatives.join(
        shapes.select("shape_id", "shape").hint("merge"), "shape_id"
    )
    return representative_shapes.select(
        "signature", F.array_join(template, " ").alias("template")
    ).hint("merge")


def _filter_significant_templates(
    templates: DataFrame, documents: DataFrame
) -> DataFrame:
    """Keep the templates whose document frequency is far higher than expected by chance.

    The null model assumes that each fixed word occurs independently, at the rate seen at that position in the other
    lines with the same word count.
    """
    words = F.split("template", " ")
    fixed_words = templates.select(
        "*", F.size(words).alias("size"), F.posexplode(words)
    ).filter(F.col("col") != WILDCARD)
    same_size_lines = attach(
        _explode_lines(documents),
        materialize(fixed_words.select("size").distinct()),
        "size",
        "left_semi",
    )
    line_words = same_size_lines.select(
        "size", F.posexplode(F.split(_mask_variables(F.col("line")), " "))
    )
    word_counts = materialize(line_words.groupBy("size", "pos", "col").count())
    line_counts = materialize(
        word_counts.filter("pos = 0").groupBy("size").agg(F.sum("count").alias("total"))
    )
    fixed_words = attach(
        fixed_words.join(word_counts.hint("merge"), ["size", "pos", "col"], "left"),
        line_counts,
        "size",
    )

    # Additive smoothing: with no other lines to estimate from, a word's probability is 1 / SHORT_LINE_SUPPORT.
    background_count = F.greatest(F.col("count") - F.col("texts"), F.lit(0))
    probability = (background_count + 1) / (
        F.col("total") - F.col("texts") + SHORT_LINE_SUPPORT
    )
    scored = fixed_words.groupBy(*templates.columns).agg(
        (F.max("total") * F.product(probability)).alias("expected")
    )
    return materialize(
        scored.filter(F.col("texts") >= SHORT_LINE_SUPPORT * F.col("expected")).drop(
            "expected"
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text`` in a single pass. ``line_numbers`` must be zero-based and ascending."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(line_numbers, -1)
        upper_bounds = F.array_append(line_numbers, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
