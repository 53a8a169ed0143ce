"""Heuristic quality filters: threshold rules compiled into a single projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import let
from sparkathlon.llm.frames import text_or_empty, unpack_row, pack_row
from sparkathlon.llm.words import WORD_PATTERN, split_words

SYMBOLS = "#*$%&|<>"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on are as with be by this from at or an not have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un une du que est pour qui dans par pas au sur "
    "el y los del se las por con no una su para es al lo"
).split()
COUNT_COLS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Inclusive ``low`` and ``high`` bounds on a metric; None leaves that side unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "letter_share": _ratio("n_letters", "word_chars"),
    "capital_share": _ratio("n_capitals", "n_letters"),
    "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
    "duplicate_line_char_share": _ratio("dup_line_chars", "line_chars"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}
# Language-independent rules.
BASE_RULES = (Rule("words", low=50), Rule("repeated_word_share", high=0.5))
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", 2.5, 12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("letter_share", low=0.6),
    Rule("capital_share", high=0.5),
    Rule("duplicate_line_share", high=0.7),
    Rule("duplicate_line_char_share", high=0.4),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.5),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLS`` for ``text``, the metric names of the ``failed_rules``, and ``kept`` (true if none fail).

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in
    trigrams that occur more than once. New columns overwrite existing ones of the same name. Null text is treated as
    empty, and 0/0 ratios are 0. Each row is evaluated independently, including duplicates; none is dropped or shuffled.
    Texts are never truncated, so memory use is proportional to text length. Empty input returns no rows.
    """
    if unknown_metrics := {rule.measure for rule in rules} - set(METRICS):
        raise ValueError(
            f"unknown measures {sorted(unknown_metrics)}; choose from {', '.join(METRICS)}"
        )

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = F.array_compact(
            F.array(
                *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
            )
        )
        count_cols = (counts[name].cast("long").alias(name) for name in COUNT_COLS)
        return F.struct(
            *count_cols, failed_rules.cast("array<string>").alias("failed_rules")
        )

    # Emit the result through a generator (inline) so that downstream filters do not recompute it.
    evaluated = documents.select(
        pack_row(),
        F.inline(
            F.array(let(_compute_counts(text_or_empty(), stop_words), evaluate_rules))
        ),
    )
    new_cols = {name: name for name in (*COUNT_COLS, "failed_rules")}
    return unpack_row(evaluated, new_cols | {"kept": F.size("failed_rules") == 0})


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = METRICS[rule.measure](counts)
    return (value < F.lit(rule.low)) | (value > F.lit(rule.high))


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all counts used by the metrics. The text is split into words and lines only once."""

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def total_length(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(
                r"(\.\.\.|…)$"
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": total_length(words),
            "n_symbols": count_chars(SYMBOLS),
            "n_letters": count_chars(r"a-z\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "line_chars": total_length(lines),
            "dup_line_chars": total_length(lines)
            - total_length(F.array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(*(value.alias(name) for name, value in counts.items()))

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(items, index - 1))) | (
                key(item) == key(F.get(items, index + 1))
            )

        return F.filter(items, matches_neighbour)

    return let(sorted_items, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram's hash and position are packed into one
    long, and only trigrams with equal hashes are then compared as strings.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def unpack_position(packed: Column) -> Column:
        return packed.bitwiseAND(2**31 - 1).cast("int")

    def resolve_trigram(packed: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *trigram_at(unpack_position(packed))).alias("run"),
            unpack_position(packed).alias("start"),
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(
            F.hash(*trigram_at(start)).cast("long"), 32
        ).bitwiseOR(start),
    )
    candidates = _filter_adjacent_duplicates(
        F.sort_array(hashed), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_adjacent_duplicates(
        F.sort_array(F.transform(candidates, resolve_trigram)), lambda item: item["run"]
    )
    covered_positions = F.flatten(
        F.transform(repeated["start"], lambda start: F.sequence(start, start + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)
