"""Test quality-rule counts against a pure-Python reference, and filter results against labels."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from sparkathlon.llm import queries
from sparkathlon.llm.quality_rules import COUNT_COLS, Rule, apply_quality_rules
from tests.llm.corpora import (
    prose,
    uses_python_udf,
    read_test_table,
    get_test_tables_dir,
    table,
    words,
)
from tests.support import assert_same_rows


def counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_stored_documents_match_reference_counts_and_labels(spark):
    result_pdf = (
        queries.quality_rules(spark, get_test_tables_dir())
        .toPandas()
        .set_index("doc_id")
    )
    documents_pdf = read_test_table("documents")
    assert result_pdf.loc[documents_pdf.doc_id, list(COUNT_COLS)].values.tolist() == [
        list(counts(text)) for text in documents_pdf.text
    ]
    assert (
        result_pdf.base_failed
        == (
            (result_pdf.n_words < 50)
            | (2 * result_pdf.n_repeat_words > result_pdf.n_words)
        )
    ).all()
    assert not result_pdf.kept[result_pdf.base_failed].any()
    pass_rate_by_label = (
        result_pdf.kept[~result_pdf.base_failed]
        .groupby(read_test_table("labels").set_index("doc_id").quality)
        .mean()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.02


def test_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\nx \n\n😀 #<",
        "a b\nc a\x0bb\x0cc",
    ]
    texts += [prose(1, 200_000), texts[5]]
    result_df = apply_quality_rules(table(spark, [(None, text) for text in texts]))
    assert (
        not uses_python_udf(result_df)
        and "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        result_df.select(*COUNT_COLS, "kept"),
        [(*counts(text), len(text or "") > 1_000) for text in texts],
    )
    assert apply_quality_rules(table(spark, [])).collect() == []


def test_each_rule_flags_violations_and_bounds_are_inclusive(spark):
    lines = [prose(seed, 10) for seed in range(10)]
    valid_text = "\n".join(lines)
    invalid_text_by_rule = {
        "words": prose(1, 49),
        "repeated_word_share": valid_text + " " + valid_text,
        "mean_word_length": valid_text + " " + "x" * 2_000,
        "symbols_per_word": valid_text + "#" * 11,
        "stop_word_share": " ".join(word + "q" for word in words(valid_text)),
        "letter_share": valid_text + " " + "7" * 500,
        "capital_share": valid_text.upper(),
        "duplicate_line_share": valid_text + "\nx" * 40,
        "duplicate_line_char_share": valid_text + ("\n" + "y" * 150) * 5,
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
    }
    rows = [
        *invalid_text_by_rule.items(),
        (None, prose(1, 50)),
        (None, valid_text + "#" * 10),
    ]
    for row in apply_quality_rules(
        table(spark, rows, "name string, text string")
    ).collect():
        assert row.name in row.failed_rules if row.name else row.kept, row.name
    with pytest.raises(ValueError):
        apply_quality_rules(table(spark, []), [Rule("beauty", low=1)])
