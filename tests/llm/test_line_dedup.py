"""Test line deduplication on injected boilerplate and against a pure-Python reference implementation."""

from __future__ import annotations

import random
from itertools import product

from sparkathlon.llm import line_dedup, queries
from sparkathlon.llm.line_dedup import drop_recurring_lines
from tests.llm import line_templates
from tests.llm.corpora import (
    prose,
    uses_python_udf,
    read_test_table,
    get_test_tables_dir,
    table,
)
from tests.support import assert_same_rows

# The names and boilerplate notices are synthetic.
NAMES = "Ada Bo Cy Di Ed Flo Gus Hal Ida Jo Kai Lu".split()


def make_boilerplate(doc_id: int) -> list[str]:
    name = NAMES[doc_id]
    suffix = (
        f"written by {name} for the Gazette"
        if doc_id % 2
        else f"shared with {name} and five friends"
    )
    return [
        "All  rights reserved." if doc_id % 2 else "All rights\treserved. ",
        f"Page {doc_id} of 12",
        f"This story was {suffix}",
    ]


def test_removes_boilerplate_and_preserves_content(spark):
    content_lines = [
        [
            prose(doc_id, 20),
            "",
            f"This story was {prose(100 + doc_id, 6)}",
            "seen in a few" * (doc_id < 4),
        ]
        for doc_id in range(12)
    ]
    texts = (
        "\n".join(
            [
                *make_boilerplate(doc_id)[:2],
                *content_lines[doc_id],
                make_boilerplate(doc_id)[2],
            ]
        )
        for doc_id in range(12)
    )
    rows = list(enumerate(texts))
    cleaned_df = drop_recurring_lines(table(spark, rows), keep_first=False)
    cleaned_rows = sorted(cleaned_df.collect())
    assert [row.text for row in cleaned_rows] == [
        "\n".join(lines) for lines in content_lines
    ]
    assert {(row.n_lines, row.n_dropped, row.version) for row in cleaned_rows} == {
        (7, 3, "extra")
    }
    assert not uses_python_udf(cleaned_df)
    assert {template for row in cleaned_rows for template in row.dropped_templates} == {
        "All rights reserved.",
        "Page <*> of <*>",
        "This story was written by <*> for the Gazette",
        "This story was shared with <*> and five friends",
    }


def test_keeps_lines_in_first_document_and_counts_duplicate_texts_once(spark):
    long_text = "\n".join(prose(seed, 8) for seed in range(10_000))
    rows = [(1, "menu\nfirst"), (9, "menu\nfirst"), (None, "menu\nno id"), (2, "menu")]
    rows += [(3, long_text.replace("\n", "\nmenu\n"))]
    rows += [
        (4, None),
        (5, ""),
        *[(6, "copied\nwhole")] * 3,
        (7, "copied\nwhole"),
        (8, "echo\necho\necho"),
    ]
    expected_rows = [*rows[:2], (None, "no id"), (2, ""), (3, long_text), *rows[5:]]
    assert_same_rows(
        drop_recurring_lines(table(spark, rows), min_documents=3).select(
            "doc_id", "text"
        ),
        expected_rows,
    )


def test_detects_low_support_templates_in_noisy_leaf(spark):
    # Synthetic lines that outrank the templates. All their words are frequent, but no two match in more than six of nine positions.
    suffixes = (
        [NAMES[(a + b * x + c * x * x) % 7] for x in range(6)]
        for a, b, c in product(range(7), repeat=3)
    )
    noise_lines = [" ".join(["This story was", *suffix]) for suffix in suffixes]
    noise_lines += [f"This story was a {prose(seed, 5)}" for seed in range(40)]
    texts = [make_boilerplate(doc_id)[2] for doc_id in range(12)] + noise_lines
    cleaned_rows = sorted(
        drop_recurring_lines(table(spark, enumerate(texts)), keep_first=False).collect()
    )
    assert sum(row.n_dropped for row in cleaned_rows) == 12
    assert [row.text for row in cleaned_rows] == [""] * 12 + noise_lines


def test_drops_short_template_only_if_far_above_expected_frequency(spark):
    # Synthetic lines: one greeting in 60 texts, another in 12, and 64 prefixes that each occur 60 times, as their word frequencies predict.
    names = [first + second.lower() for first, second in product(NAMES, NAMES[:5])]
    greetings = [f"Thanks for reading, {name}" for name in names]
    retained_lines = [f"See you soon, {name}" for name in NAMES]
    retained_lines += [
        " ".join(words) for words in product(*[["of", "the", "and", "to"]] * 3, names)
    ]
    cleaned_rows = sorted(
        drop_recurring_lines(
            table(spark, enumerate(greetings + retained_lines)), keep_first=False
        ).collect()
    )
    assert sum(row.n_dropped for row in cleaned_rows) == 60
    assert [row.text for row in cleaned_rows] == [""] * 60 + retained_lines
    assert cleaned_rows[0].dropped_templates == ["Thanks for reading, <*>"]


def test_keeps_lines_matching_only_on_masked_numbers_or_urls(spark):
    # Synthetic table rows, standalone URLs and unspaced CJK sentences that each contain a year.
    def make_content(doc_id: int) -> str:
        sentence = "".join(chr(0x4E00 + 20 * doc_id + offset) for offset in range(9))
        numeric_lines = f"{doc_id} {doc_id + 0.5} 1,{doc_id}00\n{doc_id} kg"
        return f"{numeric_lines}\nhttps://example.org/{doc_id}\n{sentence}200{doc_id}年"

    rows = [
        (doc_id, f"{make_content(doc_id)}\n1 2 3\n版权所有20{doc_id}年")
        for doc_id in range(6)
    ]
    cleaned_df = drop_recurring_lines(table(spark, rows), keep_first=False).select(
        "doc_id", "text", "dropped_templates"
    )
    assert_same_rows(
        cleaned_df,
        [
            (doc_id, make_content(doc_id), ["1 2 3", "版权所有<*>年"])
            for doc_id in range(6)
        ],
    )


def test_stored_documents_match_reference(spark):
    rows = list(
        read_test_table("documents")[["doc_id", "text"]].itertuples(index=False)
    )
    cleaned_df = queries.line_dedup(spark, get_test_tables_dir()).select(
        "doc_id", "text", "dropped_templates"
    )
    assert_same_rows(cleaned_df, line_templates.cleaned(rows))


def test_random_corpus_with_ties_matches_reference_without_broadcast_joins(
    spark, no_broadcasts
):
    # Generate lines from a few patterns by randomly replacing some of their words.
    rng = random.Random(5)
    vocabulary = [
        *NAMES[:6],
        "7",
        "v2",
        "me@example.org",
        "reading",
        "today",
        "stories",
    ]
    patterns = [
        ["Read", "the", "news", *rng.choices(vocabulary, k=rng.choice([1, 4, 6]))]
        for _ in range(14)
    ]

    def generate_line() -> str:
        pattern = rng.choice(patterns)
        return " ".join(
            rng.choice(vocabulary) if rng.random() < 0.2 else word for word in pattern
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(3))) for doc_id in range(200)
    ]
    cleaned_df = drop_recurring_lines(table(spark, rows), min_documents=3).select(
        "doc_id", "text", "dropped_templates"
    )
    assert_same_rows(cleaned_df, line_templates.cleaned(rows, least=3))


def test_join_cardinality_in_large_leaf_is_bounded_by_word_count(spark, monkeypatch):
    rng = random.Random(1)
    original_attach = line_dedup.attach
    joined_dfs = []
    names = [first + second.lower() for first, second in product(NAMES[:10], repeat=2)]
    texts = [
        "This story was told {} {} to {} {}".format(*rng.choices(names, k=4))
        for _ in range(3_000)
    ]
    monkeypatch.setattr(
        line_dedup,
        "attach",
        lambda *args: joined_dfs.append(original_attach(*args)) or joined_dfs[-1],
    )
    assert drop_recurring_lines(table(spark, enumerate(texts))).count() == len(texts)
    assert len(texts) < max(df.count() for df in joined_dfs) <= 9 * len(texts)


def test_empty_input(spark):
    assert drop_recurring_lines(table(spark, [])).collect() == []
