"""End-to-end pipeline tests on a corpus that contains a test case for each stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from sparkathlon.llm.frames import materialize
from sparkathlon.llm.packing import assemble_sequences
from tests.llm.corpora import prose, read_test_table, table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
FOOTER = "\nAll rights reserved."


def test_each_stage_produces_expected_output(spark):
    texts = {
        doc_id: prose(doc_id, 100 + 10 * doc_id) + FOOTER * (doc_id < 10)
        for doc_id in range(30)
    }
    texts |= {
        30: prose(30, 9_000),
        31: prose(30, 9_000) + " again",
        32: texts[20],
        33: None,
        34: "",
        35: "spam " * 90,
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None, "mine")
        for doc_id, text in texts.items()
    ]
    df = input_df = table(spark, [*rows, rows[15]], DOCUMENTS_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, "unused"))
        stage_outputs.append(df.collect())
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs

    assert (
        sorted(row.doc_id for row in filtered)
        == sorted([*range(33), 15])
        == sorted(row.doc_id for row in cleaned)
    )
    for row in cleaned:
        assert row.text == texts[row.doc_id].removesuffix(FOOTER if row.doc_id else "")
        assert (row.n_chars, row.kept) == (len(row.text), "mine")
    assert sorted(row.doc_id for row in deduplicated) == list(range(31))
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(deduplicated) and 1 < max(copy_counts.values()) <= 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)
    sequences = {row.sequence_id: row.ids for row in assemble_sequences(df).collect()}
    assert sum(map(len, sequences.values())) == 4 * sum(row.length for row in packed)
    for row in packed:
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).select(
        *read_test_table("documents").columns
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
