"""Tests for each pipeline stage in isolation, on edge-case rows that upstream stages would drop."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
)

FIRST = generate_prose(1, 80)
SECOND = generate_prose(2, 80)
THIRD = generate_prose(3, 80)
LONG = generate_prose(0, 30_000)
BLANK_TEXT_ROWS = [(1, None), (2, ""), (3, " \n")]
NON_BLANK_TEXT_ROWS = [
    (4, LONG),
    (5, FIRST),
    (5, FIRST),
    (5, SECOND),
    (6, FIRST),
    (None, THIRD),
]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """
    counts kept score toxic votes fingerprint label copies component_id kept_id kept_hash
    text_hash repeats start stop data _salt _lookup_doc_id ids length piece offset item
""".split()


@pytest.fixture
def run_stage(spark, tmp_path):
    labels = [(1, None), (None, 1), (4, 0), (5, 0), (5, 0)]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs = make_documents_df(
        spark, BLANK_TEXT_ROWS + NON_BLANK_TEXT_ROWS, *CONFLICTING_COLUMNS
    ).withColumns(null_columns)

    def run(stage):
        result = stage(spark, docs, str(tmp_path))
        if stage is not corpus_pipeline.pack_sequences:
            assert result.dtypes == docs.dtypes
            assert_extra_columns_preserved(result, *CONFLICTING_COLUMNS)
        return result

    return run


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.filter_quality, NON_BLANK_TEXT_ROWS),
        (corpus_pipeline.filter_toxicity, BLANK_TEXT_ROWS + NON_BLANK_TEXT_ROWS),
        (
            corpus_pipeline.deduplicate_documents,
            [(1, None), (4, LONG), (5, FIRST), (5, SECOND), (None, THIRD)],
        ),
    ],
)
def test_filter_stage_returns_retained_rows_unchanged(run_stage, stage, kept):
    assert_same_rows(collect_rows(run_stage(stage).select("doc_id", "text")), kept)


def test_deduplicate_passages_keeps_all_rows_and_updates_n_chars(run_stage):
    deduplicated_rows = [
        (doc_id, "" if doc_id == 6 else text)
        for doc_id, text in BLANK_TEXT_ROWS + NON_BLANK_TEXT_ROWS
    ]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in deduplicated_rows
    ]
    result = run_stage(corpus_pipeline.deduplicate_passages)
    assert_same_rows(collect_rows(result.select("doc_id", "text", "n_chars")), expected)


def test_pack_sequences_places_every_token_exactly_once(run_stage, library):
    pieces = (
        run_stage(corpus_pipeline.pack_sequences)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    token_counts = [
        len(library.encode(text or "").ids) + 1
        for _, text in BLANK_TEXT_ROWS + NON_BLANK_TEXT_ROWS
    ]
    assert sum(piece.length for piece in pieces) == sum(token_counts)
    assert sum(piece.piece == 0 for piece in pieces) == len(token_counts)
    sequence_lengths = {}
    for piece in pieces:
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 2048
