"""Tests for content-defined chunking (checked against a bytewise reference) and containment."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

from roadflow.llm import fingerprints
from roadflow.llm.fingerprints import (
    ChunkingConfig,
    fingerprint_to_hex,
    containment,
    with_fingerprint,
)
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def chunk_bytewise(data: bytes, config: ChunkingConfig) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for stop, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR_TABLE[byte])) % 2**16
        size = stop - start
        bits = config.normal_bits + config.normalisation * (
            1 if size <= 2**config.normal_bits else -1
        )
        at_boundary = size >= config.min_size and rolling_hash >> (16 - bits) == 0
        if at_boundary or size == config.max_size or stop == len(data):
            chunks.append(data[start:stop])
            start, rolling_hash = stop, 0
    return chunks


@pytest.mark.parametrize("sizes", [ChunkingConfig(), ChunkingConfig(64, 8, 400, 2)])
def test_chunks_match_bytewise_rolling_hash(sizes):
    for text in ["\0" * 1_000, *(text or "" for _, text in make_edge_case_rows(5_000))]:
        assert list(sizes.split(text.encode())) == chunk_bytewise(text.encode(), sizes)


def test_containment_is_fraction_of_shared_bytes_regardless_of_offset(spark):
    text = generate_prose(1, 2_000)
    other = generate_prose(2, 2_000)
    cases = [
        (text, text, 1),
        (text, other + "shifted" + text, 1),
        (text, text[: len(text) // 4], 0.25),
        (text, other, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    pairs = make_df(spark, "part string, whole string, expected double", cases)
    pairs = with_fingerprint(with_fingerprint(pairs, "part", "part"), "whole", "whole")
    for actual, expected in collect_rows(
        pairs.select(containment(col("part"), col("whole")), "expected")
    ):
        assert actual == pytest.approx(expected, abs=0.02)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    fingerprinted = with_fingerprint(
        make_documents_df(spark, make_edge_case_rows(), "fingerprint", "a.b")
    )
    assert_extra_columns_preserved(fingerprinted, "a.b")
    actual = collect_rows(
        fingerprinted.select(
            coalesce("text", lit("")), fingerprint_to_hex(col("fingerprint"))
        )
    )
    assert len(actual) == len(make_edge_case_rows())
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
    assert dict(actual)[""] == ""
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []
