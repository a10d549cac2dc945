"""Tests for finite-state token counting, checked against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from roadflow.llm.tokens.counts import count_tokens, prefix_scan
from roadflow.llm.tokens.vocabulary import tokenizer_path
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
)


def test_prefix_scan_preserves_operand_order():
    for size in range(12):
        letters = np.array(list("abcdefghijkl"[:size]), object)
        assert list(prefix_scan(letters, np.add)) == [
            "abcdefghijkl"[: n + 1] for n in range(size)
        ]


@pytest.mark.parametrize("chunk_size, max_states", [(120, 30_000), (3, 10)])
def test_counts_match_reference_tokenizer_regardless_of_chunk_size(
    spark, configure, chunk_size, max_states
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    rng = random.Random(chunk_size)
    tokens = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    characters = [
        chr(rng.choice([rng.randrange(0xD800), rng.randrange(0x300)]))
        for _ in range(900)
    ]
    random_texts = [
        "".join(rng.choices(parts, k=12))
        for parts in (tokens, characters, EDGE_CASE_TEXTS[1:]) * 120
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts),
        (0, "a" * 5_001),
        (0, "".join(map(chr, range(0x300)))),
    ]

    docs = make_documents_df(spark, rows, "n_tokens", "a.b")
    counts_df = count_tokens(
        docs, tokenizer_path(WORD_TOKENIZER), chunk_size, max_states
    )
    actual = collect_rows(counts_df.select("text", "n_tokens"))
    assert len(actual) == len(rows)
    assert [
        text for text, n in actual if n != len(tokenizer.encode(text or "").ids)
    ] == []
    assert_extra_columns_preserved(counts_df.drop("n_tokens"), "a.b")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(WORD_TOKENIZER)
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(rows)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="with word ends"):
        count_tokens(make_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER))
