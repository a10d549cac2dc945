"""Tests for BPE encoding, decoding and the lexicon, checked against the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from roadflow.llm.batches import flatten
from roadflow.llm.queries import WORD_TOKENIZER
from roadflow.llm.tokens import bpe
from roadflow.llm.tokens.lexicon import Lexicon
from roadflow.llm.tokens.vocabulary import tokenizer_path
from roadflow.llm.tokens.words import split_into_batches
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

_EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'",
    "s",
    "ll",
    "re",
    "aa",
    "1",
    "!",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


def unpack_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()


def look_up(lexicon: Lexicon, words: list[bytes]) -> list[tuple]:
    ids, offsets = lexicon.look_up(*flatten(pa.array(words, pa.binary())))
    return [tuple(word_ids) for word_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, max_size=8))
def test_encode_matches_reference_tokenizer(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert list(map(unpack_token_ids, encoded.to_pylist())) == [
        library.encode(text).ids for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == texts


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, max_size=8), limit=st.integers(1, 20))
def test_split_into_batches_preserves_tokenization(library, texts, limit):
    batches, offsets = split_into_batches(pa.array(texts, pa.string()), limit)
    ids = [library.encode(part).ids for batch in batches for part in batch.to_pylist()]
    concatenated = [
        sum(ids[start:stop], []) for start, stop in zip(offsets, offsets[1:])
    ]
    assert concatenated == [library.encode(text).ids for text in texts]


def test_encodes_text_spanning_multiple_batches(codec, library):
    paragraph = f" {generate_prose(1, 2_000)}end"
    encoded = codec.encode(pa.array(["", paragraph * 1_000, "", "end"])).to_pylist()
    expected = [
        [],
        library.encode(paragraph).ids * 1_000,
        [],
        library.encode("end").ids,
    ]
    assert list(map(unpack_token_ids, encoded)) == expected


def test_lexicon_shares_suffixes_and_matches_only_known_words(tmp_path):
    entries = {
        b"walking": (1, 9),
        b"talking": (2, 9),
        b"walk": (1,),
        b"talk": (2,),
        b"\xff": (7,),
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.map_file(str(tmp_path / "lexicon"))
    assert len(lexicon.final_outputs) == 1 + len("walking")
    assert look_up(lexicon, [*entries, b"wal", b"walkings", b"x"]) == [
        *entries.values(),
        (),
        (),
        (),
    ]
    assert look_up(Lexicon.compile({}), [b"walk"]) == [()]


def test_encoding_with_compiled_lexicon_matches_reference_tokenizer(
    spark, codec, library
):
    rows = [*make_edge_case_rows(), (99, generate_prose(7, 9_000).replace(" ", ""))]
    docs = make_documents_df(spark, rows, "ids", "round_trip")
    compiled = bpe.compile_lexicon(docs, codec, max_words=500)
    lexicon = Lexicon.map_file(SparkFiles.get(compiled.lexicon_file))
    assert look_up(lexicon, [b" the", b"one"]) == [
        tuple(library.encode(" the").ids),
        (),
    ]

    round_trip_df = bpe.round_trip_documents(docs, compiled)
    assert_extra_columns_preserved(round_trip_df, "round_trip")
    for result in (
        round_trip_df,
        bpe.decode_documents(bpe.encode_documents(docs, compiled), codec),
    ):
        actual = collect_rows(result.select("text", "ids", "decoded"))
        assert len(actual) == len(rows)
        for text, ids, decoded in actual:
            assert (unpack_token_ids(ids), decoded) == (
                library.encode(text or "").ids,
                text or "",
            )


def test_decode_matches_reference_tokenizer(spark, codec, library):
    sequences = [
        [],
        [50256, 0],
        [99_999, 262],
        library.encode("😀").ids[:1],
        list(range(90, 260)),
    ]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in sequences]
    decoded = bpe.decode_documents(
        make_df(spark, "ids binary", [*rows, (None,)]), codec
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [text for _, text in collect_rows(decoded)] == [*expected, ""]


def test_round_trip_handles_empty_corpus_and_invalid_utf8(spark, codec):
    empty_df = make_documents_df(spark, [])
    compiled = bpe.compile_lexicon(empty_df, codec)
    assert bpe.round_trip_documents(empty_df, compiled).collect() == []
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.round_trip_documents(invalid_utf8_df, compiled).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Codec.load(tokenizer_path(WORD_TOKENIZER))
