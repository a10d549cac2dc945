"""Tests for the built-in reports and the corpus pipeline, using sample tables and synthetic cases."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import queries
from roadflow.llm.tokens.bpe import decode_documents
from roadflow.llm.tokens.vocabulary import tokenizer_path
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_reports_match_reference_tokenizer(spark, tiny_dir, texts, library):
    ids = {
        n: np.array(library.encode(text).ids, "<u4").tobytes()
        for n, text in texts.items()
    }
    expected = [
        (n, len(encoded) // 4, sha256(encoded), sha256(texts[n].encode()))
        for n, encoded in ids.items()
    ]
    assert_same_rows(collect_rows(queries.token_round_trip(spark, tiny_dir)), expected)

    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    for piece in pieces:
        piece_bytes = (ids[piece.doc_id] + bytes(4))[4 * piece.start :][
            : 4 * piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_bytes)
    total_tokens = sum(len(encoded) // 4 + 1 for encoded in ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2

    word_tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    counts = {n: len(word_tokenizer.encode(text).ids) for n, text in texts.items()}
    expected = [
        (n, len(texts[n].encode()), count, count > 2048) for n, count in counts.items()
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, tiny_dir)), expected)


def test_duplicate_reports_match_brute_force(spark, tiny_dir, texts):
    fingerprints = {n: brute_force.simhash(text) for n, text in texts.items()}
    groups = brute_force.hamming_components(fingerprints.values(), 3)
    members = [[n for n in texts if fingerprints[n] in group] for group in groups]
    expected = [
        (n, f"{fingerprints[n]:016x}", min(ids)) for ids in members for n in ids
    ]
    assert_same_rows(collect_rows(queries.near_duplicates(spark, tiny_dir)), expected)

    expected = [
        (
            n,
            len(texts[n].encode()),
            sum(stop - start for start, stop in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for n, spans, kept_bytes in brute_force.remove_repeated_spans(
            list(texts.items())
        )
    ]
    assert_same_rows(collect_rows(queries.repeated_passages(spark, tiny_dir)), expected)


def test_shard_report_includes_size_of_every_document(spark, tiny_dir, texts):
    rows = queries.shard_assignments(spark, tiny_dir).collect()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows)


def test_filters_agree_with_held_out_labels(spark, small_dir):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    scores = queries.toxicity_scores(spark, small_dir).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6

    results = (
        queries.quality_verdicts(spark, small_dir).toArrow().to_pandas().merge(labels)
    )
    base_failed = (results.n_words < 20) | (
        100 * results.n_repeat_words > 30 * results.n_words
    )
    assert (
        list(results.base_failed) == list(base_failed)
        and not results.kept[base_failed].any()
    )
    assert (results.kept == results.quality)[~base_failed].mean() >= 0.99


def write_corpus(spark, data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    docs = make_documents_df(spark, rows, "score", "label").withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_pipeline_removes_only_toxic_low_quality_and_duplicate_content(
    spark, tmp_path, codec
):
    clean = {n: generate_prose(n, 200) for n in range(40)}
    passage = generate_prose(99, 60)
    clean[0] += passage
    # Synthetic toxic and low-quality documents.
    toxic = [
        (100 + n, generate_prose(100 + n, 100) + "stupid idiot, you scum")
        for n in range(12)
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (300, " ### ".join(generate_prose(300, 90).split())),
    ]
    duplicates = [
        (1, clean[1]),
        (400, clean[2].replace("the ", "The  ")),
        (None, clean[3]),
    ]
    repeated_passage_row = (500, f"{generate_prose(500, 100)}[{passage}]")
    rows = [*clean.items(), *toxic, *low_quality, *duplicates, repeated_passage_row]
    labels = [*((n, 0) for n in range(20)), *((n, 1) for n, _ in toxic[:6])]

    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))
    expected = [
        (n, text + "!")
        for n, text in {**clean, 500: generate_prose(500, 100) + "[]"}.items()
    ]
    assert_same_rows(
        collect_rows(decode_documents(packed, codec).select("doc_id", "decoded")),
        expected,
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
