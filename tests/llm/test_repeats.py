"""Tests for repeated-passage removal, checked against a brute-force index of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm.repeats.blocks import (
    BLOCK_SCHEMA,
    Block,
    BlockTable,
    PieceIndex,
    BatchSizes,
)
from roadflow.llm.repeats.doubling import (
    prefix_widths,
    rank_leading_bytes,
    sort_prefixes,
)
from roadflow.llm.repeats.removal import find_repeats, remove_repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def make_overlapping_docs() -> list[tuple]:
    """Return rows with arbitrary IDs whose texts share substrings of about one window length."""
    rng = random.Random(6)
    texts = [generate_prose(10, 300), "ab" * 200, "\0" * 120, "é" * 90]
    for seed in range(80):
        parts = []
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            parts += [
                source[start : start + rng.choice([20, 47, 49, 50, 51, 300])],
                generate_prose(seed, seed % 3),
            ]
        texts.append("".join(parts))
    ids = [-(2**63), 2**63 - 1, None, *range(70)]
    return [(rng.choice(ids), text) for text in texts + texts[:10]]


@pytest.mark.parametrize(
    "length, sizes",
    [(50, BatchSizes()), (50, BatchSizes(2_000, 700)), (17, BatchSizes(9_000, 9_000))],
)
def test_removed_bytes_match_brute_force(spark, length, sizes):
    rows = [
        *make_edge_case_rows(1_500 if sizes != BatchSizes() else 60_000),
        *make_overlapping_docs(),
    ]
    rows.append((80, rows[15][1][5_000:]))
    result = find_repeats(
        make_documents_df(spark, rows, "repeats", "text_hash", "removed"), length, sizes
    )
    actual = [
        (r.doc_id, [tuple(span) for span in r.removed], r.kept_bytes)
        for r in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_repeated_spans(rows, length), key=repr
    )
    assert_extra_columns_preserved(result, "repeats", "text_hash")


def test_ranks_sort_shared_prefixes_lexicographically(spark):
    rng, widths = random.Random(7), prefix_widths(20)
    texts = [bytes(rng.choices(b"\0a\xff", [1, 12, 1], k=400)) for _ in range(3)]
    blocks = [
        Block(
            PieceIndex(*map(np.array, ([n], [0], [0], [0, 400]))),
            [np.frombuffer(text, np.uint8)],
        )
        for n, text in enumerate(texts)
    ]
    rows = pa.Table.from_batches(
        [rank_leading_bytes(widths[0], block).as_row(400) for block in blocks]
    )
    table, _ = sort_prefixes(
        BlockTable(spark.createDataFrame(rows, BLOCK_SCHEMA)),
        widths,
        BatchSizes(400, 150),
    )

    ranked = set()
    for row in table.blocks.collect():
        pieces, (ranks, rank_indices) = Block.unpack(row.pieces, row.content)
        text = texts[pieces.doc_ids[0]]
        ranked |= {
            (ranks[rank_indices[pos] - 1], text[pos : pos + 20])
            for pos in np.flatnonzero(rank_indices)
        }
    a, b, c = ({text[pos : pos + 20] for pos in range(381)} for text in texts)
    assert [prefix for _, prefix in sorted(ranked)] == sorted(a & b | a & c | b & c)
    assert len(dict(ranked)) == len(ranked) > 20


def test_remove_repeats_keeps_first_occurrence_and_preserves_valid_utf8(spark):
    passage = generate_prose(11, 30)
    rows = [
        (1, f"é{passage}ä"),
        (2, f"new ũ{passage}ö end"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    docs = make_documents_df(spark, rows, "kept_text")
    deduplicated = remove_repeats(docs)
    assert deduplicated.columns == docs.columns
    expected = [rows[0], (2, "new  end"), (3, ""), *rows[3:]]
    assert_same_rows(
        collect_rows(deduplicated), [(*row, "kept_text") for row in expected]
    )


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
