"""Tests for sequence packing, checked against a reference that packs one item at a time."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadflow.llm.tokens.bin_plan import plan_bins
from roadflow.llm.tokens.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 30), max_size=80), capacity=st.integers(30, 32))
def test_bin_plan_matches_brute_force(lengths, capacity):
    bin_fills = defaultdict(int)
    placed_counts = Counter()
    for length, first_item, first_bin, n_bins, per_bin, offset in plan_bins(
        Counter(lengths), capacity
    ):
        assert first_item == placed_counts[length]
        placed_counts[length] += n_bins * per_bin
        for bin_id in range(first_bin, first_bin + n_bins):
            assert bin_fills[bin_id] == offset
            bin_fills[bin_id] += per_bin * length
    assert placed_counts == Counter(lengths)
    assert sorted(bin_fills.values()) == brute_force.packed_bin_fills(lengths, capacity)


def test_bin_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(plan_bins({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_packs_every_token_once_and_splits_only_long_documents(
    spark, codec, library, many_partitions
):
    boundary_rows = [(50, " the" * 63), (51, " the" * 64), (52, " the" * 127)]
    rows = [
        *make_edge_case_rows(8_000),
        *boundary_rows,
        *((100 + n, generate_prose(n, n % 25)) for n in range(200)),
    ]
    pieces = tokenize_pieces(
        make_documents_df(spark, rows, "length"), codec, capacity=64
    )
    conflicting_columns = {name: lit(name) for name in ("item", "placement", "offset")}
    packed = pack_pieces(pieces.withColumns(conflicting_columns), capacity=64)
    assert_extra_columns_preserved(packed, "item", "placement")

    expected = []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "").ids, 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_same_rows(actual, expected)
    assert sorted(sequences) == list(range(len(sequences)))
    expected_fills = brute_force.packed_bin_fills([piece[3] for piece in expected], 64)
    assert sorted(len(ids) // 4 for ids in sequences.values()) == expected_fills


def test_empty_input_produces_no_sequences(spark, codec):
    assert (
        pack_pieces(tokenize_pieces(make_documents_df(spark, []), codec)).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(make_df(spark, "length bigint", [(3,), (length,)]), capacity=64)
