"""Prefilter that drops text which cannot contain a repeat, before suffix sorting.

A window's anchor is the minimum hash of its fixed-width substrings (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor occurs in
no other document is guaranteed to be unique. Hash collisions can only cause false positives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadflow.llm.batches import (
    flatten,
    concatenate_ranges,
    lengths_to_offsets,
    run_start_mask,
    split_at_offsets,
)
from roadflow.llm.repeats.blocks import (
    BLOCK_SCHEMA,
    TEXT_KEY,
    Block,
    BlockTable,
    PieceIndex,
    BatchSizes,
    split_into_blocks,
    occurs_in_multiple_documents,
    make_spans_row,
)

# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed at a time, small enough for the arrays to stay in the CPU cache.
_CACHED_WINDOWS = 12_000
# Shared text is also split at about one in this many anchors, so near-duplicates share segments.
_ANCHORS_PER_SEGMENT = 11
# An anchor that keys at least this many segments in a block is a hot key and is salted by block.
_HOT_ANCHOR_THRESHOLD = 4
_SEGMENT_SCHEMA = (
    "anchor long, salt long, data binary, doc_id long, text_hash long, start long"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one piece that have the same anchor."""

    anchors: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _anchor_width(length: int) -> int:
    """Return the largest power of two (8 or more) within two thirds of the window length."""
    return 1 << (2 * length // 3).bit_length() - 1


def _rolling_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor, computing both the hash and its rolling minimum by doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    width = 8
    while width < _anchor_width(length):
        hashes = ((hashes ^ hashes >> 29)[:-width] + hashes[width:]) * _HASH_MULTIPLIER
        width *= 2
    while width < length:
        step = min(width - _anchor_width(length) + 1, length - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _find_anchor_runs(block: Block, length: int, n_ranges: int) -> _AnchorRuns:
    """Return the block's anchor runs. Each anchor holds its range index above the low 32 bits."""
    (data,), offsets = block.content, block.pieces.offsets
    hashes = np.empty(len(data) - length + 1, np.uint64)
    for start in range(0, len(hashes), _CACHED_WINDOWS):
        stop = start + _CACHED_WINDOWS
        hashes[start:stop] = _rolling_min_hashes(
            data[start : stop + length - 1], length
        )

    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(hashes)), offsets[piece_idx + 1] - length + 1
    )
    min_hashes = hashes[starts]
    anchors = ((min_hashes ^ min_hashes >> 29) % (n_ranges << 32)).astype(np.int64)
    return _AnchorRuns(
        *(values[starts < stops] for values in (anchors, piece_idx, starts, stops))
    )


def _build_anchor_requests(
    length: int, n_ranges: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    anchors = np.sort(_find_anchor_runs(block, length, n_ranges).anchors)
    distinct_anchors = anchors[run_start_mask(anchors)]
    return distinct_anchors >> 32, distinct_anchors.astype(np.uint32)


def _occurs_in_multiple_blocks(records: np.ndarray) -> np.ndarray:
    _, anchor_idx, block_counts = np.unique(
        records.view(np.uint32), return_inverse=True, return_counts=True
    )
    return (block_counts > 1)[anchor_idx]


def _extract_shared_segments(
    length: int, n_ranges: int, block: Block, _: np.ndarray, responses: np.ndarray
) -> pa.RecordBatch:
    """Return segments of windows whose anchors occur elsewhere, keyed by their minimum anchor."""
    runs = _find_anchor_runs(block, length, n_ranges)
    _, anchor_idx = np.unique(runs.anchors, return_inverse=True)
    is_shared = responses.view(bool) | occurs_in_multiple_documents(
        anchor_idx, len(responses), block.pieces.doc_ids[runs.piece]
    )
    anchors, _, starts, stops = (values[is_shared[anchor_idx]] for values in runs)

    is_segment_start = (anchors % _ANCHORS_PER_SEGMENT == 0) | (
        starts != np.roll(stops, 1)
    )
    starts = starts[is_segment_start]
    stops = stops[np.roll(is_segment_start, -1)] + length - 1
    data = block.content[0][concatenate_ranges(starts, stops - starts)]
    source_spans = pa.RecordBatch.from_struct_array(block.pieces.spans(starts, stops))
    min_anchors = np.minimum.reduceat(anchors, np.flatnonzero(is_segment_start))
    _, group_idx, group_sizes = np.unique(
        min_anchors, return_inverse=True, return_counts=True
    )
    return pa.record_batch(
        {
            "anchor": min_anchors,
            "salt": np.where(
                group_sizes[group_idx] < _HOT_ANCHOR_THRESHOLD,
                0,
                block.pieces.doc_ids[0],
            ),
            "data": split_at_offsets(data, lengths_to_offsets(stops - starts)),
            **{name: source_spans[name] for name in (*TEXT_KEY, "start")},
        }
    )


def _deduplicate_segments(
    length: int,
    sizes: BatchSizes,
    prepare: Callable[[Block], Block],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit spans for segments that an earlier document in the batch has, and blocks for the rest."""
    for batch in batches:
        source_columns = [batch[name].to_numpy() for name in (*TEXT_KEY, "start")]
        pieces = PieceIndex(*source_columns, flatten(batch["data"])[1])
        segment_ids = batch["data"].dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, segment_ids, pieces.doc_ids)
        is_duplicate = pieces.doc_ids > min_doc_ids[segment_ids]
        yield make_spans_row(
            pieces.spans(
                pieces.offsets[:-1][is_duplicate], pieces.offsets[1:][is_duplicate]
            )
        )
        for block in split_into_blocks(batch.filter(~is_duplicate), length, sizes):
            yield prepare(block).as_row(block.pieces.offsets[-1])


def prefilter_candidates(
    blocks: BlockTable,
    length: int,
    sizes: BatchSizes,
    prepare: Callable[[Block], Block] = Block._make,
) -> BlockTable:
    """Return the text that may still contain repeated windows, and the spans already confirmed.

    Similar segments are sorted next to each other. An exact duplicate of an earlier document's
    segment is emitted as a span, and the earlier copy represents it in later stages. Correctness
    does not require all copies to be co-located, so hot anchors can be salted. ``prepare`` is
    applied to each block before it is stored.
    """
    expected_anchors = 2 * blocks.size() // (length - _anchor_width(length) + 2)
    n_ranges = expected_anchors // sizes.range_keys + 1
    segments = blocks.exchange(
        partial(_build_anchor_requests, length, n_ranges),
        _occurs_in_multiple_blocks,
        partial(_extract_shared_segments, length, n_ranges),
        _SEGMENT_SCHEMA,
    )
    sorted_segments = segments.repartition("anchor", "salt").sortWithinPartitions(
        "anchor"
    )
    return BlockTable(
        sorted_segments.mapInArrow(
            partial(_deduplicate_segments, length, sizes, prepare), BLOCK_SCHEMA
        )
    )
