"""Distributed suffix sorting by prefix doubling (Manber and Myers, 1993).

Each position is initially ranked by its first few bytes. Each step sorts the pairs (rank at p, rank
at p + offset) of all positions, using a sample sort whose ranges are shuffled by Spark. A pair's
index in that order is the rank of a prefix about twice as long. A position is pruned once no other
document contains its prefix. Iteration stops when no positions remain or prefixes reach the window
length. Equal windows are then adjacent in sort order, and each is assigned their minimum doc id.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from roadflow.llm.batches import iter_rows, run_start_mask
from roadflow.llm.repeats.blocks import (
    BLOCK_SCHEMA,
    Block,
    BlockTable,
    BatchSizes,
    occurs_in_multiple_documents,
    make_spans_row,
)
from roadflow.llm.storage import ScratchTable

_SAMPLES_PER_RANGE = 16
_DROPPED_RANK = 0


def prefix_widths(length: int) -> list[int]:
    """Return widths that at most double, from 8 bytes or less to ``length``, e.g. 7, 13, 25, 50."""
    return [length] if length <= 8 else [*prefix_widths(-(-length // 2)), length]


def _make_ranked_block(
    block: Block, ranks: np.ndarray, positions: np.ndarray, group_ids: np.ndarray
) -> Block:
    """Build a block holding the sorted distinct ranks and each position's 1-based rank index."""
    rank_indices = np.full(block.pieces.offsets[-1], _DROPPED_RANK, np.uint32)
    rank_indices[positions] = group_ids + 1
    return Block(block.pieces, [ranks, rank_indices])


def rank_leading_bytes(width: int, block: Block) -> Block:
    """Rank each position in a text block by its next ``width`` bytes, read as an integer."""
    data = np.pad(block.content[0], (0, 7))
    prefixes = np.ndarray(len(data) - 7, ">u8", data, strides=1) >> 8 * (8 - width)
    ranks, group_ids = np.unique(prefixes, return_inverse=True)
    return _make_ranked_block(block, ranks, slice(None), group_ids)


def _byte_width(max_value: int) -> int:
    return max(1, -(-max_value.bit_length() // 8))


def _to_big_endian(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """Encode unsigned integers as fixed-width byte strings that preserve numeric sort order."""
    value_bytes = values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - n_bytes :]
    return np.ascontiguousarray(value_bytes).view(f"S{n_bytes}").ravel()


@dataclass(frozen=True)
class _DoublingStep:
    """A sort step that extends ranked prefixes from ``width - offset`` to ``width`` bytes."""

    offset: int
    width: int
    rank_bytes: int
    splitters: np.ndarray | None = None

    def pairs(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the active positions and their rank pairs, packed as order-preserving integers."""
        (_, rank_indices), stops = block.content, block.pieces.offsets[1:]
        is_active = rank_indices != _DROPPED_RANK
        is_active[: -self.offset] &= is_active[self.offset :]
        is_active[stops[:, None] - np.arange(1, self.width)] = False
        positions = np.flatnonzero(is_active)
        first = rank_indices[positions]
        second = rank_indices[positions + self.offset]
        return positions, first.astype(np.int64) << 32 | second

    def keys(self, block: Block, pairs: np.ndarray) -> np.ndarray:
        """Encode pairs as byte-string sort keys that are comparable across blocks."""
        ranks = _to_big_endian(block.content[0], self.rank_bytes)
        rank_pairs = np.column_stack(
            [ranks[(pairs >> 32) - 1], ranks[(pairs & 2**32 - 1) - 1]]
        )
        return rank_pairs.view(f"S{2 * self.rank_bytes}").ravel()


def _with_splitters(
    step: _DoublingStep, table: BlockTable, keys_per_range: int
) -> _DoublingStep:
    """Sample keys to pick splitters that give ranges of about ``keys_per_range`` positions."""
    sample_rate = min(1.0, _SAMPLES_PER_RANGE / keys_per_range)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, *packed in iter_rows(batches):
            block = Block.unpack(*packed)
            rng = np.random.default_rng(block_id)
            _, pairs = step.pairs(block)
            sampled_pairs = rng.choice(pairs, rng.binomial(len(pairs), sample_rate))
            yield pa.record_batch({"keys": [step.keys(block, sampled_pairs).tobytes()]})

    sampled_keys = (
        table.blocks.mapInArrow(sample_keys, "keys binary")
        .toArrow()["keys"]
        .to_pylist()
    )
    samples = np.sort(np.frombuffer(b"".join(sampled_keys), f"S{2 * step.rank_bytes}"))
    return replace(
        step, splitters=np.unique(samples[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    )


def _doc_ids_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return np.repeat(
        block.pieces.doc_ids, np.diff(np.searchsorted(positions, block.pieces.offsets))
    )


def _merge_sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the blocks' sorted runs; return the sort order and each distinct key's start index."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(run_start_mask(keys[order]))


def _scatter_to_keys(
    values: np.ndarray, order: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Scatter one value per distinct key of ``_merge_sorted_runs`` to the original positions."""
    scattered = np.empty(len(order), values.dtype)
    scattered[order] = np.repeat(values, np.diff(run_starts, append=len(order)))
    return scattered


def _rerank(table: BlockTable, step: _DoublingStep) -> BlockTable:
    """Rank each pair by its range id (high bits) and its index within the range (low 32 bits)."""

    def emit_distinct_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(step.pairs(block)[1])
        keys = step.keys(block, pairs[run_start_mask(pairs)])
        return np.searchsorted(step.splitters, keys), keys

    def rank_and_flag_shared(records: np.ndarray) -> np.ndarray:
        order, run_starts = _merge_sorted_runs(records.view(step.splitters.dtype))
        in_multiple_blocks = np.diff(run_starts, append=len(order)) > 1
        return _scatter_to_keys(
            2 * np.arange(len(run_starts), dtype=np.uint32) + in_multiple_blocks,
            order,
            run_starts,
        )

    def update_ranks(
        block: Block, range_ids: np.ndarray, results: np.ndarray
    ) -> pa.RecordBatch:
        positions, pairs = step.pairs(block)
        _, group_ids = np.unique(pairs, return_inverse=True)
        ranks_in_range, in_multiple_blocks = np.divmod(results.view(np.uint32), 2)
        is_shared = occurs_in_multiple_documents(
            group_ids, len(ranks_in_range), _doc_ids_at(block, positions)
        )
        is_shared |= in_multiple_blocks == 1
        is_active = is_shared[group_ids]
        new_group_ids = (np.cumsum(is_shared) - 1)[group_ids[is_active]]
        ranked = _make_ranked_block(
            block,
            (range_ids << 32 | ranks_in_range)[is_shared],
            positions[is_active],
            new_group_ids,
        )
        return ranked.as_row(len(new_group_ids))

    return BlockTable(
        table.exchange(
            emit_distinct_keys, rank_and_flag_shared, update_ranks, BLOCK_SCHEMA
        )
    )


def _find_duplicate_spans(
    table: BlockTable, step: _DoublingStep, id_range: tuple[int, int]
) -> DataFrame:
    """Find duplicate spans in a final sort, where each pair carries its per-block minimum id."""
    min_id = id_range[0]
    id_bytes = _byte_width(id_range[1] - id_range[0])
    record_dtype = np.dtype([("key", step.splitters.dtype), ("doc", f"S{id_bytes}")])

    def encode_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
        return _to_big_endian((doc_ids - min_id).view(np.uint64), id_bytes)

    def emit_local_min_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
        positions, pairs = step.pairs(block)
        distinct_pairs, group_ids = np.unique(pairs, return_inverse=True)
        min_doc_ids = np.full(len(distinct_pairs), id_range[1])
        np.minimum.at(min_doc_ids, group_ids, _doc_ids_at(block, positions))
        records = np.empty(len(distinct_pairs), record_dtype)
        records["key"], records["doc"] = step.keys(
            block, distinct_pairs
        ), encode_doc_ids(min_doc_ids)
        return np.searchsorted(step.splitters, records["key"]), records.view(
            f"S{record_dtype.itemsize}"
        )

    def find_global_min_ids(records: np.ndarray) -> np.ndarray:
        order = np.argsort(records.view(f"S{record_dtype.itemsize}"), kind="stable")
        sorted_records = records.view(record_dtype)[order]
        run_starts = np.flatnonzero(run_start_mask(sorted_records["key"]))
        return _scatter_to_keys(sorted_records["doc"][run_starts], order, run_starts)

    def build_spans(block: Block, _: np.ndarray, results: np.ndarray) -> pa.RecordBatch:
        positions, pairs = step.pairs(block)
        _, group_ids = np.unique(pairs, return_inverse=True)
        min_doc_ids = results.view(record_dtype["doc"])[group_ids]
        duplicates = positions[
            min_doc_ids != encode_doc_ids(_doc_ids_at(block, positions))
        ]
        is_span_start = run_start_mask(duplicates - np.arange(len(duplicates)))
        return make_spans_row(
            block.pieces.spans(
                duplicates[is_span_start],
                duplicates[np.roll(is_span_start, -1)] + step.width,
            )
        )

    spans_df = table.exchange(
        emit_local_min_ids, find_global_min_ids, build_spans, BLOCK_SCHEMA
    )
    return ScratchTable(spans_df.select(inline("spans")), "spans").rows


def sort_prefixes(
    table: BlockTable, widths: list[int], sizes: BatchSizes
) -> tuple[BlockTable, int]:
    """Extend the blocks' ranks from the first width to the last, dropping each superseded table.

    Returns the final table and the number of bytes needed to store a rank.
    """
    rank_bytes = widths[0]
    for prev_width, width in zip(widths, widths[1:]):
        if not table.size():
            break
        step = _with_splitters(
            _DoublingStep(width - prev_width, width, rank_bytes),
            table,
            sizes.range_keys,
        )
        with table:
            table, rank_bytes = _rerank(table, step), 4 + _byte_width(
                len(step.splitters)
            )
    return table, rank_bytes


def find_repeated_windows(
    table: BlockTable, window_length: int, id_range: tuple[int, int], sizes: BatchSizes
) -> DataFrame:
    """Return the spans covered by windows that also occur in a document with a smaller id.

    ``table`` must hold blocks from ``rank_leading_bytes`` and is dropped by this call. All ids must
    be within ``id_range``, inclusive.
    """
    *widths, _ = prefix_widths(window_length)
    table, rank_bytes = sort_prefixes(table, widths, sizes)
    with table:
        step = _with_splitters(
            _DoublingStep(window_length - widths[-1], window_length, rank_bytes),
            table,
            sizes.range_keys,
        )
        return _find_duplicate_spans(table, step, id_range)
