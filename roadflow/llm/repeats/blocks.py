"""Text blocks of about 1 MB, and a shuffle for comparing keys across blocks.

A suffix sort needs one record per byte. As Spark rows these would be dozens of times the size of
the corpus, so each block stores its records in packed arrays and deduplicates its keys before the
shuffle. This also prevents task skew, even from a passage shared by a third of all documents.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadflow.llm.batches import (
    flatten,
    concatenate_ranges,
    lengths_to_offsets,
    iter_rows,
    run_start_mask,
    split_at_offsets,
)
from roadflow.llm.storage import ScratchTable

# Composite key that identifies a text even when ids are duplicated.
TEXT_KEY = ["doc_id", "text_hash"]
_SPAN_TYPE = pa.struct([(name, "int64") for name in (*TEXT_KEY, "start", "stop")])
_BLOCK_ARROW_SCHEMA = pa.schema(
    [
        ("size", "int64"),
        ("pieces", "binary"),
        ("content", "binary"),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)

# Rows are large and already compressed, so the writer must check its buffers after each one.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


class BatchSizes(NamedTuple):
    """Batch sizes for each step of a task. They bound memory use and never affect the result."""

    block_bytes: int = 1024**2
    range_keys: int = 2_000_000


class PieceIndex(NamedTuple):
    """Maps block bytes ``offsets[i]`` to ``offsets[i + 1]`` to ``starts[i]`` in the source text."""

    doc_ids: np.ndarray
    text_hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Convert block-relative spans, each within one piece, to spans of the source texts."""
        piece_idx = np.searchsorted(self.offsets, starts, "right") - 1
        shift = self.starts[piece_idx] - self.offsets[piece_idx]
        fields = (
            self.doc_ids[piece_idx],
            self.text_hashes[piece_idx],
            starts + shift,
            stops + shift,
        )
        return pa.StructArray.from_arrays(fields, fields=list(_SPAN_TYPE))


class Block(NamedTuple):
    """An index of text pieces, with arrays holding either their raw bytes or their ranks."""

    pieces: PieceIndex
    content: Sequence[np.ndarray]

    @classmethod
    def unpack(cls, pieces: bytes, content: bytes) -> "Block":
        return cls(
            PieceIndex(*_decompress_arrays(pieces)), list(_decompress_arrays(content))
        )

    def as_row(self, size: int) -> pa.RecordBatch:
        """Serialize the block to a table row; ``size`` is its number of unresolved positions."""
        return pa.record_batch(
            [
                [size],
                [_compress_arrays(self.pieces)],
                [_compress_arrays(self.content)],
                [[]],
            ],
            _BLOCK_ARROW_SCHEMA,
        )


def make_spans_row(spans: pa.Array) -> pa.RecordBatch:
    """Build a table row that holds spans to remove and no block data."""
    return pa.record_batch(
        [[0], [None], [None], pa.ListArray.from_arrays([0, len(spans)], spans)],
        _BLOCK_ARROW_SCHEMA,
    )


def _compress_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress integer arrays, byte-shuffled as bytes of equal significance are mostly alike."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array[:0])
        np.save(
            buffer,
            np.ascontiguousarray(array.view(np.uint8).reshape(-1, array.itemsize).T),
        )
    return zstandard.compress(buffer.getbuffer(), level=1)


def _decompress_arrays(compressed: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(content := zstandard.decompress(compressed))
    while buffer.tell() < len(content):
        dtype = np.load(buffer).dtype
        yield np.stack(np.load(buffer), axis=1).view(dtype).ravel()


def split_into_blocks(
    segments: pa.RecordBatch, window_length: int, sizes: BatchSizes
) -> Iterator[Block]:
    """Split the rows' ``data``, located at ``start`` in the text with ``TEXT_KEY``, into blocks.

    Long data is split into overlapping pieces so that every window of ``window_length`` bytes is in
    exactly one piece. Data shorter than a window is skipped.
    """
    data, offsets = flatten(segments["data"])
    stride = sizes.block_bytes // 4
    n_pieces = -(-np.maximum(np.diff(offsets) - window_length + 1, 0) // stride)
    row_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    offsets_in_row = stride * concatenate_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_starts = offsets[row_idx] + offsets_in_row
    piece_stops = np.minimum(
        piece_starts + stride + window_length - 1, offsets[row_idx + 1]
    )
    doc_ids, hashes, starts = (
        segments[name].to_numpy()[row_idx] for name in (*TEXT_KEY, "start")
    )

    block_starts = np.flatnonzero(
        run_start_mask(
            lengths_to_offsets(piece_stops - piece_starts)[:-1] // sizes.block_bytes
        )
    )
    for in_block in map(slice, block_starts, [*block_starts[1:], len(row_idx)]):
        text = np.concatenate(
            [
                data[a:b]
                for a, b in zip(
                    piece_starts[in_block].tolist(), piece_stops[in_block].tolist()
                )
            ]
        )
        bounds = lengths_to_offsets(piece_stops[in_block] - piece_starts[in_block])
        yield Block(
            PieceIndex(
                doc_ids[in_block],
                hashes[in_block],
                starts[in_block] + offsets_in_row[in_block],
                bounds,
            ),
            [text],
        )


def occurs_in_multiple_documents(
    group_ids: np.ndarray, n_groups: int, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the groups whose members come from more than one document."""
    reference_ids = np.empty(n_groups, np.int64)
    is_multi_doc = np.zeros(n_groups, bool)
    reference_ids[group_ids] = doc_ids
    is_multi_doc[group_ids[doc_ids != reference_ids[group_ids]]] = True
    return is_multi_doc


class BlockTable(ScratchTable):
    """A scratch table of ``BLOCK_SCHEMA`` rows in shared storage, with a unique id per block."""

    def __init__(self, rows: DataFrame):
        rows_with_ids = rows.withColumn("block", monotonically_increasing_id())
        super().__init__(rows_with_ids, "text-blocks", _PARQUET_OPTIONS)
        self.blocks = self.rows.where(col("size") > 0).select(
            "block", "pieces", "content"
        )

    def size(self) -> int:
        """Return the number of unresolved positions."""
        return self.rows.agg(F.sum("size")).first()[0] or 0

    def save_spans(self) -> DataFrame:
        """Write the spans to a separate scratch table that outlives this one, and return them."""
        return ScratchTable(self.rows.select(inline("spans")), "spans").rows

    def exchange(
        self,
        map_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray], np.ndarray],
        merge_fn: Callable[[Block, np.ndarray, np.ndarray], pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Shuffle the blocks' records by key range, then shuffle one result per record back.

        ``map_fn`` returns a block's ascending range ids and the corresponding fixed-width records.
        ``reduce_fn`` takes the bytes of all records in one range and returns a value per record.
        ``merge_fn`` takes the block, its range ids and the bytes of its results, in the order that
        ``map_fn`` emitted the records, and returns rows of ``schema``.
        """
        message_schema = "range long, block long, count long, records binary"

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, *packed in iter_rows(batches):
                range_ids, records = map_fn(Block.unpack(*packed))
                bounds = np.append(
                    np.flatnonzero(run_start_mask(range_ids)), len(range_ids)
                )
                yield pa.record_batch(
                    {
                        "range": range_ids[bounds[:-1]].astype(np.int64),
                        "block": np.full(len(bounds) - 1, block_id),
                        "count": np.diff(bounds),
                        "records": split_at_offsets(records, bounds),
                    }
                )

        def reduce_range(messages: pa.Table) -> pa.Table:
            results = reduce_fn(flatten(messages["records"].combine_chunks())[0])
            results_by_block = split_at_offsets(
                results, lengths_to_offsets(messages["count"].to_numpy())
            )
            return messages.drop_columns("records").append_column(
                "records", results_by_block
            )

        def merge_results(block_row: pa.Table, messages: pa.Table) -> pa.Table:
            block = Block.unpack(
                block_row["pieces"][0].as_py(), block_row["content"][0].as_py()
            )
            messages = messages.sort_by("range")
            range_ids = np.repeat(
                messages["range"].to_numpy(), messages["count"].to_numpy()
            )
            results, _ = flatten(messages["records"].combine_chunks())
            return pa.Table.from_batches([merge_fn(block, range_ids, results)])

        reduced = (
            self.blocks.mapInArrow(map_blocks, message_schema)
            .groupBy("range")
            .applyInArrow(reduce_range, message_schema)
        )
        cogrouped = self.blocks.groupBy("block").cogroup(reduced.groupBy("block"))
        return cogrouped.applyInArrow(merge_results, schema)
