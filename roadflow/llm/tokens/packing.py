"""Pack documents into training sequences, splitting only those longer than one sequence.

Packing is global: it is planned once from the histogram of all piece lengths (see ``bin_plan``).
Each piece is then joined to the plan by its row number among the pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from roadflow.functions.columns import unique_column_name
from roadflow.llm.batches import (
    flatten,
    concatenate_ranges,
    limit_batch_bytes,
    lengths_to_offsets,
    split_at_offsets,
)
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.numbering import with_group_row_number
from roadflow.llm.storage import ScratchTable
from roadflow.llm.tokens.bin_plan import Placement, plan_bins
from roadflow.llm.tokens.bpe import ID_BYTES, Codec

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(
    docs: DataFrame, codec: Codec, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``;
    other columns are dropped. Only a document's first piece can be shorter than ``capacity``. Null
    or empty text produces one piece containing only ``end_id``. Rows with a null or duplicate
    ``doc_id`` are processed like any other.
    """
    limit_batch_bytes(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten(codec.encode(batch["text"]))
            ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, end_id)
            token_counts = np.diff(offsets) // ID_BYTES + 1
            n_pieces = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(token_counts)), n_pieces)
            piece_idx = concatenate_ranges(np.zeros_like(n_pieces), n_pieces)
            stops = (
                token_counts[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(stops, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": split_at_offsets(ids, lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows that have a ``length``.

    Every row gets a unique position, including duplicate rows. Raises ValueError if a length is
    null or outside 1 to ``capacity``. The input is materialized once and shuffled once.
    """
    spark = pieces.sparkSession
    pieces = ScratchTable(pieces.drop("sequence_id", "offset"), "pieces").rows
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    placements = np.array(plan_bins(histogram, capacity), np.int64)
    plan_table = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), Placement._fields
    )

    item_col = unique_column_name(pieces, "item")
    placement_col = unique_column_name(pieces, "placement")
    plan_df = spark.createDataFrame(plan_table).select(struct("*").alias(placement_col))
    length, first_item, first_bin, n_bins, per_bin, offset = (
        col(placement_col)[field] for field in Placement._fields
    )
    relative_idx = col(item_col) - first_item
    join_condition = (
        (col("length") == length)
        & (relative_idx >= 0)
        & (relative_idx < n_bins * per_bin)
    )
    return (
        with_group_row_number(pieces, "length", item_col)
        .join(broadcast(plan_df), join_condition)
        .withColumn(
            "sequence_id", first_bin + call_function("div", relative_idx, per_bin)
        )
        .withColumn("offset", offset + relative_idx % per_bin * length)
        .drop(item_col, placement_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
