"""Exact substring deduplication (Lee et al., 2022), keeping repeats in the earliest document.

Text that cannot contain a repeat is filtered out first (``narrowing``), and the suffixes of the
rest are sorted (``doubling``). Neither step misses a match or accepts one based on a hash alone.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadflow.functions.columns import unique_column_name
from roadflow.llm.batches import limit_batch_bytes
from roadflow.llm.columns import utf8_bytes
from roadflow.llm.repeats.blocks import (
    BLOCK_SCHEMA,
    TEXT_KEY,
    BlockTable,
    BatchSizes,
    split_into_blocks,
)
from roadflow.llm.repeats.doubling import (
    prefix_widths,
    rank_leading_bytes,
    find_repeated_windows,
)
from roadflow.llm.repeats.narrowing import prefilter_candidates
from roadflow.operators.joins import skew_safe_join

MATCH_BYTES = 50
_MIN_MATCH_BYTES = 12


def find_repeated_spans(
    docs: DataFrame, length: int = MATCH_BYTES, sizes: BatchSizes = BatchSizes()
) -> DataFrame:
    """Find byte spans covering every window that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``text_hash`` (the text's ``xxhash64``), ``start`` and ``stop``. The spans
    of a text may overlap.
    """
    if length < _MIN_MATCH_BYTES:
        raise ValueError(f"A match must have at least {_MIN_MATCH_BYTES} bytes.")
    limit_batch_bytes(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        lit(0).cast("long").alias("start"),
        utf8_bytes().alias("data"),
    )
    id_range = tuple(
        bound or 0 for bound in texts.agg(F.min("doc_id"), F.max("doc_id")).first()
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(batch, length, sizes):
                yield block.as_row(block.pieces.offsets[-1])

    all_blocks = BlockTable(texts.mapInArrow(to_blocks, BLOCK_SCHEMA))
    with all_blocks:
        candidate_blocks = prefilter_candidates(all_blocks, length, sizes)
    # Many segments matched only their own exact duplicates, so a second pass filters them out too.
    with candidate_blocks:
        span_dfs = [candidate_blocks.save_spans()]
        ranked_blocks = prefilter_candidates(
            candidate_blocks,
            length,
            sizes,
            partial(rank_leading_bytes, prefix_widths(length)[0]),
        )
    span_dfs += [
        ranked_blocks.save_spans(),
        find_repeated_windows(ranked_blocks, length, id_range, sizes),
    ]
    return reduce(DataFrame.unionByName, span_dfs)


def _remove_spans(text: bytes, spans: list[dict] | None) -> dict:
    merged_spans, kept_parts, position = [], [], 0
    for span in spans or []:
        if not merged_spans or span["start"] > position:
            kept_parts.append(text[position : span["start"]])
            merged_spans.append(span)
        position = merged_spans[-1]["stop"] = max(position, span["stop"])
    kept_parts.append(text[position:])
    kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
    return {
        "removed": merged_spans,
        "kept_bytes": b"".join(kept_parts),
        "kept_text": kept_text,
    }


def find_repeats(
    docs: DataFrame, length: int = MATCH_BYTES, sizes: BatchSizes = BatchSizes()
) -> DataFrame:
    """Add each text's content after removing windows that also occur under a smaller ``doc_id``.

    A window is ``length`` consecutive UTF-8 bytes of one input text. The new columns are
    ``removed`` (merged spans from ``start`` to ``stop``, exclusive), ``kept_bytes``, and
    ``kept_text``, which also drops any partial character left at a span boundary.

    Null text is treated as empty, and long texts are processed in pieces. Repeats within a text or
    between rows with the same id are not removed. Rows with a null id are excluded from matching.
    """
    result_col = unique_column_name(docs, "repeats")
    fields = {
        name: col(result_col)[name] for name in ("removed", "kept_bytes", "kept_text")
    }
    return (
        _with_repeats(docs, result_col, length, sizes)
        .withColumns(fields)
        .drop(result_col)
    )


def remove_repeats(
    docs: DataFrame, length: int = MATCH_BYTES, sizes: BatchSizes = BatchSizes()
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``find_repeats``, keeping all rows and columns.

    A fully duplicated text becomes empty, and null text stays null.
    """
    result_col = unique_column_name(docs, "repeats")
    kept_text = when(col("text").isNotNull(), col(result_col)["kept_text"])
    return (
        _with_repeats(docs, result_col, length, sizes)
        .withColumn("text", kept_text)
        .drop(result_col)
    )


def _with_repeats(
    docs: DataFrame, result_col: str, length: int, sizes: BatchSizes
) -> DataFrame:
    span_type = pa.struct([("start", "int64"), ("stop", "int64")])
    result_type = pa.struct(
        [
            ("removed", pa.list_(span_type)),
            ("kept_bytes", "binary"),
            ("kept_text", "string"),
        ]
    )

    @arrow_udf(
        "removed array<struct<start: long, stop: long>>, kept_bytes binary, kept_text string"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_spans, texts.to_pylist(), spans.to_pylist())), result_type
        )

    hash_col = unique_column_name(docs, "text_hash")
    spans_by_text = (
        find_repeated_spans(docs, length, sizes)
        .groupBy(*TEXT_KEY)
        .agg(sort_array(collect_set(struct("start", "stop"))))
        .toDF("doc_id", hash_col, result_col)
    )
    hashed_df = docs.withColumn(hash_col, xxhash64("text"))
    joined_df = skew_safe_join(
        hashed_df, spans_by_text, ["doc_id", hash_col], "left"
    ).drop(hash_col)
    return joined_df.withColumn(result_col, remove_spans_udf(utf8_bytes(), result_col))
