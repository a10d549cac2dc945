"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

When split into more than ``max_distance`` blocks, two matching fingerprints differ in at most that
many blocks. For each combination of equal blocks, the distinct fingerprints are partitioned into
shards by those bits, and each shard is searched using its own BK-trees. This finds every match
without comparing fingerprints across shards.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roadflow.functions.columns import unique_column_name
from roadflow.llm.batches import limit_batch_bytes
from roadflow.llm.columns import utf8_bytes
from roadflow.llm.neardup.bk_forest import BKForest
from roadflow.llm.neardup.components import connected_components, relabel, union_sets
from roadflow.llm.storage import ScratchTable
from roadflow.operators.joins import salted_join
from roadflow.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
FOREST_SIZE = 4096
MAX_BROADCAST_BYTES = 32 * 1024**2

_HASH_SEED = 42
_BYTES_PER_NODE = 12
_PROBE_BATCH_SIZE = 256
# A chunk of this size has few enough words that its per-bit counts fit in 16 bits.
_BYTES_AT_ONCE = 2**16
_WHITESPACE_PATTERN = re.compile(rb"\s")
_FOREST_KEY = ["mask", "shard", "part"]
# Masks are widened until unrelated fingerprints form trees of at most 2**_TREE_BITS nodes.
_TREE_BITS = 6


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, to avoid splitting a long text all at once."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + _BYTES_AT_ONCE)
        stop = separator.end() if separator else len(text)
        words = (
            words[max(len(words) - width + 1, 0) :] + text[start:stop].lower().split()
        )
        yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        start = stop
        has_full_shingle = has_full_shingle or len(words) >= width
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words hashes to 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints agree on at least one.

    More blocks give more and wider masks, which keeps the trees small for a large corpus.
    """
    for blocks_per_mask in (1, 2, 3):
        n_blocks = max_distance + blocks_per_mask
        if 64 * blocks_per_mask // n_blocks + _TREE_BITS >= n_fingerprints.bit_length():
            break
    blocks = [
        sum(1 << bit for bit in range(first, 64, n_blocks)) for first in range(n_blocks)
    ]
    masks = sorted({sum(subset) for subset in combinations(blocks, blocks_per_mask)})
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = (np.sort(_to_uint64(cell.values)) for cell in batch["nodes"])
        forests = list(map(BKForest.build, _to_uint64(batch["mask"]), fingerprints))
        nodes = pa.array([forest.fingerprints.view(np.int64) for forest in forests])
        edges = pa.array([forest.edges.astype(np.int32) for forest in forests])
        keys = {name: batch[name] for name in _FOREST_KEY}
        yield pa.record_batch({**keys, "nodes": nodes, "edges": edges})


def _search_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each forest and emit only the edges needed to preserve the connected components."""
    for batch in batches:
        rows = zip(
            _to_uint64(batch["mask"]), batch["probes"], batch["nodes"], batch["edges"]
        )
        for mask, probes, nodes, edges in rows:
            forest = BKForest(
                mask, _to_uint64(nodes.values), edges.values.to_numpy().astype(np.int64)
            )
            probes = _to_uint64(probes.values)
            vertices, vertex_ids = np.unique(
                np.append(probes, forest.fingerprints), return_inverse=True
            )
            roots = np.arange(len(vertices))
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                for probe, node in forest.search(
                    probes[start : start + _PROBE_BATCH_SIZE], radius
                ):
                    union_sets(
                        roots, vertex_ids[start + probe], vertex_ids[len(probes) + node]
                    )
            vertices = vertices.view(np.int64)
            is_non_root = vertices != vertices[roots]
            yield pa.record_batch(
                {"a": vertices[is_non_root], "b": vertices[roots][is_non_root]}
            )


def find_fingerprint_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    forest_size: int = FOREST_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all ``fingerprint`` values within ``max_distance`` bits.

    A skewed shard is split into parts of about ``forest_size`` fingerprints. Each part has its own
    forest, which is probed by that part and all later ones. The forests are broadcast if their
    total size is at most ``max_broadcast_bytes``; otherwise a sort-merge join is used.
    ``distinct_df`` should be materialized and deduplicated, though duplicates only affect runtime.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    limit_batch_bytes(distinct_df.sparkSession)
    n_distinct = distinct_df.count()
    masks = _block_masks(n_distinct, max_distance)

    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    shard = pmod(xxhash64(masked_bits), lit(2 * n_distinct // forest_size + 1))
    exploded_mask = explode(array(*[lit(mask).cast("long") for mask in masks]))
    sharded = distinct_df.select("fingerprint", exploded_mask.alias("mask")).withColumn(
        "shard", shard
    )
    shard_sizes = sharded.groupBy("mask", "shard").count()
    n_parts = ceil(col("count") / forest_size)
    forests = checkpoint(
        salted_join(sharded, shard_sizes, ["mask", "shard"], "count")
        .groupBy(
            "mask",
            "shard",
            pmod(xxhash64("fingerprint", "mask"), n_parts).alias("part"),
        )
        .agg(collect_list("fingerprint").alias("nodes"))
        .mapInArrow(
            _build_forests,
            "mask long, shard long, part long, nodes array<long>, edges array<int>",
        )
    )

    target_part = explode(sequence(lit(0), "part")).alias("part")
    probes = forests.select("mask", "shard", target_part, col("nodes").alias("probes"))
    can_broadcast = n_distinct * len(masks) * _BYTES_PER_NODE <= max_broadcast_bytes
    joined = probes.join(
        forests.hint("broadcast" if can_broadcast else "merge"), _FOREST_KEY
    )
    return joined.mapInArrow(partial(_search_forests, max_distance), "a long, b long")


def group_fingerprints(
    hashed_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``label`` and ``component_id`` to materialized rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are counted and deduplicated before the search. The joins back are salted to handle
    skew from fingerprints with many documents and components with many fingerprints.
    """
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.min("doc_id").alias("least_id")
        )
    )
    components = connected_components(find_fingerprint_edges(distinct_df, max_distance))
    labelled = checkpoint(
        relabel(
            distinct_df.withColumn("label", col("fingerprint")), "label", components
        )
    )
    groups = labelled.groupBy("label").agg(
        count("*").alias("members"), F.min("least_id").alias("component_id")
    )
    resolved = checkpoint(salted_join(labelled, groups, ["label"], "members"))
    grouped = salted_join(hashed_df, resolved, ["fingerprint"], "copies")
    return grouped.select(*hashed_df.columns, "label", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the connected component, where an edge joins fingerprints
    that differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0 and are
    matched normally, as are rows with a null id; ``component_id`` is null only if every id in the
    component is null. Two extra columns disambiguate null or duplicate ids: ``text_hash``, and
    ``label``, which uniquely identifies the component.
    Each text is read once, in full; only fingerprints are shuffled.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    hash_cols = xxhash64("text").alias("text_hash"), simhash_udf(utf8_bytes()).alias(
        "fingerprint"
    )
    hashed_df = ScratchTable(docs.select("doc_id", *hash_cols), "fingerprints").rows
    return group_fingerprints(hashed_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicate_groups`` group, unchanged.

    Null ids sort last, and the text hash breaks ties between equal ids.
    """
    join_keys = [unique_column_name(docs, name) for name in ("kept_id", "kept_hash")]
    sortable_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("label", sortable_id.alias(join_keys[0]))
        .agg(F.min("text_hash").alias(join_keys[1]))
        .select(*join_keys)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, (sortable_id, xxhash64("text")))))
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(representatives, join_keys)
        .drop(*join_keys)
    )
