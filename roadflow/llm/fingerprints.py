"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A rolling gear hash determines chunk boundaries, so an edit changes only nearby chunks and all
others keep their digests, even if they move. A fingerprint is the sorted set of a text's chunk
hashes, each a 64-bit integer with the digest in the high 48 bits and the length in the low 16.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    size,
    transform,
    try_divide,
)

from roadflow.llm.batches import limit_batch_bytes, lengths_to_offsets
from roadflow.llm.columns import to_hex64, utf8_bytes

_HASH_BITS = 16
_LENGTH_MASK = 2**16 - 1
_GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings in bytes. The target chunk size is ``2 ** normal_bits``.

    A boundary requires ``normalisation`` more zero bits in the hash below the target size, and
    that many fewer above it, which narrows the chunk size distribution.
    """

    min_size: int = 16
    normal_bits: int = 5
    max_size: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not _HASH_BITS
            <= self.min_size
            <= 2**self.normal_bits
            <= self.max_size
            <= _LENGTH_MASK
        ):
            raise ValueError(
                "Chunk sizes must ascend and lie between 16 and 65535 bytes."
            )
        if (
            not 0
            <= self.normalisation
            <= min(self.normal_bits, _HASH_BITS - self.normal_bits)
        ):
            raise ValueError(
                "The normalisation needs more bits than the gear hash has."
            )

    def split(self, data: bytes) -> Iterator[bytes]:
        """Yield the chunks of ``data`` in order. Only the last can be shorter than ``min_size``."""
        hashes = _gear_hashes(data)
        threshold_bits = _HASH_BITS - self.normal_bits
        strict_boundaries = (
            hashes < 2 ** (threshold_bits - self.normalisation)
        ).tobytes()
        loose_boundaries = (
            hashes < 2 ** (threshold_bits + self.normalisation)
        ).tobytes()
        min_size = self.min_size
        target_size = 2**self.normal_bits
        max_size = self.max_size
        start = 0
        while start < len(data):
            stop = (
                strict_boundaries.find(1, start + min_size - 1, start + target_size) + 1
                or loose_boundaries.find(1, start + target_size, start + max_size) + 1
                or start + max_size
            )
            yield data[start:stop]
            start = stop


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each pass.

    A byte is shifted out after 16 steps. No chunk boundary occurs sooner, so the hash does not
    need to be reset between chunks.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def _compute_chunk_hashes(data: bytes, chunking: ChunkingConfig) -> np.ndarray:
    chunks = list(chunking.split(data))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
        np.int64
    )
    return np.unique(digests & ~_LENGTH_MASK | np.fromiter(map(len, chunks), np.int64))


def with_fingerprint(
    docs_df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add ``output_col`` containing the fingerprint of the full text in ``text_col``.

    The fingerprint depends only on the text, so ids may be null or duplicated and no shuffle is
    needed. Null or empty text produces an empty fingerprint.
    """
    limit_batch_bytes(docs_df.sparkSession)

    @arrow_udf("array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        hash_sets = [
            _compute_chunk_hashes(data, chunking) for data in texts.to_pylist()
        ]
        flat_hashes = np.concatenate([np.empty(0, np.int64), *hash_sets])
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(hashes) for hashes in hash_sets]), flat_hashes
        )

    return docs_df.withColumn(output_col, fingerprint(utf8_bytes(text_col)))


def _total_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of the bytes of ``query`` in chunks shared with ``reference``.

    An empty ``query`` fingerprint scores 1 against an empty ``reference`` and 0 otherwise.
    """
    fraction = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with 16 hex digits per chunk."""
    return concat_ws("", transform(fingerprint, to_hex64))
