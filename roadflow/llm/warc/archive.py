"""Write pages to a folder of WARC files, deduplicating identical payloads, and read them back.

Records are compressed individually to allow random access by offset. A dictionary trained on
the archive's own records recovers most of the lost compression ratio. Tasks stream their files
through ``pyarrow.fs``: a mounted folder, HDFS, S3, GCS or Azure.
"""

import datetime as dt
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.batches import (
    BATCH_BYTES,
    batch_by_size,
    limit_batch_bytes,
    iter_rows,
)
from roadflow.llm.columns import utf8_bytes
from roadflow.llm.storage import qualified_uri
from roadflow.llm.warc.records import (
    Record,
    build_dictionary_frame,
    format_record,
    parse_records,
    read_dictionary_frame,
)
from roadflow.operators.joins import is_broadcastable, skew_safe_join, salted_join
from roadflow.runtime import checkpoint

MIN_REVISIT_BYTES = 1000

_FILE_SUFFIX = ".warc.zst"
_RECORD_TYPES = (
    "int64",
    "string",
    "string",
    "int64",
    "string",
    "int64",
    "string",
    "binary",
)
_RECORD_SCHEMA = pa.schema(list(zip(Record._fields, _RECORD_TYPES)))
_INDEX_SCHEMA = pa.schema(
    [("page_id", "int64"), ("file", "string"), ("offset", "int64"), ("length", "int64")]
)
# Dictionary training fails with too few samples, so a tiny archive's samples are repeated.
_MIN_DICTIONARY_SAMPLES = 64
# Pages are large, so salting counts this many bytes of a duplicated payload as one row.
_BYTES_PER_ROW = 1024


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression and dictionary training settings.

    The dictionary is trained on the first ``sample_bytes`` of at most ``sample_records`` records.
    These settings only affect file size. Every record is stored in full.
    """

    level: int = 3
    dictionary_bytes: int = 110 * 1024
    sample_records: int = 2000
    sample_bytes: int = 16 * 1024


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to ``Record`` fields.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest
    id becomes the response and the others become revisits. Null ids sort lowest, and rows tied
    for the largest id are all responses. Null html is treated as empty. Other columns are dropped.

    Pages are not shuffled as long as the table of duplicated payloads is small enough to
    broadcast. Otherwise, a salted join spreads very common payloads across many tasks.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        octet_length(utf8_bytes("html")).cast("long").alias("payload_bytes"),
        sha1(utf8_bytes("html")).alias("payload_digest"),
        utf8_bytes("html").alias("payload"),
    )
    is_large = col("payload_bytes") >= min_revisit_bytes
    join_keys = ["payload_digest"]
    duplicates = checkpoint(
        payloads.where(is_large)
        .groupBy(*join_keys)
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            count("*").alias("copies"),
            ceil(F.sum("payload_bytes") / _BYTES_PER_ROW).alias("weight"),
        )
        .where(col("copies") > 1)
    )
    if is_broadcastable(duplicates):
        joined = skew_safe_join(payloads, broadcast(duplicates), join_keys, "left")
    else:
        # Small payloads bypass the join, where a common one would be an unsalted hot key.
        large_joined = salted_join(
            payloads.where(is_large), duplicates, join_keys, "weight", "left"
        )
        joined = large_joined.unionByName(
            payloads.where(~is_large), allowMissingColumns=True
        )
    response_id = col("response.page_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(col("page_id"))
    record_columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "refers_to": when(is_revisit, response_id),
        "refers_to_url": when(is_revisit, col("response.url")),
        "payload": when(~is_revisit, col("payload")),
    }
    return joined.withColumns(record_columns).select(*Record._fields)


def _train_dictionary(
    records: DataFrame, n_records: int, date: str, config: CompressionConfig
) -> bytes:
    sampled_rows = (
        records.sample(min(1.0, config.sample_records / n_records), seed=0)
        .withColumn("payload", substring("payload", 1, config.sample_bytes))
        .take(config.sample_records)
    )
    samples = [
        format_record(Record(*row), date)[: config.sample_bytes]
        for row in sampled_rows or records.take(1)
    ]
    samples *= -(-_MIN_DICTIONARY_SAMPLES // len(samples))
    zstd_dict = zstandard.train_dictionary(
        config.dictionary_bytes, samples, k=1024, d=8, level=config.level
    )
    return zstd_dict.as_bytes()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _write_file(
    folder: str,
    dictionary: bytes,
    level: int,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records and yield their index entries.

    The file is written to a temporary path and renamed once complete, so a failed or retried task
    never exposes a partial or duplicate file to readers.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}{_FILE_SUFFIX}"
    temp_path = f"{path}/_{file_name}.{uuid.uuid4().hex}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as file:
        offset = file.write(build_dictionary_frame(dictionary))
        for batch in chain([first_batch], batches):
            index_entries = []
            for record in map(Record._make, iter_rows([batch])):
                length = file.write(compressor.compress(format_record(record, date)))
                index_entries.append((record.page_id, file_name, offset, length))
                offset += length
            yield pa.record_batch(list(zip(*index_entries)), _INDEX_SCHEMA)
    file_system.move(temp_path, f"{path}/{file_name}")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression: CompressionConfig = CompressionConfig(),
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write the records from ``plan_records`` to one file per partition and return the index.

    The index is stored in ``folder/index`` and has the ``file``, ``offset`` and ``length`` of each
    ``page_id``. The write fails if an index already exists. Empty input writes only the index.
    URLs are percent-encoded, and a null or empty one becomes ``about:blank``. Each task holds one
    batch of pages in memory at a time, or a single page if it exceeds the batch size.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    date = f"{(captured_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = plan_records(pages, min_revisit_bytes)
    n_records = pages.count()
    dictionary = (
        _train_dictionary(records, n_records, date, compression) if n_records else b""
    )

    write_partition = partial(
        _write_file, qualified_uri(spark, folder), dictionary, compression.level, date
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def _read_split(
    folder: str, file_name: str, offset: int, n_records: int
) -> Iterator[Record]:
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{path}/{file_name}") as file:
        decompressor = read_dictionary_frame(file)
        file.seek(offset)
        stream = decompressor.stream_reader(
            file, read_across_frames=True, closefd=False
        )
        records = parse_records(io.BufferedReader(stream))
        for _ in range(n_records):
            if (record := next(records, None)) is None:
                raise ValueError(f"{file_name} has fewer records than the index lists.")
            yield record


def _read_splits(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(
        _read_split(folder, *split) for split in iter_rows(batches)
    )
    for batch in batch_by_size(
        records, lambda record: 256 + len(record.payload or b"")
    ):
        yield pa.record_batch(list(zip(*batch)), _RECORD_SCHEMA)


def read_archive(
    spark: SparkSession, folder: str, stretch_bytes: int = 32 * 1024**2
) -> DataFrame:
    """Read every ``Record`` written by ``write_archive`` and verify its payload digest.

    The index is only used to divide the files into splits of about ``stretch_bytes``, one per
    task, and to detect missing or truncated files. Any corruption fails the read.
    """
    splits = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("file", floor(col("offset") / stretch_bytes))
        .agg(F.min("offset").alias("offset"), count("*").alias("n_records"))
        .select("file", "offset", "n_records")
    )
    read_partition = partial(_read_splits, qualified_uri(spark, folder))
    partitioned_splits = splits.repartition(max(1, splits.count()))
    return partitioned_splits.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
