"""Stream from landing directories and replay archives through streaming jobs.

A streaming job here is a function from streams to a ``DataStreamWriter``. The watermark advances
only between micro-batches, so a job's state holds one batch plus the preceding minutes. Feeds are
therefore written as size-bounded files in arrival order, and each batch reads only a few of them.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.functions import clock
from roadflow.operators.deliveries import split_by_arrival
from roadflow.operators.readings import MAX_LATENESS_MINUTES
from roadflow.runtime import get_target_parallelism
from roadflow.schemas import TABLE_SCHEMAS, to_ddl
from roadflow.sources.daily_csv import restore_daily_files
from roadflow.sources.files import exists, move_part_files_in_order, ensure_dir
from roadflow.streaming import sinks

# Arrival time column for each feed that lands as Parquet files.
ARRIVAL_TIME_COLUMNS = {"sensor_feed": "received_at", "incidents": "reported_at"}

# The source that lands as raw daily CSV files, in no particular order.
DAILY_FILES_SOURCE = "observation_lines"

# Feeds are ordered by arrival time, to within this many minutes across gateway deliveries.
MAX_OUT_OF_ORDER_MINUTES = 10

ROWS_PER_FILE = 250_000

# RocksDB keeps state off-heap, and changelog checkpointing uploads only the changes per commit.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_REPLAYED_ROWS_PER_PARTITION = 25_000

# Each stateful task reports a metric for every partition's state stores, so metrics per micro-batch
# grow quadratically with the partition count. A replay exceeds this only with a core per partition.
_REPLAY_PARTITIONS = 48

logger = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Progress metrics for a job, accumulated over the micro-batches seen so far."""

    last_batch: int = -1
    late_rows: int = 0
    peak_state_rows: int = 0

    def follow(
        self, query: StreamingQuery, upstream_queries: Sequence[StreamingQuery] = ()
    ) -> "RunReport":
        """Wait for the query to terminate, logging dropped late rows. Raise if any query fails."""
        while not query.awaitTermination(1):
            self._note(query)
            for upstream_query in upstream_queries:
                if error := upstream_query.exception():
                    raise error
        self._note(query)
        return self

    def _note(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if progress.batchId > self.last_batch and "addBatch" in progress.durationMs:
                dropped_rows = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                state_rows = sum(op.numRowsTotal for op in progress.stateOperators)
                self.last_batch, self.late_rows = (
                    progress.batchId,
                    self.late_rows + dropped_rows,
                )
                self.peak_state_rows = max(self.peak_state_rows, state_rows)
                if dropped_rows:
                    logger.warning(
                        "Batch %d dropped %d rows as too late.",
                        progress.batchId,
                        dropped_rows,
                    )


def create_stream_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session with the config of ``spark`` and the given number of state partitions.

    Every micro-batch commits every partition, and small ones are not coalesced as in a batch query.
    A partition count tuned for large batch shuffles is therefore far too high for most streams.
    The state store is RocksDB unless ``spark`` configures another provider.
    """
    session = spark.newSession()
    for key, value in {**_STATE_STORE_CONFIG, **spark.conf.getAll}.items():
        if key in _STATE_STORE_CONFIG or session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    source: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = 90,
) -> DataFrame:
    """Read ``<landing_dir>/<source>`` as a file stream with an explicit schema.

    ``files_per_batch`` processes a backlog in bounded batches, oldest files first; a feed must then
    have been written by ``write_to_landing``. The stream tracks file names for
    ``max_file_age_days`` and ignores new files that are that much older than the newest one read.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{max_file_age_days}d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source == DAILY_FILES_SOURCE:
        return reader.schema("line_text string").text(f"{landing_dir}/{source}")
    return reader.schema(to_ddl(TABLE_SCHEMAS[source])).parquet(
        f"{landing_dir}/{source}"
    )


def write_to_landing(
    rows: DataFrame,
    landing_dir: str,
    source: str,
    rows_per_file: int = ROWS_PER_FILE,
    name: str | None = None,
) -> None:
    """Append rows to a landing directory. A feed's files appear in arrival order.

    Duplicate rows are dropped here, before the shuffle. Stateful operators cannot do that, and
    would send all duplicates from a stuck gateway to a single task. Retrying with the same
    ``name`` is idempotent: it only completes the earlier write.
    """
    if source == DAILY_FILES_SOURCE:
        restore_daily_files(rows, f"{landing_dir}/{source}")
        return
    staging_dir = f"{landing_dir}/staging/{source}/{name or uuid.uuid4().hex}"
    if not exists(rows.sparkSession, f"{staging_dir}/_SUCCESS"):
        sorted_df = rows.distinct().orderBy(
            ARRIVAL_TIME_COLUMNS[source], F.hash(*rows.columns)
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, "overwrite"
        )
    move_part_files_in_order(rows.sparkSession, staging_dir, f"{landing_dir}/{source}")


def run_available_now(
    writer: DataStreamWriter, report: RunReport | None = None
) -> RunReport:
    """Start or resume a job, process all available data, and stop."""
    return (report or RunReport()).follow(writer.trigger(availableNow=True).start())


def _ingest_to_inbox(
    spark: SparkSession, landing_dir: str, source: str, inbox_dir: str
) -> DataStreamWriter:
    """Copy all landed data to the inbox in one batch. This is stateless, so order is irrelevant."""

    def write_to_inbox(batch_df: DataFrame, batch_id: int) -> None:
        write_to_landing(batch_df, inbox_dir, source, name=str(batch_id))

    ensure_dir(spark, f"{inbox_dir}/{source}")
    landing_df = read_landing(spark, landing_dir, source)
    return sinks.for_each_batch(
        landing_df, f"{inbox_dir}/intake/{source}", write_to_inbox
    )


def run_live(
    session: SparkSession,
    job: Callable[..., DataStreamWriter],
    sources: Sequence[str],
    landing_dir: str,
    output: str,
    files_per_batch: int,
    once: bool = False,
) -> RunReport:
    """Run ``job(*streams, output)`` on incoming files. With ``once``, stop after catching up.

    Rows in a gateway's files may be in any order, so each feed is first sorted into
    ``<output>/inbox``. The job reads from there, ``files_per_batch`` files at a time.
    """
    inbox_dir = f"{output}/inbox"

    def build_ingest_writers() -> list[DataStreamWriter]:
        return [
            _ingest_to_inbox(session, landing_dir, name, inbox_dir)
            for name in sources
            if name in ARRIVAL_TIME_COLUMNS
        ]

    for ingest_writer in build_ingest_writers():
        run_available_now(ingest_writer)
    streams = [
        read_landing(
            session,
            inbox_dir if name in ARRIVAL_TIME_COLUMNS else landing_dir,
            name,
            files_per_batch,
        )
        for name in sources
    ]
    writer = job(*streams, output)
    if once:
        return run_available_now(writer)
    return RunReport().follow(
        writer.start(),
        [ingest_writer.start() for ingest_writer in build_ingest_writers()],
    )


def replay(
    archives: Mapping[str, DataFrame],
    job: Callable[..., DataStreamWriter],
    output: str,
    deliveries: int = 2,
    rows_per_file: int = ROWS_PER_FILE,
) -> RunReport:
    """Run ``job(*streams, output)`` to completion over the archives of its sources.

    Rows are written to ``<output>/landing`` in ``deliveries`` parts. The job stops after each part
    and resumes from its checkpoint for the next. A micro-batch reads one file of a feed per task.
    """
    spark = next(iter(archives.values())).sparkSession
    landing_dir = f"{output}/landing"
    target_partitions = (
        sum(df.count() for df in archives.values()) // _REPLAYED_ROWS_PER_PARTITION
    )
    max_partitions = min(
        get_target_parallelism(spark),
        max(_REPLAY_PARTITIONS, spark.sparkContext.defaultParallelism),
    )
    session = create_stream_session(
        spark, min(max(target_partitions, 2), max_partitions)
    )
    report = RunReport()
    files_per_batch = {
        source: (
            get_target_parallelism(spark) if source in ARRIVAL_TIME_COLUMNS else None
        )
        for source in archives
    }
    for delivery_dfs in zip(
        *[
            _split_into_deliveries(df, source, deliveries)
            for source, df in archives.items()
        ]
    ):
        for source, df in zip(archives, delivery_dfs):
            write_to_landing(df, landing_dir, source, rows_per_file)
        streams = [
            read_landing(session, landing_dir, source, files_per_batch[source])
            for source in archives
        ]
        run_available_now(job(*streams, output), report)
    return report


def _split_into_deliveries(
    rows: DataFrame, source: str, deliveries: int
) -> list[DataFrame]:
    if source == DAILY_FILES_SOURCE:
        bucket = pmod(F.hash("sensor_id", "file_name"), lit(deliveries))
        return [rows.filter(bucket == delivery) for delivery in range(deliveries)]
    *earlier_dfs, last_df = split_by_arrival(
        rows, ARRIVAL_TIME_COLUMNS[source], deliveries
    )
    if source == "incidents":
        last_df = last_df.unionByName(
            _build_final_heartbeat(rows), allowMissingColumns=True
        )
    return [*earlier_dfs, last_df]


def _build_final_heartbeat(reports_df: DataFrame) -> DataFrame:
    """Build a heartbeat row that advances the watermark enough to finalize all pending reports."""
    heartbeat_time = F.max("reported_at") + clock.minutes(
        MAX_LATENESS_MINUTES + MAX_OUT_OF_ORDER_MINUTES + 1
    )
    return reports_df.agg(heartbeat_time.alias("reported_at")).dropna()
