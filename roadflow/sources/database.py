"""JDBC readers and writers for the raw store.

Two layouts are supported for reading. The *stacked* layout holds all sensors' passages in one table
and their table catalogs in another. The per-sensor layout has a database for each sensor, with one
physical table per interval.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)

from roadflow.functions.clock import SLOTS_PER_DAY, parse_interval_name
from roadflow.functions.columns import create_literal_df
from roadflow.operators.catalog import list_interval_tables, listed_tables
from roadflow.operators.intervals import TABLE_KEYS
from roadflow.operators.joins import skew_safe_join
from roadflow.runtime import run_concurrently, is_local_mode, new_scratch_path
from roadflow.schemas import TABLE_SCHEMAS, VEHICLE_FIELDS, Fields, to_ddl

JDBC_CONFIG_PREFIX = "spark.roadflow.jdbc."

# Standard SQL query for listing a database's tables.
LIST_TABLES_SQL = (
    "SELECT table_schema, table_name, table_type FROM information_schema.tables"
)

DEFAULT_MAX_TABLES = 10 * 366 * SLOTS_PER_DAY

# Longest VARCHAR that all common databases accept; longer strings use the dialect's CLOB/TEXT type.
_MAX_VARCHAR_LENGTH = 4_000

# Stacked tables have a hash-based shard column, which balances read partitions despite key skew.
_NUM_SHARDS = 1_024

_ROW_COUNT_FIELDS = {"row_count": "bigint"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: a URL, extra options such as ``user``, and a connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def reader(
        self, spark: SparkSession, source: str, fields: Fields
    ) -> DataFrameReader:
        """Return a JDBC reader for a table or subquery with an explicit schema.

        Predicate pushdown is disabled because databases often ignore case or trailing spaces when
        comparing strings.
        """
        return spark.read.format("jdbc").options(
            **{"fetchsize": 10_000, **self.options},
            url=self.url,
            dbtable=source,
            customSchema=to_ddl(fields),
            pushDownPredicate=False,
        )

    def replace(self, rows: DataFrame, name: str, **options: str) -> None:
        """Overwrite the table ``name`` with ``rows``."""
        write_options = {
            "batchsize": 10_000,
            **options,
            **self.options,
            "url": self.url,
            "dbtable": name,
        }
        rows.write.format("jdbc").options(**write_options).save(mode="overwrite")

    def add_index(self, spark: SparkSession, name: str, column: str) -> None:
        """Create an index on a column of a table written by ``replace``."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        connection_factory = dialect.createConnectionFactory(
            jdbc.JDBCOptions(self.url, name, scala_options)
        )
        with closing(connection_factory.apply(-1)) as connection:
            connection.createStatement().execute(
                f"CREATE INDEX {name}_{column} ON {name} ({dialect.quoteIdentifier(column)})"
            )


def get_configured_database(spark: SparkSession, url: str | None = None) -> Database:
    """The database at ``url`` or ``spark.roadflow.jdbc.url``; settings beside that are its options.

    A local session may name none and gets a new embedded one, which only its own process sees.
    """
    options = {
        name.removeprefix(JDBC_CONFIG_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONFIG_PREFIX)
    }
    if url:
        options["url"] = url
    if "url" in options:
        connections = int(options.pop("connections", Database.connections))
        return Database(options.pop("url"), options, connections)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach."
        )
    db_path = new_scratch_path(spark, "database").removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return Database(f"jdbc:derby:{db_path};create=true")


def write_raw_store(
    passages: DataFrame, catalog: DataFrame, database: Database
) -> None:
    """Write the passages and catalog in the stacked layout, overwriting any previous load.

    NaN and infinite speeds are stored as null because SQL cannot represent them.
    """
    velocity = when(F.abs("velocity") < float("inf"), col("velocity"))
    run_concurrently(
        passages.sparkSession,
        lambda: _write_stacked_table(
            passages.withColumn("velocity", velocity), "passages", database
        ),
        lambda: _write_stacked_table(catalog, "interval_catalog", database),
    )


def _write_stacked_table(rows: DataFrame, name: str, database: Database) -> None:
    fields = TABLE_SCHEMAS[name]
    string_columns = [
        column for column, data_type in fields.items() if data_type == "string"
    ]
    max_length_exprs = [F.max(octet_length(column)) for column in string_columns]
    row_count, *max_lengths = rows.agg(count("*"), *max_length_exprs).first()
    varchar_defs = [
        f"{column} VARCHAR({length or 1})"
        for column, length in zip(string_columns, max_lengths)
        if (length or 0) <= _MAX_VARCHAR_LENGTH
    ]
    column_types = (
        {"createTableColumnTypes": ", ".join(varchar_defs)} if varchar_defs else {}
    )
    sharded_df = rows.select(
        *fields, pmod(F.hash(*fields), lit(_NUM_SHARDS)).alias("shard")
    )
    sorted_df = sharded_df.repartition(
        database.connections, "shard"
    ).sortWithinPartitions("shard")
    database.replace(sorted_df, name, **column_types)
    database.add_index(rows.sparkSession, name, "shard")
    database.replace(
        create_literal_df(rows.sparkSession, _ROW_COUNT_FIELDS, [(row_count,)]),
        f"{name}_loaded",
    )


def _read_stacked_table(
    spark: SparkSession, name: str, database: Database
) -> DataFrame:
    reader = database.reader(spark, name, TABLE_SCHEMAS[name]).options(
        partitionColumn="shard",
        lowerBound=0,
        upperBound=_NUM_SHARDS,
        numPartitions=database.connections,
    )
    expected_count, actual_count = (
        database.reader(spark, source, _ROW_COUNT_FIELDS).load().first()[0]
        for source in (
            f"{name}_loaded",
            f"(SELECT COUNT(*) AS row_count FROM {name}) counted",
        )
    )
    # Neither stacked table has duplicates unless a task was retried after its transaction
    # committed, so deduplicate only when the row counts differ.
    rows = reader.load().select(*TABLE_SCHEMAS[name])
    return rows if actual_count == expected_count else rows.distinct()


def read_listed_passages(spark: SparkSession, database: Database) -> DataFrame:
    """Read the passages whose table is listed in the catalog, from the stacked layout.

    Adds a ``datetime`` column parsed from the table name.
    """
    tables = listed_tables(_read_stacked_table(spark, "interval_catalog", database))
    passages = skew_safe_join(
        _read_stacked_table(spark, "passages", database),
        tables,
        TABLE_KEYS,
        "left_semi",
    )
    timestamped_df = passages.withColumn("datetime", parse_interval_name("table_name"))
    return timestamped_df.select("passage_id", *TABLE_KEYS, "datetime", *VEHICLE_FIELDS)


def read_sensor_catalog(
    spark: SparkSession,
    database: Database,
    sensor_id: int,
    catalog_query: str = LIST_TABLES_SQL,
) -> DataFrame:
    """List the tables in a sensor's database, using the ``interval_catalog`` schema."""
    fields = {name: "string" for name in ("table_schema", "table_name", "table_type")}
    tables = (
        database.reader(spark, f"({catalog_query}) listing", fields)
        .load()
        .toDF(*fields)
    )
    return tables.select(lit(sensor_id).cast("long").alias("sensor_id"), *fields)


def read_interval_tables(
    catalog: DataFrame,
    database: Database,
    sensor_id: int,
    max_tables: int = DEFAULT_MAX_TABLES,
) -> DataFrame:
    """Read the interval tables in a sensor's ``catalog``, using the ``passages`` schema.

    Each query reads one day's worth of tables, and only well-formed table names are interpolated
    into the SQL. The tables have no primary key, so ``passage_id`` depends on read order: write
    the result once before reusing it. Table names are collected to the driver, so ``ValueError``
    is raised if there are more than ``max_tables``, as well as if there are none.
    """
    spark = catalog.sparkSession
    table_rows = list_interval_tables(catalog).select("table_name").take(max_tables + 1)
    if not 0 < len(table_rows) <= max_tables:
        raise ValueError(f"Expected between 1 and {max_tables} interval tables.")
    table_names = sorted(row.table_name for row in table_rows)
    batches = [
        table_names[start : start + SLOTS_PER_DAY]
        for start in range(0, len(table_names), SLOTS_PER_DAY)
    ]
    fields = {"table_name": "string", **VEHICLE_FIELDS}
    scans = [
        database.reader(spark, _build_union_subquery(batch), fields)
        .load()
        .toDF(*fields)
        for batch in batches
    ]
    return (
        reduce(DataFrame.union, scans)
        .coalesce(database.connections)
        .select(
            monotonically_increasing_id().alias("passage_id"),
            lit(sensor_id).cast("long").alias("sensor_id"),
            *fields,
        )
    )


def _build_union_subquery(table_names: Sequence[str]) -> str:
    columns = ", ".join(VEHICLE_FIELDS)
    selects = [
        f"SELECT '{name}' AS table_name, {columns} FROM {name}" for name in table_names
    ]
    return f"({' UNION ALL '.join(selects)}) intervals"
