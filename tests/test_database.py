"""Tests for reading the raw store over JDBC, using the embedded database bundled with Spark."""

from roadflow.sources import database
from tests.builders import at, make_catalog_rows, make_passage, make_input_df
from tests.compare import collect_rows

# The embedded database has no information schema and stores unquoted identifiers in upper case.
EMBEDDED_CATALOG_QUERY = """
    SELECT 'public' AS table_schema, LOWER(tablename) AS table_name, 'BASE TABLE' AS table_type
    FROM sys.systables WHERE CAST(tabletype AS VARCHAR(1)) = 'T'"""


def execute(spark, db: database.Database, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(db.url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()


def test_connection_settings_are_read_from_session_config(spark):
    session = spark.newSession()
    # The URL and user are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.example/roads",
        "user": "reader",
        "connections": "3",
    }
    for name, value in settings.items():
        session.conf.set(database.JDBC_CONFIG_PREFIX + name, value)
    db = database.get_configured_database(session)
    assert db == database.Database(settings["url"], {"user": "reader"}, connections=3)
    assert "reader" not in repr(db)


def test_write_overwrites_previous_load_and_read_deduplicates(spark):
    db = database.get_configured_database(spark)
    for rows in ([make_passage(1), make_passage(2)], [make_passage(3)]):
        catalog_df = make_input_df(spark, "interval_catalog", make_catalog_rows(rows))
        database.write_raw_store(make_input_df(spark, "passages", rows), catalog_df, db)
    execute(spark, db, "INSERT INTO passages SELECT * FROM passages")
    assert collect_rows(
        database.read_listed_passages(spark, db).select("passage_id")
    ) == [(3,)]
