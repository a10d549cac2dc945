"""Tests for the WARC output format and write/read round trips. All pages are synthetic."""

import hashlib
import re
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit, spark_partition_id

from roadflow.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from roadflow.llm.warc.archive import plan_records, read_archive, write_archive
from roadflow.operators import joins
from roadflow.runtime import checkpoint
from tests.builders import make_df
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.samples import generate_prose

LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", LARGE)
        for page_id in (1, 9, 9, 4, None)
    ),
    (2, "http://example.com/ä b\r\nWARC-Type: revisit", SMALL),
    (3, None, SMALL),
    (5, "", None),
    (6, "http://example.com/", "\r\n\r\nWARC/1.1\r\n\x00"),
    (7, "http://example.com/", generate_prose(1, 200_000)),
    *[(None, "http://example.com/", "y" * 1000)] * 2,
]


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id bigint, url string, html string", rows)
    return df.withColumn("payload", lit("clashes")).repartition(2)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, EDGE_CASE_PAGES[7:8], []])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    with connect_duckdb(str(tmp_path)) as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = conn.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(collect_rows(archived_pages(spark, str(tmp_path))), expected)


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    archive_dir = tmp_path / "crawl 1%"
    write_archive(make_pages_df(spark, EDGE_CASE_PAGES), str(archive_dir))
    records = read_archive(spark, str(archive_dir), stretch_bytes=500).collect()
    payload_by_digest = {
        row.payload_digest: row.payload
        for row in records
        if row.record_type == "response"
    }
    payloads = [(html or "").encode() for _, _, html in EDGE_CASE_PAGES]
    assert payload_by_digest == {
        hashlib.sha1(payload).hexdigest(): payload for payload in payloads
    }
    urls = {row.page_id: row.url for row in records}
    assert (urls[2], urls[3]) == (
        "http://example.com/%C3%A4%20b%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )
    revisits = [row for row in records if row.record_type == "revisit"]
    assert [(row.refers_to_url, row.payload) for row in revisits] == [
        (urls[9], None)
    ] * 3
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages_df(spark, EDGE_CASE_PAGES[:1]), str(archive_dir))


def test_duplicate_payloads_do_not_skew_partitions_when_broadcast_is_disabled(
    spark, shuffled_joins, monkeypatch
):
    expected = collect_rows(
        plan_records(make_pages_df(spark, EDGE_CASE_PAGES)).drop("payload")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        collect_rows(
            plan_records(make_pages_df(spark, EDGE_CASE_PAGES)).drop("payload")
        ),
        expected,
    )

    html = "CASE id % 3 WHEN 0 THEN repeat('x', 1024) WHEN 1 THEN lpad(id, 1024, 'y') END AS html"
    pages_df = spark.range(9_000, numPartitions=12).selectExpr(
        "id AS page_id", "'' AS url", html
    )
    records = checkpoint(plan_records(pages_df))
    assert (
        max(
            n_rows
            for _, n_rows in collect_rows(records.groupBy(spark_partition_id()).count())
        )
        < 1_500
    )
    assert dict(collect_rows(records.groupBy("refers_to").count())) == {
        None: 6_001,
        8_997: 2_999,
    }


def test_each_record_is_one_zstd_frame_compressed_with_embedded_dictionary(
    spark, tmp_path
):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            generate_prose(0, 200) + generate_prose(n % 299, 20),
        )
        for n in range(300)
    ]
    index = write_archive(make_pages_df(spark, rows), str(tmp_path)).collect()
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*.warc.zst")}
    records = {}
    for page_id, file_name, offset, length in index:
        magic, dict_size = struct.unpack_from("<II", files[file_name])
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(files[file_name][8 : 8 + dict_size])
        )
        records[page_id] = decompressor.decompress(
            files[file_name][offset : offset + length]
        )
        assert magic == 0x184D2A5D and records[page_id].startswith(b"WARC/1.1\r\n")
    assert (
        sum(entry.length for entry in index)
        < sum(len(zstandard.compress(r)) for r in records.values()) / 2
    )
    assert re.search(rb"WARC-Refers-To: (\S+)", records[0])[1] in records[299]

    # Truncate one file to simulate corruption.
    (tmp_path / index[-1].file).write_bytes(files[index[-1].file][:-40])
    with pytest.raises(PythonException, match="torn record|fewer records"):
        read_archive(spark, str(tmp_path)).collect()
