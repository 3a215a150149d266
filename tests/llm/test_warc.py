import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as source

from gridpanel.llm import warc_source
from gridpanel.llm.queries import archived_pages
from gridpanel.llm.warc_records import format_record
from gridpanel.llm.warc_source import WarcReader, read_warc, write_warc
from gridpanel.llm.web_archive import list_archived_pages, build_page_records
from gridpanel.plain_sql import find_definitions
from gridpanel.session import create_local_dataframe
from tests.llm.support import sort_rows, get_physical_plan, run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: str, uri: str | None, block: bytes) -> bytes:
    content_type = (
        "application/http" if block.startswith((b"HTTP", b"GET")) else "text/plain"
    )
    fields = {
        "warc-type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": content_type,
    }
    return format_record(fields, block)


@pytest.fixture
def crawl(tmp_path) -> str:
    """Create a synthetic crawl directory with one uncompressed and one gzipped WARC file."""
    compressed = gzip.compress(b"coded")
    encoding_headers = b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunks = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    plain_records = [
        b"WARC/1.0\nWARC-Type: warcinfo\nNote: one\n two\nContent-Length: 4\n\ninfo\n\n",
        make_warc_record("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response",
            "http://a.example/",
            b"HTTP/1.1 200 OK\r\n" + encoding_headers + chunks,
        ),
    ]
    gzip_records = [
        make_warc_record(
            "response",
            "http://b.example/",
            b"HTTP/1.1 404 No\r\n" + encoding_headers + b"not coded",
        ),
        make_warc_record("resource", "ftp://c.example/", b"WARC/1.1\r\n\r\n"),
    ]
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "deep" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    (tmp_path / "_draft.warc.gz").write_bytes(b"left by a lost task")
    return str(tmp_path)


def test_decodes_payloads_from_external_archives(spark, crawl):
    records_df = read_warc(spark, crawl).selectExpr(
        "record_type", "http_status", "payload", "headers"
    )
    rows = collect_sorted_rows(records_df)
    assert [row[:3] for row in rows] == [
        ("request", None, b""),
        ("resource", None, b"WARC/1.1\r\n\r\n"),
        ("response", 200, b"coded"),
        ("response", 404, b"not coded"),
        ("warcinfo", None, b"info"),
    ]
    assert dict(rows[-1][3])["note"] == "one two"


def test_filter_pushdown_matches_spark_filtering(spark, crawl):
    records_df = read_warc(spark, crawl).drop("headers")
    reference_df = spark.createDataFrame(records_df.toArrow())
    for predicate in (
        "record_type IN ('response', 'resource') AND target_uri NOT LIKE 'http://a%'",
        "NOT target_uri <=> 'http://a.example/' AND content_length <= 12",
        "file LIKE '%.gz' AND http_status = 404",
        "true",
    ):
        assert (
            collect_sorted_rows(records_df.where(predicate))
            == collect_sorted_rows(reference_df.where(predicate))
            != []
        )
    assert "Filter " not in get_physical_plan(
        records_df.where("record_type = 'response'")
    )


def test_filter_pushdown_prunes_files_and_skips_block_decoding(crawl, monkeypatch):
    decoded_blocks = []
    monkeypatch.setattr(
        warc_source,
        "decode_block",
        lambda _, block: (decoded_blocks.append(block), b""),
    )
    reader = WarcReader({"path": crawl, "partitionBytes": "1"})
    assert len(reader.partitions()) == 2
    assert len(WarcReader({"path": crawl}).partitions()) == 1

    payload_filter = source.EqualTo(("http_status",), 200)
    file_filter = source.StringEndsWith(("file",), ".warc")
    header_filter = source.EqualTo(("record_type",), "warcinfo")
    assert reader.pushFilters([file_filter, header_filter, payload_filter]) == [
        payload_filter
    ]
    (partition,) = reader.partitions()
    assert sum(map(len, reader.read(partition))) == 1
    assert decoded_blocks == [b"info"]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Write a synthetic, truncated record.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", None, b"x" * 100)[:-30]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_warc(spark, str(tmp_path), payloads=False).count()


def test_payloads_are_deduplicated_on_write_and_resolved_on_read(spark, tmp_path):
    duplicate_html = "<p>säme</p>"
    nested_warc = "\r\n\r\nWARC/1.1\r\n\r\n"
    large_html = "<p>" * 1_500_000
    expected = {
        (1, "http://a.example/\r\nWARC-Type: forged", duplicate_html): 5,
        (5, None, duplicate_html): None,
        (None, "", duplicate_html): 5,
        (2, "http://ü.example/", None): None,
        (3, "http://b.example/", ""): None,
        (4, "http://c.example/", nested_warc): None,
        (6, "http://d.example/", large_html): 7,
        (7, "http://d.example/", large_html): None,
    }
    rows = [*expected, *list(expected)[:2]]
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    write_warc(
        build_page_records(pages_df.coalesce(1), min_revisit_bytes=1),
        str(tmp_path),
        fileBytes=1000,
    )

    def build_expected_row(row: tuple) -> tuple:
        payload = (row[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if expected[row] else "response"
        return row[0], len(payload), digest, record_type, expected[row]

    assert collect_sorted_rows(list_archived_pages(spark, str(tmp_path))) == sort_rows(
        map(build_expected_row, rows)
    )
    archives = [gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()]
    assert len(archives) > 1
    assert len(large_html) < sum(map(len, archives)) < len(large_html) + 10_000


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(
        build_page_records(create_local_dataframe(spark, [], PAGE_SCHEMA)),
        str(tmp_path / "new"),
    )
    assert read_warc(spark, str(tmp_path / "new")).count() == 0


def test_archived_pages_matches_sql_definition(spark, tiny_source):
    expected = run_corpus_sql(tiny_source, find_definitions()["archived_pages"])
    assert_same_rows(archived_pages(spark, tiny_source), expected)
