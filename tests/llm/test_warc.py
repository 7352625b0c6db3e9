"""Tests for WARC processing. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from waybill.llm.html_text import Page, parse_html
from waybill.llm.warc import Message, derive_records, read_warc, write_warc

SAMPLE_HTML = (
    "<!DOCTYPE html><title>A &amp; B</title><script>var t='</p>';</script><!-- <p>ad</p> -->"
    "<h1>Caf&eacute;</h1><p>One <b>bold</b>\n word<br>2 < 3 <a title='a>b' href=\"/x?a&amp;b\">link"
)
EXPECTED_TEXT = "Café\nOne bold word\n2 < 3 link"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, headers="Content-Type: text/html", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://site.test/é",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
        "Content-Length": len(block),
    }
    warc_headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{warc_headers}\r\n".encode() + block


def run_derive_records(spark, records):
    table = pa.table(
        {"record": pa.array(records, pa.binary()), "n": pa.arange(0, len(records))}
    )
    source_df = spark.createDataFrame(table).withColumns(
        {"problem": lit(1), "source": lit(2)}
    )
    return derive_records(source_df.coalesce(2), keep=["n", "problem", "source"])


def test_derived_records_are_linked_and_preserve_source_headers(spark):
    source = response(SAMPLE_HTML.encode(), "Set-Cookie: a\r\nSet-Cookie: b,\r\n c")
    metadata, conversion = (
        Message.parse(row.record)
        for row in run_derive_records(spark, [source]).collect()
    )
    for record, warc_type in [(metadata, "metadata"), (conversion, "conversion")]:
        assert record.get("WARC-Type") == warc_type
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert record.get("WARC-Target-URI") == "http://site.test/é"
        assert record.get("WARC-Date") == "2024-05-06T07:08:09Z"
        assert record.get("WARC-Block-Digest") == sha1(record.body)
        assert int(record.get("Content-Length")) == len(record.body)
    payload = json.loads(metadata.body)
    assert conversion.body.decode() == EXPECTED_TEXT
    assert payload["conversion_id"] == conversion.get("WARC-Record-ID")
    assert payload["conversion_id"] != metadata.get("WARC-Record-ID")
    assert list(map(tuple, payload["warc_headers"])) == Message.parse(source).fields
    assert payload["http_headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert (payload["title"], payload["links"]) == ("A & B", ["/x?a&b"])
    assert all(payload["checks"].values())


def test_handles_edge_case_and_malformed_records(spark):
    gzipped = gzip.compress(b"<p>packed")
    chunked = b"3\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    truncation_errors = "wrong length, wrong block digest, wrong payload digest"
    cases = [
        (response(b""), "", None),
        (response(b""), "", None),
        (response(b"<p>long</p>" * 200_000), "\n".join(["long"] * 200_000), None),
        (
            response(b"caf\xe9 <b>", "Content-Type: text/plain; charset=latin-1"),
            "café <b>",
            None,
        ),
        (response(b"<meta charset=nonsense>\xff"), "\ufffd", None),
        (
            response(chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
            "packed",
            None,
        ),
        (response(b"junk", "Content-Encoding: gzip"), None, "body cannot be unpacked"),
        (response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (response(b"cut off")[:-4], "cut", truncation_errors),
        *[(value, None, "not a WARC record") for value in (None, b"", b"\xff\xfe")],
    ]
    rows = run_derive_records(
        spark, [case[0] for case in cases] + [response(b"", kind="request")]
    ).collect()
    conversion_rows = [row for row in rows if row.warc_type == "conversion"]
    texts = {row.n: Message.parse(row.record).body.decode() for row in conversion_rows}
    non_conversion_rows = [row for row in rows if row.warc_type != "conversion"]
    assert [(texts.get(row.n), row.problem) for row in non_conversion_rows] == [
        case[1:] for case in cases
    ]
    assert rows[0].record == rows[2].record
    assert run_derive_records(spark, []).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_is_lossless(spark, tmp_path, compression):
    embedded_header_record = response(
        b"a\r\n\r\nWARC/1.1\r\n\r\n", "Content-Type: text/plain"
    )
    records_df = run_derive_records(
        spark,
        [response(SAMPLE_HTML.encode()), embedded_header_record, None, response(b"")],
    )
    write_warc(records_df, str(tmp_path / "out"), compression)
    expected = sorted(row.record for row in records_df.collect() if row.record)
    actual_df = read_warc(spark, str(tmp_path / "out"))
    assert sorted(row.record for row in actual_df.collect()) == expected


def test_recovers_complete_records_from_truncated_archive(spark, tmp_path):
    gzip_member = gzip.compress(response(SAMPLE_HTML.encode()) + b"\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(gzip_member * 2 + gzip_member[:-60])
    rows = sorted(read_warc(spark, str(tmp_path)).collect(), key=lambda row: row.number)
    assert [row.record for row in rows] == [response(SAMPLE_HTML.encode())] * 2 + [None]


@pytest.mark.parametrize("junk", ["<a ", "<!--", "<script>", '<a b="', "<a b='c\""])
def test_unclosed_markup_is_parsed_in_one_pass(junk):
    assert parse_html("text" + junk * 100_000) == Page(None, "text", [])
