"""Derive metadata and plain-text records from the responses in WARC files (ISO 28500).

Each row holds one complete record, without its two trailing line breaks, in the binary column
`record`. Responses are converted independently, so no shuffle is required. Record IDs are derived
deterministically from the source record, so task retries produce identical bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from waybill.llm.html_text import Page, parse_html
from waybill.llm.tasks import slice_batches

_TEXT_COLUMNS = [
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "problem",
]
_RECORD_END = "\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
# Bodies that decompress beyond this limit are reported in `problem` instead of held in memory.
_MAX_DECOMPRESSED_BYTES = 1 << 28


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, preserving header order, case and duplicates."""
        header, body = (*_BLANK_LINE.split(data, maxsplit=1), b"")[:2]
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        first_line, *lines = re.split(r"[\r\n]+", unfolded)
        pairs = (line.partition(":") for line in lines if ":" in line)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, _, value in pairs],
            body,
        )

    def get(self, name: str) -> str:
        """Return the first value of a header (case-insensitive), or an empty string if absent."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), ""
        )

    def encode(self) -> bytes:
        """Serialize the message to bytes."""
        lines = [self.first_line, *(f"{name}: {value}" for name, value in self.fields)]
        return ("\r\n".join(lines) + _RECORD_END).encode() + self.body


def derive_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each response.

    Both reference the response via `WARC-Refers-To`. The metadata is JSON containing the source's
    WARC and HTTP headers, its digest validation results, the page title and links, and the
    conversion's record ID. The conversion holds the page's visible text in UTF-8. Columns in `keep`
    are passed through first, followed by columns for the main headers of the new `record`.

    A response that is not text or cannot be decoded produces only metadata. An empty page produces
    an empty conversion. Length and digest mismatches are reported in `problem`. A null or non-WARC
    value produces one row with only `problem` set, and other record types are skipped. Records are
    not deduplicated, and empty input produces an empty result.
    """
    sources = records.select(struct(*keep, lit(0)).alias("source"), "record")
    schema = StructType([sources.schema["source"]])
    for name in _TEXT_COLUMNS:
        schema.add(name, "string")
    row_type = pa.struct(
        {**dict.fromkeys(_TEXT_COLUMNS, pa.string()), "record": pa.binary()}
    )

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            derived = [
                _build_derived_records(record or b"")
                for record in batch["record"].to_pylist()
            ]
            source_indices = pa.array(
                [i for i, rows in enumerate(derived) for _ in rows], pa.int64()
            )
            rows = pa.array([row for rows in derived for row in rows], row_type)
            output_batch = pa.RecordBatch.from_struct_array(rows)
            yield output_batch.add_column(
                0, "source", batch["source"].take(source_indices)
            )

    derived = sources.mapInArrow(derive_batches, schema.add("record", "binary"))
    derived_cols = [*_TEXT_COLUMNS, "record"]
    return derived.select(
        *[col("source")[c].alias(c) for c in keep if c not in derived_cols],
        *derived_cols,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of file `path`, record `number` and `record`.

    Each file is loaded whole by one task, so files should not exceed the customary 1 GB. If a file
    is corrupt, a single null record replaces the unreadable remainder.
    """

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"path": pa.string(), "number": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                records = enumerate(_iter_records(content.as_py()))
                while chunk := list(islice(records, 256)):
                    yield pa.record_batch(
                        [[file_path] * len(chunk), *zip(*chunk)], schema
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_archives, "path string, number long, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null records to a new directory, with one archive per partition."""
    non_null_records = records.filter(isnotnull("record")).select(
        col("record").cast("string")
    )
    non_null_records.write.text(path, compression=compression, lineSep=_RECORD_END)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        header_lines = []
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                yield header + stream.read(
                    int(Message.parse(header).get("Content-Length"))
                )
        if header_lines:
            yield None
    except (EOFError, OSError, OverflowError, ValueError, zlib.error):
        yield None


def _build_derived_records(data: bytes) -> list[dict]:
    source = Message.parse(data)
    if not source.first_line.startswith("WARC/"):
        return [{"problem": "not a WARC record"}]
    if source.get("WARC-Type") != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    checks = {
        "length": source.get("Content-Length").lstrip("0")
        == str(len(source.body)).lstrip("0"),
        "block digest": _verify_digest(source.get("WARC-Block-Digest"), source.body),
        "payload digest": _verify_digest(
            source.get("WARC-Payload-Digest"), response.body
        ),
    }
    problems = [f"wrong {name}" for name, passed in checks.items() if passed is False]
    try:
        page = _parse_response_page(response) if is_http else None
    except (ValueError, zlib.error):
        page = None
        problems.append("body cannot be unpacked")

    source_hash = hashlib.sha1(data).hexdigest()
    metadata = {
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
        "checks": checks,
        "payload_digest": _digest(response.body),
        "title": page and page.title,
        "links": page.links if page else [],
        "conversion_id": page and _record_id(source_hash, "conversion"),
    }
    blocks = {"metadata": ("application/json", json.dumps(metadata))}
    if page:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text)
    problem = {"problem": ", ".join(problems) or None}
    return [
        _build_derived_record(source, source_hash, warc_type, *block) | problem
        for warc_type, block in blocks.items()
    ]


def _build_derived_record(
    source: Message, source_hash: str, warc_type: str, content_type: str, text: str
) -> dict:
    block = text.encode(errors="replace")
    row = {
        "warc_type": warc_type,
        "record_id": _record_id(source_hash, warc_type),
        "refers_to": source.get("WARC-Record-ID") or None,
        "target_uri": source.get("WARC-Target-URI") or None,
        "block_digest": _digest(block),
    }
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Block-Digest": row["block_digest"],
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    non_empty_fields = [(name, value) for name, value in fields.items() if value]
    return row | {"record": Message("WARC/1.1", non_empty_fields, block).encode()}


def _record_id(source_hash: str, warc_type: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{source_hash}#{warc_type}').urn}>"
    )


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _verify_digest(expected: str, data: bytes) -> bool | None:
    """Verify a base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected.lower().rstrip("=").partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _parse_response_page(response: Message) -> Page | None:
    content_type = response.get("Content-Type")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    body = _decode_http_body(response)
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if media_type in _HTML_TYPES else Page(None, text, [])


def _decode_http_body(response: Message) -> bytes:
    body = response.body
    if "chunked" in response.get("Transfer-Encoding").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, position = [], 0
        while (size_match := _CHUNK_SIZE.match(body, position)) and (
            size := int(size_match[1], 16)
        ):
            position = min(size_match.end() + size, len(body))
            chunks.append(body[size_match.end() : position])
        body = b"".join(chunks)
    if response.get("Content-Encoding").lower() in ("", "identity"):
        return body
    decompressor = zlib.decompressobj(
        32 + zlib.MAX_WBITS
    )  # Auto-detect a gzip or zlib header.
    decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("The body is too large")
    return decompressed
