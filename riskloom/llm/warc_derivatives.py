"""Derivatives of WARC responses: for each, a metadata record and a plain-text conversion record.

Both name the response they come from in WARC-Refers-To and repeat its target and date. The
metadata record keeps the response's HTTP headers and the digests of its block and payload.
Chunked and compressed payloads are decoded before their text is taken.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RECORD_SCHEMA = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
                 "content_type string, block_digest string, payload_digest string, content_length long, "
                 "status int, block string")
FIELDS = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                    for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))])
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
LINE_ENDS = re.compile(r"</?(?:p|div|br|li|tr|h[1-6]|title|article|section|header|footer|nav|ul|ol|table|blockquote|"
                       r"pre|hr|dd|dt|figcaption|form|aside|main|option)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"<[!/?a-zA-Z][^>]*(?:>|\Z)")
CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n|\Z")
CHARSET = re.compile(r"charset=\"?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def headers_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; repeated fields are joined by a comma, folded lines unfolded."""
    fields: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", head).splitlines():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def split_head(data: bytes) -> tuple[bytes, bytes]:
    """Header lines and what follows the first empty line."""
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[:found.start()], data[found.end():]) if found else (data, b"")


def joined_chunks(data: bytes) -> bytes:
    """The body of a chunked message, as far as it goes. Crawlers often store it joined already; that stays as it is."""
    parts, at = [], 0
    while at < len(data):
        size = CHUNK_SIZE.match(data, at)
        if not size:
            return data
        length = int(size[1], 16)
        if not length:
            break
        end = min(size.end() + length, len(data))
        line_end = LINE_END.match(data, end)
        if not line_end:
            return data
        parts.append(data[size.end():end])
        at = line_end.end()
    return b"".join(parts)


def inflated(data: bytes, *forms: int) -> bytes:
    """Data compressed in one of zlib's ``forms``, as far as it goes; anything else stays as it is."""
    for form in forms:
        parts, rest = [], data
        try:
            while rest:
                stream = zlib.decompressobj(form)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass  # what follows the last whole part is not compressed
        if parts:
            return b"".join(parts)
    return data


def decoded_payload(payload: bytes, http: dict[str, str]) -> bytes | None:
    """The payload without its transfer and content encodings; None if one of them is unknown."""
    codings = [name.strip().lower() for field in ("content-encoding", "transfer-encoding")
               for name in http.get(field, "").split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            payload = joined_chunks(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload, zlib.MAX_WBITS | 32, *[-zlib.MAX_WBITS] * (coding == "deflate"))
        elif coding not in ("", "identity"):
            return None
    return payload


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block."""
    text = html.unescape(TAG.sub("", LINE_ENDS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def derive(record: bytes | None) -> list[dict]:
    """Metadata and conversion of one WARC record; none unless it is a response with an id.

    Every response has a metadata record. Only texts (HTML or plain) in a known encoding have a
    conversion. Payloads cut short give the text up to there.
    """
    head, rest = split_head(record or b"")
    warc = headers_of(head)
    source = warc.get("warc-record-id")
    if warc.get("warc-type", "").lower() != "response" or not source:
        return []
    length = warc.get("content-length", "")
    block = rest[:int(length)] if length.isascii() and length.isdigit() else rest
    http_head, payload = split_head(block)
    http = headers_of(http_head.partition(b"\n")[2])
    status = re.match(rb"HTTP/\S+\s+(\d{3})", http_head)
    common = {"refers_to": source, "target_uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
              "status": int(status[1]) if status else None}

    def record_of(kind: str, content_type: str, text: str, payload_digest: str | None) -> dict:
        data = text.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source}")
        return common | {"warc_type": kind, "record_id": f"<urn:uuid:{name}>", "content_type": content_type,
                         "block_digest": digest(data), "payload_digest": payload_digest, "content_length": len(data),
                         "block": text}

    payload_digest = warc.get("warc-payload-digest") or digest(payload)
    lines = [f"source-block-digest: {warc.get('warc-block-digest') or digest(block)}",
             f"source-payload-digest: {payload_digest}", f"source-truncated: {warc.get('warc-truncated', 'no')}",
             *(f"http-{name}: {value}" for name, value in http.items())]
    records = [record_of("metadata", "application/warc-fields", "\r\n".join(lines) + "\r\n", payload_digest)]
    kind = http.get("content-type", "text/html")
    is_text = "html" in kind.lower() or kind.lower().startswith("text/plain")
    if is_text and (body := decoded_payload(payload, http)) is not None:
        charset = CHARSET.search(kind)
        try:
            text = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = body.decode("utf-8", "replace")
        records.append(record_of("conversion", "text/plain", plain_text(text) if "html" in kind.lower() else text,
                                 payload_digest))
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Derivative records of ``responses`` (record: binary, one whole uncompressed WARC record a row).

    Record ids are derived from the response's id, so a task that runs again writes the same ones.
    Rows that are NULL, other record types and records without an id give nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)["record"]
                yield pa.RecordBatch.from_pylist([row for record in part for row in derive(record.as_py())], schema=FIELDS)

    return responses.select("record").mapInArrow(run, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records (RECORD_SCHEMA) as WARC/1.1 files to the new folder ``path``, a file for each partition."""
    names = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
             "target_uri": "WARC-Target-URI", "date": "WARC-Date", "content_type": "Content-Type",
             "block_digest": "WARC-Block-Digest", "content_length": "Content-Length"}
    fields = [F.concat(F.lit(f"{name}: "), F.col(key), F.lit("\r\n")) for key, name in names.items()]
    head = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(field, F.lit("")) for field in fields], F.lit("\r\n"))
    # The text writer adds the last line feed of each record.
    records.select(F.concat(head, "block", F.lit("\r\n\r"))).write.text(path, compression=compression, lineSep="\n")
