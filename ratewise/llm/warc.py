"""Derived WARC records: metadata and plain text for every archived response.

Each HTTP response record leads to two new ones.  The metadata record tells where the content came
from and what it is; the conversion record holds its plain text.  Both refer to the response
by its record id, keep its target address and date, and carry digests of their own content, so the
chain from text to archived bytes can be followed and checked.

Bodies are archived as they were sent.  Their text is read after undoing the transfer and content
encodings that the HTTP headers name: chunked, gzip, deflate, br and zstd.  Of a damaged body the part before
the damage counts.  A body that was stored decoded under its old headers is taken as it is.  One that can't
be read, or has another encoding, leads to metadata only.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
DERIVED = "record_id string, refers_to string, type string, target_uri string, date string, digest string, record binary"

# A head needs no end tag, so what it may hold is hidden one by one; other text belongs to the body.
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|$)", re.IGNORECASE | re.DOTALL)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|main|pre|blockquote)\b[^>]*>",
                   re.IGNORECASE)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
LANGUAGE = re.compile(r"<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", re.IGNORECASE)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_-]+)", re.IGNORECASE)


CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
BINARY = re.compile(rb"[\x00-\x08\x0E-\x1A\x1C-\x1F]")


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record; its length and block digest are filled in."""
    lines = [VERSION, *(f"{k}: {v}" for k, v in headers.items() if v),
             f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def read_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """The headers (names in lower case) and block of a record; None if it isn't one or is cut short."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    length = headers.get("content-length", "")
    if not gap or not version.startswith("WARC/") or not length.isdigit() or len(rest) < int(length):
        return None
    return headers, rest[:int(length)]


def _without_chunks(body: bytes) -> bytes | None:
    """The joined chunks of ``body``; None if it doesn't start with one."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        if not parts and end < len(body) and int(size[1], 16) and body[end:end + 2] not in (b"\r\n", b"\r"):
            return None
        parts.append(body[size.end():end])
        at = end + 2
        if not parts[-1]:
            break
    return b"".join(parts) if parts else None


def _inflated(body: bytes, window: int) -> bytes | None:
    """What zlib reads up to the end or the first damage, of all members; None if that is nothing."""
    parts, started = [], False
    while body:
        reader = zlib.decompressobj(window)
        try:
            for start in range(0, len(body), 1024):
                parts.append(reader.decompress(body[start:start + 1024]))
                if reader.eof:
                    started, body = True, reader.unused_data + body[start + 1024:]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(parts) if started or any(parts) else None


def _decompressed(body: bytes, codec: str) -> bytes | None:
    parts = []
    try:
        with pa.input_stream(pa.py_buffer(body), compression=codec, buffer_size=0) as stream:
            while part := stream.read(1024):
                parts.append(part)
    except OSError:
        return b"".join(parts) or None
    return b"".join(parts)


DECODERS = {
    "chunked": _without_chunks,
    "gzip": lambda body: _inflated(body, 31), "x-gzip": lambda body: _inflated(body, 31),
    # Some servers send deflate without the zlib header that it should have.
    "deflate": lambda body: _inflated(body, 15) or _inflated(body, -15),
    "br": lambda body: _decompressed(body, "brotli"), "zstd": lambda body: _decompressed(body, "zstd"),
}


def decoded_body(body: bytes, http: dict[str, str]) -> bytes | None:
    """``body`` without the encodings that the headers name, the last applied first; None if it can't be read."""
    named = f"{http.get('content-encoding', '')},{http.get('transfer-encoding', '')}".lower().split(",")
    for name in reversed([n.strip() for n in named if n.strip() not in ("", "identity")]):
        if not body:
            break
        decoded = DECODERS[name](body) if name in DECODERS else None
        if decoded is None and name != "chunked" and BINARY.search(body[:1024]):
            return None
        body = body if decoded is None else decoded
    return body


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block of it."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record, the latter only for readable HTML and text."""
    read = read_record(record or b"")
    if not read or read[0].get("warc-type") != "response" or not read[0].get("warc-record-id"):
        return []
    source, block = read
    head, _, body = block.partition(b"\r\n\r\n")
    status, http = _headers(head)
    media = http.get("content-type", "").partition(";")[0].strip().lower()
    decoded = decoded_body(body, http)
    content = decoded or b""
    charset = CHARSET.search(http.get("content-type", "")) or CHARSET.search(content[:2048].decode("latin-1"))
    try:
        page = content.decode(charset.group(1) if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    is_page = media in ("text/html", "application/xhtml+xml", "")
    title, language = (TITLE.search(page), LANGUAGE.search(page)) if is_page else (None, None)
    payload = source.get("warc-payload-digest") or digest(body)
    fields = {
        "http-status": (status.split() + ["", ""])[1], "content-type": http.get("content-type", ""),
        "server": http.get("server", ""), "last-modified": http.get("last-modified", ""),
        "payload-digest": payload, "payload-length": str(len(body)),
        "title": " ".join(html.unescape(title.group(1)).split()) if title else "",
        "language": language.group(1) if language else http.get("content-language", ""),
    }
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode())]
    if decoded is not None and (is_page or media.startswith("text/")):
        blocks.append(("conversion", "text/plain; charset=utf-8", (plain_text(page) if is_page else page).encode()))
    rows = []
    for kind, content_type, content in blocks:
        refers_to, target = source["warc-record-id"], source.get("warc-target-uri", "")
        # Named after its source, so a record made again keeps its id.
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": source.get("warc-date", ""),
            "WARC-Target-URI": target, "WARC-Refers-To": refers_to, "WARC-Warcinfo-ID": source.get("warc-warcinfo-id", ""),
            "WARC-Source-Payload-Digest": payload, "Content-Type": content_type}
        rows.append({"record_id": record_id, "refers_to": refers_to, "type": kind, "target_uri": target,
                     "date": headers["WARC-Date"], "digest": digest(content), "record": write_record(headers, content)})
    return rows


_SCHEMA = pa.schema([(name, pa.binary() if name == "record" else pa.string())
                     for name in ("record_id", "refers_to", "type", "target_uri", "date", "digest", "record")])


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = [row for record in batch.column(0).slice(start, 500) for row in derive(record.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def derived_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for every response among ``records``, one WARC record a row.

    Returns ``record_id, refers_to, type, target_uri, date, digest, record``.  Nulls, other record
    types and damaged records lead to none.  A repeated response leads to the same records again.
    """
    return records.select(F.col(record_col).cast("binary").alias("record")).mapInArrow(_derive, DERIVED)
