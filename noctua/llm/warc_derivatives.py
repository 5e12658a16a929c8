"""Derived WARC records: metadata and plain text made from web responses.

For every response a metadata record keeps what the crawl knew about it (its
digests, HTTP status and headers), and for text responses a conversion record
holds the page as plain text. Both name the response in WARC-Refers-To and have
identifiers that follow from it, so building them again gives equal records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "type string, headers map<string,string>, content binary"

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_LINE_END = re.compile(r"</?(?:p|div|h[1-6]|li|ul|ol|tr|table|title|head|body|article|section|header|footer|nav|aside|main|"
                       r"form|blockquote|pre|br|hr|dt|dd)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)


def plain_text(page: str) -> str:
    """All text of a page, one line for each block that has any."""
    page = _TAG.sub("", _LINE_END.sub("\n", _HIDDEN.sub("", page).replace("\n", " ")))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(filter(None, lines))


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks. One that isn't whole stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        start, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(parts)
        at = start + length + 2
        if body[at - 2:at] != b"\r\n":
            break
        parts.append(body[start:at - 2])
    return body


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers (lower-case name and value, in order, repeated ones too) and
    body of an HTTP response. A body that its encodings don't fit stays as it is."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip().lower(), value.strip()) for name, _, value in (x.partition(":") for x in lines)]
    last = dict(headers)
    if "chunked" in last.get("transfer-encoding", "").lower():
        body = unchunked(body)
    if last.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            pass
    return status, headers, body


def decoded(body: bytes, content_type: str) -> str:
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.IGNORECASE)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived(source: dict[str, str], block: bytes) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """The records made from one response, as (type, headers, content)."""
    origin = source.get("WARC-Record-ID")
    status, http, body = http_parts(block)
    content_type = dict(http).get("content-type", "text/html")
    is_text = content_type.lower().startswith(("text/", "application/xhtml"))
    page = decoded(body, content_type) if is_text else ""
    title = _TITLE.search(page)
    fields = [("http-status", status), *((f"http-{name}", value) for name, value in http),
              ("source-block-digest", source.get("WARC-Block-Digest")),
              ("source-payload-digest", source.get("WARC-Payload-Digest")),
              ("title", " ".join(html.unescape(title[1]).split()) if title else None)]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v))]
    if is_text:
        made.append(("conversion", "text/plain; charset=utf-8", plain_text(page)))
    for kind, media, text in made:
        content = text.encode()
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} of {origin} {source.get('WARC-Target-URI')}")
        headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Refers-To": origin,
                   "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
                   "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode(),
                   "Content-Type": media, "Content-Length": str(len(content))}
        yield kind, {k: v for k, v in headers.items() if v is not None}, content


def derive_records(responses: DataFrame, headers: str = "headers", block: str = "block") -> DataFrame:
    """Metadata and conversion records (type, headers, content) of response records,
    given their WARC headers as a map and their block as bytes.

    A null or empty block gives an empty conversion; a header that the response
    lacks, its identifier included, is left out of the derived records. Responses
    that are not text have no conversion. Repeated responses give equal records;
    other columns are not read.
    """
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                made = [r for h, b in zip(part.column(0), part.column(1), strict=True)
                        for r in derived(dict(h.as_py() or ()), b.as_py() or b"")]
                columns = zip(*((t, list(h.items()), c) for t, h, c in made), strict=True) if made else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["type", "headers", "content"])

    return responses.select(F.col(headers), F.col(block).cast("binary")).mapInArrow(convert, RECORDS)


def serialized(records: DataFrame) -> DataFrame:
    """Each record as the bytes of a WARC/1.1 file, ready to be joined and compressed."""
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.transform(
        F.map_entries("headers"), lambda e: F.concat_ws(": ", e.key, e.value)), F.lit("\r\n"))
    return records.select(F.concat(lines.cast("binary"), "content", F.lit("\r\n\r\n").cast("binary")).alias("record"))
