"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC allows extension fields. These two store ids from the pages table.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_GZIP, _LEVEL = 31, 3
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """One capture of a page. The `date` is in UTC, as in 2024-01-31T00:00:00Z."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")

    def record_id(self, digest: str) -> str:
        name = f"{self.page_id} {self.date} {digest} {self.target}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed response or revisit record. The digest is hex-encoded; revisits have no payload."""

    page_id: int | None
    url: str
    date: str
    record_type: str
    payload_bytes: int | None
    payload_digest: str
    refers_to: int | None
    offset: int
    length: int
    payload: bytes | None


def build_info_record(date: str) -> bytes:
    """Build the warcinfo record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: syncgauge\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Page, payload: bytes, original: Page | None) -> bytes:
    """Build a response record or, given `original`, a revisit record with only the HTTP header."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": page.date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": digest,
        PAGE_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": original.date,
            REFERRED_PAGE_FIELD: original.page_id,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_gzip_member(
        fields,
        _format_header("HTTP/1.1 200 OK", http_fields) + (b"" if original else payload),
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records from the current file position onwards.

    Raises an error if a record is truncated or corrupt.
    """
    for offset, length, content in _iter_gzip_members(archive):
        fields, body = _split_header(content)
        content_length = int(fields.get("content-length", -1))
        if not content.startswith(b"WARC/1.") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"malformed record at offset {offset}")
        if (record_type := fields["warc-type"]) not in ("response", "revisit"):
            continue
        http_fields, payload = _split_header(body[:content_length])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        if record_type == "response" and hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"the payload at offset {offset} does not match its digest"
            )
        yield Record(
            page_id=_get_int_field(fields, PAGE_FIELD),
            url=fields["warc-target-uri"],
            date=fields["warc-date"],
            record_type=record_type,
            payload_bytes=(
                len(payload)
                if record_type == "response"
                else _get_int_field(http_fields, "Content-Length")
            ),
            payload_digest=digest.hex(),
            refers_to=_get_int_field(fields, REFERRED_PAGE_FIELD),
            offset=offset,
            length=length,
            payload=payload if record_type == "response" else None,
        )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    header = _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, _LEVEL, _GZIP)


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name.lower()]) if name.lower() in fields else None


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = archive.tell(), b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
