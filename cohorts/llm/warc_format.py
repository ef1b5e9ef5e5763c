"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The standard profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 4

_DOUBLE_CRLF = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """An archived page. A revisit has no ``payload`` but keeps the size and digest of the original."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: WarcRecord, warc_date: str) -> bytes:
    """Serialise a record as a gzip member, storing ``page_id`` and ``refers_to`` in extension fields."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    block = http_header.encode() + _DOUBLE_CRLF + (record.payload or b"")
    is_revisit = record.record_type == REVISIT
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(record.refers_to, record.payload_digest) if is_revisit else None
        ),
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        warc_header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF, GZIP_LEVEL, mtime=0
    )


def decode_record(member: bytes) -> WarcRecord:
    """Parse a record from a gzip member. Raise ``ValueError`` on a payload size or digest mismatch."""
    warc_header, _, rest = gzip.decompress(member).partition(_DOUBLE_CRLF)
    fields = _parse_headers(warc_header)
    http_header, _, payload = rest[: int(fields["Content-Length"])].partition(
        _DOUBLE_CRLF
    )
    size = int(_parse_headers(http_header)["Content-Length"])
    expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == REVISIT:
        payload = None
    elif (len(payload), digest(payload)) != (size, expected_digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        size,
        expected_digest,
        payload,
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"
