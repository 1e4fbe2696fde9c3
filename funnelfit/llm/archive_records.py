"""Record-level web archive I/O: read ARC versions 1 and 2, and read and write WARC."""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# ARC header line patterns by version. Old crawlers left spaces in URLs and media types.
_ARC_START = (
    rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>[0-9A-Fa-f.:-]++) (?P<date>\d{8,17}+) "
)
_ARC_END = rb" (?P<length>\d{1,18}+)\r?\n"
_ARC_HEADERS = {
    1: re.compile(rb"(?>%b)(?P<mime>.*)%b" % (_ARC_START, _ARC_END)),
    2: re.compile(
        rb"(?>%b)(?P<mime>.*?) (?P<status>\d++|-) (?P<checksum>\S++) (?P<location>\S++) "
        rb"(?P<offset>\d++|-) (?P<filename>\S++)%b" % (_ARC_START, _ARC_END)
    ),
}
# Maps ARC v2-only fields with no WARC equivalent to the extension fields that preserve them.
_ARC_EXTRAS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_VERSION_BLOCK = b"filedesc:"
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\n\r?\n|\Z)", re.DOTALL)
_UNPRINTABLE = re.compile(rb"[^ -~]")
_READ_BYTES = 2**24


class Record(NamedTuple):
    """A WARC record and its byte offset in the uncompressed source archive."""

    offset: int
    fields: Mapping[str, str]
    http_head: bytes
    payload: bytes

    def as_revisit(self, record_id: str, url: str, date: str) -> Record:
        """Return a revisit record that omits the payload and refers to an earlier capture of it."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return self._replace(fields={**self.fields, **revisit_fields}, payload=b"")

    def to_warc(self) -> bytes:
        """Serialize the record to WARC bytes, adding the block digest and content length."""
        block = self.http_head + self.payload
        block_fields = {
            "WARC-Block-Digest": sha1_label(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(
            f"\r\n{name}: {value}"
            for name, value in (self.fields | block_fields).items()
        )
        return b"".join(
            [f"WARC/1.1{header_lines}".encode(), RECORD_END, block, RECORD_END]
        )


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_url(url: bytes) -> str:
    """Percent-encode spaces and bytes outside printable ASCII in a URL."""
    return _escape_unprintable(url).replace(" ", "%20")


def read_arc_records(stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield the records of an ARC file, converted to WARC records.

    A version block sets the format of subsequent header lines. Records are delimited only by their
    declared length. Unparseable bytes before the next header line are kept as a metadata record.
    """
    version, offset, unparsed = 1, 0, bytearray()
    while True:
        line = stream.readline()
        if line.startswith(_VERSION_BLOCK):
            version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
        header = _ARC_HEADERS[version].fullmatch(line)
        if header or not line:
            if unparsed.strip():
                yield _wrap_unparsed_data(
                    archive_name, offset - len(unparsed), bytes(unparsed)
                )
            unparsed.clear()
        if not line:
            return
        if header:
            block = _read_bytes(stream, int(header["length"]))
            yield _convert_arc_record(archive_name, offset, header.groupdict(), block)
            offset += len(block)
        else:
            unparsed += line
        offset += len(line)


def read_warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC 1.0 or 1.1 file, with lowercase field names."""
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = {}
        field = ""
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"no WARC record starts at byte {offset}")
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and field:
                fields[field] += " " + header_line.strip()
            else:
                field, _, value = header_line.partition(":")
                fields[field := field.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if len(block := _read_bytes(stream, length)) != length:
            raise ValueError(
                f"the record at byte {offset} does not have its declared length"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(
            offset, fields, *(_split_http_payload(block) if is_http else (b"", block))
        )


def _read_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_http_payload(block: bytes) -> tuple[bytes, bytes]:
    header_end = match.end() if (match := _HTTP_HEAD.match(block)) else 0
    return block[:header_end], block[header_end:]


def _convert_arc_record(
    archive_name: str, offset: int, header: Mapping[str, bytes], block: bytes
) -> Record:
    url = escape_url(header["url"])
    mime = _escape_unprintable(header["mime"])
    http_head, payload = _split_http_payload(block)
    if header["url"].startswith(_VERSION_BLOCK):
        record_type = "warcinfo"
        fields = {"Content-Type": "text/plain", "ARC-File": url}
    else:
        record_type = (
            "response"
            if http_head or url.lower().startswith(("http:", "https:"))
            else "resource"
        )
        mime = mime if "/" in mime else "application/octet-stream"
        fields = {
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": sha1_label(payload),
            "Content-Type": "application/http; msgtype=response" if http_head else mime,
        }
    if header["ip"].strip(b"0.-"):
        fields["WARC-IP-Address"] = header["ip"].decode()
    for arc_field, warc_field in _ARC_EXTRAS.items():
        if header.get(arc_field, b"-") != b"-":
            fields[warc_field] = _escape_unprintable(header[arc_field])
    if len(block) < int(header["length"]):
        fields["WARC-Truncated"] = "unspecified"
    if (date := _to_iso_date(header["date"].decode())) == UNKNOWN_DATE:
        fields["ARC-Date"] = header["date"].decode()
    return Record(
        offset,
        _build_warc_fields(record_type, archive_name, offset, date, fields),
        http_head,
        payload,
    )


def _wrap_unparsed_data(archive_name: str, offset: int, data: bytes) -> Record:
    fields = {
        "Content-Type": "application/octet-stream",
        "ARC-Unreadable-At": str(offset),
    }
    return Record(
        offset,
        _build_warc_fields("metadata", archive_name, offset, UNKNOWN_DATE, fields),
        b"",
        data,
    )


def _build_warc_fields(
    record_type: str, archive_name: str, offset: int, date: str, fields: dict
) -> dict[str, str]:
    """Return the WARC header fields, including a deterministic record ID."""
    record_key = f"{archive_name}#{offset} {date} {fields.get('WARC-Payload-Digest')}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }


def _to_iso_date(arc_date: str) -> str:
    """Convert an ARC date (GMT) to ISO 8601, zero-padding it and dropping fractional seconds."""
    try:
        timestamp = datetime.datetime.fromisoformat(
            f"{arc_date[:8]}T{arc_date[8:14]:0<6}"
        )
    except ValueError:
        return UNKNOWN_DATE
    return f"{timestamp.isoformat()}Z"


def _escape_unprintable(value: bytes) -> str:
    return _UNPRINTABLE.sub(lambda match: b"%%%02X" % match[0][0], value).decode()
