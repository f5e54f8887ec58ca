"""Read and write WARC records (ISO 28500) as streams, so that no record has to fit in memory."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record with its raw header (``head``) and parsed ``fields``, keyed by lowercase name.

    Consume ``block`` before advancing to the next record.
    """

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream. Framing uses only Content-Length, so a payload may itself look like a record."""
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {line[:40]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b"\n"):
            lines.append(stream.readline())
            if not lines[-1]:
                raise ValueError("The archive ends inside a header")
        fields = _parse_fields(lines[1:-1])
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        block = _read_exactly(stream, int(fields["content-length"]))
        yield Record(b"".join(lines), fields, block)
        for _ in block:
            pass


def write_member(sink: BinaryIO, chunks: Iterable[bytes], level: int) -> int:
    """Write one gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return sum(sink.write(compressor.compress(chunk)) for chunk in chunks) + sink.write(
        compressor.flush()
    )


def inflate_member(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("The archive ends inside a record")
        size -= len(chunk)
        yield chunk
