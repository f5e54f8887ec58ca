"""Write WARC archives, make whole-file gzip archives splittable, and read records by offset.

An archive compressed as a single gzip stream must be read sequentially by one task. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member. The result is still a standard ``.warc.gz``,
but its offset index allows random access to records and lets any number of tasks read the file in parallel.

Tasks write to unique file names, and the table that Spark commits is the manifest of valid files. Orphan files from
failed or duplicate task attempts are never listed in it. Arrow must support the file system: file, hdfs, s3 or gs.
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
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ebbtide.llm.columns import string_or_empty
from ebbtide.llm.joins import left_join_lookup
from ebbtide.llm.warc_records import (
    RECORD_END,
    format_record,
    inflate_member,
    read_records,
    write_member,
)
from ebbtide.runtime import Workspace, ship_package, stage
from ebbtide.sources.files import Folder

_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVES_SCHEMA = pa.schema({"archive": pa.string()})
_INDEX_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
    | dict.fromkeys(["record_type", "record_id", "url"], pa.string())
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["record_type", "record_id", "url", "refers_to_record", "payload_digest"],
        pa.string(),
    )
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to whole-file gzip archives and return each ``archive`` path.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest ``page_id`` is written as a response and the others as revisits.
    Duplicate rows produce duplicate records, and a page with a null id is always a response. Null URLs are written as
    ``about:blank``, and whitespace in URLs is percent-encoded. Each task rolls over to a new file after
    ``archive_bytes`` uncompressed bytes.
    """
    ship_package(pages.sparkSession)
    folder = Folder(pages.sparkSession, folder).absolute()
    payload = string_or_empty("html").cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    date = f"{(captured_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page_record(date, **page) for page in _iter_rows(batches))
        for first_record in records:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with _atomic_write(path) as sink:
                write_member(
                    sink,
                    _take_until_size(
                        archive_bytes, chain([first_record], records), len
                    ),
                    level,
                )
            yield pa.record_batch([[path]], _ARCHIVES_SCHEMA)

    with Workspace(pages.sparkSession, "payloads") as workspace:
        by_digest = payloads.where(
            F.octet_length("payload") >= min_revisit_bytes
        ).groupBy("sha1")
        originals = (
            by_digest.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        joined = left_join_lookup(
            payloads, workspace.stage(originals), ["sha1"], spread_by="page_id"
        )
        joined = joined.withColumn(
            "original", F.when(F.col("original") > F.col("page_id"), F.col("original"))
        )
        return stage(
            joined.mapInArrow(write_partition, from_arrow_schema(_ARCHIVES_SCHEMA))
        )


def normalise_archives(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Rewrite each ``archive`` into ``folder`` with one gzip member per record and return the offset index.

    Headers and blocks are streamed byte for byte. The input may have any number of members with arbitrary
    boundaries. Each output has a JSON Lines ``.idx`` sidecar with ``offset``, ``length``, ``record_type``,
    ``record_id`` and ``url``; the result has the same columns plus ``source`` and the new ``archive``. Null and
    duplicate paths are ignored, and an empty archive produces no rows. A corrupt archive fails the job with an error
    that names it, rather than silently dropping records.
    """
    ship_package(archives.sparkSession)
    folder = Folder(archives.sparkSession, folder).absolute()

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for row in _iter_rows(batches)
            for entry in _normalise_archive(row["archive"], folder, level)
        )
        return _iter_batches(entries, _INDEX_SCHEMA)

    paths = archives.select("archive").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "archive")
    return stage(
        partitioned_paths.mapInArrow(
            rewrite_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
    )


def read_indexed_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records referenced by ``index`` in parallel, in splits of ``split_bytes``.

    Filter the index to read a subset. ``payload`` is the record block without HTTP headers, and ``payload_digest``
    is its hex SHA-1. A revisit has a null payload and its declared digest. A digest mismatch fails the job.
    """
    ship_package(index.sparkSession)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive = groupby(_iter_rows(batches), key=lambda row: row["archive"])
        return _iter_batches(
            (
                record
                for path, rows in by_archive
                for record in _fetch_records(path, rows)
            ),
            _RECORDS_SCHEMA,
        )

    split_id = F.floor(F.col("offset") / split_bytes)
    splits = index.select("archive", "offset", "length").repartition(
        "archive", split_id
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits with the full payload size (``payload_bytes``) and referenced page (``refers_to``).

    Both are null for a revisit whose response is not in ``records``.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = stage(
        captures.withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        ).drop("payload")
    )
    referenced_ids = captures.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    responses = captures.join(referenced_ids, "record_id", "semi").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = stage(
        responses.agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    resolved = left_join_lookup(
        captures, responses, ["refers_to_record"], spread_by="record_id"
    )
    return resolved.withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "full_bytes")
    ).drop("full_bytes")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {sha1}').urn}>"

    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(fields, header if is_revisit else header + payload)


def _normalise_archive(source: str, folder: str, level: int) -> Iterator[dict]:
    name = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    target = f"{folder}/{name}-{uuid.uuid4().hex[:12]}.warc.gz"
    offset = 0
    fs, path = _resolve_filesystem(source)
    with _wrap_archive_errors(source), fs.open_input_stream(
        path, compression=None
    ) as compressed:
        with _atomic_write(f"{target}.idx") as sidecar, _atomic_write(target) as sink:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                length = write_member(
                    sink, chain([record.head], record.block, [RECORD_END]), level
                )
                entry = {"offset": offset, "length": length} | _extract_identity_fields(
                    record.fields
                )
                sidecar.write(json.dumps(entry).encode() + b"\n")
                yield entry | {"source": source, "archive": target}
                offset += length


def _fetch_records(archive: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Yield the record for each index entry. Reads are buffered so adjacent members share remote storage requests."""
    fs, path = _resolve_filesystem(archive)
    with _wrap_archive_errors(archive), io.BufferedReader(
        fs.open_input_file(path), 1 << 20
    ) as compressed:
        for entry in entries:
            compressed.seek(entry["offset"])
            _, fields, block = next(
                read_records(
                    io.BytesIO(inflate_member(compressed.read(entry["length"])))
                )
            )
            payload, declared_digest = b"".join(block), _hex_digest(
                fields.get("warc-payload-digest", "")
            )
            if fields.get("content-type", "").startswith("application/http"):
                payload = payload.partition(b"\r\n\r\n")[2]
            is_revisit = fields.get("warc-type") == "revisit"
            digest = (
                declared_digest if is_revisit else hashlib.sha1(payload).hexdigest()
            )
            if declared_digest not in (None, digest):
                raise ValueError(
                    f"The payload at offset {entry['offset']} does not have its stated digest"
                )
            yield _extract_identity_fields(fields) | {
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_digest": digest,
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "payload": None if is_revisit else payload,
            }


def _extract_identity_fields(fields: dict[str, str]) -> dict:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(field) for column, field in column_to_field.items()}


def _hex_digest(declared_digest: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest to lowercase hex. Return None for other algorithms."""
    algorithm, _, value = declared_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Spark paths are unescaped, but Arrow expects percent-encoded URIs."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


@contextmanager
def _wrap_archive_errors(archive: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"Damaged archive {archive}: {error}") from error


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``uri`` on success."""
    fs, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder)
    with fs.open_output_stream(
        f"{folder}/_{name}.draft", compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    fs.move(f"{folder}/_{name}.draft", path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


def _take_until_size(limit: int, items: Iterator, size: Callable[..., int]) -> Iterator:
    """Yield items until their total size reaches ``limit``, leaving the rest of the iterator unconsumed."""
    for item in items:
        yield item
        limit -= size(item)
        if limit <= 0:
            return


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    take_batch = partial(
        _take_until_size,
        _BATCH_BYTES,
        rows,
        lambda row: len(row.get("payload") or b"") + 1024,
    )
    while batch := list(take_batch()):
        yield pa.RecordBatch.from_pylist(batch, schema)
