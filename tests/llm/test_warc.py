import gzip
import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from ebbtide.llm.warc import (
    normalise_archives,
    read_indexed_records,
    resolve_revisits,
    write_archives,
)
from ebbtide.llm.warc_records import format_record
from ebbtide.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_pages,
    generate_text,
)
from tests.support import collect_by_key, collect_records


def make_archive_listing(spark, *paths):
    return create_local_dataframe(
        spark, [(path and str(path),) for path in paths], "archive string"
    )


def round_trip(pages, base_dir, **options):
    index = normalise_archives(
        write_archives(pages, f"{base_dir}/as written", **options), f"{base_dir}/out"
    )
    return read_indexed_records(index, split_bytes=2000)


def test_each_record_becomes_a_gzip_member_in_sidecar_index(spark, tmp_path):
    rng = random.Random(1)
    nested_record = format_record({"WARC-Type": "response"}, b"not a record of its own")
    blocks = [b"", nested_record, rng.randbytes(3_000_000), b"\r\n\r\n"]
    records = [
        format_record({"WARC-Type": "resource", "Note": "folded\r\n line"}, block)
        for block in blocks
    ]
    content = b"".join(records)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(content[:70]) + gzip.compress(content[70:])
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    paths = [
        tmp_path / f"{name}.warc.gz" for name in ("whole", "cut", "empty", "whole")
    ]

    index = normalise_archives(
        make_archive_listing(spark, *paths, None), f"{tmp_path}/out"
    )
    record_counts = Counter(
        row["archive"].removeprefix("file:") for row in collect_records(index)
    )
    assert list(record_counts.values()) == [4, 4]
    for archive in record_counts:
        compressed, sidecar = Path(archive).read_bytes(), map(
            json.loads, Path(f"{archive}.idx").read_text().splitlines()
        )
        assert gzip.decompress(compressed) == content
        assert [
            gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
            for entry in sidecar
        ] == records
    assert [
        row["payload"]
        for row in collect_records(read_indexed_records(index.filter("length > 1e6")))
    ] == [blocks[2]] * 2


def test_pages_round_trip_with_large_duplicates_as_revisits(
    spark, tmp_path, either_join
):
    long_text = generate_text(random.Random(2), 400_000)
    htmls = [
        *EDGE_CASE_TEXTS,
        long_text,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    pages = make_pages(
        spark, [(n, f"x://a/{n}\r\nWARC-Type: b", html) for n, html in enumerate(htmls)]
    )
    records_df = round_trip(pages, tmp_path, archive_bytes=1500)
    payloads = collect_by_key(records_df, "page_id")
    resolved = collect_by_key(resolve_revisits(records_df), "page_id")
    for page_id, html in enumerate(htmls):
        payload = (html or "").encode()
        row = resolved[page_id]
        is_revisit = page_id in (6, 7)
        assert payloads[page_id]["payload"] == (None if is_revisit else payload)
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 8) if is_revisit else ("response", None)
        )
        assert row["url"] == f"x://a/{page_id}%0D%0AWARC-Type:%20b"


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "packed",
    [
        gzip.compress(format_record({}, b"payload"))[:-9],
        gzip.compress(format_record({}, b"payload")[:-7]),
        gzip.compress(b"<html>"),
        gzip.compress(
            format_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"payload")
        ),
    ],
    ids=["cut stream", "cut record", "no archive", "wrong digest"],
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, packed):
    (tmp_path / "bad.warc.gz").write_bytes(packed)
    with pytest.raises(Exception, match="Damaged archive .*bad"):
        read_indexed_records(
            normalise_archives(
                make_archive_listing(spark, tmp_path / "bad.warc.gz"), f"{tmp_path}/out"
            )
        ).collect()


def test_handles_edge_case_inputs(spark, tmp_path):
    html = "x" * 1000
    pages = with_conflicting_columns(
        make_pages(
            spark, [(2, None, html)] * 2 + [(1, None, html)] * 2 + [(None, None, html)]
        )
    )
    resolved = collect_records(resolve_revisits(round_trip(pages, tmp_path)))
    assert Counter((row["page_id"], row["refers_to"]) for row in resolved) == {
        (2, None): 2,
        (1, 2): 2,
        (None, None): 1,
    }
    assert resolve_revisits(round_trip(make_pages(spark, []), tmp_path)).count() == 0
