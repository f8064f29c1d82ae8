"""Tests for WARC round trips, third-party files and corruption recovery. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from featurelab.llm import warc
from featurelab.llm.warc_records import (
    iter_file_records,
    serialize_record,
    split_records,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, settings, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOW = datetime(2024, 5, 1, tzinfo=UTC)


def round_trip_warc(spark, output_dir, rows, **options):
    warc.write_archives(
        add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).repartition(
            2
        ),
        str(output_dir),
        NOW,
        **options,
    )
    return warc.read_captures(spark, str(output_dir)).collect()


def get_page_id(capture):
    return int(capture.metadata[0].fields["page-id"])


def test_payloads_round_trip_and_duplicates_become_revisits_of_max_id(spark, tmp_path):
    rng = random.Random(0)
    newline_texts = ["".join(rng.choices("\r\n\0a", k=90_000)) for _ in range(3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *newline_texts,
        "﻿WARC/1.1\r\nContent-Length: 3\r\n\r\n",
        *["<p>same</p>"] * 40,
    ]
    rows = [
        (i, f"http://a.example/{i} é\r\nX: y" if i else None, text)
        for i, text in enumerate(texts)
    ]
    captures = {
        get_page_id(capture): capture
        for capture in round_trip_warc(
            spark, tmp_path / "out", rows, captures_per_file=7
        )
    }
    assert len(captures) == len(texts)
    for i, text in enumerate(texts):
        payload, capture = (text or "").encode(), captures[i]
        original_id = max(
            j for j, other in enumerate(texts) if (other or "") == (text or "")
        )
        original_record = capture.content if original_id == i else capture.original
        assert capture.content.record_type == (
            "response" if original_id == i else "revisit"
        )
        assert (
            original_record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (
            original_record.payload_bytes == len(payload)
            and capture.content.intact
            and len(capture.requests) == 1
        )
        assert (
            capture.content.payload == payload
            if original_id == i
            else get_page_id(capture.original) == original_id
        )
    assert captures[0].target_uri == "about:blank"


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    round_trip_warc(spark, tmp_path / "out", [(1, "http://a.example/x?q#top", "hello")])
    data = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*/*.warc.gz")
    )
    records = []
    while data:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert [record.split()[2] for record in records] == [
        b"request",
        b"response",
        b"metadata",
    ]
    assert b"GET /x?q HTTP/1.1\r\nHost: a.example" in records[0] and records[
        1
    ].endswith(b"\r\n\r\nhello\r\n\r\n")


def test_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "long"),
        (4, "u", "long"),
        (4, "u", "long"),
        (None, "u", "long"),
    ]
    captures = round_trip_warc(spark, tmp_path / "out", rows, min_revisit_bytes=3)
    assert sorted(capture.content.record_type for capture in captures) == [
        *["response"] * 5,
        "revisit",
    ]
    assert all(
        len(capture.requests) == len(capture.metadata) == 1 for capture in captures
    )


def test_empty_input(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path / "out", []) == []


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    def make_record(record_type, record_id, concurrent_to=None):
        fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id} | (
            {"warc-concurrent-to": concurrent_to} if concurrent_to else {}
        )
        return serialize_record(fields, b"")

    (tmp_path / "a.warc").write_bytes(
        make_record("request", "<q1>")
        + make_record("metadata", "<m1>", "<r1>")
        + b"rubbish"
    )
    second_file_records = [
        make_record("response", "<r1>", "<q1>"),
        make_record("resource", "<r2>"),
        make_record("request", "<q3>", "<gone>"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures = warc.read_captures(spark, str(tmp_path)).collect()
    actual = {
        c.capture_id: [record.record_id for record in [*c.requests, *c.metadata]]
        for c in captures
    }
    assert actual == {"<r1>": ["<q1>", "<m1>"], "<r2>": []}
    assert (
        warc.read_records(spark, str(tmp_path))
        .filter("record_type = 'damaged'")
        .count()
        == 1
    )


@pytest.mark.parametrize("split_bytes", [101, 997])
def test_uncompressed_files_are_splittable_at_any_offset(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    blocks = [
        bytes(rng.choices(b"\r\n\r\n\xff\0a", k=rng.randrange(200)))
        for _ in range(split_bytes // 5)
    ]
    for name in ("a.warc", "b.warc"):
        (tmp_path / name).write_bytes(
            b"".join(
                serialize_record({"WARC-Type": "resource"}, block) for block in blocks
            )
        )
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.sources.binaryFile.maxLength": split_bytes,
    }
    with settings(spark, limits):
        records = (
            warc.read_records(spark, str(tmp_path))
            .select("file", "offset", "payload")
            .collect()
        )
    assert [record.payload for record in sorted(records)] == blocks * 2


@given(st.lists(st.binary(max_size=40), max_size=5), st.integers(1, 60))
def test_parses_records_for_any_chunk_size(blocks, chunk_size):
    data = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [
        block
        for _, _, block in split_records(
            data[i : i + chunk_size] for i in range(0, len(data), chunk_size)
        )
    ] == blocks


@pytest.mark.parametrize(
    "damage",
    [
        b"junk",
        b"WARC/1.1\r\nContent-Length: 2\r\n\r\ntoo long\r\n\r\n",
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_parsing_resumes_after_corrupt_record(damage):
    valid_record = serialize_record({"WARC-Type": "resource"}, b"kept")
    actual = list(
        split_records([valid_record, damage, valid_record, valid_record[:-6]])
    )
    assert [fields and block for _, fields, block in actual] == [
        b"kept",
        None,
        b"kept",
        None,
    ]


def make_resource_record(seed):
    return serialize_record(
        {"WARC-Type": "resource"}, random.Random(seed).randbytes(seed * 37 % 20_000)
    )


# Synthetic test data: records with an invalid length or header, and truncated or corrupt gzip members.
MALFORMED_RECORDS = [
    b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort\r\n\r\n" % n
    for n in (900, 10**12, 10**30)
]
MALFORMED_RECORDS += [make_resource_record(9)[:25], make_resource_record(9)[:-30]]
GZIP_MEMBER = gzip.compress(make_resource_record(500))
CORRUPT_GZIP_MEMBERS = [
    GZIP_MEMBER[:2],
    GZIP_MEMBER[:40],
    GZIP_MEMBER[:-900],
    GZIP_MEMBER[:99] + b"spoiled" + GZIP_MEMBER[106:],
    b"not gzip",
]


@pytest.mark.parametrize(
    "pack, damage",
    [
        *((bytes, record) for record in MALFORMED_RECORDS),
        *(
            (gzip.compress, member)
            for member in [
                *map(gzip.compress, MALFORMED_RECORDS),
                *CORRUPT_GZIP_MEMBERS,
            ]
        ),
    ],
    ids=lambda value: getattr(value, "__name__", None) or str(len(value)),
)
@pytest.mark.parametrize("before", [0, 3, 400])
def test_corruption_yields_one_damaged_row_and_preserves_valid_records(
    pack, damage, before
):
    valid_records = [make_resource_record(seed) for seed in range(400)]
    data = b"".join(
        [*map(pack, valid_records[:before]), damage, *map(pack, valid_records[before:])]
    )
    records = iter_file_records(io.BytesIO(data), compressed=pack is not bytes)
    actual = [
        fields and serialize_record({"WARC-Type": "resource"}, block)
        for _, fields, block in records
    ]
    assert actual == [*valid_records[:before], None, *valid_records[before:]]


@pytest.mark.parametrize("remote", [False, True])
def test_reads_corrupt_files_to_eof_on_local_and_remote_file_systems(
    spark, tmp_path, remote
):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(
            make_resource_record(1)
            + MALFORMED_RECORDS[1]
            + make_resource_record(2) * 1_000
        )
    )
    (tmp_path / "cut short.warc.gz").write_bytes((GZIP_MEMBER * 3)[:-99])
    with settings(
        spark, {"fs.viewfs.mounttable.archives.link./all": tmp_path.as_uri()}
    ):
        records_df = warc.read_records(
            spark, "viewfs://archives/all" if remote else str(tmp_path)
        )
        assert dict(records_df.groupBy("record_type").count().collect()) == {
            "resource": 1_003,
            "damaged": 2,
        }


def test_rerun_overwrites_existing_archives(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([(1, "u", "old"), (2, "u", "older")], PAGES_SCHEMA),
        str(tmp_path),
        NOW,
    )
    assert [
        capture.content.payload
        for capture in round_trip_warc(spark, tmp_path, [(1, "u", "new")])
    ] == [b"new"]
