"""Web archives: write pages as WARC files, read their records, and assemble the records into captures."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.batches import CHUNK_BYTES, rechunk_batches, column, encode_utf8
from featurelab.llm.groups import salted_left_join
from featurelab.llm.warc_records import (
    BLANK_LINE,
    GZIP_WBITS,
    Fields,
    digest,
    iter_file_records,
    parse_header_fields,
    serialize_record,
)
from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import (
    ddl_to_arrow_schema,
    join,
    list_names,
    materialize,
    qualify_path,
    rename,
)
from featurelab.sources.task_files import is_executor_accessible, open_file

CAPTURES_PER_FILE = 20_000
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, start_line string, fields map<string, string>,
    payload_bytes bigint, payload_digest string, intact boolean, payload binary"""

# Record types that contain or reference the fetched content.
CONTENT_RECORD_TYPES = ("response", "revisit", "resource")

Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captures_per_file: int = CAPTURES_PER_FILE,
) -> str:
    """Write each page as request, response and metadata records, and return the directory of `.warc.gz` files.

    Once complete, the directory is published as a snapshot under `folder`, superseding earlier snapshots.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is the
    response and the others are revisits of it. The metadata record stores the id as `page-id`. A null payload
    is written as empty, a null URL as `about:blank`, and a page with a null id always as a response.
    Record ids are deterministic, so duplicate rows produce duplicate records and reruns produce identical ones.
    """
    rows = pages.select(
        column(id_col), column(url_col), encode_utf8(column(payload_col))
    ).toDF("id", "url", "payload")
    rows = rows.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    eligible = rows.filter(F.octet_length("payload") >= min_revisit_bytes)
    id_ranges = eligible.groupBy("sha256").agg(
        F.max("id").alias("owner"), F.min("id").alias("least")
    )
    rows = lookup_join(
        rows,
        materialize_lookup_to_disk(id_ranges.filter("least < owner").drop("least")),
        ["sha256"],
        "left",
    )
    original_id = F.when(
        F.col("id") < F.col("owner"), _record_id("content", F.col("owner"))
    )
    captures = rows.select(
        F.col("id").cast("string"),
        "url",
        "payload",
        original_id.alias("original"),
        *(
            _record_id(role, F.col("id")).alias(role)
            for role in ("request", "content", "metadata")
        ),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_batches(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, "payload"):
            members = [_serialize_capture(page, date) for page in batch.to_pylist()]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})

    # Spark's text writer commits files safely on any file system, but appends a separator to each row.
    # A small gzip member ends in a zero byte (the high byte of its length), which doubles as that separator.
    members = captures.mapInArrow(serialize_batches, "value binary").select(
        F.col("value").cast("string")
    )
    snapshots = SnapshotStore(pages.sparkSession, folder)
    with snapshots.publish_next() as output_dir:
        members.write.options(
            lineSep="\0", compression="none", maxRecordsPerFile=captures_per_file
        ).text(output_dir)
        for name in list_names(snapshots.spark, output_dir):
            if name.endswith(".txt"):
                rename(
                    snapshots.spark,
                    join(output_dir, name),
                    join(output_dir, name.removesuffix(".txt") + ".warc.gz"),
                )
    return output_dir


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `path`, one row per record; see `RECORD_SCHEMA` for the columns.

    For HTTP messages, `start_line` and `fields` hold the HTTP header and the payload is the raw body;
    for `warc-fields` blocks, `fields` holds the parsed block. Size and digest are computed from the payload,
    and `intact` indicates whether it matches the declared SHA-1, if any. An incorrect length, a corrupt or
    truncated gzip member, a header over 1 MiB or any other corrupt byte range produces one row of type
    `damaged` without affecting other records. Tasks stream the files, buffering about one record at a time;
    Spark loads whole files only on file systems that PyArrow does not support.
    """
    snapshot = SnapshotStore(spark, path).latest()
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(
        snapshot.path if snapshot else path, "binaryFile", **options
    )
    can_stream = is_executor_accessible(qualify_path(spark, path))
    schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def parse_files(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            with (
                open_file(file_row["path"])
                if can_stream
                else io.BytesIO(file_row["content"])
            ) as file:
                for offset, fields, block in iter_file_records(
                    file, file_row["path"].endswith(".gz")
                ):
                    rows.append(
                        {
                            "file": file_row["path"],
                            "offset": offset,
                            **_parse_record(fields, block, payloads),
                        }
                    )
                    buffered_bytes += len(block) + 256
                    if buffered_bytes > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", *([] if can_stream else ["content"])).mapInArrow(
        parse_files, RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, nested as `content` with its `requests` and `metadata`.

    A request or metadata record belongs to a capture if either references the other in `WARC-Concurrent-To`,
    even across files. The arrays are deduplicated and sorted by record id, and are empty for
    a capture with no such records. Records that match no capture are dropped. `records` is scanned
    several times, so materialize it first.
    """
    content = records.filter(F.col("record_type").isin(*CONTENT_RECORD_TYPES))
    related = records.filter(F.col("record_type").isin("request", "metadata"))
    # Spark cannot compare maps, so represent them as sorted entry arrays until after deduplication.
    related = related.withColumn("fields", F.array_sort(F.map_entries("fields")))
    record_struct = F.struct(
        "record_id", "record_type", "date", "start_line", "fields"
    ).alias("part")

    inbound_refs = related.select(
        F.explode("concurrent_to").alias("capture_id"), record_struct
    )
    outbound_refs = content.select(
        F.col("record_id").alias("capture_id"),
        F.explode("concurrent_to").alias("record_id"),
    )
    outbound_refs = outbound_refs.join(
        related.select("record_id", record_struct), "record_id"
    ).drop("record_id")
    related_by_capture = (
        inbound_refs.unionByName(outbound_refs)
        .groupBy("capture_id")
        .agg(F.array_sort(F.collect_set("part")).alias("parts"))
    )

    def filter_by_type(record_type: str) -> Column:
        matching = F.filter(
            F.coalesce("parts", F.array()),
            lambda record: record["record_type"] == record_type,
        )
        return F.transform(
            matching,
            lambda record: record.withField(
                "fields", F.map_from_entries(record["fields"])
            ),
        )

    content_cols = [
        name
        for name in ddl_to_arrow_schema(RECORD_SCHEMA).names
        if name not in ("concurrent_to", "target_uri")
    ]
    return content.join(
        related_by_capture, F.col("record_id") == F.col("capture_id"), "left"
    ).select(
        F.col("record_id").alias("capture_id"),
        "target_uri",
        F.struct(*content_cols).alias("content"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original` to materialized captures: the id, URI, metadata, payload size and digest of a revisit's original.

    It is null for non-revisits, and for revisits whose original is not in `captures`.
    """
    original_struct = F.struct(
        "capture_id",
        "target_uri",
        "metadata",
        "content.payload_bytes",
        "content.payload_digest",
    )
    responses = captures.filter("content.record_type != 'revisit'").groupBy(
        F.col("capture_id").alias("referred")
    )
    originals = responses.agg(F.first(original_struct).alias("original"))
    captures = captures.drop("original")
    is_revisit = F.expr(
        "content.record_type = 'revisit' AND content.refers_to IS NOT NULL"
    )
    revisits = captures.filter(is_revisit).withColumn(
        "referred", F.col("content.refers_to")
    )
    resolved = salted_left_join(revisits, originals, ["referred"], ["capture_id"]).drop(
        "referred"
    )
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the captures from the archives under `path` and resolve their revisits."""
    return resolve_revisits(
        materialize(assemble_captures(materialize(read_records(spark, path, payloads))))
    )


def _record_id(role: str, page_id: Column) -> Column:
    """Build a name-based UUID (version 3 layout) from the record's role, page id (or URL if null) and payload hash."""
    name_hash = F.md5(
        F.concat_ws(
            ":", F.lit(role), F.coalesce(page_id.cast("string"), "url"), F.hex("sha256")
        )
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_capture(page: dict, date: str) -> bytes:
    """Serialize a page's three records as one gzip member each, omitting the final zero byte."""
    uri = quote(page["url"] or "about:blank", URI_SAFE_CHARS)
    payload = page["payload"]
    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = f"{RESPONSE_HEAD}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    metadata = (
        b"" if page["id"] is None else f"page-id: {quote(page['id'])}\r\n".encode()
    )

    def build_member(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_fields: dict,
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        record = serialize_record(
            {**fields, **extra_fields, "Content-Type": content_type}, block
        )
        return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)

    concurrent_fields = {"WARC-Concurrent-To": page["content"]}
    content_fields = {"WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if page["original"]:
        record_type, content_fields = "revisit", {
            **content_fields,
            "WARC-Refers-To": page["original"],
            "WARC-Profile": REVISIT_PROFILE,
        }
    else:
        record_type, response = "response", response + payload
    members = [
        build_member(
            "request",
            page["request"],
            "application/http; msgtype=request",
            concurrent_fields,
            request,
        ),
        build_member(
            record_type,
            page["content"],
            "application/http; msgtype=response",
            content_fields,
            response,
        ),
        build_member(
            "metadata",
            page["metadata"],
            "application/warc-fields",
            concurrent_fields,
            metadata,
        ),
    ]
    return b"".join(members).removesuffix(b"\0")


def _parse_record(header: Fields | None, block: bytes, keep_payload: bool) -> dict:
    if header is None:
        return {"record_type": "damaged", "intact": False}
    warc_headers = dict(header)
    start_line = None
    fields = []
    payload = block
    content_type = warc_headers.get("content-type", "")
    if content_type.startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        first_line, _, field_lines = http_header.partition(b"\r\n")
        start_line = first_line.decode(errors="replace")
        fields = parse_header_fields(field_lines)
    elif content_type.startswith("application/warc-fields"):
        fields = parse_header_fields(block)
    record_type = warc_headers.get("warc-type")
    declared_digest = warc_headers.get("warc-payload-digest", "")
    actual_digest = digest(payload) if record_type in ("response", "resource") else None
    return {
        "record_type": record_type,
        "record_id": warc_headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in header if name == "warc-concurrent-to"
        ],
        "refers_to": warc_headers.get("warc-refers-to"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "start_line": start_line,
        "fields": dict(fields),
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
        "intact": actual_digest is None
        or not declared_digest.startswith("sha1:")
        or declared_digest[5:].upper() == actual_digest,
        "payload": payload if keep_payload else None,
    }
