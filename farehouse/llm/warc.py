"""Read and write WARC 1.1 archives stored as seekable Zstandard bundles.

    <archive>/bundles/<random name>.warc.zst    records in independent frames, followed by a seek table
    <archive>/index/*.parquet                   each record's bundle, frame, and offset within that frame

Fetching a record reads a single frame, and a full scan is partitioned by frame regardless of bundle size. Each task
attempt writes its own bundles, and only those referenced by the committed index belong to the archive, so task retries
never duplicate a record.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, unhex

from farehouse.llm.batches import map_batches, iter_text_blocks
from farehouse.llm.seekable import SeekableReader, SeekableWriter
from farehouse.llm.storage import SharedFolder
from farehouse.operators.skew import lookup_join
from farehouse.runtime import materialize
from farehouse.session import get_parallelism
from farehouse.sources.files import HadoopFolder

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = """
    record_id string, page_id bigint, url string, record_type string, refers_to bigint, refers_to_record string,
    payload_bytes bigint, payload_digest string, payload binary
"""

_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    stored as a response record, and the others as revisit records that refer to it. Rows tied on that id are all stored
    as responses, and null ids sort first. Identical rows get the same record id. Null html becomes an empty payload, a
    missing URL becomes ``about:blank``, and characters that are invalid in a URI are percent-encoded. Other columns are
    ignored. ``captured_at`` defaults to the current time.
    """
    archive = HadoopFolder(pages.sparkSession, folder)
    hashed_pages = pages.selectExpr(
        "cast(page_id AS bigint)",
        "cast(url AS string)",
        "cast(coalesce(html, '') AS binary) AS text",
    ).withColumn("content", unhex(sha2("text", 256)))

    by_payload = hashed_pages.filter(f"length(text) >= {least_revisit_bytes}").groupBy(
        "content"
    )
    payload_counts = by_payload.agg(
        expr("count(*) AS copies"), expr("max(struct(page_id, url)) AS original")
    )
    # Count a long URL as several rows, so that the broadcast row limit also bounds the size in bytes.
    weight = expr("coalesce(sum(1 + nvl(octet_length(original.url), 0) DIV 100), 0)")
    duplicates = materialize(
        payload_counts.filter("copies > 1").drop("copies"), weight=weight
    )
    with_originals = lookup_join(
        hashed_pages,
        duplicates.frame,
        ["content"],
        table_rows=duplicates.metrics["weight"],
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, archive.path("bundles"), date, frame_bytes, bundle_bytes
    )
    map_batches(
        with_originals,
        lambda batches: _to_column_batches(write_partition(batches)),
        INDEX_SCHEMA,
    ).write.parquet(archive.path("index"))
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(
        HadoopFolder(spark, folder).path("index")
    )


def read_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index entries, loading only the frames that contain them.

    ``payload_bytes`` and ``payload_digest`` describe the page's full payload, which a revisit record does not store:
    its ``payload`` is null, and ``refers_to`` identifies the page that stores it. A digest mismatch raises an error.
    """
    spark = index_entries.sparkSession
    locations = index_entries.select("bundle", "frame", "offset", "length")
    partitioned = locations.repartition(
        get_parallelism(spark), "bundle", expr(f"frame DIV {_FRAMES_PER_READ}")
    )
    read_partition = partial(_read_frames, HadoopFolder(spark, folder).path("bundles"))
    return map_batches(
        partitioned.sortWithinPartitions("bundle", "frame", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``record_id``. Unknown ids are skipped."""
    distinct_ids = record_ids.select("record_id").distinct()
    return read_records(
        read_index(record_ids.sparkSession, folder).join(
            distinct_ids, "record_id", "semi"
        ),
        folder,
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Sequence]:
    return (list(zip(*batch, strict=True)) for batch in batched(rows, 4096))


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    pages = (
        page for block, _ in iter_text_blocks(batches) for page in block.to_pylist()
    )
    bundle_folder = SharedFolder(folder)
    for first_page in pages:
        bundle_folder.make()
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with bundle_folder.create_whole(bundle_name) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _serialize_record(page, date)
                yield record_id, page["page_id"], bundle_name, *writer.add(record), len(
                    record
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    locations = (
        location
        for batch in batches
        for location in zip(*batch.to_pydict().values(), strict=True)
    )
    bundle_folder = SharedFolder(folder)
    for bundle_name, bundle_locations in groupby(locations, itemgetter(0)):
        with bundle_folder.open(bundle_name) as file:
            reader = SeekableReader(file)
            for frame_idx, frame_locations in groupby(bundle_locations, itemgetter(1)):
                frame = reader.frame(frame_idx)
                yield from _to_column_batches(
                    _parse_record(frame[offset : offset + length])
                    for _, _, offset, length in frame_locations
                )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _make_record_id(page: dict, content_hash: bytes) -> str:
    name = f"{_encode_target_uri(page['url'])} {page['page_id']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(page: dict, date: str) -> tuple[str, bytes]:
    payload, original = page["text"], page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if original and original["page_id"] != page["page_id"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original, page["content"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return fields["WARC-Record-ID"], b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        header.encode(),
        block,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    metadata = (
        fields["WARC-Record-ID"],
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
    )
    return *metadata, refers_to, fields.get("WARC-Refers-To"), size, digest, payload
