import base64
import hashlib
import io
import shutil

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit

from farehouse.llm import queries, warc
from farehouse.llm.seekable import SeekableReader, SeekableWriter
from farehouse.runtime import literal_table
from tests.llm.corpus import edge_case_rows, generate_text, read_sample_rows
from tests.support import assert_rows_equal

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

# Synthetic pages, including a payload and a URL that mimic WARC record headers.
PAGES = [
    *(
        (
            n,
            f"https://example.com/{n}",
            f"<p>{generate_text(n % 3, 50) if n % 4 else 'same'}</p>",
        )
        for n in range(100)
    ),
    (
        100,
        "https://example.com/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *((page_id, None, html) for page_id, html in edge_case_rows()),
]


def pages(spark, rows):
    df = literal_table(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    ).coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in ("text", "content", "original")}
    )


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == canonical_id or len(payload) < min_revisit_bytes:
            yield page_id, len(payload), digest, "response", None, payload
        else:
            yield page_id, len(payload), digest, "revisit", canonical_id, None


def test_pages_round_trip_through_archive(either_way, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    index_df = warc.write_archive(
        pages(either_way, PAGES), archive_dir, frame_bytes=3000, bundle_bytes=4000
    )
    records = warc.read_records(index_df, archive_dir).toArrow()
    assert_rows_equal(
        records.select([*COLUMNS, "payload"]), list(expected_records(PAGES))
    )

    records_by_id = {record["record_id"]: record for record in records.to_pylist()}
    for record in records_by_id.values():
        if record["record_type"] == "revisit":
            assert (
                warc.payload_digest(
                    records_by_id[record["refers_to_record"]]["payload"]
                )
                == record["payload_digest"]
            )
    assert (
        "https://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"
        in records["url"].to_pylist()
    )
    assert index_df.select("bundle").distinct().count() > 3


def test_small_payloads_are_never_revisits(spark, tmp_path):
    index_df = warc.write_archive(
        pages(spark, PAGES), str(tmp_path), least_revisit_bytes=12
    )
    assert_rows_equal(
        warc.read_records(index_df, str(tmp_path)).select(*COLUMNS, "payload"),
        list(expected_records(PAGES, 12)),
    )


def test_bundle_is_standard_zstd_compressed_warc(spark, tmp_path):
    warc.write_archive(
        pages(spark, PAGES[:20]).coalesce(1), str(tmp_path), frame_bytes=2000
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
    )
    for _ in range(20):
        assert stream.readline() == b"WARC/1.1\r\n"
        headers = dict(
            line.decode().strip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        assert headers.keys() >= {
            "WARC-Type",
            "WARC-Record-ID",
            "WARC-Date",
            "WARC-Target-URI",
        }
        assert (
            stream.read(int(headers["Content-Length"])).startswith(b"HTTP/1.1 200")
            and stream.read(4) == b"\r\n\r\n"
        )
    assert stream.read() == b""


def test_fetch_reads_only_requested_frames_of_indexed_bundles(spark, tmp_path):
    index_df = warc.write_archive(
        pages(spark, PAGES[:20]).coalesce(1), str(tmp_path), frame_bytes=1
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    shutil.copy(bundle, bundle.with_name("left-by-a-failed-attempt.warc.zst"))
    # Simulate corruption by overwriting the first frame.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    assert_rows_equal(
        warc.fetch_records(index_df.filter("page_id IN (7, 19)"), str(tmp_path)).select(
            "page_id"
        ),
        [(7,), (19,)],
    )


def test_detects_corrupt_frames_and_seek_tables():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=8)
    assert [writer.add(record) for record in (b"one", b"two", b"a longer one")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    assert (
        SeekableReader(pa.BufferReader(stream.getvalue())).frame(1) == b"a longer one"
    )
    for corrupt_bytes in (
        stream.getvalue().replace(b"two", b"tw0"),
        stream.getvalue()[:-1],
        b"",
    ):
        with pytest.raises(ValueError):
            SeekableReader(pa.BufferReader(corrupt_bytes)).frame(0)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.read_records(
        warc.write_archive(pages(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", ("page_id", "url", "html"))
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir).select(COLUMNS),
        [row[:-1] for row in expected_records(rows)],
    )
