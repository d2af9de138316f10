"""Test WARC round trips, interoperability with other tools and handling of corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from footfall.llm.warc import read_warc, write_warc
from footfall.llm.warc_format import compress_record, read_records
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows

# Synthetic pages, including one whose payload mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = corpus.random_text(random.Random(1), 400_000)
PAGES = [
    (5, "http://a.test/", "<p>é</p>"),
    (3, "http://b.test/\r\nWARC-Type: revisit", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (1, "", None),
    (-2, "http://c.test/", ""),
    (7, "http://d.test/", FAKE_WARC_HEADER),
    (7, "http://d.test/", FAKE_WARC_HEADER),
    (8, "http://e.test/ü", LONG_TEXT),
]


def pages(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_type, stored_payload = (
        ("response", payload) if refers_to is None else ("revisit", None)
    )
    return page_id, len(payload), digest, record_type, refers_to, stored_payload, None


@pytest.mark.parametrize("streamed", [True, False])
def test_pages_round_trip_as_responses_and_revisits(spark, tmp_path, streamed):
    archive_dir = str(tmp_path / "my archives")
    written_files = write_warc(
        pages(spark, PAGES), archive_dir, file_bytes=700
    ).collect()
    assert sum(file.records for file in written_files) == len(PAGES)
    columns = "page_id payload_bytes payload_digest record_type refers_to payload error".split()
    ref_ids = [3, None, 3, -2, None, None, 7, None]
    expected = [
        expected_record(page[0], page[2], ref_id)
        for page, ref_id in zip(PAGES, ref_ids)
    ]
    records_df = read_warc(spark, archive_dir, streamed)
    assert_same_rows(records_df.select(columns), expected)

    by_id = {
        row.headers["warc-record-id"]: row
        for row in records_df.drop("payload").collect()
    }
    assert len(by_id) == len(PAGES)
    for row in by_id.values():
        assert (
            row.refers_to is None
            or by_id[row.headers["warc-refers-to"]].page_id == row.refers_to
        )
        archive = (tmp_path / "my archives" / row.file.rpartition("/")[2]).read_bytes()
        member = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")


def test_small_payloads_are_not_deduplicated_and_hidden_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "_pages-of-a-lost-executor.warc.gz").write_bytes(
        compress_record({}, b"x")
    )
    write_warc(pages(spark, PAGES[:7]), str(tmp_path), min_revisit_bytes=10)
    type_counts_df = read_warc(spark, str(tmp_path)).groupBy("record_type").count()
    assert_same_rows(type_counts_df, [("response", 6), ("revisit", 1)])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "none")).collect() == []
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


# Synthetic records, deliberately corrupted.
VALID_RECORD = compress_record(
    {"WARC-Type": "resource"}, random.Random(2).randbytes(50_000)
)
UNCOMPRESSED_RECORD = gzip.decompress(VALID_RECORD)
CORRUPT_RECORDS = {
    "bad_gzip": VALID_RECORD[:20_000] + b"!!!!" + VALID_RECORD[20_004:],
    "bad_header": gzip.compress(
        b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    ),
    "bad_length": gzip.compress(
        UNCOMPRESSED_RECORD.replace(b"Length: 50000", b"Length: 40000")
    ),
    "bad_block_digest": gzip.compress(
        UNCOMPRESSED_RECORD[:-9] + b"!!!!!" + UNCOMPRESSED_RECORD[-4:]
    ),
    "bad_payload_digest": compress_record(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"
    ),
}


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_reader_recovers_after_corrupt_record(error):
    archive = VALID_RECORD + CORRUPT_RECORDS[error] + VALID_RECORD + VALID_RECORD[:-3]
    records = list(read_records(io.BytesIO(archive)))
    assert [record.error for record in records] == [None, error, None, "truncated"]
    assert [record.length for record in records[:3]] == [
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[error]),
        len(VALID_RECORD),
    ]
    assert sum(record.length for record in records) == len(archive)


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    digest = hashlib.sha256(b"hello").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA256:{digest}\r\nNote: a\r\n b\r\nCONTENT-LENGTH:5"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhello\r\n\r\n".encode()))
    )
    assert (record.error, record.payload, record.headers["note"]) == (
        None,
        b"hello",
        "a b",
    )
