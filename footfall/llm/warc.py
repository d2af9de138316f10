"""Write web pages to WARC archives and read them back, handling each file in a single task."""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    length,
    lit,
    sha1,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import warc_format
from footfall.llm.tasks import ship_library
from footfall.operators.joins import SaltedRows, union_by_name
from footfall.operators.ranking import top_per_group
from footfall.session import get_parallelism, materialize
from footfall.sinks.folders import Folder

FILE_BYTES = 1024**3

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 1024**2

Row = dict[str, Any]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Append WARC files to a folder, with one record per row of `page_id`, `url` and `html`.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the smallest `page_id` (nulls last, then by URL) is the response, and
    all others, including its exact duplicates, are revisits. Null ids and URLs are omitted from the
    headers. Spaces and control characters in URLs are percent-encoded. Empty input writes no files.

    Files are staged under hidden names and committed once all tasks have succeeded, so output from
    a lost executor is never visible. Returns each `file` with its `records` and `bytes`.
    """
    spark = pages.sparkSession
    ship_library(spark)
    target = Folder(spark, folder)
    target.create()
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    should_dedup = length("payload") >= min_revisit_bytes
    records = union_by_name(_split_responses_and_revisits(df.where(should_dedup)))
    if min_revisit_bytes > 0:
        records = union_by_name([records, df.where(~should_dedup)])

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize = partial(_serialize_record, crawl=uuid.uuid4(), date=date)
    path = target.path

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stats in _write_staging_files(
            map(serialize, _rows(batches)), path, file_bytes
        ):
            yield pa.RecordBatch.from_pylist([stats])

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = _file_system(path)
        for batch in batches:
            for name in batch["file"].to_pylist():
                if (
                    arrow_fs.get_file_info(f"{root}/{name}").type
                    == fs.FileType.NotFound
                ):
                    arrow_fs.move(f"{root}/_{name}", f"{root}/{name}")
            yield batch

    staged = materialize(
        records.mapInArrow(write, "file string, records long, bytes long")
    )
    return materialize(
        staged.coalesce(get_parallelism(spark)).mapInArrow(commit, staged.schema)
    )


def _split_responses_and_revisits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate payloads, shuffling one copy per task and deriving revisits from digests."""
    order = [asc_nulls_last("page_id"), asc_nulls_last("url")]
    # Deduplicate on SHA-256 because SHA-1, which WARC uses, has known collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    metadata_columns = {"sha1": unhex(sha1("payload")), "size": length("payload")}
    metadata = materialize(df.withColumns(metadata_columns).drop("payload"))
    originals = top_per_group(metadata, ["content"], order, 1).drop("rank")
    references = originals.selectExpr(
        "content", "page_id AS first_id", "url AS first_url"
    )
    revisits = SaltedRows(materialize(metadata.exceptAll(originals)), ["content"]).join(
        references
    )
    return top_per_group(df, ["content"], order, 1).drop("rank"), revisits


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _serialize_record(row: Row, crawl: uuid.UUID, date: str) -> bytes:
    """Serialize a row to WARC. Response ids derive from content so revisits can reference them."""
    payload = row["payload"]
    response_id = (
        uuid.uuid5(crawl, row["content"].hex()) if row["content"] else uuid.uuid4()
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{response_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if payload is not None:
        size = len(payload)
        digest = warc_format.sha1_base32(payload)
    else:
        size = row["size"]
        digest = base64.b32encode(row["sha1"]).decode()
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{response_id.urn}>",
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _escape_header_url(row["first_url"]),
            "WARC-Refers-To-Page-ID": row["first_id"],
            "WARC-Truncated": "length",
        }
    headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = warc_format.header_block("HTTP/1.1 200 OK", http_headers) + (payload or b"")
    return warc_format.compress_record(headers, block)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _write_staging_files(
    members: Iterator[bytes], folder: str, file_bytes: int
) -> Iterator[Row]:
    arrow_fs, root = _file_system(folder)
    for first_member in members:
        stats = {"file": f"pages-{uuid.uuid4().hex}.warc.gz", "records": 0, "bytes": 0}
        with arrow_fs.open_output_stream(
            f"{root}/_{stats['file']}", None, _BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stats["records"] += 1
                stats["bytes"] += stream.write(member)
                if stats["bytes"] >= file_bytes:
                    break
        yield stats


def read_warc(spark: SparkSession, path: str, streamed: bool = True) -> DataFrame:
    """Read the `*.warc.gz` files under a path into rows of `RECORD_SCHEMA`, verifying digests.

    `error` is null for valid records; see `warc_format.read_records`. A revisit has a null
    `payload` but carries the original's size and digest. Files of any size are streamed through
    Arrow's file systems. For stores that only Spark can open, disable `streamed`: each file is
    then loaded into memory and limited to 2 GB.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile")
    files = reader.load(path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in _rows(batches):
            with _open_file(file) as stream:
                for record in warc_format.read_records(stream):
                    rows.append(_record_to_row(file["path"], record))
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    columns = ["path"] if streamed else ["path", "content"]
    return files.select(*columns).mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))


def _open_file(file: Row) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    arrow_fs, path = _file_system(file["path"])
    return io.BufferedReader(arrow_fs.open_input_file(path), _BATCH_BYTES)


def _record_to_row(file_path: str, record: warc_format.Record) -> Row:
    headers, payload = record.headers, record.payload
    declared_size = warc_format.parse_int64(record.http_headers.get("content-length"))
    declared_digest = (
        headers.get("warc-payload-digest", "").partition(":")[2].upper() or None
    )
    return {
        "file": file_path,
        "offset": record.offset,
        "length": record.length,
        "error": record.error,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": warc_format.parse_int64(headers.get("warc-page-id")),
        "refers_to": warc_format.parse_int64(headers.get("warc-refers-to-page-id")),
        "payload_bytes": declared_size if payload is None else len(payload),
        "payload_digest": (
            declared_digest if payload is None else warc_format.sha1_base32(payload)
        ),
        "payload": payload,
        "headers": headers,
    }
