"""Write pages to a folder of ``.warc.gz`` files and read their captures back.

Tasks stream files directly to the folder, using names unique to each task attempt. A Parquet
manifest committed by Spark lists the files from successful attempts. Readers rely on the manifest,
so orphaned files from a lost executor are never read.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from hashlib import sha256
from itertools import chain, islice
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekone.llm.common.tasks import (
    split_batches,
    map_batches,
    share_library,
    sanitize_utf8,
)
from weekone.llm.warc.records import (
    ArchiveError,
    Record,
    escape_uri,
    build_http_header,
    read_records,
)
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize
from weekone.session import get_shuffle_partitions
from weekone.sources.folders import Folder

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 2**30
MANIFEST = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Default timestamp for pages with no capture time.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURES_PER_BATCH = 5000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response record, and the others as revisit records that reference it and have no
    payload.

    Null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and a
    missing timestamp becomes ``UNKNOWN_TIME``. Null ids sort last. Duplicate rows each get a record
    of the same type. Payloads are never truncated or split, even if they exceed ``max_file_bytes``.
    Other columns are not read. Empty input produces an empty manifest.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{folder} already holds archives")
    location = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in split_batches(batches, column="payload")
            for row in chunk.to_pylist()
        )
        members = (_build_capture_record(row).compressed() for row in rows)
        for first_member in members:
            name = f"{uuid4().hex}.warc.gz"
            fs, path = _resolve_file_system(location)
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{name}", None, buffer_size=2**20
            ) as stream:
                bytes_written = stream.write(_build_warcinfo_record(name).compressed())
                for member in chain([first_member], members):
                    bytes_written += stream.write(member)
                    if bytes_written >= max_file_bytes:
                        break
            yield pa.record_batch({"name": [name], "bytes": [bytes_written]})

    deduplicated_df = _deduplicate_payloads(pages, captured_at, min_revisit_bytes)
    map_batches(
        deduplicated_df, write_partition, "name string, bytes long"
    ).write.parquet(target / MANIFEST)


def read_captures(spark: SparkSession, *folders: str) -> DataFrame:
    """Return one ``CAPTURES_SCHEMA`` row per response or revisit record in the given folders.

    Each response payload is validated against its declared size and digest. Revisits report the
    size and digest of the payload they reference. ``file``, ``offset`` and ``length`` locate the
    record. A corrupt archive fails the job.
    """
    manifests = [
        spark.read.parquet(f"{folder}/{MANIFEST}").select(
            lit(Folder(spark, folder).uri()).alias("location"), "name"
        )
        for folder in folders
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (archive for batch in batches for archive in batch.to_pylist())
        captures = chain.from_iterable(
            _read_captures(**archive) for archive in archives
        )
        while chunk := list(islice(captures, _CAPTURES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, CAPTURES_SCHEMA)

    files_df = reduce(DataFrame.unionByName, manifests).repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(files_df, read_partition, from_arrow_schema(CAPTURES_SCHEMA))


def fetch_payloads(captures: DataFrame) -> DataFrame:
    """Add a ``payload`` column using one range read per capture. Revisit payloads are empty."""
    share_library(captures.sparkSession)

    def read_payload(file: str, offset: int, length: int) -> bytes:
        fs, path = _resolve_file_system(file)
        with fs.open_input_file(path) as archive:
            [(_, _, record)] = read_records(io.BytesIO(archive.read_at(length, offset)))
        return record.http()[1]

    @arrow_udf("binary")
    def read_payloads(
        files: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        location_columns = (column.to_pylist() for column in (files, offsets, lengths))
        return pa.array(map(read_payload, *location_columns), pa.binary())

    return captures.withColumn("payload", read_payloads("file", "offset", "length"))


def _deduplicate_payloads(
    pages: DataFrame, captured_at: Column | None, min_bytes: int
) -> DataFrame:
    """Return each ``capture`` with either its payload or the ``original`` capture it duplicates."""
    timestamp = (
        lit(UNKNOWN_TIME) if captured_at is None else captured_at.cast("timestamp")
    )
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        sanitize_utf8("url").alias("url"),
        coalesce(timestamp, lit(UNKNOWN_TIME)).alias("moment"),
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = materialize(
        captures.where(col("size") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.min(when(isnotnull("capture.page_id"), col("capture"))).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .drop("copies")
    )
    joined_df = skew_safe_join(
        captures, duplicate_digests, ["digest"], "left", spread_by="capture"
    )
    is_revisit = isnotnull("original") & ~equal_null(
        "capture.page_id", "original.page_id"
    )
    return joined_df.withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def _build_warcinfo_record(name: str) -> Record:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: weekone\r\nformat: WARC File Format 1.1\r\n")


def _build_capture_record(row: dict) -> Record:
    capture = row["capture"]
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, row["digest"]),
        "WARC-Date": _format_warc_date(capture["moment"]),
        "WARC-Target-URI": escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["page_id"] is not None:
        headers["Page-ID"] = capture["page_id"]
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["moment"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    return Record(headers, build_http_header(row["size"]) + (row["payload"] or b""))


def _record_id(capture: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{capture['page_id']} {capture['url']} {_format_warc_date(capture['moment'])} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _read_captures(location: str, name: str) -> Iterator[dict]:
    fs, path = _resolve_file_system(location)
    with fs.open_input_stream(f"{path}/{name}", None, buffer_size=2**20) as stream:
        for offset, length, record in read_records(stream):
            headers = record.headers
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            http_headers, payload = record.http()
            digest = headers["warc-payload-digest"].removeprefix("sha256:")
            size = int(http_headers["content-length"])
            if headers["warc-type"] == "response":
                if (len(payload), sha256(payload).hexdigest()) != (size, digest):
                    raise ArchiveError(
                        f"the payload at byte {offset} of {name} was altered"
                    )
            yield {
                "page_id": _number(headers.get("page-id")),
                "url": headers["warc-target-uri"],
                "captured_at": datetime.fromisoformat(headers["warc-date"]),
                "record_type": headers["warc-type"],
                "refers_to": _number(headers.get("refers-to-page-id")),
                "payload_bytes": size,
                "payload_digest": digest,
                "file": f"{location}/{name}",
                "offset": offset,
                "length": length,
            }


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
