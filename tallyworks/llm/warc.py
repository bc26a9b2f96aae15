"""Write pages to WARC archives with payload deduplication, and read the archives back.

Tasks read and write files directly, through any file system that Arrow supports. A manifest lists the archives in a
dataset. Spark commits manifest rows only from successful tasks, so files orphaned by a failed task are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tasks import (
    BATCH_BYTES,
    arrow_schema,
    rebatch_by_bytes,
    map_batches,
    spread,
    store,
)
from tallyworks.llm.warc_format import (
    CorruptArchiveError,
    Record,
    decode_records,
    encode_record,
)
from tallyworks.operators.skew import null_safe_join, group_size_agg, skew_aware_join
from tallyworks.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30

_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, page_id bigint, url string, captured_at timestamp, "
    "record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:unknown"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 4096
_FILE_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``folder``, and return the manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a response, and
    its duplicates as revisit records without a payload. Each task rolls over to a new archive after ``archive_bytes``.
    The write fails if the folder already has a manifest.

    A null ``html`` becomes an empty payload, and long payloads are never truncated. Null ids sort first; rows that tie
    for the largest id are all responses. A missing capture time defaults to the Unix epoch. Spaces and control
    characters in URLs are percent-encoded. Empty input produces no archives. Other columns are ignored.
    """
    payload = F.ifnull("html", F.lit("")).cast("binary")
    capture_time = F.col(time_column) if time_column else F.lit(None)
    hashed = spread(pages).select(
        F.col("page_id").cast("bigint"),
        "url",
        F.zeroifnull(F.unix_seconds(capture_time.cast("timestamp"))).alias("seconds"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    # SHA-1 collisions can be crafted, so duplicates must also match on a second hash. Short payloads get a per-page
    # join key that matches nothing, which prevents large numbers of empty pages from skewing a single partition.
    should_dedup = F.length("payload") >= revisit_bytes
    hashed = hashed.withColumn(
        "check",
        F.when(should_dedup, F.xxhash64("payload")).otherwise(
            F.xxhash64("page_id", "url")
        ),
    )
    original = F.max(F.struct("page_id", "seconds", "url")).alias("original")
    duplicates = (
        hashed.filter(should_dedup)
        .groupBy("digest", "check")
        .agg(original, group_size_agg())
        .filter(F.count("*") > 1)
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id")) & F.isnotnull(
        "original"
    )
    deduplicated = skew_aware_join(
        hashed, duplicates, ["digest", "check"], "left"
    ).withColumns(
        {
            "size": F.length("payload"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            "original": F.when(is_revisit, F.col("original")),
        }
    )
    map_batches(
        deduplicated, partial(_write, folder, archive_bytes), _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, record count and size in bytes of each archive in ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Return one row per response or revisit record, located by its ``archive``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For revisits, ``refers_to`` is the id of the
    page that stores it. Every stored payload is validated against its digest, and is included if ``payloads`` is true.
    """
    schema = _RECORD_SCHEMA + ", payload binary" * payloads
    archive_names = (
        read_manifest(spark, folder)
        .select("archive")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        archive_names,
        partial(_read_archive_batches, folder, arrow_schema(schema)),
        schema,
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``captured_at`` and ``html`` for every record, resolving revisits to their payloads.

    The archives are decoded once and materialised in the shared folder. The join is salted so that revisits of a very
    common payload, such as an error page, are distributed across tasks.
    """
    page_cols = ["page_id", "url", "captured_at"]
    join_keys = ["refers_to", "payload_digest"]
    records = read_archives(spark, folder, payloads=True).withColumn(
        "html", F.col("payload").cast("string")
    )
    records = store(
        records.select(*page_cols, *join_keys, "record_type", "offset", "html"),
        "records",
    )
    responses = records.filter("record_type = 'response'").withColumn(
        "refers_to", F.col("page_id")
    )
    revisits = records.filter("record_type = 'revisit'").drop("html")
    revisit_counts = revisits.groupBy(*join_keys).agg(group_size_agg())
    originals = null_safe_join(
        responses.select(*join_keys, "html"), revisit_counts, join_keys
    ).dropDuplicates(join_keys)
    resolved = skew_aware_join(revisits, originals, join_keys, salt_by="offset")
    return responses.select(*page_cols, "html").union(
        resolved.select(*page_cols, "html")
    )


def _record_identifiers(page: dict[str, Any], digest: str) -> tuple[str, str, str]:
    """Derive a page's record id, target URI and date deterministically, so a revisit can reference its response."""
    url = (
        _PLACEHOLDER_URL
        if page["url"] is None
        else _INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", page["url"])
    )
    date = (
        datetime.fromtimestamp(page["seconds"], UTC).isoformat().replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", url, date


def _encode_page_record(page: dict[str, Any]) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _record_identifiers(page, page["digest"]),
            )
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"]:
        reference_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(
            reference_fields, _record_identifiers(page["original"], page["digest"])
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": page["original"]["page_id"],
            "Payload-Length": page["size"],
        }
    return encode_record(
        fields, _HTTP_HEADER.format(page["size"]).encode() + page["payload"]
    )


def _encode_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: tallyworks\r\nformat: WARC File Format 1.1\r\n"
    )


def _write(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    records = (
        _encode_page_record(page)
        for batch in rebatch_by_bytes(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_record in records:
        fs.create_dir(root)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with fs.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=_FILE_BUFFER_BYTES
        ) as stream:
            n_bytes = stream.write(_encode_warcinfo_record(filename))
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _record_to_row(archive: str, record: Record) -> dict[str, Any]:
    def get_int_field(field: str) -> int | None:
        return int(fields[field]) if field in fields else None

    fields, payload = record.fields, record.payload
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise CorruptArchiveError(
            f"The payload at offset {record.offset} of {archive} does not match its digest"
        )
    return {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "page_id": get_int_field("Page-ID"),
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "captured_at": datetime.fromisoformat(fields["WARC-Date"]),
        "record_type": fields["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else get_int_field("Payload-Length")
        ),
        "payload_digest": digest.hex(),
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "payload": payload if is_response else None,
    }


def _read_archive_batches(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for filename in (
        name for batch in batches for name in batch["archive"].to_pylist()
    ):
        rows, buffered_bytes = [], 0
        with fs.open_input_stream(
            f"{root}/{filename}", compression=None, buffer_size=_FILE_BUFFER_BYTES
        ) as stream:
            for record in decode_records(stream):
                if record.fields["WARC-Type"] in ("response", "revisit"):
                    rows.append(_record_to_row(filename, record))
                    buffered_bytes += len(record.block)
                if buffered_bytes >= BATCH_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
