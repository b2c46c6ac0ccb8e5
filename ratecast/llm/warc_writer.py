"""Writer for Zstandard-compressed web archives, with payload deduplication."""

from __future__ import annotations

import base64
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast import filesystem
from ratecast.llm.corpus import null_to_empty
from ratecast.llm.task_files import change_suffix
from ratecast.llm.warc_reader import (
    DICTIONARY_MAGIC,
    END_OF_HEADERS,
    SKIPPABLE_MAGIC,
    list_files,
)
from ratecast.skew import join_dimension
from ratecast.workspace import materialize, scratch_scope

# Custom WARC headers: the record's page id, and the id of the page that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20

_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes
    a response record and the others become revisits of it. Rows tied for that id are all responses,
    and null ids sort lowest. A null ``html`` is treated as empty, a null ``url`` as ``about:blank``,
    and other columns are ignored. Pages are never split across records. Empty input produces a
    directory with no records.

    Files roll over at about ``archive_bytes``. Each has a dictionary trained on its first records,
    unless there are too few. Writes use Spark's commit protocol, so task retries leave no duplicate
    files on any filesystem that Spark can write to.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    pages = pages.select(
        F.struct(
            F.col("page_id").alias("id"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    with scratch_scope(spark):
        by_payload = pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
        originals = (
            by_payload.agg(F.max("page").alias("original"), F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        records = join_dimension(pages, materialize(originals), "digest")
        archives = records.mapInArrow(
            partial(_pack_archives, date, archive_bytes), "archive binary"
        )
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(path, compression="none", lineSep="\n")
    _rename_archives(spark, path)


def _rename_archives(
    spark: SparkSession,
    path: str,
    old_suffix: str = ".txt",
    new_suffix: str = ".warc.zst",
) -> None:
    """Rename the committed files on the executors, or on the driver if Arrow cannot access the filesystem."""

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                change_suffix(file_path, old_suffix, new_suffix)
            yield batch

    files, is_direct = list_files(spark, path)
    if is_direct:
        with scratch_scope(spark):
            # Materialize the paths so that a retried task can still read them after the files are renamed.
            materialize(files.select("path")).mapInArrow(
                rename_files, "path string"
            ).count()
    else:
        for file_path in filesystem.list_data_files(spark, path):
            filesystem.rename(
                spark, file_path, file_path.removesuffix(old_suffix) + new_suffix
            )


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialise_record(date, **row) for batch in batches for row in batch.to_pylist()
    )
    while sample := _take_bytes(records, min(_SAMPLE_BYTES, archive_bytes)):
        dict_frame, encoder = _build_compressor(sample)
        sample_frames = [encoder.compress(record) for record in sample]
        remaining_frames = _take_bytes(
            map(encoder.compress, records), archive_bytes - sum(map(len, sample_frames))
        )
        # The text writer appends a newline, which becomes the content of this skippable frame.
        trailer = struct.pack("<II", SKIPPABLE_MAGIC, 1)
        yield pa.record_batch(
            {
                "archive": [
                    b"".join(
                        chain([dict_frame], sample_frames, remaining_frames, [trailer])
                    )
                ]
            }
        )


def _take_bytes(items: Iterator[bytes], limit: int) -> list[bytes]:
    """Consume items until their total size reaches ``limit`` bytes. The last item may exceed the limit."""
    chunks = []
    while limit > 0 and (item := next(items, None)) is not None:
        chunks.append(item)
        limit -= len(item)
    return chunks


def _build_compressor(sample: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's leading dictionary frame (empty if training fails) and the compressor for its records."""
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    return dict_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


def _serialise_record(
    date: str,
    page: dict[str, Any],
    payload: bytes,
    size: int,
    digest: str,
    original: dict[str, Any] | None,
) -> bytes:
    def build_record_id(target: dict[str, Any]) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([date, str(target['id']), digest, target['url']])).urn}>"

    def encode_uri(target: dict[str, Any]) -> str:
        return quote(target["url"], safe=string.punctuation)

    is_revisit = original is not None and original["id"] != page["id"]
    block = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        PAGE_ID: page["id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialise_headers("WARC/1.1", headers) + block + END_OF_HEADERS


def _serialise_headers(first_line: str, headers: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + END_OF_HEADERS
