"""Reader for Zstandard-compressed web archives (WARC 1.0 and 1.1, ISO 28500).

A file may start with a skippable frame containing a dictionary, which may itself be compressed.
Each record is one frame, compressed with that dictionary. Other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ratecast.llm.task_files import FileBytes, is_reachable, resolve_path

# A skippable frame starts with one of 16 magic numbers, followed by its length.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
END_OF_HEADERS = b"\r\n\r\n"

MAX_RECORD_BYTES = 1 << 30
_MAX_DICTIONARY_BYTES = 8 << 20
_BATCH_BYTES = 16 << 20
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives in a file, directory or glob pattern into a DataFrame with one row per record.

    Each row has the ``archive`` path, frame ``offset``, ``record_type``, ``url``, all ``headers``
    keyed by lowercase name, the ``payload`` without HTTP headers, its size (``payload_bytes``)
    and its hex SHA-1 (``payload_digest``). Revisit records have a null payload and report their
    declared size and digest.

    Frame checksums, the version line, required headers, lengths and declared digests are validated.
    If ``strict``, a corrupt record raises. Otherwise it produces a row with only ``archive``, ``offset``
    and ``problem``, and reading resumes at the next frame. Empty files and directories produce no rows.

    Tasks stream files a few megabytes at a time, so file size is unlimited. On filesystems that
    Arrow cannot access, Spark loads each file in full instead, so files must be under 2 GB.
    """
    files, is_direct = list_files(spark, path)
    inputs = files.select("path") if is_direct else files.select("path", "content")
    return inputs.mapInArrow(
        partial(_read_files, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def list_files(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """Return a ``binaryFile`` DataFrame for a file, directory or glob, and whether tasks can open files directly."""
    files = spark.read.format("binaryFile").load(path)
    return files, all(is_reachable(row.path) for row in files.select("path").take(1))


def _read_files(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, data in _open_files(batches):
        for record in _iter_records(data, max_record_bytes):
            if strict and "problem" in record:
                raise ValueError(
                    f"{path}, byte {record['offset']}: {record['problem']}"
                )
            rows.append({"archive": path, **record})
            buffered_bytes += 1024 + len(record.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, FileBytes]]:
    for batch in batches:
        for row_idx, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                file = pa.BufferReader(batch["content"][row_idx].as_buffer())
            else:
                fs, fs_path = resolve_path(path)
                file = fs.open_input_file(fs_path)
            with file:
                yield path, FileBytes(file)


def _iter_records(data: FileBytes, max_record_bytes: int) -> Iterator[dict[str, Any]]:
    decoder, offset = zstandard.ZstdDecompressor(), 0
    while 0 <= offset < len(data):
        try:
            magic = int.from_bytes(data[offset : offset + 4], "little")
            end = _find_frame_end(data, offset, magic)
            if end - offset > max_record_bytes + _MAX_DICTIONARY_BYTES:
                raise ValueError(f"the frame holds more than {max_record_bytes} bytes")
            if magic == zstandard.MAGIC_NUMBER:
                yield {
                    "offset": offset,
                    **_parse_record(
                        _decompress_frame(decoder, data[offset:end], max_record_bytes)
                    ),
                }
            elif magic == DICTIONARY_MAGIC:
                decoder = _build_decompressor(
                    data[offset + _SKIPPABLE_HEADER_BYTES : end]
                )
        except (ValueError, zstandard.ZstdError) as error:
            yield {"offset": offset, "problem": str(error)}
            end = data.find(zstandard.FRAME_HEADER, offset + 1)
        offset = end


def _find_frame_end(data: FileBytes, start: int, magic: int) -> int:
    """Compute a frame's end offset from its frame and block headers (RFC 8878)."""
    if magic & ~0xF == SKIPPABLE_MAGIC:
        end = (
            start
            + _SKIPPABLE_HEADER_BYTES
            + int.from_bytes(data[start + 4 : start + 8], "little")
        )
    elif magic == zstandard.MAGIC_NUMBER:
        frame_header = data[start : start + _MAX_FRAME_HEADER_BYTES]
        end = start + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(data):
            block_header = int.from_bytes(data[end : end + 3], "little")
            is_last = block_header & 1
            is_rle_block = (block_header >> 1) & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ValueError("not a Zstandard frame")
    if end > len(data):
        raise ValueError("the frame is cut off")
    return end


def _decompress_frame(
    decoder: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame holds more than {max_bytes} bytes")
    return decoder.decompress(frame, max_output_size=max_bytes)


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _split_message(message: bytes) -> tuple[str, dict[str, str | None], bytes]:
    """Split a WARC record or HTTP message into first line, headers and body. Headers without a colon map to None."""
    head, _, body = message.partition(END_OF_HEADERS)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {
            name.lower(): value.strip() if colon else None
            for name, colon, value in fields
        },
        body,
    )


def _parse_record(record: bytes) -> dict[str, Any]:
    version, headers, body = _split_message(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC version line")
    if None in headers.values():
        raise ValueError("a header line has no colon")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"missing {', '.join(missing)}")
    block = body.removesuffix(END_OF_HEADERS)
    if not body.endswith(END_OF_HEADERS) or _parse_content_length(headers) != len(
        block
    ):
        raise ValueError("the block does not end where content-length says")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(block)
    metadata = {
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    if headers["warc-type"] == "revisit":
        algorithm, digest = _parse_digest(headers.get("warc-payload-digest", ""))
        declared_digest = digest.hex() if algorithm == "sha1" else None
        return {
            **metadata,
            "payload_bytes": _parse_content_length(http_headers),
            "payload_digest": declared_digest,
        }
    _check_digest(headers, "warc-payload-digest", payload)
    digest = hashlib.sha1(payload).hexdigest()
    return {
        **metadata,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_content_length(headers: dict[str, str | None]) -> int | None:
    value = headers.get("content-length") or ""
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _parse_digest(labelled_digest: str) -> tuple[str | None, bytes]:
    """Parse a hex or Base32 digest such as ``sha1:...`` into its algorithm (None if unsupported) and bytes."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return None, b""
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, declared_digest = _parse_digest(headers.get(header_name, ""))
    if algorithm and hashlib.new(algorithm, content).digest() != declared_digest:
        raise ValueError(f"the content does not match {header_name}")
