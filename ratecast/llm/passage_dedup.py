"""Corpus-wide passage deduplication based on line or paragraph hashes.

A passage pasted into the middle of a line changes that line's digest. To detect these duplicates
too, every sliding window of ``sure_words`` words is also a unit, but few windows are enumerated.
Each window selects a minimizer based only on its words (winnowing; Schleimer, Wilkerson and Aiken,
2003), and consecutive windows with the same minimizer are grouped into one span. Identical windows
always fall in spans with identical minimizers. Identical spans are deduplicated as a whole, and
only differing spans that share a minimizer are expanded into individual windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import let, prefix_scan, array_sum, group_overlapping_spans
from ratecast.llm.corpus import (
    DOC_KEY_TYPE,
    materialize_with_cleanup,
    to_keyed_bytes,
    pack_unique_rows,
    unpack_rows,
)
from ratecast.llm.words import (
    ASCII_NON_WORD,
    Words,
    hash_words,
    concat_ranges,
    mix64,
    slice_batches,
)
from ratecast.skew import join_dimension
from ratecast.workspace import materialize, materialize_last

# Minimum number of line feeds that separate two units.
_LINE_FEEDS = {"line": 1, "paragraph": 2}

# Duplicate units match on both halves of the digest. For a minimizer span, the high half hashes the minimizer.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_POSITION_COLUMNS = ["first_word", "n_words", "first_byte", "n_bytes"]
_UNIT_SCHEMA = f"digest_high bigint, digest_low bigint, doc {DOC_KEY_TYPE}, {', '.join(f'{name} int' for name in _POSITION_COLUMNS)}"


@dataclass(frozen=True)
class PassageSettings:
    """Settings for detecting duplicate passages.

    ``unit`` is ``line`` or ``paragraph``. Unless ``sure_words`` is None, every window of that many
    consecutive words is also a unit, regardless of line boundaries. Only a unit's first occurrence is kept.
    Raise ``min_words`` to preserve shorter runs of duplicate units, such as stock phrases.
    """

    unit: str = "line"
    min_words: int = 1
    sure_words: int | None = 50

    def __post_init__(self) -> None:
        if self.unit not in _LINE_FEEDS:
            raise ValueError(f"unit must be one of {list(_LINE_FEEDS)}")
        if not 1 <= self.min_words <= (self.sure_words or self.min_words):
            raise ValueError("min_words must lie between 1 and sure_words")


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Keep the first occurrence of each unit, ordered by document and offset, and remove the rest.

    Units are compared by their words, ignoring case, whitespace and ASCII punctuation. Texts are
    never truncated. A removed span extends to the next word, or to the start or end of its text.

    Returns the rows of ``docs`` with the cleaned ``text`` and ``removed_spans``: each span's ``start``
    and exclusive ``end`` in code points of the original text, and its ``n_words``. ``removed_chars``
    is their total length, and ``passage_chars`` counts only spans of at least ``sure_words`` words.
    Existing columns with these names are overwritten; others pass through. Null and empty texts are
    unchanged. Rows with the same id and text are deduplicated. Empty input yields empty output.
    """

    def total_chars(spans: Column) -> Column:
        return array_sum(F.transform(spans, lambda span: span["end"] - span["start"]))

    rows = pack_unique_rows(docs).join(
        materialize_with_cleanup(docs, _find_removal_spans, settings), "doc", "left"
    )
    rows = rows.withColumn("cuts", F.coalesce("cuts", F.array()))
    rows = rows.select(
        "row", F.inline(F.array(_remove_spans(F.col("row.text"), F.col("cuts"))))
    )
    spans = F.col("spans")
    passages = F.filter(
        spans, lambda span: span["n_words"] >= (settings.sure_words or 0)
    )
    removal_columns = {
        "passage_chars": total_chars(passages),
        "removed_chars": total_chars(spans),
        "removed_spans": spans,
    }
    return unpack_rows(
        rows,
        {"text": F.when(F.col("row.text").isNotNull(), F.col("cleaned"))}
        | removal_columns,
    )


def _remove_spans(text: Column, byte_spans: Column) -> Column:
    """Return the ``cleaned`` text and removed ``spans``. Slices by byte, since slicing by character requires a scan."""

    def split_at_spans(encoded: Column) -> Column:
        boundaries = F.flatten(
            F.transform(
                byte_spans, lambda span: F.array(span["first_byte"], span["end_byte"])
            )
        )
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, F.length(encoded))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(encoded, start + 1, end - start).cast(
                "string"
            ),
        )

    def build_result(fragments: Column) -> Column:
        def build_char_spans(ends: Column) -> Column:
            return F.transform(
                byte_spans,
                lambda span, i: F.struct(ends[2 * i], ends[2 * i + 1], span["n_words"]),
            )

        char_spans = let(
            prefix_scan(F.transform(fragments, lambda fragment: F.length(fragment))),
            build_char_spans,
        )
        cleaned = F.array_join(
            F.filter(fragments, lambda fragment, i: i % 2 == 0), ""
        ).alias("cleaned")
        return F.struct(
            cleaned,
            char_spans.cast("array<struct<start: int, end: int, n_words: int>>").alias(
                "spans"
            ),
        )

    return let(let(text.cast("binary"), split_at_spans), build_result)


def _find_removal_spans(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the merged spans to remove from each ``doc``, in the ``cuts`` column."""
    candidates = _find_duplicate_candidates(
        to_keyed_bytes(docs).mapInArrow(partial(_hash_units, settings), _UNIT_SCHEMA)
    )
    first_occurrences = _first_occurrences(candidates)
    duplicates = _later_occurrences(candidates, first_occurrences)
    if settings.sure_words:
        windows = _find_duplicate_candidates(
            _candidate_windows(docs, first_occurrences, settings.sure_words)
        )
        duplicates = duplicates.union(
            _later_occurrences(windows, _first_occurrences(windows))
        )

    def merge_spans(group: Column) -> Column:
        byte_bounds = group[0]["first_byte"].alias("first_byte"), F.array_max(
            group["end_byte"]
        ).alias("end_byte")
        return F.struct(
            *byte_bounds,
            (F.array_max(group["end_word"]) - group[0]["first_word"]).alias("n_words"),
        )

    end_columns = {
        "end_word": F.col("first_word") + F.col("n_words"),
        "end_byte": F.col("first_byte") + F.col("n_bytes"),
    }
    units = F.collect_set(
        F.struct("first_word", "end_word", "first_byte", "end_byte")
    ).alias("units")
    units_by_doc = duplicates.withColumns(end_columns).groupBy("doc").agg(units)
    spans = F.transform(
        group_overlapping_spans(F.col("units"), "first_word", "end_word"), merge_spans
    )
    return units_by_doc.select(
        "doc",
        F.filter(spans, lambda span: span["n_words"] >= settings.min_words).alias(
            "cuts"
        ),
    )


def _find_duplicate_candidates(units: DataFrame) -> DataFrame:
    """Return the units whose ``digest_high`` occurs more than once."""

    def build_candidates() -> DataFrame:
        materialized = materialize(units)
        return join_dimension(
            materialized,
            _duplicate_digest_prefixes(materialized),
            "digest_high",
            "left_semi",
        )

    return materialize_last(units.sparkSession, build_candidates)


def _duplicate_digest_prefixes(units: DataFrame) -> DataFrame:
    return (
        units.groupBy("digest_high").count().filter("count > 1").select("digest_high")
    )


def _first_occurrences(units: DataFrame) -> DataFrame:
    """Return the ``earliest`` position of each distinct unit."""
    return materialize(
        units.groupBy(*_DIGEST_COLUMNS).agg(
            F.min(F.struct("doc", "first_word", "n_words")).alias("earliest")
        )
    )


def _later_occurrences(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return every occurrence of each unit except the first."""
    duplicates = join_dimension(units, first_occurrences, _DIGEST_COLUMNS).filter(
        F.struct("doc", "first_word", "n_words") != F.col("earliest")
    )
    return materialize(duplicates.select("doc", *_POSITION_COLUMNS))


def _candidate_windows(
    docs: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Expand spans that share a minimizer but differ in content into hashed windows.

    Only each span's first occurrence is needed: later ones are removed entirely and cannot contain a window's first occurrence.
    """
    spans = join_dimension(
        first_occurrences,
        _duplicate_digest_prefixes(first_occurrences),
        "digest_high",
        "left_semi",
    ).select("earliest.*")
    spans_by_doc = spans.groupBy("doc").agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("stretches")
    )
    texts = join_dimension(
        to_keyed_bytes(docs), materialize(spans_by_doc), "doc", "inner"
    )
    return texts.mapInArrow(partial(_hash_windows, width), _UNIT_SCHEMA)


def _hash_units(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words, hashes in _hash_words(batches):
        starts = _unit_starts(words, settings.unit)
        ends = np.append(starts[1:], len(hashes))
        yield _build_unit_batch(
            batch["doc"], words, starts, ends, *_range_digests(hashes, starts, ends)
        )
        if settings.sure_words and np.diff(words.bounds).max() >= settings.sure_words:
            width = (settings.sure_words + 1) // 2
            minimizers, starts, ends = _minimizer_spans(
                words, hashes, settings.sure_words, width
            )
            # Invert the minimizer's digest so it does not collide with a line that has the same words.
            digest_halves = (
                ~_range_digests(hashes, minimizers, minimizers + width)[0],
                _range_digests(hashes, starts, ends)[1],
            )
            yield _build_unit_batch(batch["doc"], words, starts, ends, *digest_halves)


def _hash_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words, hashes in _hash_words(batches):
        doc_indices = batch["stretches"].value_parent_indices().to_numpy()
        first_word, n_words = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        starts = concat_ranges(
            words.bounds[doc_indices] + first_word, n_words - width + 1
        )
        yield _build_unit_batch(
            batch["doc"],
            words,
            starts,
            starts + width,
            *_range_digests(hashes, starts, starts + width),
        )


def _hash_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield each batch slice with its words and their case-folded hashes, skipping slices without words."""
    for batch in slice_batches(batches):
        words = Words(batch["text"], ASCII_NON_WORD)
        if len(words.ids):
            casefolded = (
                word.decode(errors="replace").casefold().encode()
                for word in words.vocabulary.to_pylist()
            )
            yield batch, words, hash_words(casefolded)[words.ids]


def _range_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return both 64-bit halves of the digest of each word range ``[start, end)``."""
    hash_bytes = hashes.tobytes()
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(hash_bytes[i:j])
            for i, j in zip((starts * 8).tolist(), (ends * 8).tolist())
        ]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _build_unit_batch(
    docs: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    *digest_halves: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of units. Byte ranges extend to the next word, or to the text boundary for the first and last units."""
    doc_indices = words.text_of(starts)
    doc_start = words.text_starts[doc_indices]
    next_word_start = words.starts.take(ends, mode="clip")
    first_byte = np.where(
        starts == words.bounds[doc_indices], doc_start, words.starts[starts]
    )
    end_byte = np.where(
        ends == words.bounds[doc_indices + 1],
        words.text_starts[doc_indices + 1] - 1,
        next_word_start,
    )
    positions = np.array(
        [
            starts - words.bounds[doc_indices],
            ends - starts,
            first_byte - doc_start,
            end_byte - first_byte,
        ],
        np.int32,
    )
    return pa.record_batch(
        [*digest_halves, docs.take(doc_indices), *positions],
        names=[*_DIGEST_COLUMNS, "doc", *_POSITION_COLUMNS],
    )


def _unit_starts(words: Words, unit: str) -> np.ndarray:
    """Return the index of the first word of each line or paragraph."""
    words_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    is_unit_start = (
        np.bincount(words_after_newline, minlength=len(words.ids) + 1)
        >= _LINE_FEEDS[unit]
    )
    is_unit_start[words.bounds] = True
    return np.flatnonzero(is_unit_start[:-1])


def _minimizer_spans(
    words: Words, hashes: np.ndarray, window_size: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's minimizer position, start and end. A window's minimizer is its n-gram with the lowest hash."""
    last_word_hashes = hashes[width - 1 :]
    ngram_hashes = mix64(mix64(hashes[: len(last_word_hashes)]) + last_word_hashes)
    keys = (ngram_hashes << 32) | np.arange(len(ngram_hashes), dtype=np.uint64)
    min_keys = keys[: len(hashes) - window_size + 1].copy()
    for offset in range(1, window_size - width + 1):
        np.minimum(min_keys, keys[offset : offset + len(min_keys)], out=min_keys)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    minimizers = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
    is_span_start = np.diff(minimizers, prepend=-1) != 0
    is_span_end = np.diff(minimizers, append=-1) != 0
    return (
        minimizers[is_span_start],
        window_starts[is_span_start],
        window_starts[is_span_end] + window_size,
    )
