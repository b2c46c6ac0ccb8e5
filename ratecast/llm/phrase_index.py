"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of whole texts and numbers
their words consecutively. Frequent terms therefore have many short posting lists instead of one long
one, and each segment can be searched independently.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.corpus import DOC_KEY_TYPE, to_keyed_bytes, null_to_empty
from ratecast.llm.words import (
    ASCII_NON_WORD,
    Words,
    concat_ranges,
    release_memory,
    slice_batches,
    chunk_ranges,
)
from ratecast.skew import join_dimension
from ratecast.workspace import materialize

SEGMENT_BYTES = 4 << 20

# A row is either a term with its positions delta-encoded as 32-bit integers, or a document
# with the position of its first word. ``n_words`` is the term frequency or the document length.
_ENTRY_SCHEMA = f"segment bigint, term binary, gaps binary, doc {DOC_KEY_TYPE}, first_word bigint, n_words bigint"
_MATCH_SCHEMA = f"doc {DOC_KEY_TYPE}, phrase string, start bigint, end bigint"

_ANCHOR_BATCH_SIZE = 1 << 20


def tokenize_for_index(text: Column | str) -> Column:
    """Split text into index terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings for every word in a corpus. Build it once and search it with any number of phrases."""

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index ``docs`` into the new directory ``path``, without a shuffle. Null texts are treated as empty."""
        to_keyed_bytes(docs).mapInArrow(
            partial(_build_inverted_index, segment_bytes), _ENTRY_SCHEMA
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_ENTRY_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for every indexed row."""
        return self.entries.filter(F.col("term").isNull()).select("doc", "n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every match of each distinct ``phrase`` as ``doc``, ``phrase``, and ``start`` and ``end`` word offsets.

        Terms must appear in order, with up to ``slop`` other words between them in total. Only minimal
        spans, which contain no shorter match, are returned. A match never spans two documents, and a
        phrase without words matches nothing. Duplicate indexed rows each produce their own matches.
        """
        distinct_phrases = phrases.select("phrase").distinct()
        queries = materialize(
            distinct_phrases.withColumn(
                "terms", tokenize_for_index("phrase").cast("array<binary>")
            )
        )
        query_terms = queries.select(
            "phrase", F.posexplode("terms").alias("offset", "term")
        )
        postings = join_dimension(
            self.entries,
            materialize(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        )

        frequencies = postings.groupBy("term").agg(F.sum("n_words").alias("frequency"))
        offsets_by_frequency = F.sort_array(
            F.collect_list(F.struct("frequency", "offset"))
        )["offset"]
        # A term missing from the corpus has a null frequency and sorts first, so its phrase is not routed to any segment.
        plans = (
            join_dimension(query_terms, frequencies, "term")
            .groupBy("phrase")
            .agg(offsets_by_frequency.alias("offsets"))
        )
        plans = plans.join(queries, "phrase").withColumn(
            "term", F.col("terms")[F.col("offsets")[0]]
        )
        segment_plans = materialize(
            join_dimension(
                postings.select("segment", "term"), plans, "term", "inner"
            ).drop("term")
        )

        required_entries = postings.union(self.entries.filter(F.col("term").isNull()))
        segments = required_entries.groupBy("segment").cogroup(
            segment_plans.groupBy("segment")
        )
        return segments.applyInArrow(
            lambda entries, plans: _search_segment(entries, plans, slop), _MATCH_SCHEMA
        )


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(slice_batches(batches, segment_bytes)):
        yield from _build_segment_entries(
            (TaskContext.get().partitionId() << 32) | batch_index, batch
        ).to_batches()


def _build_segment_entries(segment_id: int, batch: pa.RecordBatch) -> pa.Table:
    words = Words(batch["text"], ASCII_NON_WORD)
    posting_keys = np.sort(
        (words.ids.astype(np.int64) << 32) | np.arange(len(words.ids))
    )
    counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    offsets = np.append(0, np.cumsum(counts))
    gaps = np.diff(posting_keys, prepend=0).astype("<u4")
    gaps[offsets[:-1]] = posting_keys[offsets[:-1]].astype("<u4")
    buffers = [
        None,
        pa.py_buffer((offsets * gaps.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]

    posting_lists = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
    terms = pa.table(
        {"term": words.vocabulary.cast(pa.binary()), "gaps": posting_lists}
    )
    documents = pa.table({"doc": batch["doc"], "first_word": words.bounds[:-1]})
    entries = pa.concat_tables([terms, documents], promote_options="default")
    n_words = np.append(counts, np.diff(words.bounds))
    return entries.add_column(
        0, "segment", [np.full(len(entries), segment_id)]
    ).append_column("n_words", [n_words])


class _Postings:
    """A segment's posting lists as one sorted array of keys: term id in the high bits, position in the low bits."""

    # Larger than the distance between any two positions, so another term's key is never mistaken for a nearby match.
    FAR = 1 << 36

    def __init__(self, terms: pa.Table) -> None:
        self.terms = terms["term"].combine_chunks()
        self.counts = np.append(terms["n_words"].to_numpy(), 0)
        self.firsts = np.cumsum(self.counts) - self.counts + 1
        cumulative_gaps = np.append(
            0,
            np.cumsum(
                np.frombuffer(b"".join(terms["gaps"].to_pylist()), "<u4"),
                dtype=np.int64,
            ),
        )
        key_bases = (
            np.arange(len(self.counts)) * self.FAR - cumulative_gaps[self.firsts - 1]
        )
        keys = cumulative_gaps[1:] + np.repeat(key_bases, self.counts)
        self.keys = np.concatenate([[-self.FAR], keys, [len(self.counts) * self.FAR]])

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Look up each term's id. Terms missing from the segment map to the last id, whose posting list is empty."""
        return (
            pc.index_in(terms, self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
            .astype(np.int64)
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self.keys[concat_ranges(self.firsts[term_ids], self.counts[term_ids])]
            % self.FAR
        )

    def nearest(
        self, term_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest position from the given one (inclusive) in direction 1 or -1; out of range if none."""
        search_keys = term_ids * self.FAR + positions
        indices = (
            np.searchsorted(self.keys, search_keys)
            if direction > 0
            else np.searchsorted(self.keys, search_keys, "right") - 1
        )
        return self.keys[indices] - term_ids * self.FAR


class _PhraseSearch:
    """Matcher for the phrases routed to one segment. Candidates are parallel arrays of phrase ids and positions."""

    def __init__(self, postings: _Postings, plans: pa.Table, slop: int) -> None:
        self.postings, self.slop = postings, slop
        self.sizes = pc.list_value_length(plans["terms"]).to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.terms = postings.numbers(pc.list_flatten(plans["terms"]))
        self.offsets = pc.list_flatten(plans["offsets"]).to_numpy()

    def matches(self) -> Iterator[np.ndarray]:
        """Yield matches as arrays with three rows: phrase ids, first positions and last positions."""
        rarest_terms = self.terms[self.firsts + self.offsets[self.firsts]]
        counts = self.postings.counts[rarest_terms]
        for start, end in chunk_ranges(counts, _ANCHOR_BATCH_SIZE):
            phrase_ids = np.repeat(np.arange(start, end), counts[start:end])
            phrase_ids, anchors = self._intersect(
                phrase_ids, self.postings.positions(rarest_terms[start:end])
            )
            # Find the minimal span: scan forward to the earliest end, back to the latest start, then forward again.
            phrase_ids, _, last_positions = self._walk(
                phrase_ids, anchors, self.offsets[self.firsts[phrase_ids]], 1
            )
            phrase_ids, _, starts = self._walk(
                phrase_ids, last_positions, self.sizes[phrase_ids] - 1, -1
            )
            yield np.unique(
                np.stack(self._walk(phrase_ids, starts, np.zeros_like(phrase_ids), 1)),
                axis=1,
            )

    def _intersect(
        self, phrase_ids: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep anchors where every other term is within the slop of its expected position, checking the rarest first."""
        for rank in range(1, self.sizes[phrase_ids].max(initial=0)):
            base_indices = self.firsts[phrase_ids]
            offsets = self.offsets[
                base_indices + np.minimum(rank, self.sizes[phrase_ids] - 1)
            ]
            expected = anchors + offsets - self.offsets[base_indices]
            within_slop = (
                self.postings.nearest(
                    self.terms[base_indices + offsets], expected - self.slop, 1
                )
                <= expected + self.slop
            )
            phrase_ids = phrase_ids[within_slop]
            anchors = anchors[within_slop]
        return phrase_ids, anchors

    def _walk(
        self,
        phrase_ids: np.ndarray,
        anchors: np.ndarray,
        offsets: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match terms from ``offsets`` to one end of each phrase, keeping the candidates that stay within the slop."""
        positions = anchors.copy()
        within_slop = np.ones(len(phrase_ids), bool)
        for step in range(1, self.sizes[phrase_ids].max(initial=0)):
            next_offsets = offsets + step * direction
            active = (
                within_slop
                & (next_offsets >= 0)
                & (next_offsets < self.sizes[phrase_ids])
            )
            term_ids = self.terms[
                self.firsts[phrase_ids[active]] + next_offsets[active]
            ]
            positions[active] = self.postings.nearest(
                term_ids, positions[active] + direction, direction
            )
            within_slop[active] = (
                np.abs(positions[active] - anchors[active]) <= step + self.slop
            )
        return phrase_ids[within_slop], anchors[within_slop], positions[within_slop]


def _search_segment(entries: pa.Table, plans: pa.Table, slop: int) -> pa.Table:
    is_document = pc.is_null(entries["term"])
    documents = entries.filter(is_document).sort_by(
        [("first_word", "ascending"), ("n_words", "ascending")]
    )
    match_batches = list(
        _PhraseSearch(
            _Postings(entries.filter(pc.invert(is_document))), plans, slop
        ).matches()
    )
    phrase_ids, starts, last_positions = np.concatenate(
        [np.empty((3, 0), np.int64), *match_batches], axis=1
    )
    release_memory()

    first_words = documents["first_word"].to_numpy()
    doc_indices = np.searchsorted(first_words, last_positions, "right") - 1
    doc_starts = first_words[doc_indices]
    matches = {
        "doc": documents["doc"].take(doc_indices),
        "phrase": plans["phrase"].take(phrase_ids),
        "start": starts - doc_starts,
        "end": last_positions + 1 - doc_starts,
    }
    return pa.table(matches).filter(starts >= doc_starts)
