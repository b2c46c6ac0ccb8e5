"""Exact per-language counts of all short phrases (n-grams) in a corpus.

Each task counts into one HAT-trie per language and spills when it reaches its memory limit, emitting
each first word's subtree as one sorted run. The runs are shuffled by first word and merged, and
rare phrases are dropped. Word ids are local to each task, so there is no global vocabulary and no
risk of hash collisions between words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import null_to_empty
from ratecast.llm.hat_trie import (
    DEPTH,
    ID_LIMIT,
    HatTrie,
    encode_word_ids,
    decode_word_ids,
)
from ratecast.llm.words import (
    Words,
    hash_words,
    with_system_allocator,
    mix64,
    slice_batches,
)
from ratecast.workspace import materialize, get_shuffle_partitions

# BREAKS split text into clauses, and BLANKS split clauses into words. Phrases never cross a clause boundary.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
UNKNOWN_LANGUAGE = "und"

# A run holds the phrases that start with ``head``: their newline-delimited suffixes (``tails``) and their counts.
_RUN_SCHEMA = (
    "head binary, lang string, shard bigint, tails binary, counts array<bigint>"
)
_PREFIX_COLUMNS = ["head", "lang", "shard"]

_WORDS_AT_ONCE, _MERGED_AT_ONCE = 1 << 18, 1 << 17

# Fraction of texts sampled to estimate the most frequent words. Affects partition balance, not the counts.
_SKEW_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class TrieSettings:
    """Thresholds for bursting a container (in keys) and for spilling a task's tries (in 16-byte slots)."""

    container_keys: int = 1 << 15
    spill_slots: int = 6 << 20

    def __post_init__(self) -> None:
        if self.container_keys < 2:
            raise ValueError("A container must hold at least two keys")


def count_phrases(
    docs: DataFrame,
    max_words: int = DEPTH,
    min_count: int = 1,
    settings: TrieSettings = TrieSettings(),
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` words seen at least ``min_count`` times.

    A phrase is a sequence of consecutive words joined by spaces, with A-Z lowercased. Overlapping
    occurrences all count, and the empty phrase holds each language's total word count. Texts are
    never truncated. A null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows
    all count, other columns are ignored, and empty input yields empty output.
    """
    if not 1 <= max_words <= DEPTH:
        raise ValueError(f"max_words must lie between 1 and {DEPTH}")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), null_to_empty("text").cast("binary").alias("text")
    )
    partitions = get_shuffle_partitions(docs.sparkSession)
    count_partition = partial(
        _count_and_spill,
        shards=_estimate_shard_counts(texts, partitions),
        max_words=max_words,
        settings=settings,
    )
    runs = texts.mapInArrow(
        with_system_allocator(count_partition), _RUN_SCHEMA
    ).repartition(partitions, *_PREFIX_COLUMNS)
    merge_partition = with_system_allocator(
        partial(_merge_sorted_runs, min_count=min_count)
    )
    merged = runs.sortWithinPartitions(*_PREFIX_COLUMNS).mapInArrow(
        merge_partition, "lang string, phrase binary, count bigint"
    )
    return merged.withColumn("phrase", F.col("phrase").cast("string"))


def _estimate_shard_counts(texts: DataFrame, partitions: int) -> dict[bytes, int]:
    """Estimate the shard count for each skewed word, whose subtree would exceed a quarter of a partition.

    The result has fewer than ``4 * partitions`` entries.
    """
    separators = "".join(f"\\x{code:02x}" for code in BREAKS + BLANKS)
    words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[^{separators}]+"), 0
    )
    lowercased = F.translate(
        "word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    sampled = texts.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(
        F.explode(words).alias("word")
    )
    counts = materialize(
        sampled.groupBy(lowercased.cast("binary").alias("word")).count()
    )
    shard_size = (counts.agg(F.sum("count")).first()[0] or 0) / (4 * partitions)
    return {
        bytes(word): math.ceil(n / shard_size)
        for word, n in counts.filter(F.col("count") > shard_size).collect()
    }


class _PhraseCounter:
    """Trie-backed phrase counter for one language. Word ids are vocabulary indices, and id 0 is the empty word."""

    def __init__(self, container_keys: int) -> None:
        self.trie = HatTrie(container_keys)
        self.vocabulary = pa.array([b""])
        self.n_words = 0

    def add(self, words: pa.Array, clause_ids: np.ndarray, max_words: int) -> None:
        """Count the phrases that start in the first ``_WORDS_AT_ONCE`` words and stay within one clause."""
        encoded = pa.concat_arrays([self.vocabulary, words]).dictionary_encode()
        ids, self.vocabulary = (
            encoded.indices.to_numpy()[len(self.vocabulary) :],
            encoded.dictionary,
        )
        starts = np.arange(min(len(ids), _WORDS_AT_ONCE))
        self.n_words += len(starts)
        keys = [encode_word_ids(ids[starts], 0)]
        clause_ids = np.append(clause_ids, -1)
        for depth in range(1, max_words):
            in_same_clause = clause_ids[starts + depth] == clause_ids[starts]
            starts = starts[in_same_clause]
            keys.append(
                keys[-1][in_same_clause] | encode_word_ids(ids[starts + depth], depth)
            )
        self.trie.add(*np.unique(np.concatenate(keys), return_counts=True))

    def runs(self, lang: str, shards: Mapping[bytes, int]) -> Iterator[pa.RecordBatch]:
        """Yield one sorted run per first word and shard. A phrase's shard depends only on its text."""
        words = self.vocabulary.to_pylist()
        hashes = hash_words(words)
        n_shards = np.array([shards.get(word, 1) for word in words], np.uint64)
        ranks = pc.rank(self.vocabulary).to_numpy() - 1
        space_prefixed = pa.concat_arrays(
            [
                self.vocabulary[:1],
                pc.binary_join_element_wise(b"", self.vocabulary[1:], b" "),
            ]
        )

        yield pa.record_batch(
            {
                "head": [b""],
                "lang": [lang],
                "shard": [0],
                "tails": [b""],
                "counts": [[self.n_words]],
            }
        )
        for child in self.trie.children:
            keys, counts = child.entries()
            ids = np.array([decode_word_ids(keys, depth) for depth in range(DEPTH)])
            shard_ids = (
                (mix64(hashes[ids[1]]) ^ hashes[ids[2]]) % n_shards[ids[0]]
            ).astype(np.int64)
            order = np.argsort(
                sum(
                    encode_word_ids(ranks[word_ids], depth)
                    for depth, word_ids in enumerate(ids)
                )
            )
            order = order[np.argsort(shard_ids[order], kind="stable")]
            (head_ids, *tail_ids), shard_ids = ids[:, order], shard_ids[order]
            run_starts = np.flatnonzero(
                np.diff(head_ids, prepend=0) | np.diff(shard_ids, prepend=0)
            )
            offsets = pa.array(np.append(run_starts, len(keys)), pa.int32())
            tails = pc.binary_join_element_wise(
                *map(space_prefixed.take, tail_ids), b""
            )
            yield pa.record_batch(
                {
                    "head": self.vocabulary.take(head_ids[run_starts]),
                    "lang": pa.repeat(lang, len(run_starts)),
                    "shard": shard_ids[run_starts],
                    "tails": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, tails), b"\n"
                    ),
                    "counts": pa.ListArray.from_arrays(offsets, counts[order]),
                }
            )


def _count_and_spill(
    batches: Iterator[pa.RecordBatch],
    shards: Mapping[bytes, int],
    max_words: int,
    settings: TrieSettings,
) -> Iterator[pa.RecordBatch]:
    counters: dict[str, _PhraseCounter] = {}
    for lang, words, clause_ids in _iter_word_chunks(batches):
        if lang not in counters:
            counters[lang] = _PhraseCounter(settings.container_keys)
        counters[lang].add(words, clause_ids, max_words)
        if len(counters[lang].vocabulary) + _WORDS_AT_ONCE + DEPTH > ID_LIMIT:
            yield from counters.pop(lang).runs(lang, shards)
        while (
            sum(counter.trie.slots for counter in counters.values())
            > settings.spill_slots
        ):
            largest_lang = max(
                counters, key=lambda language: counters[language].trie.slots
            )
            yield from counters.pop(largest_lang).runs(largest_lang, shards)
    for lang in list(counters):
        yield from counters.pop(lang).runs(lang, shards)


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield ``(lang, words, clause_ids)`` chunks, with enough overlap to complete each chunk's last phrase."""
    is_break = np.isin(np.arange(256), list(BREAKS))
    for batch in slice_batches(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = Words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), BREAKS + BLANKS
            )
            clause_ids = np.searchsorted(
                np.flatnonzero(is_break[words.data]), words.starts
            )
            for start in range(0, len(clause_ids), _WORDS_AT_ONCE):
                chunk = slice(start, start + _WORDS_AT_ONCE + DEPTH - 1)
                yield lang, words.vocabulary.take(words.ids[chunk]).cast(
                    pa.binary()
                ), clause_ids[chunk]


def _merge_sorted_runs(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge runs sorted by prefix. Only the last prefix stays buffered after a flush, since it may have more runs."""
    buffered = []
    n_buffered = 0
    flush_threshold = _MERGED_AT_ONCE
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch["counts"].flatten())
        if n_buffered >= flush_threshold:
            runs = pa.concat_batches(buffered)
            phrases = _merge_run_counts(runs)
            is_last_prefix = pc.equal(phrases["run"], phrases["run"][-1])
            yield _decode_frequent_phrases(
                runs, phrases.filter(pc.invert(is_last_prefix)), min_count
            )
            pending = phrases.filter(is_last_prefix)
            buffered = [_build_run(runs[-1:], pending)]
            n_buffered = 0
            flush_threshold = max(_MERGED_AT_ONCE, len(pending))
    if buffered:
        runs = pa.concat_batches(buffered)
        yield _decode_frequent_phrases(runs, _merge_run_counts(runs), min_count)


def _merge_run_counts(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Return each prefix's sorted distinct tails, with their total ``count`` and the index of the prefix's first ``run``."""
    prefix_starts = _group_starts(runs.select(_PREFIX_COLUMNS))
    first_run = np.repeat(prefix_starts, np.diff(prefix_starts, append=len(runs)))
    tails = pc.split_pattern(runs["tails"], b"\n")
    entries = pa.record_batch(
        {"run": first_run[tails.value_parent_indices()], "tail": tails.flatten()}
    )
    # Arrow's stable sort is a merge sort, which is cheapest on runs that are already sorted.
    order = pc.sort_indices(entries, [("run", "ascending"), ("tail", "ascending")])
    sorted_entries = entries.take(order)
    counts = runs["counts"].flatten().take(order).to_numpy()
    phrase_starts = _group_starts(sorted_entries)
    return sorted_entries.take(phrase_starts).append_column(
        "count", pa.array(np.add.reduceat(counts, phrase_starts))
    )


def _group_starts(rows: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    change_masks = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in rows.columns
    ]
    return np.flatnonzero(np.append(True, np.any(change_masks, axis=0)))


def _build_run(prefix: pa.RecordBatch, phrases: pa.RecordBatch) -> pa.RecordBatch:
    tails, counts = (
        pa.ListArray.from_arrays([0, len(phrases)], phrases[name])
        for name in ("tail", "count")
    )
    columns = [
        *prefix.select(_PREFIX_COLUMNS).columns,
        pc.binary_join(tails, b"\n"),
        counts,
    ]
    return pa.record_batch(columns, schema=prefix.schema)


def _decode_frequent_phrases(
    runs: pa.RecordBatch, phrases: pa.RecordBatch, min_count: int
) -> pa.RecordBatch:
    frequent = phrases.filter(pc.greater_equal(phrases["count"], min_count))
    phrase = pc.binary_join_element_wise(
        runs["head"].take(frequent["run"]), frequent["tail"], b""
    )
    return pa.record_batch(
        {
            "lang": runs["lang"].take(frequent["run"]),
            "phrase": phrase,
            "count": frequent["count"],
        }
    )
