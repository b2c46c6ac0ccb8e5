"""Near-duplicate document detection with one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe order, which is the
same for all documents (optimal densification; Shrivastava, 2017). Bands of bins form the LSH buckets,
within which documents are matched using star comparisons.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import let, word_ngrams
from ratecast.llm.corpus import (
    DOC_KEY_TYPE,
    materialize_with_cleanup,
    to_keyed_bytes,
    pack_unique_rows,
    unpack_rows,
    join_text,
)
from ratecast.llm.linking import find_linked_groups, filter_shared_buckets
from ratecast.llm.words import (
    ASCII_WHITE_SPACE,
    Words,
    hash_words,
    mix64,
    slice_batches,
)
from ratecast.skew import join_dimension
from ratecast.workspace import materialize

_PARITY_BITMAP_BITS = 1024
_SKETCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, n_shingles bigint, digest binary, "
    "buckets array<bigint>, parities array<bigint>, flips array<bigint>"
)


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    Documents are linked if their sets of shingles (``shingle_words`` words each) have a Jaccard
    similarity of at least ``min_percent`` percent.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_bins) ** bands``.
    For the defaults that is 8 in a million at 0.8, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    band_bins: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bins % 64 or not 0 < self.bins <= 4096:
            raise ValueError(
                "Shingles need a word, and bands * band_bins must be a multiple of 64, at most 4096"
            )

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_bins


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as
    one shingle; a text that is null or has no words has none and is never linked. Every link is
    verified on the full shingle sets. ``component_id`` is the lowest id in the row's connected
    component, and ``kept`` is true if that is the row's own id.

    Texts are never truncated. A row with a null id is kept only if all ids in its component are null.
    Duplicate rows get the same result. Other columns are ignored, and empty input gives empty output.
    """
    components = materialize_with_cleanup(docs, _find_components, settings)
    component_id = F.col("earliest.doc_id")
    is_canonical = F.col("doc.doc_id").eqNullSafe(component_id)
    return components.select(
        "doc.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row, the earliest, per :func:`find_near_duplicates` component, with all its columns."""
    components = materialize_with_cleanup(docs, _find_components, settings)
    return unpack_rows(
        pack_unique_rows(docs).join(
            components.filter("doc != earliest"), "doc", "left_anti"
        )
    )


def _find_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``doc`` and ``n_shingles``, and the ``earliest`` key in its component."""
    sketches = materialize(
        to_keyed_bytes(docs).mapInArrow(
            partial(_compute_sketches, settings), _SKETCH_SCHEMA
        )
    )
    # Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            F.first("buckets").alias("buckets"),
            F.first(F.struct("n_shingles", "parities", "flips")).alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = filter_shared_buckets(
        nodes.select(F.explode("buckets").alias("bucket"), "node")
    )
    candidates = nodes.select("doc", "node", "sketch").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    features = materialize(
        join_text(candidates, docs).select(
            "node", "sketch", _normalise_text(F.col("text")).alias("content")
        )
    )
    groups = find_linked_groups(
        members,
        features,
        partial(_could_be_similar, settings),
        partial(_is_similar, settings),
    )
    node_roots = nodes.join(groups, "node", "left").select(
        "digest", "doc", F.coalesce("root", "node").alias("root")
    )
    earliest = join_dimension(
        node_roots,
        node_roots.groupBy("root").agg(F.min("doc").alias("earliest")),
        "root",
    )
    components = join_dimension(
        sketches, earliest.select("digest", "earliest"), "digest"
    )
    return components.select(
        "doc", "n_shingles", F.coalesce("earliest", "doc").alias("earliest")
    )


def _could_be_similar(settings: MinHashSettings, a: Column, b: Column) -> Column:
    """Check from two sketches whether their documents could meet the similarity threshold.

    Each shingle toggles one bit of ``flips``, so the Hamming distance between the bitmaps is a lower
    bound on the sets' symmetric difference, as is the difference in set sizes. These bounds are weak
    for long texts, so the Hamming distance between ``parities`` (one bit per bin) must also be at most
    seven standard deviations above its expected value at the threshold.
    """

    def hamming_distance(field: str, n_bits: int) -> Column:
        return sum(
            F.bit_count(a[field][i].bitwiseXOR(b[field][i]))
            for i in range(n_bits // 64)
        )

    min_diff = F.greatest(
        hamming_distance("flips", _PARITY_BITMAP_BITS),
        F.abs(a["n_shingles"] - b["n_shingles"]),
    )
    scaled_diff_limit = (100 - settings.min_percent) * (
        a["n_shingles"] + b["n_shingles"]
    )
    expected_distance = settings.bins * (100 - settings.min_percent) / 200
    within_tolerance = hamming_distance(
        "parities", settings.bins
    ) <= expected_distance + 7 * math.sqrt(expected_distance)
    return (
        (100 + settings.min_percent) * min_diff <= scaled_diff_limit
    ) & within_tolerance


def _normalise_text(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[\x20\x09-\x0D]+", " "))


def _is_similar(settings: MinHashSettings, a: Column, b: Column) -> Column:
    """Check whether the exact Jaccard similarity of two normalised texts' shingle sets meets the threshold."""

    def to_shingles(words: Column) -> Column:
        return F.array_distinct(word_ngrams(words, settings.shingle_words))

    def meets_threshold(shingle_sets: Column) -> Column:
        union_size = F.size(F.array_union(shingle_sets[0], shingle_sets[1])).cast(
            "bigint"
        )
        total_size = F.size(shingle_sets[0]).cast("bigint") + F.size(shingle_sets[1])
        return 100 * total_size >= (100 + settings.min_percent) * union_size

    return let(
        F.transform(F.array(F.split(a, " "), F.split(b, " ")), to_shingles),
        meets_threshold,
    )


def probe_orders(n_bins: int) -> np.ndarray:
    """Build the probe orders used for densification.

    Entry ``[source, bin]`` sorts by when the empty bin probes that source, and holds the source in its low 12 bits.
    """
    priorities = (
        mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(n_bins, n_bins)
    )
    return (priorities << 12) | np.arange(n_bins, dtype=np.uint32)[:, None]


def minhash_signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Compute the densified signature of a sorted, non-empty array of shingle hashes."""
    bins = (((shingles >> 32) * np.uint64(len(orders))) >> 32).astype(np.intp)
    is_bin_min = np.append(True, bins[1:] != bins[:-1])
    filled_bins = bins[is_bin_min]
    min_hashes = np.zeros(len(orders), np.uint64)
    min_hashes[filled_bins] = shingles[is_bin_min]
    source_bins = orders[filled_bins].min(axis=0) & 0xFFF
    source_bins[filled_bins] = filled_bins
    return min_hashes[source_bins]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words(texts, ASCII_WHITE_SPACE)
    hashes = hash_words(words.vocabulary.to_pylist())[words.ids]
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(hashes)
    )
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = np.where(
            offset < words_remaining,
            mix64(shingles) + np.roll(hashes, -offset),
            shingles,
        )
    shingles = mix64(shingles)
    for start, end in pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(
            shingles[start : min(max(end - shingle_words + 1, start + 1), end)]
        )
        yield np.append(
            doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]
        )


def _compute_sketches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def pack_low_bits(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            np.packbits((matrix & 1).astype(bool), axis=1).view(np.int64)
        )

    orders = probe_orders(settings.bins)
    for batch in slice_batches(batches):
        # Signature size is fixed regardless of text length, so limit batches by row count as well as by bytes.
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=1024):
            shingle_sets = list(_shingle_sets(chunk["text"], settings.shingle_words))
            signatures = np.zeros((len(shingle_sets), settings.bins), np.uint64)
            for row_index, shingles in enumerate(shingle_sets):
                if len(shingles):
                    signatures[row_index] = minhash_signature(shingles, orders)
            bin_hashes = mix64(signatures + np.arange(settings.bins, dtype=np.uint64))
            flip_counts = [
                np.bincount(
                    (shingles % _PARITY_BITMAP_BITS).astype(np.intp),
                    minlength=_PARITY_BITMAP_BITS,
                )
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        bin_hashes.reshape(len(shingle_sets), settings.bands, -1)
                        .sum(axis=2)
                        .view(np.int64)
                    ),
                    "parities": pack_low_bits(bin_hashes),
                    "flips": pack_low_bits(np.stack(flip_counts)),
                }
            )
