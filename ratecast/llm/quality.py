"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) derives each feature's weight from two
accumulators. Rare features get a higher learning rate, and uninformative ones a weight of exactly 0.
Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). The labelled texts are
partitioned into shards of bounded size. In each round, every shard runs online updates starting
from the shared accumulators, and Spark averages the per-shard deltas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import materialize_with_cleanup, null_to_empty
from ratecast.llm.words import (
    ASCII_WHITE_SPACE,
    SLICE_BYTES,
    Words,
    hash_words,
    release_memory,
    mix64,
    chunk_ranges,
)
from ratecast.skew import join_dimension
from ratecast.workspace import materialize, scratch_scope

_SHAPE_OF_BYTE = bytes(
    (
        ord("0")
        if chr(code) in "0123456789"
        else ord("a") if code > 127 or chr(code).isalpha() else code
    )
    for code in range(256)
)

# The first feature indices are reserved for the intercept and the log2 buckets of a text's word count.
_CONSTANT, _RESERVED = 0, 64

# Broadcast up to this many labels (about 50 MB). Larger label sets require a shuffle of the corpus.
MAX_BROADCAST_LABELS = 1_000_000


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has its distinct ``features`` and their ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FeatureSpace:
    """Hashes n-grams of up to ``max_words`` words into ``2 ** bits`` features.

    Text is split on whitespace and ASCII-lowercased. Each n-gram is hashed once by its tokens and
    once by their word shapes, which generalise to unseen words. A shape encodes the punctuation,
    the character classes between it, and whether the word repeats the previous one.
    """

    bits: int = 18
    max_words: int = 2

    def __post_init__(self) -> None:
        if not 8 <= self.bits <= 24 or self.max_words < 1:
            raise ValueError(
                "bits must lie between 8 and 24, and max_words be at least 1"
            )

    def rows(self, texts: pa.Array) -> Iterator[SparseRows]:
        """Vectorise UTF-8 texts in chunks of a few MB. N-gram values are the square roots of relative frequencies."""
        for start, end in chunk_ranges(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            yield self._rows(Words(texts[start:end], ASCII_WHITE_SPACE))

    def _rows(self, words: Words) -> SparseRows:
        lengths = np.diff(words.bounds)
        row_offsets = np.arange(len(lengths)) << self.bits
        row_keys = np.repeat(row_offsets, lengths)
        is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
            np.diff(row_keys, prepend=-1) == 0
        )
        vocab = words.vocabulary.to_pylist()

        flat_indices = [
            row_offsets + _CONSTANT,
            row_offsets + _CONSTANT + 1 + np.frexp(lengths)[1],
        ]
        for tokens in (
            hash_words(vocab)[words.ids],
            ~hash_words(_word_shapes(vocab))[words.ids] + is_repeat,
        ):
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for shift in range(min(self.max_words, len(tokens))):
                ngrams = mix64(ngrams[:-1] ^ tokens[shift:])
                features = _RESERVED + (
                    (ngrams >> 32) * ((1 << self.bits) - _RESERVED) >> 32
                ).astype(np.int64)
                flat_indices.append(
                    (row_keys[shift:] + features)[
                        row_keys[shift:] == row_keys[: len(ngrams)]
                    ]
                )

        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_keys = flat_indices >> self.bits
        features = (flat_indices % (1 << self.bits)).astype(np.int32)
        is_ngram = features >= _RESERVED
        totals = np.where(
            is_ngram, np.bincount(row_keys, counts * is_ngram)[row_keys], 1
        )
        return SparseRows(
            np.searchsorted(row_keys, np.arange(len(lengths) + 1)),
            features,
            np.sqrt(counts / totals),
        )


def _word_shapes(words: list[bytes]) -> list[bytes]:
    """Return each word's shape: letters become ``a``, digits become ``0``, and repeated characters are collapsed."""
    char_classes = np.frombuffer(b" ".join(words).translate(_SHAPE_OF_BYTE), np.uint8)
    return char_classes[np.diff(char_classes, prepend=ord(" ")) != 0].tobytes().split()


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL training hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared
    gradients. ``l1`` and ``l2`` are the regularisation strengths. Training runs for ``rounds`` rounds,
    each with ``passes`` epochs over every shard of about ``shard_bytes`` of text.
    """

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.1
    rounds: int = 2
    passes: int = 2
    shard_bytes: int = 12 << 20

    def weights(self, sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far, given the accumulator rows ``z`` and ``n``."""
        z, n = sums
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, sums: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the accumulators in place with one training example."""
        z, n = active_sums = sums.take(features, axis=1)
        weights = self.weights(active_sums)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        sums[1, features] = new_n = n + gradient**2
        sums[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A logistic regression model with one weight per feature in ``space``."""

    space: FeatureSpace
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: FtrlSettings = FtrlSettings(),
        space: FeatureSpace = FeatureSpace(),
    ) -> QualityClassifier:
        """Train on the full ``text`` of every document with a ``label`` of 0 or 1, joined on ``doc_id``.

        Null ids, other labels and extra columns are ignored. Null text is treated as empty. Identical
        texts are deduplicated and their labels averaged. With no examples, all weights are 0.
        The result is independent of row order and partitioning.
        """
        sums = np.zeros((2, 1 << space.bits))
        with scratch_scope(docs.sparkSession):
            examples = materialize_with_cleanup(docs, _build_examples, labels)
            n_shards = math.ceil(
                (examples.agg(F.sum("size")).first()[0] or 0) / settings.shard_bytes
            )
            for round_idx in range(settings.rounds if n_shards else 0):
                deltas = materialize_with_cleanup(
                    examples, _train_round, sums, round_idx, n_shards, settings, space
                ).toArrow()
                sums[:, deltas["feature"].to_numpy()] += (
                    np.array([deltas["z"], deltas["n"]]) / n_shards
                )
        return cls(space, settings.weights(sums))

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null text is scored as an empty document."""
        space = self.space
        nonzero_indices = np.flatnonzero(self.weights)
        nonzero_weights = self.weights[nonzero_indices]

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.bincount(nonzero_indices, nonzero_weights, 1 << space.bits)
            for texts in batches:
                products = (
                    (weights[rows.features] * rows.values, rows.bounds[:-1])
                    for rows in space.rows(texts)
                )
                yield pa.array(
                    _sigmoid(
                        np.concatenate([np.add.reduceat(*chunk) for chunk in products])
                    )
                )
            release_memory()

        return F.arrow_udf(score_batches, "double")(null_to_empty(text).cast("binary"))

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) to ``docs``.

        Scores depend only on the text, so duplicate rows score the same. Existing columns with these
        names are replaced and others pass through. Empty input produces empty output.
        """
        scored = docs.withColumn("score", self.probability("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    counts = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.sum("label").alias("ayes"), F.count("*").alias("votes")
        )
    )
    if counts.count() <= MAX_BROADCAST_LABELS:
        counts = F.broadcast(counts)
    labelled = join_dimension(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        counts,
        "doc_id",
        "inner",
    )
    examples = labelled.groupBy("text").agg(
        (F.sum("ayes") / F.sum("votes")).alias("label")
    )
    # Add a fixed per-example overhead, since even a short text uses memory in its shard.
    return examples.withColumn("size", F.octet_length("text") + 200)


def _train_round(
    examples: DataFrame,
    sums: np.ndarray,
    number: int,
    shards: int,
    settings: FtrlSettings,
    space: FeatureSpace,
) -> DataFrame:
    """Run one training round and return the ``z`` and ``n`` deltas per ``feature``, summed over all shards."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, local_sums = shard.sort_by("draw"), sums.copy()
        vectors = [
            (rows.features[start:end], rows.values[start:end])
            for rows in space.rows(shard["text"].combine_chunks())
            for start, end in zip(rows.bounds, rows.bounds[1:])
        ]
        for vector, label in (
            list(zip(vectors, shard["label"].to_pylist())) * settings.passes
        ):
            settings.update(local_sums, *vector, label)
        changed = np.flatnonzero((local_sums != sums).any(axis=0))
        return pa.table(
            [changed, *(local_sums - sums)[:, changed]], names=["feature", "z", "n"]
        )

    shuffle_key = F.xxhash64(F.lit(number), "text")
    shard_id = F.pmod(shuffle_key, F.lit(shards)).cast("int").alias("shard")
    sharded = examples.select(
        F.col("text").cast("binary"), "label", shuffle_key.alias("draw"), shard_id
    )
    by_shard = sharded.repartitionById(shards, "shard").groupBy("shard")
    deltas = by_shard.applyInArrow(train_shard, "feature bigint, z double, n double")
    return deltas.groupBy("feature").agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
