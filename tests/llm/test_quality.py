"""Test the quality classifier against the published FTRL update rule and on held-out texts. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecast.llm import quality
from ratecast.llm.quality import FeatureSpace, FtrlSettings, QualityClassifier
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_random_words,
    make_random_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, label int, text string"


def vectorize_text(text, feature_space=FeatureSpace()):
    (batch,) = feature_space.rows(pa.array([text.encode()]))
    return dict(zip(batch.features.tolist(), batch.values.tolist()))


def text(doc_id):
    """Generate prose for even IDs and one of three kinds of junk for odd IDs. No two texts share a word."""
    words = make_random_words(doc_id, random.Random(doc_id).randint(20, 80))
    junk_texts = [
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return junk_texts[doc_id % 3] if doc_id % 2 else " ".join(words)


def labelled(spark, doc_ids):
    return documents(spark, [(n, text(n)) for n in doc_ids]), make_df(
        spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in doc_ids]
    )


def reference_ftrl(rounds, settings):
    """Return the FTRL weights after ``rounds``. A round is a list of shards, each a list of ``(vector, label)``."""

    def compute_weight(z, n):
        return (
            0
            if abs(z) <= settings.l1
            else -(z - math.copysign(settings.l1, z))
            / ((settings.beta + math.sqrt(n)) / settings.alpha + settings.l2)
        )

    global_state = Counter(), Counter()
    for shards in rounds:
        shard_states = []
        for shard in shards:
            z, n = (sums.copy() for sums in global_state)
            for x, label in shard * settings.passes:
                w = {i: compute_weight(z[i], n[i]) for i in x}
                error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
                for i in x:
                    g = error * x[i]
                    z[i] += (
                        g
                        - (math.sqrt(n[i] + g * g) - math.sqrt(n[i]))
                        / settings.alpha
                        * w[i]
                    )
                    n[i] += g * g
            shard_states.append((z, n))
        feature_ids = {i for z, _ in shard_states for i in z}
        global_state = [
            Counter(
                {
                    i: sum(state[k][i] for state in shard_states) / len(shard_states)
                    for i in feature_ids
                }
            )
            for k in (0, 1)
        ]
    return {
        i: compute_weight(global_state[0][i], global_state[1][i])
        for i in global_state[0]
    }


def test_feature_values_are_square_roots_of_relative_ngram_frequencies():
    # Unigrams: to 2, be 2, or 1. Bigrams: "to be" 2, two others 1 each.
    # All five word shapes are identical, and so are the four shape bigrams.
    frequencies = [count / 18 for count in (2, 2, 1, 2, 1, 1, 5, 4)]
    assert sorted(vectorize_text("To be or\nto  be").values()) == pytest.approx(
        sorted([1, 1, *map(math.sqrt, frequencies)])
    )
    (batch,) = FeatureSpace().rows(pa.array([b"so so", b"", b"so it goes"]))
    assert batch.features.tolist() == [
        *vectorize_text("so so"),
        *vectorize_text(""),
        *vectorize_text("so it goes"),
    ]


@pytest.mark.parametrize("shards", [1, 3])
def test_weights_match_reference_ftrl(spark, configure, monkeypatch, shards):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", 100 // shards)
    docs_df, labels_df = labelled(spark, range(60))
    settings = FtrlSettings(
        shard_bytes=sum(len(text(n)) + 201 for n in range(60)) // shards
    )
    rounds = []
    for round_index in range(settings.rounds):
        shuffled_rows = sorted(
            docs_df.select(F.xxhash64(F.lit(round_index), "text"), "doc_id").collect()
        )
        rounds.append(
            [
                [
                    (vectorize_text(text(n)), 1 - n % 2)
                    for text_hash, n in shuffled_rows
                    if text_hash % shards == shard
                ]
                for shard in range(shards)
            ]
        )
    expected = reference_ftrl(rounds, settings)
    weights = QualityClassifier.fit(docs_df, labels_df, settings).weights
    assert np.allclose(
        weights,
        np.bincount(list(expected), list(expected.values()), len(weights)),
        rtol=0,
        atol=1e-9,
    )
    assert 0 < np.count_nonzero(weights) < len(expected) / 2


def test_generalizes_to_unseen_vocabulary_and_scores_edge_case_rows(spark):
    docs_df, labels_df = labelled(spark, range(200))
    edge_case_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(None, 0), (0, None), (2, 7), (4, 1), (900, 0), (901, 0), (999, 1)],
    )
    edge_case_docs_df = documents(
        spark, [(None, text(0)), (900, None), (901, ""), (6, text(6))]
    )
    classifier = QualityClassifier.fit(
        docs_df.union(edge_case_docs_df), labels_df.union(edge_case_labels_df)
    )

    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, text(200)),
        (200, text(200)),
        (-3, make_random_text("long", 400_000)),
    ]
    held_out_df = documents(
        spark, [(n, text(n)) for n in range(200, 400)] + edge_case_rows
    ).withColumn("score", F.lit("old"))
    predictions = classifier.predict(held_out_df).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert len(predictions) == 205 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(200, 400))
    assert scores[-1] == scores[-2] < 0.5 < scores[-3] and scores[None] == scores[200]
    assert_clashing_columns_preserved(predictions)
    assert classifier.predict(documents(spark, [])).collect() == []


def test_scores_are_one_half_when_labels_conflict_or_are_missing(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "some words")])
    for labels in ([], [(1, 0), (2, 1)]):
        classifier = QualityClassifier.fit(
            docs_df, make_df(spark, LABELS_SCHEMA, labels)
        )
        assert [row.score for row in classifier.predict(docs_df).collect()] == [
            0.5,
            0.5,
        ]
