"""Test the HAT-trie, phrase counts and collocations against pure-Python references. All text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecast.llm import phrase_counts
from ratecast.llm.collocations import CollocationSettings, cohesion, mine_collocations
from ratecast.llm.hat_trie import ID_LIMIT, Container, HatTrie, encode_word_ids
from ratecast.llm.phrase_counts import TrieSettings, count_phrases
from ratecast.llm.words import with_system_allocator
from tests.llm.support import documents, make_random_words
from tests.support import make_df, collect_sorted_tuples

SMALL_TRIE_SETTINGS = TrieSettings(container_keys=16, spill_slots=4000)


def reference_counts(rows):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            spans = [
                (start, start + n)
                for start in range(len(words))
                for n in range(4)
                if start + n <= len(words)
            ]
            counts.update(
                ("und" if lang is None else lang, " ".join(words[start:end]))
                for start, end in spans
            )
    return counts


def reference_collocations(rows, settings):
    counts, scored = reference_counts(rows), []
    candidates = {
        key: freq
        for key, freq in counts.items()
        if " " in key[1] and freq >= settings.min_count
    }
    for (lang, phrase), freq in candidates.items():
        enclosing_freqs = [
            f
            for (lg, other), f in candidates.items()
            if lg == lang and f" {phrase} " in f" {other} "
        ]
        if (
            sum(100 * f >= settings.fragment_percent * freq for f in enclosing_freqs)
            > 1
        ):
            continue
        words = phrase.split(" ")
        splits = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * freq * freq // (x * y), k, x, y) for k, (x, y) in enumerate(splits)
        )
        scored.append((lang, phrase, freq, left, right, counts[lang, ""], score))
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= settings.top)
    return ranked


def make_corpus():
    rng = random.Random(11)
    words = [
        "the",
        "The",
        "É",
        "é",
        "😀",
        "～",
        "a\x01",
        "a",
        "no\xa0break",
        "new york",
        "in new york city",
    ]
    words += make_random_words("rare", 40)
    separators = rng.choices(
        [" ", "\t", "  ", ". ", ",", "\n", "\x0b", "?!"],
        [40, 2, 2, 2, 1, 1, 1, 1],
        k=997,
    )

    def make_text(n):
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, [30] * 11 + [1] * 40, k=n)
        )

    rows = [
        (n, make_text(rng.randint(1, 150)), rng.choice(["x", "y", None, "und", ""]))
        for n in range(300)
    ]
    return [
        *rows,
        rows[0],
        (None, "ha " * 50, "x"),
        (1, None, "x"),
        (2, "", None),
        (3, "...", "z"),
        (4, "one", "w"),
    ]


def test_trie_bursts_containers_into_nodes_and_preserves_counts():
    rng = np.random.default_rng(1)
    trie = HatTrie(capacity=8)
    expected = Counter()
    for _ in range(40):
        ids = np.minimum(rng.zipf(1.4, (3, 200)), ID_LIMIT - 1)
        keys = sum(
            encode_word_ids(word_ids, depth) for depth, word_ids in enumerate(ids)
        )
        trie.add(*np.unique(keys, return_counts=True))
        expected.update(keys.tolist())

    def get_depths(node):
        return (
            []
            if isinstance(node, Container)
            else [node.depth, *(d for c in node.children for d in get_depths(c))]
        )

    assert sorted(zip(*(array.tolist() for array in trie.entries()))) == sorted(
        expected.items()
    )
    assert set(get_depths(trie)) == {0, 1, 2}


@pytest.mark.parametrize("cramped", [False, True])
def test_counts_are_exact_regardless_of_bursts_spills_and_merges(
    spark, configure, monkeypatch, cramped
):
    if cramped:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
        monkeypatch.setattr(phrase_counts, "_WORDS_AT_ONCE", 100)
        monkeypatch.setattr(phrase_counts, "_MERGED_AT_ONCE", 20)
    actual = count_phrases(
        documents(spark, make_corpus()),
        settings=SMALL_TRIE_SETTINGS if cramped else TrieSettings(),
    )
    assert collect_sorted_tuples(actual) == sorted(
        (*key, count) for key, count in reference_counts(make_corpus()).items()
    )


@pytest.mark.parametrize(
    "settings",
    [
        CollocationSettings(),
        CollocationSettings(min_count=3, top=25, trie=SMALL_TRIE_SETTINGS),
    ],
)
def test_collocations_match_reference(spark, settings):
    expected = reference_collocations(make_corpus(), settings)
    assert (
        collect_sorted_tuples(
            mine_collocations(documents(spark, make_corpus()), settings)
        )
        == expected
    )
    assert {"in new york", "new york city"} <= {row[2] for row in expected}
    assert "york city" not in {row[2] for row in expected}


def test_handles_document_with_vocabulary_exceeding_id_limit(spark):
    text = " ".join(
        "hot pair" if n % 100_000 == 0 else str(n) for n in range(ID_LIMIT + 1000)
    )
    (row,) = mine_collocations(documents(spark, [(1, text, "x")])).collect()
    assert tuple(row) == ("x", 1, "hot pair", 21, 21, 21, ID_LIMIT + 1021, 1_000_000)


def test_shards_subtree_of_high_frequency_word(spark):
    texts_df = make_df(
        spark, "text binary", [(f"The {n} {-n}".encode(),) for n in range(20_000)]
    )
    assert phrase_counts._estimate_shard_counts(texts_df, partitions=8) == {b"the": 11}


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_999_999_999_999_999
    rows = [
        (big - 1, big, big - 1),
        (big, big, big),
        (10**15, 2 * 10**15 + 1, 5 * 10**15),
        (1, big, 3),
    ]
    scored = make_df(spark, "a long, l long, r long", rows).select(
        "*", cohesion(F.col("a"), F.col("l"), F.col("r"))
    )
    assert collect_sorted_tuples(scored) == sorted(
        (a, left, right, 10**6 * a * a // (left * right)) for a, left, right in rows
    )


def test_task_uses_system_allocator_and_restores_default_on_failure():
    def failing_task(batches):
        yield pa.default_memory_pool().backend_name
        raise MemoryError

    default_backend = pa.default_memory_pool().backend_name
    task_iter = with_system_allocator(failing_task)(iter([]))
    assert next(task_iter) == "system"
    with pytest.raises(MemoryError):
        next(task_iter)
    assert pa.default_memory_pool().backend_name == default_backend


def test_handles_empty_input(spark):
    assert mine_collocations(documents(spark, [])).collect() == []
