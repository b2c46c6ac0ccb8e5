"""Test MinHash near-duplicate components against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ratecast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    probe_orders,
    minhash_signature,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    reference_connected_components,
    make_random_words,
    make_random_text,
)
from tests.support import collect_sorted_tuples


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def make_test_texts(width):
    rng, texts = random.Random(7), []
    for seed in range(25):
        words = make_random_words(seed, rng.choice([6, 12, 40, 300]))
        for _ in range(4):
            texts.append(" ".join(words))
            words = [
                word + "x" if rng.random() < 0.1 / width else word for word in words
            ]
    # Add pairs exactly at and just below the Jaccard threshold, then a transitive chain with disjoint endpoints.
    for n_shingles, n_shared in ((5, 4), (100, 80), (101, 80)):
        words = make_random_words(f"edge {n_shingles}", n_shingles + width - 1)
        texts += [" ".join(words), " ".join(words[: n_shared + width - 1])]
    chain = make_random_words("chain", 220)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 120, 8)]
    return [
        *texts,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "a b",
        "a a a a a a a",
        "a a a a a a",
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_all_pairs_reference(spark, width):
    rows = list(enumerate(make_test_texts(width)))
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    pairs = combinations(shingles.items(), 2)
    roots = reference_connected_components(
        shingles,
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ],
    )
    actual = find_near_duplicates(
        documents(spark, rows), MinHashSettings(shingle_words=width)
    )
    assert collect_sorted_tuples(actual) == [
        (i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    orders = probe_orders(512)
    estimates = []
    for _ in range(50):
        hashes = rng.integers(0, 2**64, 4 * size, dtype=np.uint64)
        a = minhash_signature(np.sort(hashes[: 3 * size]), orders)
        b = minhash_signature(np.sort(hashes[size:]), orders)
        assert set(a) <= set(hashes[: 3 * size])
        estimates.append(np.mean(a == b))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.05
    )


def test_keeps_exactly_one_row_per_component_with_edge_case_rows(spark):
    text = make_random_text(1, 80)
    same_id_text = make_random_text(2, 80)
    long_text = make_random_text(3, 100_000)
    rows = [
        *[
            (None, text),
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (3, f"{same_id_text} one"),
            (3, f"{same_id_text} two"),
        ],
        *[
            (None, "alone"),
            (4, None),
            (5, ""),
            (6, ""),
            (7, long_text),
            (8, f"{make_random_text(4, 500)} {long_text}"),
        ],
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 3, 4, 5, 6, 7]
    assert [row.text for row in deduplicated if row.doc_id is None] == ["alone"]
    assert_clashing_columns_preserved(deduplicated)


def test_reports_all_null_id_and_duplicate_rows(spark):
    actual = find_near_duplicates(
        documents(spark, [(None, "a"), (1, "a"), (1, "a"), (None, "b")])
    )
    assert collect_sorted_tuples(actual) == [
        (None, 1, None, True),
        (None, 1, 1, False),
        (1, 1, 1, True),
        (1, 1, 1, True),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
