"""Test quartile digests and fingerprint distance against pure-Python references."""

from collections import Counter
from itertools import combinations, product

from ratecast.llm import fingerprints
from ratecast.llm.fingerprints import (
    MAX_DISTANCE,
    count_triplets,
    fingerprint_distance,
    digest,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import documents, make_random_text
from tests.support import make_df


def bucket_codes(hex_digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(hex_digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(a, b):
    checksum, length, lower, median = (
        abs(x - y) for x, y in zip(bytes.fromhex(a[:8]), bytes.fromhex(b[:8]))
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(x - y)] for x, y in zip(bucket_codes(a), bucket_codes(b))
    )
    return (
        (checksum > 0)
        + 12 * min(length, 8)
        + 4 * min(lower, 8)
        + 4 * min(median, 8)
        + body_distance
    )


def test_counts_triplets_across_chunk_boundaries(monkeypatch):
    data = (make_random_text(1, 60) + " é😀").encode()
    padded, expected = data + bytes(4), Counter()
    for start, (salt, (i, j)) in product(
        range(len(data)), enumerate(combinations(range(1, 5), 2), start=1)
    ):
        hashed = (
            int.from_bytes([salt, padded[start], padded[start + i], padded[start + j]])
            * 0x9E3779B1
            % 2**32
        )
        expected[(hashed ^ hashed >> 15) * 0x9E3779B1 % 2**32 >> 24] += 1
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", 7)
    assert count_triplets(data).tolist() == [expected[bucket] for bucket in range(256)]


def test_encodes_each_bucket_by_quartile():
    data = make_random_text(2, 2000).encode()
    counts = count_triplets(data).tolist()
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    assert bucket_codes(digest(data)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_distance_matches_reference_and_is_bounded(spark):
    digests = [
        digest(make_random_text(seed, 3**seed - 1).encode()) for seed in range(8)
    ] + ["ff" * 68]
    pairs = make_df(
        spark, "a string, b string", [*product(digests, repeat=2), (digests[0], None)]
    )
    actual = pairs.select(
        "a", "b", fingerprint_distance("a", "b"), fingerprint_similarity("a", "b")
    ).collect()
    assert [tuple(row[2:]) for row in actual if row.b is None] == [(None, None)]
    actual = [row for row in actual if row.b]
    assert all(distance == reference_distance(a, b) for a, b, distance, _ in actual)
    assert all(
        0 <= similarity <= 1 and (similarity == 1) == (a == b)
        for a, b, _, similarity in actual
    )
    assert max(distance for _, _, distance, _ in actual) == MAX_DISTANCE


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = make_random_text(3, 600)[:4500]
    replacement = make_random_text(4, 600)
    rows = [
        (n, text, text[: 4500 - n] + replacement[:n]) for n in (0, 45, 450, 1500, 4500)
    ]
    pairs = make_df(spark, "n int, a string, b string", rows).withColumns(
        {"a": fingerprint("a"), "b": fingerprint("b")}
    )
    similarities = [
        row[0]
        for row in pairs.orderBy("n").select(fingerprint_similarity("a", "b")).collect()
    ]
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[1] > 0.9
    )


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(5, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "😀"),
        (4, long_text),
        (5, long_text[:-5000] + "z" * 5000),
    ]
    actual = documents(spark, rows).select("text", fingerprint("text")).collect()
    assert all(
        hex_digest == digest((text or "").encode()) and len(hex_digest) == 136
        for text, hex_digest in actual
    )
    assert len(actual) == 7 and len({hex_digest for _, hex_digest in actual}) == 5
    assert documents(spark, []).select(fingerprint("text")).collect() == []
