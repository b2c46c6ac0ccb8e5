"""Test the training/validation/sparse split against a pure Python reference, using synthetic ratings."""

import random
from collections import Counter
from hashlib import md5
from itertools import product

import pytest

from ratecast.operators.splits import SplitSettings, split_ratings
from tests.support import make_df, collect_sorted_tuples, written_plans

DENSE_RATINGS = [
    (f"u{user}", f"b{business}", 1.0 + user * business % 5)
    for user, business in product(range(5), range(8))
]


def reference_split(rows, settings=SplitSettings()):
    core, previous_core = [row[:2] for row in rows], None
    while core != previous_core:
        user_counts, business_counts = (
            Counter(pair[index] for pair in core) for index in (0, 1)
        )
        previous_core, core = core, [
            (u, b)
            for u, b in core
            if min(user_counts[u], business_counts[b]) >= settings.min_pairs
        ]
    splits = dict.fromkeys(core, "training")
    for user in {user for user, _ in core}:
        user_pairs = sorted(
            (pair for pair in core if pair[0] == user),
            key=lambda p: md5(",".join(p).encode()).hexdigest(),
        )
        splits |= dict.fromkeys(
            user_pairs[: len(user_pairs) // settings.hold_out_every], "validation"
        )
    return sorted((*row, splits.get(row[:2], "sparse")) for row in rows)


def lines(csv_dir):
    """Return the distinct headers and sorted data lines from a CSV directory's part files."""
    parts = [part.read_text().splitlines() for part in csv_dir.glob("part-*")]
    return {part[0] for part in parts}, sorted(
        line for part in parts for line in part[1:]
    )


def test_split_handles_hot_keys_and_shared_ids_and_is_idempotent_on_k_core(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    settings = SplitSettings(min_pairs=4, hold_out_every=3)
    pairs = {(f"é{rng.randrange(150)}", f"é{rng.randrange(100)}") for _ in range(700)}
    pairs |= {pair for n in range(400) for pair in (("hot", f"é{n}"), (f"é{n}", "hot"))}
    rows = [(*pair, float(rng.randint(1, 5))) for pair in sorted(pairs)]
    expected = reference_split(rows, settings)
    assert {row[3] for row in expected} == {"training", "validation", "sparse"}
    assert (
        collect_sorted_tuples(split_ratings(make_df(spark, "ratings", rows), settings))
        == expected
    )

    core = [row for row in expected if row[3] != "sparse"]
    assert (
        collect_sorted_tuples(
            split_ratings(
                make_df(spark, "ratings", [row[:3] for row in reversed(core)]), settings
            )
        )
        == core
    )


def test_k_core_prunes_long_chain_in_few_iterations_and_keeps_cycle(spark):
    chain = [(f"c{n}", f"c{n + step}", 3.0) for n in range(200) for step in (0, 1)] + [
        ("u0", "c200", 3.0)
    ]
    cycle = [
        (f"r{n}", f"r{(n + step) % 30}", 3.0) for n in range(30) for step in (0, 1)
    ]
    rows = DENSE_RATINGS + chain + cycle
    settings = SplitSettings(min_pairs=2)
    with written_plans() as plans:
        actual = collect_sorted_tuples(
            split_ratings(make_df(spark, "ratings", rows), settings)
        )
    assert actual == reference_split(rows, settings)
    assert [row[:3] for row in actual if row[3] == "sparse"] == sorted(chain)
    assert len(plans) < 60


def test_duplicate_and_invalid_rows_do_not_count_towards_k_core(spark):
    sparse_rows = [("short", f"b{n}", 2.0) for n in range(4)]
    dirty_rows = [
        ("short", "b0", 5.0),
        ("short", "b5", float("nan")),
        ("short", "b6", None),
        ("short", None, 1.0),
    ]
    actual = collect_sorted_tuples(
        split_ratings(
            make_df(spark, "ratings", DENSE_RATINGS + sparse_rows + dirty_rows)
        )
    )
    assert actual == reference_split(
        [*DENSE_RATINGS, ("short", "b0", 3.5), *sparse_rows[1:]]
    )


@pytest.mark.parametrize("settings", [{"min_pairs": 0}, {"hold_out_every": 1}])
def test_rejects_invalid_split_settings(settings):
    with pytest.raises(ValueError):
        SplitSettings(**settings)
