"""Test that star-graph linking within buckets yields the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from ratecast.llm import linking
from tests.llm.support import reference_connected_components
from tests.support import make_df


def cluster_nearby_numbers(spark, postings, radius):
    members = linking.filter_shared_buckets(
        make_df(spark, "bucket bigint, node bigint", postings)
    )
    details = members.selectExpr("node", "node AS sketch", "node AS content").distinct()
    groups = linking.find_linked_groups(
        members, details, lambda a, b: F.lit(True), lambda a, b: F.abs(a - b) <= radius
    )
    groups = groups.collect()
    assert len(groups) == len({row.node for row in groups})
    return reference_connected_components({node for _, node in postings}, groups)


def test_finds_edges_between_star_leaf_nodes(spark, monkeypatch):
    monkeypatch.setattr(linking, "CENTRE_GROWTH", 12)
    rng = random.Random(1)
    nodes = rng.sample(range(600), 150)
    buckets = [nodes[:100], *(rng.sample(nodes, 12) for _ in range(30))]
    edges = [
        (a, b)
        for members in buckets
        for a, b in combinations(members, 2)
        if abs(a - b) <= 3
    ]
    postings = [
        (bucket, node) for bucket, members in enumerate(buckets) for node in members
    ]
    expected = reference_connected_components({node for _, node in postings}, edges)
    assert cluster_nearby_numbers(spark, postings, 3) == expected


def test_large_group_with_outliers_needs_few_comparisons_per_member(spark, monkeypatch):
    pair_counts = []
    original_confirmed = linking._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(linking, "_confirmed", confirmed_spy)
    outliers = [10**6, 10**6 + 1, 10**7]
    components = cluster_nearby_numbers(
        spark, [(0, node) for node in [*range(3000), *outliers]], 3000
    )
    assert set(components.values()) == {0, 10**6, 10**7}
    assert sum(pair_counts) < 5 * 3000


def test_skips_root_lookup_for_members_of_resolved_buckets(spark, monkeypatch):
    lookup_counts = []
    original_follow = linking._follow

    def follow_spy(df, merges):
        lookup_counts.append(df.count())
        return original_follow(df, merges)

    monkeypatch.setattr(linking, "_follow", follow_spy)
    groups = make_df(
        spark, "node bigint, root bigint", [(node, node // 200) for node in range(400)]
    )
    postings = groups.withColumn("bucket", F.explode(F.lit(list(range(20)))))
    details = groups.selectExpr("node", "node AS sketch", "node AS content")
    actual = linking.extend_groups(
        groups, postings, details, lambda a, b: F.lit(True), lambda a, b: F.lit(True)
    )
    assert len({row.root for row in actual.collect()}) == 1
    assert sum(lookup_counts) < 2 * 400
