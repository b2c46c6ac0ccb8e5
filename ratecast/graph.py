"""Connected components of a graph represented as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.skew import join_dimension
from ratecast.workspace import materialize

EDGE_COLUMNS = ["node", "other"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``node``, ``other``) to its component's ``root``, ignoring self-loops.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration merges every node
    into the node with the lowest hash within two hops. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in O(log n) iterations. It needs only
    min aggregations and lookups, so a high-degree node's edges are never collected in a single task.
    """
    edges = edges.filter(F.col("node") != F.col("other"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_min_within_two_hops(edges, salt=len(mappings)))
        mappings.append(mapping)
        relabelled = join_dimension(
            join_dimension(edges, mapping, "node"),
            mapping.toDF("other", "other_root"),
            "other",
        )
        cross_edges = relabelled.filter(F.col("root") != F.col("other_root"))
        canonical_edges = cross_edges.select(
            F.least("root", "other_root"), F.greatest("root", "other_root")
        )
        edges = materialize(canonical_edges.toDF(*EDGE_COLUMNS).distinct())

    # Compose the mappings in reverse so that each join is only as large as that iteration's mapping.
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        resolved = join_dimension(mapping, roots.toDF("root", "final_root"), "root")
        roots = resolved.select("node", F.coalesce("final_root", "root").alias("root"))
    return roots


def _min_within_two_hops(edges: DataFrame, salt: int) -> DataFrame:
    def propagate_min_label(labelled_edges: DataFrame) -> DataFrame:
        endpoints = labelled_edges.select(
            F.explode(F.array(*EDGE_COLUMNS)).alias("node"), "root", "other_root"
        )
        candidates = endpoints.select(
            "node", F.explode(F.array("root", "other_root")).alias("root")
        )
        return candidates.groupBy("node").agg(
            F.min_by("root", F.xxhash64(F.lit(salt), "root")).alias("root")
        )

    one_hop = propagate_min_label(
        edges.withColumns({"root": F.col("node"), "other_root": F.col("other")})
    )
    return propagate_min_label(
        join_dimension(
            join_dimension(edges, one_hop, "node"),
            one_hop.toDF("other", "other_root"),
            "other",
        )
    )
