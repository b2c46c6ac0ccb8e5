"""Training/validation split of ratings, with k-core filtering to exclude sparse users and businesses."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.graph import EDGE_COLUMNS, connected_components
from ratecast.operators.ratings import PAIR_COLUMNS, average_pair_ratings
from ratecast.skew import join_dimension, add_row_numbers
from ratecast.workspace import materialize, materialize_last

TRAINING = "training"
VALIDATION = "validation"
SPARSE = "sparse"

# A connected-components search costs as much as several pruning rounds, and pruning usually converges before this many.
_ROUNDS_PER_CHAIN_SEARCH = 12


@dataclass(frozen=True)
class SplitSettings:
    """Users and businesses need at least ``min_pairs`` pairs; one in ``hold_out_every`` of a user's pairs is held out."""

    min_pairs: int = 5
    hold_out_every: int = 4

    def __post_init__(self) -> None:
        if self.min_pairs < 1 or self.hold_out_every < 2:
            raise ValueError(
                "min_pairs must be at least 1, and hold_out_every at least 2"
            )


def split_ratings(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return each pair with its mean ``rating`` and its ``split``: ``training``, ``validation`` or ``sparse``.

    Pairs outside the k-core (see :func:`mark_k_core`) are sparse. Each user's remaining pairs are
    ordered by the MD5 digest of ``user_id,business_id``, and the first ``n // hold_out_every`` are
    held out. Every user with a validation pair therefore has training pairs, and neither row order
    nor the sparse pairs affect the sample. Rows with a null id or without a finite rating are ignored.
    """
    pairs = materialize_last(
        ratings.sparkSession,
        lambda: mark_k_core(
            materialize(average_pair_ratings(ratings)), settings.min_pairs
        ),
    )
    core_pairs = pairs.filter("in_core").withColumn(
        "draw", F.unhex(F.md5(F.concat_ws(",", *PAIR_COLUMNS)))
    )
    is_held_out = F.col("position") * settings.hold_out_every <= F.col("group_size")
    core_splits = add_row_numbers(
        core_pairs, "user_id", ["draw", "business_id"]
    ).select(
        *PAIR_COLUMNS,
        "rating",
        F.when(is_held_out, VALIDATION).otherwise(TRAINING).alias("split"),
    )
    return core_splits.unionByName(
        pairs.filter(~F.col("in_core")).select(
            *PAIR_COLUMNS, "rating", F.lit(SPARSE).alias("split")
        )
    )


def mark_k_core(pairs: DataFrame, min_pairs: int) -> DataFrame:
    """Add ``in_core``, flagging the k-core: the largest subgraph in which every degree is at least ``min_pairs``.

    ``pairs`` must be distinct and materialized. Removing a node can push its neighbours below the
    threshold, so nodes are pruned iteratively until convergence. Each round rewrites only the degrees
    of the remaining nodes. The pairs are scanned for newly removed nodes, and are not shuffled once
    that set is small enough to broadcast.
    """
    user = _node_key("user_id")
    business = _node_key("business_id")
    directed_edges = (
        F.struct(src.alias("node"), dst.alias("other"))
        for src, dst in ((user, business), (business, user))
    )
    edges = pairs.select(F.inline(F.array(*directed_edges)))
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("n_pairs")))
    for iteration in count(1):
        removed_nodes = materialize(
            degrees.filter(F.col("n_pairs") < min_pairs).select("node")
        )
        if removed_nodes.isEmpty():
            break
        if iteration % _ROUNDS_PER_CHAIN_SEARCH == 0:
            removed_nodes = materialize(
                _propagate_removals(
                    removed_nodes, degrees.filter(F.col("n_pairs") <= min_pairs), edges
                )
            )
        degrees = materialize(_decrement_degrees(degrees, removed_nodes, edges))

    flagged = pairs
    for id_col in PAIR_COLUMNS:
        core_nodes = degrees.filter(F.col("node.side") == PAIR_COLUMNS.index(id_col))
        flagged = join_dimension(
            flagged,
            core_nodes.select(
                F.col("node.id").alias(id_col), F.lit(True).alias(f"_{id_col}_stands")
            ),
            id_col,
        )
    in_core = F.coalesce(
        F.col("_user_id_stands") & F.col("_business_id_stands"), F.lit(False)
    )
    return flagged.select(*pairs.columns, in_core.alias("in_core"))


def _node_key(id_col: str) -> Column:
    """Build a composite ``(side, id)`` node key, since a user and a business may share an id."""
    return F.struct(F.lit(PAIR_COLUMNS.index(id_col)), id_col).cast(
        "struct<side: tinyint, id: string>"
    )


def _decrement_degrees(
    degrees: DataFrame, removed_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Drop ``removed_nodes`` and subtract their edges from the ``n_pairs`` of the remaining nodes."""
    removed_edges = join_dimension(edges, removed_nodes, "node", "left_semi")
    decrements = removed_edges.groupBy(F.col("other").alias("node")).agg(
        F.count("*").alias("lost")
    )
    remaining_nodes = degrees.join(removed_nodes, "node", "left_anti").join(
        decrements, "node", "left"
    )
    return remaining_nodes.select(
        "node", (F.col("n_pairs") - F.coalesce("lost", F.lit(0))).alias("n_pairs")
    )


def _propagate_removals(
    removed_nodes: DataFrame, low_degree_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``removed_nodes`` and every node reachable from them within the subgraph of ``low_degree_nodes``.

    A node at the degree threshold leaves the core when any neighbour does. Connected components remove
    a whole chain in a logarithmic number of passes, whereas iterative pruning takes one round per edge.
    """
    subgraph_edges = edges.filter(F.col("node.side") < F.col("other.side"))
    for endpoint in EDGE_COLUMNS:
        subgraph_edges = join_dimension(
            subgraph_edges,
            low_degree_nodes.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    components = materialize(connected_components(materialize(subgraph_edges)))
    removed_roots = (
        components.join(removed_nodes, "node", "left_semi").select("root").distinct()
    )
    return (
        join_dimension(components, removed_roots, "root", "left_semi")
        .select("node")
        .union(removed_nodes)
        .distinct()
    )
