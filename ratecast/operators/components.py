"""Connected components of the bipartite user-business rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.graph import EDGE_COLUMNS, connected_components
from ratecast.operators.ratings import RatingMatrix
from ratecast.skew import join_dimension
from ratecast.workspace import materialize


def rating_components(matrix: RatingMatrix) -> DataFrame:
    """Return the component of each user and business, identified by its lowest ``business_id``, and its size.

    Each user node is first contracted into one of the businesses they rated, which leaves a
    business-only graph with at most one edge per rating.
    """
    user_nodes = materialize(
        matrix.cells.groupBy("user_key").agg(F.min("business_key").alias("node"))
    )
    edges = (
        join_dimension(matrix.cells, user_nodes, "user_key")
        .select("node", "business_key")
        .toDF(*EDGE_COLUMNS)
        .distinct()
    )
    roots = connected_components(materialize(edges))

    users = matrix.with_ids(user_nodes, "user").select(F.lit("user"), "user_id", "node")
    businesses = matrix.businesses.select(
        F.lit("business"), "business_id", "business_key"
    )
    members = users.union(businesses).toDF("side", "entity_id", "node")
    members = materialize(
        join_dimension(members, roots, "node").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = members.groupBy("root").agg(
        F.min("node").alias("business_key"),
        F.count_if(F.col("side") == "user").alias("n_users"),
        F.count_if(F.col("side") == "business").alias("n_businesses"),
    )
    components_with_ids = matrix.with_ids(components, "business").withColumnRenamed(
        "business_id", "component_id"
    )
    return join_dimension(members, components_with_ids, "root").select(
        "side", "entity_id", "component_id", "n_users", "n_businesses"
    )
