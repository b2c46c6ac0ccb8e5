"""User and business biases relative to the global mean rating (Koren, 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.ratings import RatingMatrix
from ratecast.skew import join_dimension
from ratecast.workspace import materialize

# Iterations within one query reuse the ratings shuffles, but a long query is slow to plan.
_SWEEPS_PER_QUERY = 3


def fit_rating_biases(
    matrix: RatingMatrix,
    sweeps: int = 10,
    business_shrinkage: float = 10.0,
    user_shrinkage: float = 15.0,
) -> DataFrame:
    """Return the fitted ``bias`` and ``n_pairs`` of each user and business, keyed by ``side`` and ``entity_id``.

    A rating is modelled as the global mean plus both biases. Each sweep of alternating least squares
    solves for all businesses, then all users. Shrinkage regularises a bias towards 0, as if the
    business or user had that many additional neutral ratings.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    centred, _ = matrix.centred()

    def solve_biases(df: DataFrame, key: str, shrinkage: float) -> DataFrame:
        bias = F.sum(F.col("rating") - F.col("bias")) / (F.count("*") + shrinkage)
        return df.groupBy(key).agg(F.count("*").alias("n_pairs"), bias.alias("bias"))

    def format_output(side: str, biases: DataFrame) -> DataFrame:
        entity_id = F.col(f"{side}_id").alias("entity_id")
        return matrix.with_ids(biases, side).select(
            F.lit(side).alias("side"), entity_id, "n_pairs", "bias"
        )

    with_user_bias = centred.withColumn("bias", F.lit(0.0))
    for remaining in reversed(range(sweeps)):
        business_biases = solve_biases(
            with_user_bias, "business_key", business_shrinkage
        )
        if remaining % _SWEEPS_PER_QUERY == 0:
            business_biases = materialize(business_biases)
        user_biases = solve_biases(
            join_dimension(centred, business_biases, "business_key"),
            "user_key",
            user_shrinkage,
        )
        with_user_bias = join_dimension(centred, user_biases, "user_key")
    return format_output("business", business_biases).unionByName(
        format_output("user", user_biases)
    )
