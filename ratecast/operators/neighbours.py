"""Item-based collaborative filtering.

A user's score for a target business is a weighted mean of that user's own ratings of the
businesses most similar to the target. Ids without any rating get a cold-start fallback instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.numeric import mean_gap_similarity
from ratecast.operators.history import (
    correlated_history,
    attach_neighbour_ids,
    shortlist,
)
from ratecast.operators.ratings import PAIR_COLUMNS, RatingMatrix
from ratecast.operators.similarity import symmetrise_pairs, compute_correlations
from ratecast.skew import join_dimension, top_k
from ratecast.workspace import materialize

# Values of the output ``branch`` column, which records the rule that produced a score.
BRANCHES = ("neighbours", "no_weight", "cold_user", "cold_item", "cold_both")

# Keys for grouping history rows by pair. Including the partition column avoids a shuffle.
PAIR_GROUP_KEYS = ["pair_key", "part"]


@dataclass(frozen=True)
class NeighbourSettings:
    """Parameters of the neighbour predictor."""

    k: int = 15  # maximum number of neighbours per score
    min_common: int = 3  # minimum common raters needed to correlate two businesses
    scale: float = 5.0  # gap between two means at which their similarity is 0
    cold_default: float = 3.75  # score when neither id has a rating
    no_weight_default: float = 3.5  # score when no neighbour has a non-zero weight

    def __post_init__(self) -> None:
        if self.k < 1 or self.min_common < 1 or self.scale <= 0:
            raise ValueError("k, min_common and scale must be positive")


def add_cold_start_fallback(
    candidates: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Join user and business rating statistics and add ``branch`` and a ``fallback`` score (null if ``warm``)."""
    joined = join_dimension(
        join_dimension(candidates, users, "user_id"), businesses, "business_id"
    )
    is_new_user = F.col("user_mean").isNull()
    is_new_business = F.col("business_mean").isNull()
    branch = (
        F.when(is_new_user & is_new_business, "cold_both")
        .when(is_new_business, "cold_item")
        .when(is_new_user, "cold_user")
        .otherwise("warm")
    )
    fallback_score = F.coalesce(
        "user_mean", "business_mean", F.lit(settings.cold_default)
    )
    return joined.withColumns(
        {
            "branch": branch,
            "fallback": F.when(is_new_user | is_new_business, fallback_score),
        }
    )


def index_pairs(
    matrix: RatingMatrix,
    candidates: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Deduplicate candidate pairs and add the :func:`add_cold_start_fallback` columns and a numeric ``pair_key``."""
    pairs = add_cold_start_fallback(
        candidates.select(*PAIR_COLUMNS).distinct(),
        matrix.users,
        matrix.businesses,
        settings,
    )
    return materialize(pairs.withColumn("pair_key", F.monotonically_increasing_id()))


def is_warm() -> Column:
    """Return a predicate for pairs whose user and business both have ratings."""
    return F.col("branch") == "warm"


def add_neighbour_weights(
    history: DataFrame, min_common: int | Column, scale: float
) -> DataFrame:
    """Set ``basis`` and ``weight`` on history rows that have been joined to their correlations.

    With at least ``min_common`` common raters, the weight is the Pearson correlation, and the neighbour
    is marked ``dropped`` if that is undefined. With fewer, it is based on the gap between the mean ratings.
    """
    is_sparse = F.coalesce("n_common", F.lit(0)) < min_common
    gap_similarity = mean_gap_similarity(
        F.col("business_mean"), F.col("neighbour_mean"), scale
    )
    basis = (
        F.when(is_sparse, "mean_gap")
        .when(F.col("weight").isNull(), "dropped")
        .otherwise("pearson")
    )
    return history.withColumns(
        {
            "basis": basis,
            "weight": F.when(is_sparse, gap_similarity).otherwise(F.col("weight")),
        }
    )


def top_k_neighbours(
    weighted: DataFrame, group_keys: str | list[str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by signed weight with ``neighbour_rank``, breaking ties by lower id."""
    ranked = top_k(
        weighted,
        group_keys,
        [F.desc_nulls_last("weight"), "neighbour_key"],
        k,
        "neighbour_rank",
    )
    return ranked.filter(F.col("weight").isNotNull())


def weighted_rating(weight: Column, rating: Column) -> Column:
    """Return the unclipped aggregate ``sum(weight * rating) / sum(|weight|)``, or null if the divisor is 0."""
    return F.try_divide(F.sum(weight * rating), F.sum(F.abs(weight)))


@dataclass(frozen=True)
class NeighbourPredictor:
    """Scores rows with a ``user_id`` and a ``business_id`` against a fixed rating matrix."""

    matrix: RatingMatrix
    settings: NeighbourSettings = NeighbourSettings()
    all_correlations: DataFrame | None = None

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: NeighbourSettings = NeighbourSettings()
    ) -> NeighbourPredictor:
        """Build a predictor from raw ratings. Correlations are computed on demand for the target businesses."""
        return cls(RatingMatrix.from_ratings(ratings), settings)

    def precomputed(self) -> NeighbourPredictor:
        """Return an equivalent predictor with all correlations materialized, for scoring many batches."""
        if self.all_correlations is not None:
            return self
        correlations = materialize(
            symmetrise_pairs(
                compute_correlations(self.matrix, self.settings.min_common)
            )
        )
        return NeighbourPredictor(self.matrix, self.settings, correlations)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``branch`` and ``cf_score`` to every row. Duplicate pairs are scored only once."""
        pairs = index_pairs(self.matrix, candidates, self.settings)
        warm_branch = F.when(F.col("weighted_rating").isNull(), "no_weight").otherwise(
            "neighbours"
        )
        branch = F.when(is_warm(), warm_branch).otherwise(F.col("branch"))
        return join_dimension(
            candidates,
            self._scored(pairs).select(
                *PAIR_COLUMNS, branch.alias("branch"), "cf_score"
            ),
            PAIR_COLUMNS,
        )

    def score_keys(self, pairs: DataFrame) -> DataFrame:
        """Compute ``cf_score`` for pairs identified by the matrix's ``user_key`` and ``business_key``."""
        key_columns = ["user_key", "business_key"]
        joined = join_dimension(
            pairs.select(*key_columns),
            self.matrix.users.select("user_key", "n_rated"),
            "user_key",
        )
        joined = join_dimension(
            joined, self.matrix.businesses.drop("business_id"), "business_key"
        )
        indexed = materialize(
            joined.withColumn("pair_key", F.monotonically_increasing_id())
        )
        return self._scored(
            indexed.withColumn("fallback", F.lit(None).cast("double"))
        ).select(*key_columns, "cf_score")

    def weights(self, candidates: DataFrame) -> DataFrame:
        """For each distinct warm pair, return every business the user rated and its similarity to the target."""
        warm_pairs = index_pairs(self.matrix, candidates, self.settings).filter(
            is_warm()
        )
        history = self._named(
            warm_pairs,
            partial(correlated_history, self.matrix),
            ["business_mean"],
            ["n_common", "weight"],
        )
        weighted = add_neighbour_weights(
            history, self.settings.min_common, self.settings.scale
        )
        return weighted.select(
            *PAIR_COLUMNS, "neighbour_id", "rating", "basis", "weight"
        )

    def explain(self, candidates: DataFrame) -> DataFrame:
        """Return the neighbours used to score each distinct warm pair, with their contributions."""
        warm_pairs = index_pairs(self.matrix, candidates, self.settings).filter(
            is_warm()
        )
        total_weight = F.sum(F.abs("weight")).over(Window.partitionBy(*PAIR_GROUP_KEYS))

        def get_neighbours_with_total(
            pairs: DataFrame, correlated: DataFrame
        ) -> DataFrame:
            return self._kept(pairs, correlated).withColumn("total", total_weight)

        top_neighbours = self._named(
            warm_pairs,
            get_neighbours_with_total,
            ["total"],
            ["neighbour_rank", "weight"],
        )
        contribution = F.try_divide(
            F.col("weight") * F.col("rating"), F.col("total")
        ).alias("contribution")
        return top_neighbours.select(
            *PAIR_COLUMNS,
            "neighbour_rank",
            "neighbour_id",
            "rating",
            "weight",
            contribution,
        )

    def contenders(
        self, warm_pairs: DataFrame, correlated: DataFrame | None = None
    ) -> DataFrame:
        """Return the top-``k`` candidate history rows of indexed warm pairs, ready for :func:`add_neighbour_weights`."""
        correlated = self._correlated(warm_pairs) if correlated is None else correlated
        expand_long = partial(
            shortlist,
            correlated=correlated,
            k=self.settings.k,
            scale=self.settings.scale,
        )
        return correlated_history(self.matrix, warm_pairs, correlated, expand_long)

    def _named(
        self,
        warm_pairs: DataFrame,
        expand: Callable[..., DataFrame],
        pair_columns: list[str],
        entry_columns: list[str],
    ) -> DataFrame:
        """Build history rows by applying ``expand`` to the pairs and their correlations, and add ``neighbour_id``."""
        correlated = self._correlated(warm_pairs)
        is_long = F.col("n_rated") > self.matrix.long_history
        short_histories = attach_neighbour_ids(
            self.matrix,
            expand(warm_pairs.filter(~is_long), correlated),
            [*PAIR_COLUMNS, *pair_columns],
            entry_columns,
        )
        if not self.matrix.has_long_histories:
            return short_histories
        long_histories = self.matrix.with_ids(
            expand(warm_pairs.filter(is_long), correlated), "neighbour"
        )
        return short_histories.union(long_histories.select(*short_histories.columns))

    def _correlated(self, warm_pairs: DataFrame) -> DataFrame:
        """Return the targets' correlations, or all if the targets cover most ratings and filtering would save little."""
        targets = warm_pairs.select("business_key", "n_raters").distinct()
        n_target_ratings = targets.agg(F.sum("n_raters")).first()[0] or 0
        targets = (
            targets.drop("n_raters")
            if 2 * n_target_ratings <= self.matrix.n_cells
            else None
        )
        correlated = self.all_correlations
        if correlated is None:
            correlated = symmetrise_pairs(
                materialize(
                    compute_correlations(self.matrix, self.settings.min_common, targets)
                )
            )
        return (
            correlated
            if targets is None
            else join_dimension(correlated, targets, "business_key", "left_semi")
        )

    def _kept(
        self, warm_pairs: DataFrame, correlated: DataFrame | None = None
    ) -> DataFrame:
        weighted = add_neighbour_weights(
            self.contenders(warm_pairs, correlated),
            self.settings.min_common,
            self.settings.scale,
        )
        return top_k_neighbours(weighted, PAIR_GROUP_KEYS, self.settings.k)

    def _scored(self, pairs: DataFrame) -> DataFrame:
        top_neighbours = self._kept(pairs.filter(F.col("fallback").isNull()))
        rating = weighted_rating(F.col("weight"), F.col("rating"))
        ratings = (
            top_neighbours.groupBy(*PAIR_GROUP_KEYS)
            .agg(rating.alias("weighted_rating"))
            .drop("part")
        )
        score = F.coalesce(
            "fallback", "weighted_rating", F.lit(self.settings.no_weight_default)
        )
        return pairs.join(ratings, "pair_key", "left").withColumn("cf_score", score)
