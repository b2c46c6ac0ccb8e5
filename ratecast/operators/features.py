"""The 17 model features for a user-business pair."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.categories import UNKNOWN_CODE, build_category_dictionary
from ratecast.operators.checkins import checkin_totals
from ratecast.operators.profiles import (
    BUSINESS_FEATURES,
    USER_FEATURES,
    business_features,
    user_features,
)
from ratecast.operators.ratings import PAIR_COLUMNS, filter_valid_ratings
from ratecast.operators.sentiment import mean_sentiment, score_tips
from ratecast.skew import join_dimension
from ratecast.sources.datasets import SideTables
from ratecast.workspace import run_concurrently, materialize

# Column order of the feature vector.
FEATURES = (
    *USER_FEATURES,
    "user_sentiment",
    *BUSINESS_FEATURES,
    "item_sentiment",
    "checkins",
)

FEATURES_BY_TABLE = {
    "user_profiles": USER_FEATURES,
    "businesses": BUSINESS_FEATURES,
    "tips": ("user_sentiment", "item_sentiment"),
    "checkins": ("checkins",),
}

# Default value of each feature when its lookup has no match.
FEATURE_DEFAULTS = {
    **dict.fromkeys(FEATURES, 0),
    "city_code": UNKNOWN_CODE,
    "state_code": UNKNOWN_CODE,
}


@dataclass(frozen=True)
class FeatureTables:
    """Features from the side tables, aggregated to one row per user and one per business.

    The five lookups are pre-joined, so a large table of pairs needs only two joins.
    A feature is null here if and only if its lookup has no match.
    """

    users: DataFrame
    businesses: DataFrame
    dictionary: DataFrame

    @classmethod
    def build(
        cls, side_tables: SideTables, dictionary: DataFrame | None = None
    ) -> FeatureTables:
        """Build the feature tables. Pass a trained model's ``dictionary`` to reuse its location codes."""
        spark = side_tables.businesses.sparkSession
        location_codes, scored_tips = run_concurrently(
            spark,
            lambda: (
                materialize(build_category_dictionary(side_tables.businesses))
                if dictionary is None
                else dictionary
            ),
            lambda: materialize(
                score_tips(side_tables.tips).select(*PAIR_COLUMNS, "score")
            ),
        )

        def aggregate_sentiment(key: str, feature: str) -> DataFrame:
            return mean_sentiment(scored_tips, key).select(
                key, F.col("sentiment").alias(feature)
            )

        users = user_features(side_tables.user_profiles).join(
            aggregate_sentiment("user_id", "user_sentiment"), "user_id", "full"
        )
        businesses = (
            business_features(side_tables.businesses, location_codes)
            .join(
                aggregate_sentiment("business_id", "item_sentiment"),
                "business_id",
                "full",
            )
            .join(
                checkin_totals(side_tables.checkins).drop("n_slots"),
                "business_id",
                "full",
            )
        )
        return cls(
            *run_concurrently(
                spark, lambda: materialize(users), lambda: materialize(businesses)
            ),
            location_codes,
        )

    def has_codes(self, dictionary: DataFrame) -> bool:
        """Return whether these tables use the same location codes as a model's ``dictionary``."""
        actual = self.dictionary
        expected = dictionary.select(*self.dictionary.columns)
        return actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty()

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Join the features to every row, leaving nulls where a lookup has no match."""
        joined = join_dimension(
            join_dimension(pairs, self.users, "user_id"), self.businesses, "business_id"
        )
        return joined.select(*pairs.columns, *FEATURES)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join the features to every row, filling in defaults where a lookup has no match."""
        return self.look_up(pairs).fillna(FEATURE_DEFAULTS)

    def labelled(self, ratings: DataFrame) -> DataFrame:
        """Return each valid rating with its features, without deduplicating."""
        return self.attach(filter_valid_ratings(ratings)).select(
            *PAIR_COLUMNS, *FEATURES, "rating"
        )


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the given columns, in order, into a ``features`` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
