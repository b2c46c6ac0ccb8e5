"""Data quality reports for the input tables and the features built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.categories import LOCATION_FIELDS
from ratecast.operators.features import FEATURES, FeatureTables
from ratecast.operators.profiles import ATTRIBUTE_TRUE, latest_profiles
from ratecast.operators.ratings import PAIR_COLUMNS, filter_valid_ratings
from ratecast.operators.reports import complete
from ratecast.skew import join_dimension
from ratecast.workspace import materialize

# Quantitative features, excluding categorical codes and binary flags.
NUMERIC_FEATURES = (
    "user_review_count",
    "user_average_stars",
    "user_sentiment",
    "item_stars",
    "item_review_count",
    "item_sentiment",
    "checkins",
)

# Maps each lookup to a feature that is null when the lookup has no match.
_LOOKUPS = {
    "user_profile": "user_review_count",
    "user_sentiment": "user_sentiment",
    "business_profile": "item_stars",
    "item_sentiment": "item_sentiment",
    "checkins": "checkins",
}


def audit_tables(
    tables: Mapping[str, DataFrame], min_rating: float = 1.0, max_rating: float = 5.0
) -> DataFrame:
    """Count each table's null ids, duplicate keys, ids without a profile and out-of-range ratings.

    ``tables`` must include ``user_profiles`` and ``businesses``. Each table is pre-aggregated by
    id, then all are unioned so that they share the two profile joins.
    """

    def count_by_ids(name: str, df: DataFrame) -> DataFrame:
        id_columns = [key for key in PAIR_COLUMNS if key in df.columns]
        in_range = (
            F.col("rating").between(min_rating, max_rating)
            if "rating" in df.columns
            else F.lit(True)
        )
        id_counts = df.groupBy(*id_columns).agg(
            F.count("*").alias("n"), F.count_if(in_range).alias("n_on_scale")
        )
        has_null = reduce(
            lambda acc, key: acc | F.col(key).isNull(), id_columns, F.lit(False)
        )
        return id_counts.withColumns({"table_name": F.lit(name), "has_null": has_null})

    table_counts = [count_by_ids(name, df) for name, df in tables.items()]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_counts
    )
    for key, profile_table in [
        ("user_id", "user_profiles"),
        ("business_id", "businesses"),
    ]:
        # Keep null keys out of the join to avoid skew: a table without this id is null in every row.
        with_id = combined.filter(F.col(key).isNotNull())
        without_id = combined.filter(F.col(key).isNull())
        known_ids = (
            tables[profile_table]
            .select(key, F.lit(True).alias(f"known_{key}"))
            .distinct()
        )
        combined = join_dimension(with_id, known_ids, key).unionByName(
            without_id, allowMissingColumns=True
        )

    def sum_if(condition: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, value))

    def count_unmatched(key: str) -> Column:
        return sum_if(F.col(key).isNotNull() & F.col(f"known_{key}").isNull())

    metrics = {
        "n_rows": F.sum("n"),
        "n_null_id": sum_if(F.col("has_null")),
        "n_repeated": sum_if(~F.col("has_null"), F.col("n") - 1),
        "n_unknown_user": count_unmatched("user_id"),
        "n_unknown_business": count_unmatched("business_id"),
        "n_bad_rating": F.sum(F.col("n") - F.col("n_on_scale")),
    }
    summary = combined.groupBy("table_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return complete(summary, {"table_name": tables}, metrics)


def lookup_coverage(
    tables: FeatureTables, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the unmatched rows in each dataset of pairs for each of the five lookups."""

    def compute_coverage(dataset: str, pairs: DataFrame) -> DataFrame:
        null_counts = (
            F.count_if(F.col(feature).isNull()).alias(name)
            for name, feature in _LOOKUPS.items()
        )
        return tables.look_up(pairs).agg(
            F.lit(dataset).alias("dataset"), F.count("*").alias("n_rows"), *null_counts
        )

    wide = reduce(
        DataFrame.unionByName,
        (compute_coverage(name, pairs) for name, pairs in datasets.items()),
    )
    return wide.unpivot(
        ["dataset", "n_rows"], list(_LOOKUPS), "lookup", "n_missing"
    ).select(
        "dataset",
        "lookup",
        "n_rows",
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
    )


def feature_statistics(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each feature's training min, max, mean, stddev and rating correlation, and its ``candidates`` mean."""
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("rating") < F.max("rating")
    )
    correlation = F.try_divide(
        F.covar_pop("value", "rating"), F.stddev_pop("value") * F.stddev_pop("rating")
    )
    training_stats = (
        _unpivot_features(training, FEATURES, "rating")
        .groupBy("feature")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("training_mean"),
            F.stddev_pop("value").alias("training_stddev"),
            F.when(has_variance, correlation).alias("rating_correlation"),
        )
    )
    candidate_stats = (
        _unpivot_features(candidates, FEATURES)
        .groupBy("feature")
        .agg(F.avg("value").alias("candidate_mean"))
    )
    return complete(training_stats, {"feature": FEATURES}).join(
        candidate_stats, "feature", "left"
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute an ``estimate`` of each percentile of each feature using fixed-size, mergeable sketches."""
    approx_percentiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    quantiles = (
        _unpivot_features(df, features)
        .groupBy("feature")
        .agg(F.count("*").alias("n"), approx_percentiles.alias("estimates"))
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return quantiles.select("feature", "n", exploded).select(
        "feature", "percentile", "n", "estimate"
    )


def raters_by_place(
    ratings: DataFrame, businesses: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count ratings and approximate distinct raters per city, per state and overall.

    The ratings are scanned once to build a HyperLogLog sketch per city, and the rollup merges the sketches.
    """
    locations = latest_profiles(businesses, "business_id", *LOCATION_FIELDS).fillna(
        "", LOCATION_FIELDS
    )
    ratings_with_location = join_dimension(
        filter_valid_ratings(ratings), locations, "business_id", "inner"
    )
    city_sketches = ratings_with_location.groupBy("state", "city").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("user_id"), sketch_bits).alias("raters"),
    )
    rollup = city_sketches.rollup("state", "city").agg(
        F.sum("n").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
    )
    grain = (
        F.when(F.col("state").isNull(), "all")
        .when(F.col("city").isNull(), "state")
        .otherwise("city")
    )
    return rollup.select(grain.alias("grain"), "*").fillna("", LOCATION_FIELDS)


def attribute_effects(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the mean rating of businesses with and without each attribute."""
    true_attributes = F.map_keys(
        F.map_filter("attributes", lambda _, value: value == ATTRIBUTE_TRUE)
    ).alias("held")
    rating_totals = (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    profiles = latest_profiles(businesses, "business_id", true_attributes)
    profiles = materialize(
        profiles.join(rating_totals, "business_id", "left").fillna(0)
    )
    global_count, global_sum = profiles.agg(F.sum("n"), F.sum("total")).first()
    business_attributes = profiles.select(
        F.explode("held").alias("attribute"), "n", "total"
    )
    return business_attributes.groupBy("attribute").agg(
        F.count("*").alias("n_businesses"),
        F.sum("n").alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_with"),
        F.try_divide(
            (global_sum or 0.0) - F.sum("total"), (global_count or 0) - F.sum("n")
        ).alias("mean_without"),
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``features`` into ``(feature, value)`` rows, retaining ``id_columns``."""
    wide = df.select(*id_columns, *(F.col(name).cast("double") for name in features))
    return wide.unpivot(list(id_columns), list(features), "feature", "value")
