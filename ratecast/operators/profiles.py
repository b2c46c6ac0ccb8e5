"""User and business profiles, deduplicated by id by keeping the entire row with the highest ``line_no``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.categories import LOCATION_FIELDS, encode_locations
from ratecast.skew import latest_per_key

# Maps each feature name to its source business attribute.
ATTRIBUTE_FLAGS = {
    "bike_parking": "BikeParking",
    "accepts_cards": "BusinessAcceptsCreditCards",
    "good_for_kids": "GoodForKids",
    "has_tv": "HasTV",
    "delivery": "RestaurantsDelivery",
    "reservations": "RestaurantsReservations",
    "takeout": "RestaurantsTakeOut",
}

# The only attribute value treated as true; "true", "TRUE" and "1" do not match.
ATTRIBUTE_TRUE = "True"

USER_FEATURES = ("user_review_count", "user_average_stars")
BUSINESS_FEATURES = (
    "item_stars",
    "item_review_count",
    "is_open",
    "city_code",
    "state_code",
    *ATTRIBUTE_FLAGS,
)


def latest_profiles(profiles: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest record for each non-null id, projecting first to reduce shuffle size."""
    projected = profiles.filter(F.col(key).isNotNull()).select(key, "line_no", *columns)
    return latest_per_key(projected, key, F.col("line_no")).drop("line_no")


def attribute_flags(flags: Mapping[str, str] = ATTRIBUTE_FLAGS) -> list[Column]:
    """Build a 0/1 column for each flag from the nullable ``attributes`` map."""
    return [
        F.try_element_at("attributes", F.lit(attribute))
        .eqNullSafe(ATTRIBUTE_TRUE)
        .cast("int")
        .alias(name)
        for name, attribute in flags.items()
    ]


def in_category(category: str) -> Column:
    """Check whether the comma-separated ``categories`` column contains an exact match for ``category``."""
    return F.exists(F.split("categories", ","), lambda entry: F.trim(entry) == category)


def user_features(user_profiles: DataFrame) -> DataFrame:
    """Return the review count and average stars from each user's latest profile, filling nulls with 0."""
    latest = latest_profiles(user_profiles, "user_id", "review_count", "average_stars")
    return latest.toDF("user_id", *USER_FEATURES).fillna(0)


def business_features(businesses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each business's twelve features: stars, review count, open flag, location codes and attribute flags."""
    latest = latest_profiles(
        businesses,
        "business_id",
        F.col("stars").alias("item_stars"),
        F.col("review_count").alias("item_review_count"),
        "is_open",
        *LOCATION_FIELDS,
        *attribute_flags(),
    )
    return (
        encode_locations(latest, dictionary)
        .select("business_id", *BUSINESS_FEATURES)
        .fillna(0)
    )
