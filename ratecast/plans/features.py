"""Jobs that turn profiles, tips and check-ins into model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.text import tokenize
from ratecast.operators import categories, checkins, profiles
from ratecast.operators.features import assemble_features
from ratecast.operators.sentiment import mean_sentiment, score_tips
from ratecast.plans.steps import build_feature_tables
from ratecast.sources.archive import parse_archived
from ratecast.sources.datasets import load
from ratecast.sources.feeds import BUSINESSES, GOOD
from ratecast.sources.tables import Table
from ratecast.workspace import materialize, output_path


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average stars from each user's latest profile."""
    return profiles.user_features(load(spark, data_dir, "user_profiles"))


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stars and review count from each business's latest profile."""
    return profiles.latest_profiles(
        load(spark, data_dir, "businesses"), "business_id", "stars", "review_count"
    )


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business, with a 0/1 flag for each of the seven amenities that the model uses."""
    return profiles.latest_profiles(
        load(spark, data_dir, "businesses"), "business_id", *profiles.attribute_flags()
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve model features for each business: stars, counts, location codes and flags."""
    return profiles.business_features(
        load(spark, data_dir, "businesses"),
        materialize(_build_category_dictionary(spark, data_dir)),
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an integer code for each distinct city and state, so that the model can split on them."""
    return Table(spark, output_path(spark, output)).replace(
        _build_category_dictionary(spark, data_dir)
    )


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the city and state of incoming businesses with the existing dictionary; unseen values map to -1."""
    incoming_df = parse_archived(spark, data_dir, BUSINESSES).filter(
        F.col("status") == GOOD
    )
    encoded_df = categories.encode_locations(
        incoming_df, materialize(_build_category_dictionary(spark, data_dir))
    )
    return encoded_df.select("line_no", "business_id", "city_code", "state_code")


def tip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tip into tokens with 1-based positions, to inspect the input to sentiment scoring."""
    tokens_df = load(spark, data_dir, "tips").select(
        "line_no", F.posexplode(tokenize(F.col("text"))).alias("at", "token")
    )
    return tokens_df.select(
        "line_no", (F.col("at") + 1).alias("token_position"), "token"
    )


def tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tip as its positive word count minus its negative word count."""
    return score_tips(load(spark, data_dir, "tips")).select(
        "line_no", "business_id", "user_id", "n_tokens", "score"
    )


def item_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip sentiment per business."""
    return mean_sentiment(score_tips(load(spark, data_dir, "tips")), "business_id")


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip sentiment per user."""
    return mean_sentiment(score_tips(load(spark, data_dir, "tips")), "user_id")


def checkin_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode check-in counts into one row per input record and time slot."""
    return checkins.explode_checkin_slots(load(spark, data_dir, "checkins"))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum check-ins per business across all records and time slots."""
    return checkins.checkin_totals(load(spark, data_dir, "checkins"))


def training_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table: each valid rating with its 17 features, as columns and as a feature vector."""
    feature_tables = build_feature_tables(spark, data_dir)
    return _write_feature_table(
        feature_tables.labelled(load(spark, data_dir, "ratings")), output
    )


def candidate_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scoring table: each candidate with the same 17 features, as columns and as a feature vector."""
    feature_tables = build_feature_tables(spark, data_dir)
    return _write_feature_table(
        feature_tables.attach(load(spark, data_dir, "candidates")), output
    )


def _build_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.build_category_dictionary(load(spark, data_dir, "businesses"))


def _write_feature_table(rows: DataFrame, output: str | None) -> DataFrame:
    spark = rows.sparkSession
    return (
        Table(spark, output_path(spark, output))
        .replace(assemble_features(rows))
        .drop("features")
    )
