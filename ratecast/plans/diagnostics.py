"""Data quality and profiling jobs to run on the inputs and features before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import diagnostics, sentiment
from ratecast.operators.lexicon import learn_lexicon
from ratecast.operators.ratings import filter_valid_ratings
from ratecast.plans.steps import build_feature_tables
from ratecast.sources.datasets import SideTables, load


def audit_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, duplicate keys, missing profiles and invalid ratings in each input table."""
    table_names = ["ratings", "candidates", "validation_ratings", *SideTables._fields]
    return diagnostics.audit_tables(
        {name: load(spark, data_dir, name) for name in table_names}
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each of the five feature lookups falls back to its default, in training and in scoring."""
    datasets = {
        "training": filter_valid_ratings(load(spark, data_dir, "ratings")),
        "candidates": load(spark, data_dir, "candidates"),
    }
    return diagnostics.lookup_coverage(build_feature_tables(spark, data_dir), datasets)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, dispersion, correlation with the rating, and drift between training and scoring."""
    feature_tables = build_feature_tables(spark, data_dir)
    training = feature_tables.labelled(load(spark, data_dir, "ratings"))
    return diagnostics.feature_statistics(
        training, feature_tables.attach(load(spark, data_dir, "candidates"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric features over the training rows, to detect skew and outliers."""
    return diagnostics.feature_quantiles(
        build_feature_tables(spark, data_dir).labelled(load(spark, data_dir, "ratings"))
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per city, per state and overall, to show where ratings are sparse."""
    return diagnostics.raters_by_place(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "businesses")
    )


def attribute_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings with and without each business attribute, to identify useful binary features."""
    return diagnostics.attribute_effects(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "businesses")
    )


def tip_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens across all tips and label their polarity, to find gaps in lexicon coverage."""
    return sentiment.token_counts(load(spark, data_dir, "tips"))


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tip sentiment scores with the ratings for the same user-business pairs."""
    scored_tips = sentiment.score_tips(load(spark, data_dir, "tips"))
    return sentiment.rating_by_score(scored_tips, load(spark, data_dir, "ratings"))


def learn_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a weight for each frequent word from ratings, to replace the hand-written lexicon."""
    return learn_lexicon(
        load(spark, data_dir, "tips"), load(spark, data_dir, "ratings")
    )
