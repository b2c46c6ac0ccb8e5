"""Dataset schemas and loaders. A dataset directory has one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = "user_id string, business_id string, rating double"
_RAW_LINES_SCHEMA = "line_no bigint, feed string, line string"

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "validation_ratings": _RATINGS_SCHEMA,
    "rating_updates": f"update_id bigint, {_RATINGS_SCHEMA}, rated_at timestamp_ntz",
    "candidates": "line_no bigint, user_id string, business_id string",
    "businesses": (
        "line_no bigint, business_id string, stars double, review_count bigint, is_open int, "
        "city string, state string, attributes map<string, string>, categories string"
    ),
    "user_profiles": "line_no bigint, user_id string, review_count bigint, average_stars double",
    "tips": "line_no bigint, business_id string, user_id string, text string, posted_at timestamp_ntz",
    "checkins": "business_id string, time_slots map<string, bigint>",
    "csv_lines": _RAW_LINES_SCHEMA,
    "json_lines": _RAW_LINES_SCHEMA,
}


class SideTables(NamedTuple):
    """The four source tables for the model's features."""

    businesses: DataFrame
    user_profiles: DataFrame
    tips: DataFrame
    checkins: DataFrame


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_side_tables(spark: SparkSession, data_dir: str) -> SideTables:
    """Read the business, user profile, tip and check-in tables of a dataset."""
    return SideTables(
        *(load(spark, data_dir, table_name) for table_name in SideTables._fields)
    )
