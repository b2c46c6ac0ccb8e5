"""Jobs that process a delivery archived in a dataset as raw lines.

Each reader restores a feed to its source file and parses it. Malformed lines are quarantined in
``<output>/<feed>``; with ``strict``, any malformed line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.model import BoostingSettings
from ratecast.plans import files
from ratecast.sources import feeds
from ratecast.sources.archive import (
    read_archived_bad_lines,
    restore_and_read_feed,
    restore_delivery,
)
from ratecast.sources.delivery import resolve_feed_paths, ingest
from ratecast.sources.tables import Table
from ratecast.workspace import output_path


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the ratings CSV into typed rows, skipping all header lines and malformed lines."""
    return _read_archived_feed(spark, data_dir, feeds.RATINGS, output, strict)


def read_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the CSV of pairs to score, keeping duplicates and skipping all header lines and malformed lines."""
    return _read_archived_feed(spark, data_dir, feeds.CANDIDATES, output, strict)


def read_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the business profiles, exploding the free-form attributes map into one row per entry."""
    businesses = _read_archived_feed(spark, data_dir, feeds.BUSINESSES, output, strict)
    return businesses.select(
        "*", F.explode_outer("attributes").alias("attribute", "attribute_value")
    ).drop("attributes")


def read_users(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the user profiles into typed rows."""
    return _read_archived_feed(spark, data_dir, feeds.USERS, output, strict)


def read_tips(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the tips, decoding escape sequences but otherwise leaving the text unchanged."""
    return _read_archived_feed(spark, data_dir, feeds.TIPS, output, strict)


def read_checkins(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the check-ins, exploding each record into one row per time slot."""
    checkins = _read_archived_feed(spark, data_dir, feeds.CHECKINS, output, strict)
    return checkins.select("business_id", F.explode_outer("time").alias("slot", "n"))


def validate_input_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate a delivery's six files before a run, storing each malformed line with its rejection reason."""
    return Table(spark, output_path(spark, output)).replace(
        read_archived_bad_lines(spark, data_dir)
    )


def ingest_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Ingest the six files into typed tables so later runs can skip parsing, and reconcile the line counts.

    Ingestion is idempotent per ``delivery_id``, which defaults to the dataset directory.
    """
    feed_paths = resolve_feed_paths(restore_delivery(spark, data_dir))
    return ingest(
        spark,
        feed_paths,
        output_path(spark, output),
        delivery_id or data_dir.rstrip("/"),
    )


def predict_cf_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run neighbour-based collaborative filtering on the two CSV files and write predictions to ``output``."""
    feed_paths = resolve_feed_paths(
        restore_delivery(spark, data_dir, ["ratings", "candidates"])
    )
    output = output_path(spark, output)
    return files.predict_by_neighbours(
        spark, feed_paths["ratings"], feed_paths["candidates"], output, strict=strict
    )


def predict_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Run the full pipeline on the six input files and write predictions to ``output``."""
    delivery_dir = restore_delivery(spark, data_dir)
    candidates_path = resolve_feed_paths(delivery_dir)["candidates"]
    return files.predict(
        spark,
        delivery_dir,
        candidates_path,
        output_path(spark, output),
        strict=strict,
        boosting=boosting,
    )


def _read_archived_feed(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    output: str | None,
    strict: bool,
) -> DataFrame:
    return restore_and_read_feed(
        spark, data_dir, feed, output_path(spark, output), strict, line_numbers=False
    )
