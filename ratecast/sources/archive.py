"""Read deliveries archived as raw lines in a dataset's ``csv_lines`` and ``json_lines`` tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.sources.datasets import load
from ratecast.sources.delivery import bad_lines, read_feed
from ratecast.sources.feeds import FEEDS, Feed
from ratecast.workspace import run_concurrently, materialize, scratch_path


def read_archived_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return the archived ``line_no`` and ``line`` columns for one feed."""
    lines_df = load(spark, data_dir, f"{feed.format}_lines")
    return lines_df.filter(F.col("feed") == feed.name).select("line_no", "line")


def parse_archived(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Parse one feed directly from the archive, preserving its line numbers."""
    lines_df = read_archived_lines(spark, data_dir, feed)
    header_row = lines_df.orderBy("line_no").first() if feed.format == "csv" else None
    return materialize(feed.parse(lines_df, header_row.line if header_row else None))


def read_archived_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines from all six feeds, with their rejection reasons."""
    parsed_dfs = run_concurrently(
        spark,
        *(partial(parse_archived, spark, data_dir, feed) for feed in FEEDS.values()),
    )
    return reduce(DataFrame.unionByName, map(bad_lines, parsed_dfs, FEEDS.values()))


def restore_delivery(
    spark: SparkSession, data_dir: str, feed_names: Iterable[str] = FEEDS
) -> str:
    """Restore archived feeds to their original format as sorted part files and return the delivery directory."""
    delivery_dir = scratch_path(spark, "delivery")

    def restore_feed(feed: Feed) -> None:
        read_archived_lines(spark, data_dir, feed).orderBy("line_no").select(
            "line"
        ).write.text(f"{delivery_dir}/{feed.file_name}")

    run_concurrently(
        spark, *(partial(restore_feed, FEEDS[name]) for name in feed_names)
    )
    return delivery_dir


def restore_and_read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    quarantine: str,
    strict: bool = False,
    line_numbers: bool = True,
) -> DataFrame:
    """Restore one feed from the archive and read it with :func:`read_feed`."""
    delivery_dir = restore_delivery(spark, data_dir, [feed.name])
    return read_feed(
        spark,
        f"{delivery_dir}/{feed.file_name}",
        feed,
        quarantine,
        strict,
        line_numbers,
    )
