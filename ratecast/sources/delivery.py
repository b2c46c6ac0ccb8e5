"""Read delivered files, quarantine malformed lines, and load valid rows into tables.

Any file path may also be a directory or glob pattern. Its files are treated as one input, ordered by name.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast import filesystem
from ratecast.skew import join_dimension
from ratecast.sources.datasets import SideTables
from ratecast.sources.feeds import FEEDS, GOOD, HEADER, Feed, is_bad_line
from ratecast.sources.tables import Table
from ratecast.workspace import run_concurrently, materialize


class BadLinesError(ValueError):
    """Raised when a file read in strict mode contains malformed lines."""


@dataclass(frozen=True)
class ParsedFile:
    """All lines of a file, parsed once and materialized in a scratch table."""

    feed: Feed
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str, feed: Feed) -> ParsedFile:
        """Parse the file at ``path``, retaining the raw text only for malformed lines."""
        lines_df = spark.read.text(path).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        parsed_df = feed.parse(
            lines_df, _read_first_line(spark, path) if feed.format == "csv" else None
        )
        return cls(
            feed,
            materialize(
                parsed_df.withColumn("line", F.when(is_bad_line(), F.col("line")))
            ),
        )

    def rows(self, line_numbers: bool = True) -> DataFrame:
        """Return valid lines as typed rows. If ``line_numbers`` is set, prepend ``line_no``, which requires a join."""
        if not line_numbers:
            return self.lines.filter(F.col("status") == GOOD).select(*self.feed.fields)
        return (
            self._numbered()
            .filter(F.col("status") == GOOD)
            .select("line_no", *self.feed.fields)
        )

    def bad_lines(self) -> DataFrame:
        """Return ``feed``, ``line_no``, ``reason`` and ``line`` for each malformed line."""
        return bad_lines(self._numbered(), self.feed)

    def counts(self) -> DataFrame:
        """Return one row with total, header, valid and malformed line counts, plus distinct valid ID counts."""
        is_valid = F.col("status") == GOOD

        def count_distinct_ids(key: str) -> Column:
            return (
                F.count_distinct(F.when(is_valid, F.col(key)))
                if key in self.feed.fields
                else F.lit(0).cast("long")
            )

        return self.lines.agg(
            F.lit(self.feed.name).alias("feed"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == HEADER).alias("n_headers"),
            F.count_if(is_valid).alias("n_stored"),
            F.count_if(is_bad_line()).alias("n_bad"),
            count_distinct_ids("user_id").alias("n_users"),
            count_distinct_ids("business_id").alias("n_businesses"),
        )

    def _numbered(self) -> DataFrame:
        """Add a 1-based ``line_no``. Row IDs are consecutive within a block, so only the blocks need sorting."""
        blocks_df = self.lines.groupBy("file", "block").agg(
            F.count("*").alias("n"), F.max("row_id").alias("last_id")
        )
        offset = F.sum("n").over(Window.orderBy("file", "block")) - F.col("last_id")
        joined_df = join_dimension(
            self.lines,
            blocks_df.select("file", "block", offset.alias("shift")),
            ["file", "block"],
        )
        return joined_df.withColumn("line_no", F.col("row_id") + F.col("shift"))


def bad_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Select the rows to quarantine from parsed, numbered lines."""
    reason = F.col("status").alias("reason")
    return parsed.filter(is_bad_line()).select(
        F.lit(feed.name).alias("feed"), "line_no", reason, "line"
    )


def resolve_feed_paths(
    delivery_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the path of each feed in a delivery. ``file_names`` overrides the default ``<feed>.<format>`` names."""
    return {
        name: f"{delivery_dir}/{(file_names or {}).get(name, feed.file_name)}"
        for name, feed in FEEDS.items()
    }


def read_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    quarantine: str,
    strict: bool = False,
    line_numbers: bool = True,
) -> DataFrame:
    """Read a file and return its valid lines as typed rows.

    Malformed lines are written to the table ``<quarantine>/<feed>``. In ``strict`` mode,
    :class:`BadLinesError` is then raised if there are any.
    """
    parsed_file = ParsedFile.read(spark, path, feed)
    quarantine_table = Table(spark, f"{quarantine}/{feed.name}")
    bad_lines_df = quarantine_table.replace(parsed_file.bad_lines())
    if strict and not bad_lines_df.isEmpty():
        first = bad_lines_df.orderBy("line_no").first()
        raise BadLinesError(
            f"{path}, line {first.line_no}: {first.reason}. All bad lines are in {quarantine_table.path}"
        )
    return parsed_file.rows(line_numbers)


def read_feeds(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    quarantine: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run :func:`read_feed` on several files concurrently. Paths and results are keyed by feed name."""
    tasks = [
        partial(read_feed, spark, path, FEEDS[name], quarantine, strict)
        for name, path in feed_paths.items()
    ]
    return dict(zip(feed_paths, run_concurrently(spark, *tasks)))


def build_side_tables(feed_dfs: Mapping[str, DataFrame]) -> SideTables:
    """Convert the four JSON feeds into the side tables used to build features."""
    checkins_df = feed_dfs["checkins"].withColumnRenamed("time", "time_slots")
    return SideTables(
        feed_dfs["businesses"], feed_dfs["users"], feed_dfs["tips"], checkins_df
    )


def validate(
    spark: SparkSession, feed_paths: Mapping[str, str], quarantine: str
) -> DataFrame:
    """Write all feeds' malformed lines and rejection reasons to one quarantine table and return them."""
    parsed_files = run_concurrently(
        spark,
        *(
            partial(ParsedFile.read, spark, path, FEEDS[name])
            for name, path in feed_paths.items()
        ),
    )
    return Table(spark, quarantine).replace(
        reduce(DataFrame.unionByName, (file.bad_lines() for file in parsed_files))
    )


def ingest(
    spark: SparkSession, feed_paths: Mapping[str, str], store_dir: str, delivery_id: str
) -> DataFrame:
    """Append a delivery to the tables ``<store_dir>/<feed>`` and return one row of counts per feed.

    Malformed lines are appended to ``<store_dir>/quarantine/<feed>``. Counts are written last, to
    ``<store_dir>/ledger/<feed>``. Every write is labelled with ``delivery_id``, so ingestion is
    idempotent: a retry performs only the writes that an interrupted run did not commit.
    """

    def ingest_feed(name: str) -> DataFrame:
        feed_table = Table(spark, f"{store_dir}/{name}")
        ledger = Table(spark, f"{store_dir}/ledger/{name}")
        if not ledger.has(delivery_id):
            parsed_file = ParsedFile.read(spark, feed_paths[name], FEEDS[name])
            for table, df in [
                (feed_table, parsed_file.rows()),
                (
                    Table(spark, f"{store_dir}/quarantine/{name}"),
                    parsed_file.bad_lines(),
                ),
                (ledger, parsed_file.counts()),
            ]:
                table.add(
                    df.withColumn("delivery_id", F.lit(delivery_id)), label=delivery_id
                )
        return ledger.read_part(delivery_id).drop("delivery_id")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(ingest_feed, name) for name in feed_paths)),
    )


def read_ingested(
    spark: SparkSession, store_dir: str, delivery_id: str
) -> dict[str, DataFrame]:
    """Return the typed rows of a delivery loaded by :func:`ingest`, keyed by feed name."""
    return {
        name: Table(spark, f"{store_dir}/{name}")
        .read_part(delivery_id)
        .drop("delivery_id")
        for name in FEEDS
    }


def _read_first_line(spark: SparkSession, path: str) -> str | None:
    first_rows = (
        spark.read.text(file).head() for file in filesystem.list_data_files(spark, path)
    )
    return next((row.value for row in first_rows if row is not None), None)
