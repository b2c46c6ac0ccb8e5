"""Bucketed Parquet tables that support key lookups without a full scan."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast import filesystem
from ratecast.workspace import scratch_path, get_shuffle_partitions

# Rows are bucketed by a hash of their keys, because Spark prunes buckets only on a single column.
_KEY_HASH_COLUMN = "_key_hash"
_MIN_LISTED_KEYS = 256


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed and sorted by the hash of its ``keys``."""

    scan: DataFrame
    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def write(
        cls, rows: DataFrame, keys: Sequence[str], path: str | None = None
    ) -> BucketedTable:
        """Write ``rows`` to a new directory (a scratch path by default) with one bucket per shuffle partition."""
        spark = rows.sparkSession
        n_buckets = get_shuffle_partitions(spark)
        hashed_df = rows.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*keys)).repartition(
            n_buckets, _KEY_HASH_COLUMN
        )
        with _temp_table_name(spark) as name:
            writer = hashed_df.write.bucketBy(n_buckets, _KEY_HASH_COLUMN).sortBy(
                _KEY_HASH_COLUMN
            )
            writer.saveAsTable(
                name,
                format="parquet",
                path=filesystem.qualify_path(spark, path or scratch_path(spark)),
            )
            return cls(spark.table(name), keys, n_buckets)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        n_buckets: int,
    ) -> BucketedTable:
        """Open a directory created by :meth:`write` from rows with the given schema."""
        with _temp_table_name(spark) as name:
            location = (
                filesystem.qualify_path(spark, path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}, {_KEY_HASH_COLUMN} BIGINT) USING parquet "
                f"CLUSTERED BY ({_KEY_HASH_COLUMN}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return cls(spark.table(name), keys, n_buckets)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_df``, using null-safe equality.

        The stored side is never shuffled. Small key sets are pushed down as a filter so Spark can prune
        buckets and row groups. Pruning has little effect once there are more than twice as many keys as buckets.
        """
        cast_keys = (
            F.col(key).cast(self.scan.schema[key].dataType) for key in self.keys
        )
        lookup_df = lookup_df.select(*cast_keys).select(
            F.xxhash64(*self.keys), F.struct(*self.keys)
        )
        lookup_df = lookup_df.toDF("_wanted_hash", "_wanted").groupBy("_wanted_hash")
        lookup_df = lookup_df.agg(F.collect_set("_wanted").alias("_wanted"))

        limit = max(_MIN_LISTED_KEYS, 2 * self.n_buckets)
        hashes = [row[0] for row in lookup_df.select("_wanted_hash").take(limit + 1)]
        stored_df = (
            self.scan.filter(F.col(_KEY_HASH_COLUMN).isin(hashes))
            if len(hashes) <= limit
            else self.scan
        )
        join_condition = (
            F.col(_KEY_HASH_COLUMN) == F.col("_wanted_hash")
        ) & F.array_contains("_wanted", F.struct(*self.keys))
        return stored_df.join(lookup_df, join_condition, "left_semi").drop(
            _KEY_HASH_COLUMN
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark reads bucketing metadata only from its catalog, but a resolved scan retains it after the drop.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
