"""Rating cleaning and aggregation, and the sparse user-business rating matrix."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.numeric import is_finite
from ratecast.skew import join_dimension, add_row_numbers
from ratecast.workspace import materialize, estimate_partitions

PAIR_COLUMNS = ["user_id", "business_id"]

# Users with more ratings than this are handled by methods that avoid quadratic cost in history length.
LONG_HISTORY_THRESHOLD = 2000

# Maximum number of entries per stored row of a rating list.
LIST_CHUNK_SIZE = 10_000

# Approximate limit on the ratings of one user or business collected into a single matrix row.
MATRIX_CHUNK = 100_000

# Number of hash buckets used to detect skewed ids without shuffling every id.
_NUM_BUCKETS = 1 << 15

_ENTRY_COLUMNS = ["business_key", "n_raters", "business_mean", "rating"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and business ids and a finite rating."""
    has_ids = F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    return ratings.filter(has_ids & is_finite(F.col("rating")))


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs, excluding those with a null id."""
    return (
        rows.select(*PAIR_COLUMNS)
        .filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )


def average_pair_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate user-business pairs by averaging their valid ratings."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.avg("rating").alias("rating"))
    )


def rating_means(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user or business, without deduplicating pairs."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(key)
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def user_summary(pairs: DataFrame) -> DataFrame:
    """Compute ``n_rated`` and ``user_mean`` per user. Expects one rating per pair."""
    return pairs.groupBy("user_id").agg(
        F.count("*").alias("n_rated"), F.avg("rating").alias("user_mean")
    )


def business_summary(pairs: DataFrame) -> DataFrame:
    """Compute ``n_raters`` and ``business_mean`` per business. Expects one rating per pair."""
    return pairs.groupBy("business_id").agg(
        F.count("*").alias("n_raters"), F.avg("rating").alias("business_mean")
    )


def collect_rating_lists(
    ratings: DataFrame, owner: str, member: str, chunk_size: int = LIST_CHUNK_SIZE
) -> DataFrame:
    """Group by ``owner`` and collect all ``(member, rating)`` entries into a sorted list.

    Long lists are split across rows of up to ``chunk_size`` entries, so no row or task has to
    hold an entire list. ``first_position`` is the list position of the row's first entry.
    """
    entries = add_row_numbers(
        filter_valid_ratings(ratings).select(owner, member, "rating"),
        owner,
        [member, "rating"],
    )
    first_position = F.col("position") - (F.col("position") - 1) % chunk_size
    return (
        entries.groupBy(
            owner,
            F.col("group_size").alias("list_size"),
            first_position.alias("first_position"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(member, "rating"))).alias("entries"))
        .sortWithinPartitions(owner, "first_position")
    )


def explode_rating_lists(lists: DataFrame, owner: str) -> DataFrame:
    """Explode :func:`collect_rating_lists` output into one row per entry, with a 1-based ``list_position``."""
    exploded = lists.select(
        owner,
        "list_size",
        "first_position",
        F.posexplode("entries").alias("offset", "entry"),
    )
    position = F.col("first_position") + F.col("offset")
    return exploded.select(
        owner, position.alias("list_position"), "entry.*", "list_size"
    )


@dataclass(frozen=True)
class RatingMatrix:
    """Sparse matrix for the neighbour methods, materialized once as rating lists per business and per user.

    ``user_key`` and ``business_key`` are numeric surrogate keys that replace the ids in large shuffles.
    They are only valid within this matrix. Business keys preserve id order, so they can break ties.
    """

    cells: DataFrame  # user_key, n_rated, business_key, n_raters, business_mean, rating
    users: DataFrame  # user_id, n_rated, user_mean, user_key
    businesses: DataFrame  # business_id, n_raters, business_mean, business_key
    lists: DataFrame  # user_key, n_rated, entries (array of cells), chunk (null if the history is not chunked)
    has_chunks: bool
    n_cells: int
    longest_history: int
    squared_histories: (
        float  # sum of n_rated squared: the row count of a naive self-join on user
    )
    long_history: int = LONG_HISTORY_THRESHOLD

    @property
    def has_long_histories(self) -> bool:
        """Whether any user has rated more than ``long_history`` businesses."""
        return self.longest_history > self.long_history

    @classmethod
    def from_ratings(
        cls, ratings: DataFrame, long_history: int = LONG_HISTORY_THRESHOLD
    ) -> RatingMatrix:
        """Build from raw ratings, dropping invalid rows and averaging duplicate pairs."""
        return cls._build(
            filter_valid_ratings(ratings).select(*PAIR_COLUMNS, "rating"), long_history
        )

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        long_history: int = LONG_HISTORY_THRESHOLD,
        businesses: DataFrame | None = None,
    ) -> RatingMatrix:
        """Build from valid ratings that already have one row per pair.

        If ``pairs`` covers a subset of users, pass the full dataset's :func:`business_summary` as ``businesses``.
        """
        return cls._build(
            materialize(pairs.select(*PAIR_COLUMNS, "rating")), long_history, businesses
        )

    @classmethod
    def _build(
        cls,
        ratings: DataFrame,
        long_history: int,
        business_stats: DataFrame | None = None,
    ) -> RatingMatrix:
        """Shuffle the ratings twice, by business and then by user, aggregating within partitions each time."""
        buckets = ratings.select(
            F.posexplode(F.array(*map(_hash_bucket, PAIR_COLUMNS))).alias(
                "side", "bucket"
            )
        )
        bucket_counts = materialize(buckets.groupBy("side", "bucket").count())
        is_user = F.col("side") == 0
        bucket_size = F.col("count")
        skew_flags = (
            F.bool_or(is_side & (bucket_size > MATRIX_CHUNK))
            for is_side in (is_user, ~is_user)
        )
        n_rows, has_user_skew, has_business_skew = bucket_counts.agg(
            F.sum(F.when(is_user, bucket_size)), *skew_flags
        ).first()
        n_partitions = estimate_partitions(ratings.sparkSession, n_rows or 0)

        if business_stats is None:
            group_keys = ["business_id", "chunk"]
            rows = _assign_chunks(
                ratings, bucket_counts.filter(~is_user), "business_id", "user_id"
            )
            pairs = rows.repartitionByRange(n_partitions, *group_keys).groupBy(
                *group_keys, "user_id"
            )
            pairs = pairs.agg(F.avg("rating").alias("rating"))
            businesses, rater_lists = _summarise_and_collect(
                pairs, "business", "n_raters", ["user_id", "rating"], has_business_skew
            )
            rows = rater_lists.select(
                "business_key", "n_raters", "business_mean", F.inline("entries")
            )
        else:
            sorted_stats = business_stats.orderBy("business_id")
            businesses = materialize(
                sorted_stats.withColumn("business_key", F.monotonically_increasing_id())
            )
            rows = join_dimension(ratings, businesses, "business_id")

        rows = _assign_chunks(
            rows, bucket_counts.filter(is_user), "user_id", "business_key"
        )
        rows = rows.repartition(n_partitions, "user_id", "chunk")
        users, lists = _summarise_and_collect(
            rows, "user", "n_rated", _ENTRY_COLUMNS, has_user_skew
        )
        history_stats = users.agg(
            F.sum("n_rated"), F.max("n_rated"), F.sum(F.pow("n_rated", 2))
        ).first()
        cells = lists.select("user_key", "n_rated", F.inline("entries"))
        return cls(
            cells,
            users,
            businesses,
            lists,
            bool(has_user_skew),
            *(stat or 0 for stat in history_stats),
            long_history,
        )

    def with_cells(self, cells: DataFrame) -> RatingMatrix:
        """Return a copy restricted to ``cells``, which must hold the full history of each user it includes."""
        entries = F.array(F.struct(*_ENTRY_COLUMNS)).alias("entries")
        lists = cells.select("user_key", "n_rated", F.lit(0).alias("chunk"), entries)
        return replace(self, cells=cells, lists=lists, has_chunks=True)

    def short_histories(self) -> DataFrame:
        """Return ``user_key`` and all ``entries``, sorted by business, for users with at most ``long_history`` ratings."""
        lists = self.lists.filter(F.col("n_rated") <= self.long_history)
        is_unchunked = F.col("chunk").isNull()
        unchunked = lists.filter(is_unchunked).select("user_key", "entries")
        if not self.has_chunks:
            return unchunked
        merged_entries = F.sort_array(F.flatten(F.collect_list("entries")))
        return unchunked.union(
            lists.filter(~is_unchunked).groupBy("user_key").agg(merged_entries)
        )

    def centred(self) -> tuple[DataFrame, float]:
        """Return the mean-centred ratings with both keys, and the global mean that was subtracted."""
        global_mean = self.cells.agg(F.avg("rating")).first()[0] or 0.0
        return (
            self.cells.select(
                "user_key",
                "business_key",
                (F.col("rating") - global_mean).alias("rating"),
            ),
            global_mean,
        )

    def with_ids(self, rows: DataFrame, *roles: str) -> DataFrame:
        """Add ``<role>_id`` for each ``<role>_key``; a role is ``user``, ``business`` or ``neighbour``."""
        for role in roles:
            side, summary = (
                ("user", self.users)
                if role == "user"
                else ("business", self.businesses)
            )
            id_lookup = summary.select(f"{side}_key", f"{side}_id").toDF(
                f"{role}_key", f"{role}_id"
            )
            rows = join_dimension(rows, id_lookup, f"{role}_key")
        return rows


def _hash_bucket(owner: str) -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(_NUM_BUCKETS))


def _assign_chunks(
    rows: DataFrame, bucket_counts: DataFrame, owner: str, member: str
) -> DataFrame:
    """Salt ``owner`` keys in skewed buckets with a ``chunk`` hashed from ``member``. Other keys get a null chunk."""
    chunk_counts = bucket_counts.select(
        "bucket", F.ceil(F.col("count") / MATRIX_CHUNK).alias("n_chunks")
    ).filter("n_chunks > 1")
    joined = rows.withColumn("bucket", _hash_bucket(owner)).join(
        F.broadcast(chunk_counts), "bucket", "left"
    )
    return joined.select(
        *rows.columns, F.pmod(F.xxhash64(member), "n_chunks").alias("chunk")
    )


def _summarise_and_collect(
    rows: DataFrame, side: str, size: str, entry_columns: list[str], has_chunks: bool
) -> tuple[DataFrame, DataFrame]:
    """Return a summary with a surrogate key per user or business, and the same columns with ``entries`` per chunk."""
    id_col, key_col = f"{side}_id", f"{side}_key"
    entries = F.sort_array(F.collect_list(F.struct(*entry_columns))).alias("entries")
    lists = rows.groupBy(id_col, "chunk").agg(
        F.count("*").alias(size), F.sum("rating").alias("total"), entries
    )
    lists = materialize(
        lists.sortWithinPartitions(id_col).withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    summary = lists.select(id_col, size, "total", key_col)
    if has_chunks:
        unchunked = lists.filter(F.col("chunk").isNull())
        chunked = lists.filter(F.col("chunk").isNotNull())
        totals = materialize(
            chunked.groupBy(id_col)
            .agg(F.sum(size), F.sum("total"), F.min(key_col))
            .toDF(*summary.columns)
        )
        summary = unchunked.select(*summary.columns).union(totals)
        lists = unchunked.unionByName(
            join_dimension(chunked.select(id_col, "chunk", "entries"), totals, id_col)
        )
    columns = [
        id_col,
        size,
        (F.col("total") / F.col(size)).alias(f"{side}_mean"),
        key_col,
    ]
    return summary.select(*columns), lists.select(*columns, "chunk", "entries")
