"""From hash buckets to connected groups of similar items, by stars instead of all pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.graph import EDGE_COLUMNS, connected_components
from ratecast.skew import join_dimension, tiled_join
from ratecast.workspace import materialize

PairPredicate = Callable[[Column, Column], Column]

# Each pass takes this many times the centres of the one before from every unsettled bucket.
CENTRE_GROWTH = 64

# A bucket of about this many members is too large for one task. One node in ``_CENSUS`` is counted to tell.
CROWD, _CENSUS = 4096, 256

# Once most copies are grouped, a bucket of up to this many members holds a few separate pairs, and no star.
_SMALL_BUCKET_SIZE = 16


def find_linkable_postings(
    postings: Callable[[Sequence[int]], DataFrame],
    tables: Sequence[int],
    passes: int,
    plausible: PairPredicate,
) -> DataFrame:
    """The ``bucket``, ``node`` and ``root`` of every posting that could still gain a link.

    ``postings(tables)`` has those columns and any others that ``plausible`` reads. A posting stays
    if its bucket has a plausible member with another root. That is a semi-join, which stops at the
    first partner and emits no pairs. Crowded buckets skip it and stay whole, for the stars to split.

    The tables are searched in ``passes`` turns, and only one turn's shuffle is on disk at a time.
    """
    counted = (
        postings(tables)
        .filter(F.pmod(F.xxhash64("node"), _CENSUS) == 0)
        .groupBy("bucket")
        .count()
    )
    crowded = materialize(
        counted.filter(F.col("count") * _CENSUS >= CROWD).select("bucket")
    )
    any_crowded = not crowded.isEmpty()
    kept = ["bucket", "node", "root"]

    def search(rows: DataFrame) -> DataFrame:
        sparse = (
            join_dimension(rows, crowded, "bucket", "left_anti")
            if any_crowded
            else rows
        )
        a, b = (
            F.struct(*(f"{side}.{name}" for name in rows.columns))
            for side in ("own", "others")
        )
        # Both sides read the same columns under the same names, which lets them share one shuffle.
        meet = (
            (a["bucket"] == b["bucket"])
            & plausible(a, b)
            & (a["root"] != b["root"])
            & (a["node"] != b["node"])
        )
        partnered = (
            sparse.alias("own")
            .join(sparse.hint("merge").alias("others"), meet, "left_semi")
            .select(*kept)
        )
        return (
            partnered.union(
                join_dimension(rows.select(*kept), crowded, "bucket", "left_semi")
            )
            if any_crowded
            else partnered
        )

    passes = min(max(passes, 1), len(tables))
    turns = (
        materialize(search(postings(tables[turn::passes]))) for turn in range(passes)
    )
    return reduce(lambda so_far, turn: so_far.union(turn), turns)


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """The ``postings`` (``bucket``, ``node``) that are not alone in their bucket, with one centre marked in each."""
    shared = (
        postings.groupBy("bucket")
        .agg(F.min("node").alias("centre"), F.count("*").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    members = join_dimension(postings, shared, "bucket", "inner").select(
        "bucket",
        "node",
        F.col("node").alias("root"),
        (F.col("node") == F.col("centre")).alias("is_centre"),
        F.lit(1).alias("n_centres"),
        "n_members",
    )
    return materialize(members)


def find_linked_groups(
    members: DataFrame,
    details: DataFrame,
    plausible: PairPredicate,
    similar: PairPredicate,
) -> DataFrame:
    """Map each linked ``node`` among the :func:`shared_buckets` to one ``root`` per connected group.

    ``details`` is a stored table with the ``sketch`` and ``content`` of those nodes. Two are linked
    if they share a bucket, their small sketches are ``plausible`` and their contents are ``similar``.

    The first pass compares each bucket's members with one centre, which settles a bucket of near
    copies of any size with one comparison per member. A star can miss a link between two of its
    tips, so a bucket is done only when all members that are left are in one group. Until then,
    used centres leave and new ones are drawn from outside its largest group. Members of one group
    are never compared again, and the result equals that of comparing all pairs.
    """
    groups = no_merges = members.select("node", "root").limit(0)
    centres = 1
    while not members.isEmpty():
        links = _find_star_links(members, details, plausible, similar)
        remaining = members.filter(~F.col("is_centre")).select("bucket", "node", "root")
        merges = no_merges
        if not links.isEmpty():
            merges = materialize(connected_components(links))
            groups = _merge_groups(groups, merges)
        centres *= CENTRE_GROWTH
        members = materialize(_next_stars(remaining, merges, centres))
    return groups


def find_initial_groups(
    postings: DataFrame,
    details: DataFrame,
    plausible: PairPredicate,
    similar: PairPredicate,
) -> DataFrame:
    """The groups after only the first pass of :func:`linked_groups`. :func:`extend_groups` can finish them."""
    return materialize(
        connected_components(
            _find_star_links(_initial_stars(postings), details, plausible, similar)
        )
    )


def extend_groups(
    groups: DataFrame,
    postings: DataFrame,
    details: DataFrame,
    plausible: PairPredicate,
    similar: PairPredicate,
) -> DataFrame:
    """Add to ``groups`` what :func:`linked_groups` finds among ``postings`` that carry their ``root`` in them."""
    return materialize(
        _merge_groups(
            groups,
            find_linked_groups(
                _initial_stars(postings, _SMALL_BUCKET_SIZE),
                details,
                plausible,
                similar,
            ),
        )
    )


def _initial_stars(postings: DataFrame, handful: int = 0) -> DataFrame:
    """The buckets that hold several groups. One member of each is a centre, or all if they are only a ``handful``."""
    mixed = (
        postings.groupBy("bucket")
        .agg(
            F.min("node").alias("centre"),
            F.count("*").alias("n_members"),
            F.min("root"),
            F.max("root"),
        )
        .filter(F.col("min(root)") != F.col("max(root)"))
    )
    is_centre = (F.col("node") == F.col("centre")) | (F.col("n_members") <= handful)
    star = (
        is_centre.alias("is_centre"),
        F.lit(max(handful, 1)).alias("n_centres"),
        "n_members",
    )
    return materialize(
        join_dimension(postings, mixed, "bucket", "inner").select(
            *postings.columns, *star
        )
    )


def _find_star_links(
    members: DataFrame,
    details: DataFrame,
    plausible: PairPredicate,
    similar: PairPredicate,
) -> DataFrame:
    pairs = _star_edges(
        join_dimension(members, details.drop("content"), "node", "inner"), plausible
    )
    return materialize(_confirmed(pairs, details.drop("sketch"), similar))


def _merge_groups(groups: DataFrame, merges: DataFrame) -> DataFrame:
    return _follow(groups, merges).unionByName(merges.join(groups, "node", "left_anti"))


def _next_stars(members: DataFrame, merges: DataFrame, centres: int) -> DataFrame:
    """The buckets that hold several groups after ``merges``, with about ``centres`` of their outsiders marked, or all.

    A large group of copies fills many buckets. Whether those are settled shows in the sizes of their
    groups, so only the members of the others have their roots looked up.
    """
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    unsettled = (
        _follow(sizes, merges)
        .groupBy("bucket", "root")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "root")).alias("largest"),
            F.sum("size").alias("n_members"),
        )
        .withColumn("n_outsiders", F.col("n_members") - F.col("largest.size"))
        .filter(F.col("n_outsiders") > 0)
    )
    drawn = F.pmod(F.xxhash64("node", F.lit(centres)), F.col("n_outsiders")) < centres
    return _follow(
        join_dimension(members, unsettled, "bucket", "inner"), merges
    ).select(
        *members.columns,
        ((F.col("root") != F.col("largest.root")) & drawn).alias("is_centre"),
        F.least("n_outsiders", F.lit(centres)).alias("n_centres"),
        "n_members",
    )


def _star_edges(members: DataFrame, plausible: PairPredicate) -> DataFrame:
    sized = members.withColumnsRenamed({"n_centres": "n_left", "n_members": "n_right"})
    tips = sized.drop("is_centre").withColumnsRenamed(
        {"node": "other", "root": "other_root", "sketch": "other_sketch"}
    )
    edges = tiled_join(sized.filter("is_centre"), tips, "bucket", "node", "other")
    edges = edges.filter(
        (F.col("root") != F.col("other_root"))
        & plausible(F.col("sketch"), F.col("other_sketch"))
    )
    return edges.select(
        F.least(*EDGE_COLUMNS).alias("node"),
        F.greatest(*EDGE_COLUMNS).alias("other"),
        F.least("root", "other_root").alias("root"),
        F.greatest("root", "other_root").alias("other_root"),
    ).distinct()


def _confirmed(
    pairs: DataFrame, contents: DataFrame, similar: PairPredicate
) -> DataFrame:
    """The edges between groups that the similar pairs make."""
    pairs = join_dimension(
        join_dimension(pairs, contents, "node", "inner"),
        contents.toDF("other", "other_content"),
        "other",
        "inner",
    )
    return (
        pairs.filter(similar(F.col("content"), F.col("other_content")))
        .select("root", "other_root")
        .toDF(*EDGE_COLUMNS)
    )


def _follow(rows: DataFrame, merges: DataFrame) -> DataFrame:
    moved = join_dimension(rows, merges.toDF("root", "merged_root"), "root")
    return moved.withColumn("root", F.coalesce("merged_root", "root")).drop(
        "merged_root"
    )
