"""Collocation mining: find phrases whose parts rarely occur separately."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.corpus import materialize_with_cleanup
from ratecast.llm.phrase_counts import TrieSettings, count_phrases
from ratecast.skew import join_dimension, top_k
from ratecast.workspace import configured, materialize

MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationSettings:
    """Thresholds for selecting collocations.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times in its language. It is
    dropped as a fragment if a longer candidate contains it and has at least ``fragment_percent`` of its count.
    The ``top`` highest-ranked candidates per language are returned.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000
    trie: TrieSettings = TrieSettings()


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase count and ``n`` is the language's total word count. Splitting a phrase in two gives the
    left and right counts ``l`` and ``r`` for :func:`cohesion`. The lowest-scoring split is used, with ties going
    to the earliest. Ranks start at 1 and are ordered by score descending, ``a`` descending, then phrase bytes.

    Counts are exact and cover full texts of any length, as tokenized by :func:`count_phrases`. Null text is
    treated as empty and null ``lang`` as ``und``. Duplicate rows are all counted, and other columns are ignored.
    Languages without candidates and empty inputs produce no rows.
    """
    # Enable window group limit pushdown so each task keeps only its local top-k before the shuffle, even with many ties.
    with configured(
        docs.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(max(settings.top, 1000))},
    ):
        return materialize_with_cleanup(docs, _rank_collocations, settings)


def cohesion(phrase_count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute ``(phrase_count / left_count) * (phrase_count / right_count)`` in millionths, rounded down.

    The arithmetic is exact for counts of up to 16 digits.
    """
    phrase_count, left_count, right_count = (
        c.cast("decimal(16, 0)") for c in (phrase_count, left_count, right_count)
    )
    return F.call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    )


def _rank_collocations(docs: DataFrame, settings: CollocationSettings) -> DataFrame:
    # Subphrases are at least as frequent as the candidate itself, so rare phrases can safely be pruned.
    counts = materialize(
        count_phrases(docs, settings.max_words, settings.min_count, settings.trie)
    )
    candidates = counts.withColumn("n_words", F.size(F.split("phrase", " "))).filter(
        F.col("n_words") > 1
    )
    scored = _find_weakest_splits(
        _drop_fragments(candidates, settings.fragment_percent), counts
    )
    top_candidates = _filter_top_scores(materialize(scored), settings.top)
    ranked = top_k(
        top_candidates,
        "lang",
        [F.desc("score"), F.desc("a"), "phrase"],
        settings.top,
        "rank",
    )
    word_totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    rank = F.col("rank").cast("bigint")
    return join_dimension(ranked, word_totals, "lang").select(
        "lang", rank, "phrase", "a", "l", "r", "n", "score"
    )


def _filter_top_scores(scored: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` phrases per language, with ties. A language has at most ``MAX_SCORE + 1`` distinct scores."""
    n_higher = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("score"))
    ) - F.col("count")
    top_scores = (
        scored.groupBy("lang", "score")
        .count()
        .withColumn("higher", n_higher)
        .filter(F.col("higher") < k)
    )
    thresholds = materialize(
        top_scores.groupBy("lang").agg(F.min("score").alias("floor"))
    )
    return join_dimension(scored, thresholds, "lang").filter(
        F.col("score") >= F.col("floor")
    )


def _prefix_or_suffix(n_words: Column) -> Column:
    """Return the first ``n_words`` words of the phrase, counting from the end if ``n_words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _drop_fragments(candidates: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop fragments of longer candidates. Checking one-word extensions suffices, as they are the most frequent."""
    subphrase = F.explode(
        F.array(
            _prefix_or_suffix(F.col("n_words") - 1),
            _prefix_or_suffix(1 - F.col("n_words")),
        )
    )
    subphrases = candidates.select("lang", subphrase.alias("phrase"), "count")
    enclosing_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("enclosing")
    )
    is_fragment = F.coalesce(
        100 * F.col("enclosing") >= fragment_percent * F.col("count"), F.lit(False)
    )
    return (
        candidates.join(enclosing_counts, ["lang", "phrase"], "left")
        .filter(~is_fragment)
        .drop("enclosing")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_position = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    parts = {
        "left": _prefix_or_suffix(F.col("cut")),
        "right": _prefix_or_suffix(F.col("cut") - F.col("n_words")),
    }
    splits = (
        candidates.withColumnRenamed("count", "a")
        .withColumn("cut", split_position)
        .withColumns(parts)
    )
    for part_col, count_col in (("left", "l"), ("right", "r")):
        splits = join_dimension(
            splits,
            counts.toDF("lang", part_col, count_col),
            ["lang", part_col],
            "inner",
        )
    weakest = F.min(
        F.struct(
            cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r"
        )
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest.alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )
