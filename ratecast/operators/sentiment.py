"""Lexicon-based tip sentiment. Scoring and the three mean aggregations support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.text import Lexicon, tokenize
from ratecast.operators.ratings import PAIR_COLUMNS, average_pair_ratings
from ratecast.skew import join_dimension


def score_tips(tips: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``n_tokens`` and ``score``, the positive word count minus the negative word count of ``text``."""
    tokenized = tips.withColumn("tokens", tokenize(F.col("text")))
    return tokenized.withColumns(
        {"n_tokens": F.size("tokens"), "score": lexicon.score(F.col("tokens"))}
    ).drop("tokens")


def mean_sentiment(scored_tips: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Compute ``n_tips`` and ``sentiment`` (mean score, including zeros) per non-null ``key``."""
    valid_tips = scored_tips.filter(F.col(key).isNotNull())
    return valid_tips.groupBy(*extra_keys, key).agg(
        F.count("*").alias("n_tips"), F.avg("score").alias("sentiment")
    )


def sentiment_by_side(scored_tips: DataFrame) -> DataFrame:
    """Compute :func:`mean_sentiment` for businesses and users in one pass, keyed by ``side`` and ``entity_id``."""
    entity_scores = scored_tips.select(
        "score", F.col("business_id").alias("business"), F.col("user_id").alias("user")
    )
    return mean_sentiment(
        entity_scores.unpivot("score", ["business", "user"], "side", "entity_id"),
        "entity_id",
        "side",
    )


def monthly_sentiment(scored_tips: DataFrame) -> DataFrame:
    """Compute tip count, negative tip count and mean score per business and calendar month of ``posted_at``."""
    month = F.trunc(F.col("posted_at").cast("date"), "month").alias("month_start")
    valid_tips = scored_tips.filter(
        F.col("business_id").isNotNull() & F.col("posted_at").isNotNull()
    )
    return valid_tips.groupBy("business_id", month).agg(
        F.count("*").alias("n_tips"),
        F.count_if(F.col("score") < 0).alias("n_negative"),
        F.avg("score").alias("sentiment"),
    )


def token_counts(tips: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Compute each token's total count (``n_occurrences``), document frequency (``n_tips``) and ``polarity``.

    Each tip emits both its full and its deduplicated token list, so both counts are simple sums
    and no tip id has to be shuffled.
    """
    tokenized = tips.select(tokenize(F.col("text")).alias("tokens"))
    token_lists = tokenized.select(
        F.posexplode(F.array("tokens", F.array_distinct("tokens"))).alias(
            "deduplicated", "list"
        )
    )
    tokens = token_lists.select("deduplicated", F.explode("list").alias("token"))
    counts = tokens.groupBy("token").agg(
        F.count_if(F.col("deduplicated") == 0).alias("n_occurrences"),
        F.count_if(F.col("deduplicated") == 1).alias("n_tips"),
    )
    return counts.withColumn("polarity", lexicon.polarity(F.col("token")))


def rating_by_score(scored_tips: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join tips to ratings on user and business, and compute the mean rating per tip score."""
    joined = join_dimension(
        scored_tips.select(*PAIR_COLUMNS, "score"),
        average_pair_ratings(ratings),
        PAIR_COLUMNS,
    )
    return joined.groupBy("score").agg(
        F.count("*").alias("n_tips"),
        F.count("rating").alias("n_matched"),
        F.avg("rating").alias("mean_rating"),
    )
