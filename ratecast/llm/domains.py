"""A naive Bayes classifier that predicts per-document domain probabilities using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import doc_key, null_to_empty
from ratecast.workspace import materialize

MAX_EXAMPLES = 20_000
MAX_DOMAINS = 64

# Sentinel that the tokenizer never emits. It is added to every document to hold each domain's bias term.
_BIAS_TOKEN = ""
# Minimum chi-squared per degree of freedom to select a token as a feature (a p-value of about 1e-6).
_MIN_CHI_SQUARED = 24
# A token must also be this many times as frequent in some domain as outside it. Weaker features, such as
# a language's stop words, are highly correlated, and naive Bayes would treat them as independent evidence.
_MIN_LIFT = 4


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric runs and ASCII punctuation runs. Null text yields no tokens."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)),
        F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]++|\p{Punct}++"),
        0,
    )


def _extract_features(df: DataFrame, key_col: str) -> DataFrame:
    """Explode each text into one row per distinct ``token``, plus a bias token and a repetition feature."""
    tokenized = df.select(key_col, tokenize("text").alias("tokens"))
    deduped = tokenized.select(
        key_col,
        F.size("tokens").alias("n_tokens"),
        F.array_distinct("tokens").alias("tokens"),
    )
    repetition_bucket = F.floor(
        F.log2((F.col("n_tokens") + 1) / (F.size("tokens") + 1))
    )
    extra_tokens = F.array(
        F.lit(_BIAS_TOKEN),
        F.concat(
            F.lit("repetition "), F.least(repetition_bucket, F.lit(3)).cast("string")
        ),
    )
    return deduped.select(
        key_col, "n_tokens", F.explode(F.concat(extra_tokens, "tokens")).alias("token")
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Bernoulli naive Bayes. ``weights`` has one row per ``token``, with its ``log_odds`` in ``domains`` order."""

    domains: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> DomainClassifier:
        """Train on the documents listed in ``labels`` (``doc_id``, ``domain``).

        Samples at most ``max_examples`` labelled documents by a hash of their ids and selects every
        token strongly associated with a domain. Label rows containing nulls are dropped, and training
        examples are deduplicated on (``domain``, ``text``).
        """
        labels = (
            labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
        )
        sample_key = F.xxhash64("doc_id", "domain")
        sampled_labels = (
            labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_key)
            .limit(max_examples)
        )
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(labelled_docs.select("domain", "text").distinct())

        domain_sizes = dict(
            examples.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
        )
        if len(domain_sizes) > MAX_DOMAINS:
            raise ValueError(f"The labels name more than {MAX_DOMAINS} domains")
        if not domain_sizes:
            bias_cols = F.lit(_BIAS_TOKEN).alias("token"), F.array().cast(
                "array<double>"
            ).alias("log_odds")
            return cls((), docs.sparkSession.range(1).select(*bias_cols))
        return cls(
            tuple(domain_sizes), materialize(_fit_weights(examples, domain_sizes))
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc`` with ``n_rows``, ``n_tokens`` and ``posteriors`` in ``domains`` order.

        Texts are never truncated. A null or empty text has no tokens and is scored with all features
        absent. Spark broadcasts the weights only if their size is below the broadcast join threshold.
        """
        features = _extract_features(docs.select(doc_key(), "text"), "doc")
        n_rows = F.count_if(F.col("token") == _BIAS_TOKEN)
        scores = F.array(
            *(F.sum(F.col("log_odds")[d]) / n_rows for d in range(len(self.domains)))
        )
        scored = (
            features.join(self.weights, "token")
            .groupBy("doc", "n_tokens")
            .agg(n_rows.alias("n_rows"), scores.cast("array<double>").alias("scores"))
        )

        def softmax(score: Column) -> Column:
            return 1 / F.aggregate(
                "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - score)
            )

        return scored.select(
            "doc",
            "n_rows",
            "n_tokens",
            F.transform("scores", softmax).alias("posteriors"),
        )


def _fit_weights(examples: DataFrame, domain_sizes: dict[str, int]) -> DataFrame:
    n_examples = sum(domain_sizes.values())
    token_counts = (
        _extract_features(examples, "domain")
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.array(
                *(F.count_if(F.col("domain") == domain) for domain in domain_sizes)
            ).alias("counts"),
        )
    )
    overall_rate = F.col("n") / n_examples
    domain_counts = [
        (F.col("counts")[d], size) for d, size in enumerate(domain_sizes.values())
    ]
    squared_deviation = sum(
        F.pow(count - size * overall_rate, 2) / size for count, size in domain_counts
    )
    meets_min_lift = (
        count * (n_examples - size) >= _MIN_LIFT * (F.col("n") - count) * size
        for count, size in domain_counts
    )
    selected_features = materialize(
        token_counts.withColumn(
            "chi_squared",
            F.try_divide(squared_deviation, overall_rate * (1 - overall_rate)),
        )
        .filter(
            F.col("chi_squared") >= _MIN_CHI_SQUARED * max(len(domain_sizes) - 1, 1)
        )
        .filter(F.array_contains(F.array(*meets_min_lift), True))
    )

    # P(token | domain), smoothed towards the overall rate with a pseudocount of one example.
    likelihoods = [(count + overall_rate) / (size + 1) for count, size in domain_counts]
    token_weights = selected_features.select(
        "token", F.array(*(F.log(p / (1 - p)) for p in likelihoods)).alias("log_odds")
    )
    bias_terms = (
        F.log(F.lit(size / n_examples)) + F.coalesce(F.sum(F.log1p(-p)), F.lit(0.0))
        for p, size in zip(likelihoods, domain_sizes.values())
    )
    return token_weights.union(
        selected_features.agg(F.array(*bias_terms).alias("log_odds")).select(
            F.lit(_BIAS_TOKEN), "log_odds"
        )
    )
