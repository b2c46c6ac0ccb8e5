"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains one Parquet file or directory, ``<table>.parquet``, per input table:
``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text),
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.collocations import mine_collocations
from ratecast.llm.corpus import doc_key, load
from ratecast.llm.decontamination import find_contamination
from ratecast.llm.domains import DomainClassifier
from ratecast.llm.language import LanguageModel
from ratecast.llm.line_dedup import remove_repeated_lines
from ratecast.llm.minhash import MinHashSettings, find_near_duplicates
from ratecast.llm.mixing import Mixture
from ratecast.llm.passage_dedup import remove_repeated_passages
from ratecast.llm.personal_data import PII_FORMATS, SECRET_KIND, find_personal_data
from ratecast.llm.quality import QualityClassifier
from ratecast.llm.warc_reader import read_archives
from ratecast.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from ratecast.llm.whitening import Whitening, is_finite_vector, quantise
from ratecast.workspace import materialize_last, output_path

# Target fraction of training tokens for each domain.
DOMAIN_WEIGHTS = {"clean": 0.95, "low_quality": 0.05, "toxic": 0.0}

# Minimum score to classify a document as high quality. Dropping a good one costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3

# Embeddings are floored to multiples of 1 / EMBEDDING_STEPS and whitened along EMBEDDING_COMPONENTS principal axes.
EMBEDDING_STEPS, EMBEDDING_COMPONENTS = 256, 4


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document and report the removed line numbers."""
    return remove_repeated_lines(load(spark, data_dir, "documents"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report their positions."""
    return remove_repeated_passages(load(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span count per validated PII format, a hash of those spans, and all spans as a string.

    ``n_spans`` counts all spans, ``n_secret`` the secrets, and ``n_learned`` those found by learned patterns.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(spans: Column, field: str, value: str | bool) -> Column:
        return F.size(F.filter(spans, lambda span: span[field] == value)).cast("bigint")

    validated_spans = F.filter(
        "spans", lambda span: ~span["is_learned"] & (span["kind"] != SECRET_KIND)
    )
    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(validated_spans, "kind", fmt.kind).alias(f"n_{fmt.kind}")
            for fmt in PII_FORMATS
        ),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        count_spans(F.col("spans"), "kind", SECRET_KIND).alias("n_secret"),
        count_spans(F.col("spans"), "is_learned", True).alias("n_learned"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of documents out of training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = LanguageModel.fit(
        docs.filter(~F.col("held_out") & F.col("doc_id").isNotNull())
    )
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates, using two-word shingles."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a hash of the matched items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives under ``output``, then read back, validate and return each page's record."""
    archive_dir = f"{output_path(spark, output)}/archives"
    write_archives(load(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        F.col("headers")[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def fit_quality_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates for ``docs`` to match ``DOMAIN_WEIGHTS``, learning domains from quality and toxicity labels."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    classifier = DomainClassifier.fit(
        docs, labels.select("doc_id", domain.alias("domain"))
    )
    return Mixture.fit(classifier.posteriors(docs), classifier.domains, DOMAIN_WEIGHTS)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, domain probabilities, sampling rate and number of sampled copies.

    ``target_gap``, constant across rows, is the largest deviation from a domain's target as a fraction of all tokens.
    """
    docs = load(spark, data_dir, "documents")
    mixture = fit_quality_mixture(docs, load(spark, data_dir, "labels"))
    posterior_by_domain = {
        domain: F.col("posteriors")[d] for d, domain in enumerate(mixture.domains)
    }
    posterior_cols = (
        posterior_by_domain.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    doc_rates = docs.select(doc_key(), "source").join(mixture.rates, "doc")
    target_gap = F.lit(
        max(map(abs, mixture.gaps().values())) / max(sum(mixture.targets.values()), 1)
    ).alias("target_gap")
    return doc_rates.select(
        "doc.doc_id",
        "source",
        F.col("n_tokens").cast("bigint"),
        *posterior_cols,
        "rate",
        "copies",
        target_gap,
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    return mine_collocations(load(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding 20% of documents out of training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    labels = load(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    classifier = QualityClassifier.fit(docs.filter(~F.col("held_out")), labels)
    return classifier.predict(docs, QUALITY_THRESHOLD).select(
        "doc_id", "held_out", "score", "predicted"
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finite embedding and principal component, with the whitened coordinate and fit statistics.

    The model is fitted on deduplicated quantised vectors so that duplicates don't bias the components.
    ``n`` is the distinct vector count, and ``deviation`` is a vector's squared distance from their mean, times ``n * n``.
    """
    embeddings = load(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = embeddings.select(
        "vec_id", quantise("embedding", EMBEDDING_STEPS).alias("embedding")
    )
    distinct_vectors = materialize_last(spark, vectors.select("embedding").distinct)
    model = Whitening.fit(distinct_vectors, EMBEDDING_COMPONENTS)
    whitened = model.transform(vectors).withColumn(
        "deviation", model.moments.deviation("embedding")
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("axis")]
        .alias("explained"),
        F.lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )
