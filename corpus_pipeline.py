"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages
accept nulls in any column, texts of any length, duplicate rows and empty tables. They preserve
the input columns regardless of name; only the last stage adds a column.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratecast.llm.corpus import load
from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.jobs import fit_quality_mixture
from ratecast.llm.language import LanguageModel
from ratecast.llm.line_dedup import keep_first_lines
from ratecast.llm.minhash import drop_near_duplicates
from ratecast.workspace import materialize_last


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Unlabelled documents can still be kept. At least two labelled languages are needed to learn how an
    unknown language in the same script scores; with only one, just other scripts are filtered out.
    """
    return LanguageModel.keep_own_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Null and empty texts are kept; duplicate rows are removed.

    A document that loses all its words or more than 80% of its text is dropped entirely. It was a
    near-duplicate, and the next stage could not detect that from the remaining text.
    """
    return keep_first_lines(docs, min_share=0.2)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the earliest of each group.

    Null and empty texts never match and are kept. Duplicate rows are removed.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match each domain's target token share; ``copy`` numbers a document's copies.

    Documents without tokens are dropped. If no document is labelled, the rest are each kept once.
    """
    return fit_quality_mixture(docs, load(spark, sf_dir, "labels")).sample(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_last(spark, partial(stage, spark, docs, sf_dir))
    return docs
