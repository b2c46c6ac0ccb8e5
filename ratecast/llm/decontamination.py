"""Detect benchmark contamination using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import array_sum, group_overlapping_spans, word_ngrams
from ratecast.llm.corpus import materialize_with_cleanup, pack_rows, unpack_rows
from ratecast.llm.phrase_index import PhraseIndex, tokenize_for_index
from ratecast.skew import join_dimension
from ratecast.workspace import materialize, scratch_path

WINDOW_WORDS = 10


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each ``item_id``'s distinct ``width``-word n-grams as ``phrase``. Shorter items are used in full."""
    phrases = benchmark.select(
        "item_id",
        F.explode(word_ngrams(tokenize_for_index("text"), width)).alias("phrase"),
    )
    return phrases.filter(F.col("phrase") != "").distinct()


def benchmark_overlap(
    index: PhraseIndex, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Compute each indexed row's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc``, ``n_words``, ``hit_spans`` (merged word offsets, end-exclusive), ``n_hit`` (the
    number of words they cover) and ``items`` (the sorted, distinct IDs of matched items). For ``slop``,
    see :meth:`PhraseIndex.search`.

    Null text on either side is treated as empty. Items with a null ID still match but are omitted from
    ``items``, and duplicate items are listed once. Duplicate documents get the same result.
    """
    ngrams = materialize(benchmark_windows(benchmark, width))
    matches = materialize(index.search(ngrams, slop))

    def merge_spans(group: Column) -> Column:
        return F.struct(
            group[0]["start"].alias("start"), F.array_max(group["end"]).alias("end")
        )

    spans = matches.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans = spans.withColumn(
        "spans",
        F.transform(
            group_overlapping_spans(F.col("spans"), "start", "end"), merge_spans
        ),
    )
    item_matches = join_dimension(
        matches.select("doc", "phrase").distinct(), ngrams, "phrase", "inner"
    )
    items = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )

    hit_spans = F.coalesce("spans", F.array())
    return join_dimension(index.documents(), spans.join(items, "doc"), "doc").select(
        "doc",
        "n_words",
        hit_spans.alias("hit_spans"),
        array_sum(
            F.transform(hit_spans, lambda span: span["end"] - span["start"])
        ).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Compute :func:`benchmark_overlap` for every row of ``docs`` using a temporary index.

    Extra columns in both tables are ignored. An empty benchmark matches nothing; empty ``docs`` produces no rows.
    """
    return materialize_with_cleanup(
        docs, _overlap_with_temp_index, benchmark, width, slop
    )


def _overlap_with_temp_index(
    docs: DataFrame, benchmark: DataFrame, width: int, slop: int
) -> DataFrame:
    index = PhraseIndex.build(docs, scratch_path(docs.sparkSession, "index"))
    return benchmark_overlap(index, benchmark, width, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` where :func:`find_contamination` finds a match, leaving the rest unchanged."""
    contaminated = (
        find_contamination(docs, benchmark, width, slop)
        .filter("n_hit > 0")
        .select("doc")
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs).join(materialize(contaminated), "doc", "left_anti")
    )
