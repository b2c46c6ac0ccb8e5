"""PII detection by bootstrapped contextual extraction, using only DataFrame operations.

Seeds come from validated formats and strict rules for secrets. The words and punctuation around
identifiers are context patterns, which form a bipartite graph with those identifiers. Patterns and
identifiers are then scored alternately until convergence (Agichtein and Gravano, 2000): if
"call me on" mostly precedes phone numbers, other identifiers after it are labeled as phone numbers.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.arrays import let, prefix_scan, array_sum
from ratecast.llm.corpus import doc_key
from ratecast.skew import join_dimension
from ratecast.workspace import materialize, materialize_last


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


class PiiFormat(NamedTuple):
    """A kind of PII that a regex and a validator can detect without context."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep long runs from overflowing the stack or being rescanned
# from every character. They don't change what matches.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

SECRET_KIND = "secret"
PII_KINDS = (*(pii_format.kind for pii_format in PII_FORMATS), SECRET_KIND)

# Matches candidate identifiers: a compound word containing a digit or an at sign, or groups of digits.
# Neither branch can fail after a long scan and then be retried from the next character.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}._@/+-])(?:"
    r"(?=[\p{L}._/+-]*+[0-9@])(?=[0-9._@/+-]*+\p{L})[\p{L}\p{N}]++(?:[._@/+-][\p{L}\p{N}]++)*+"
    r"|[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++(?![\p{L}@_]))*+"
    r")"
)


def _is_secret(value: Column) -> Column:
    """Check whether an identifier contains a long, random-looking alphanumeric token.

    This heuristic misses many real keys. Those are left to the context patterns learned from the ones it finds.
    """

    def is_random(token: Column) -> Column:
        has_enough_distinct_chars = F.size(F.array_distinct(F.split(token, ""))) >= 15
        return has_enough_distinct_chars & (
            F.regexp_count(token, F.lit("[A-Za-z][0-9]")) >= 4
        )

    return F.exists(
        F.regexp_extract_all(value, F.lit("[A-Za-z0-9]{32,}+"), 0), is_random
    )


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting context patterns during bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind,
    divided by its total identifier count plus one; each unlabeled identifier counts as
    ``unknown_weight``. A trusted pattern needs at least ``min_confidence`` and ``min_support``
    distinct identifiers of that kind, so duplicate texts add no evidence. Identifiers must have at
    least ``min_length`` characters. Bootstrapping runs until convergence, and warns if the optional
    ``iterations`` limit stops it early.
    """

    iterations: int | None = None
    min_confidence: float = 0.7
    min_support: int = 5
    unknown_weight: float = 0.25
    min_length: int = 6


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row of ``docs``, with spans sorted by start, then ``PII_KINDS`` order.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence`` and
    ``is_learned``. Each format's leftmost non-overlapping matches get confidence 1 if they pass
    validation, as do clearly random keys, which have the kind ``secret``. An identifier discovered
    by a trusted pattern inherits that pattern's confidence and is tagged wherever it occurs,
    provided its shape (numeric, with letters, or with an at sign) matches a seed of that kind.

    Texts, identifiers and context words are never truncated. Null and empty texts have no
    spans, and duplicate rows get the same spans. Null ids are kept, other columns are ignored, and
    empty input yields empty output.
    """
    return materialize_last(docs.sparkSession, lambda: _detect_spans(docs, settings))


def _detect_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    # Every format needs a digit or an at sign, so one scan rules out most texts.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    extracted = let(
        candidate_text,
        lambda text: F.struct(
            _find_format_spans(text), _extract_mentions(text, settings)
        ),
    )
    scanned = materialize(
        docs.select(doc_key(), F.inline(F.array(extracted)).alias("spans", "mentions"))
    )

    mentions = scanned.select("doc", F.inline("mentions"))
    edges = materialize(
        mentions.select(
            F.explode_outer("patterns").alias("pattern"), "value"
        ).distinct()
    )
    # Seeds that match a format already have spans.
    new_labels = _bootstrap(edges, settings).filter(
        F.col("is_learned") | (F.col("kind") == SECRET_KIND)
    )
    span = _build_span(
        F.struct("start", "end"),
        F.col("kind"),
        F.col("confidence"),
        F.col("is_learned"),
    )
    new_spans = (
        join_dimension(mentions, new_labels, "value", "inner")
        .groupBy("doc")
        .agg(F.collect_set(span).alias("new"))
    )
    sorted_spans = F.sort_array(F.concat("spans", F.coalesce("new", F.array())))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return join_dimension(scanned.drop("mentions"), new_spans, "doc").select(
        "doc.doc_id", spans.alias("spans")
    )


def _build_span(
    offsets: Column, kind: Column, confidence: Column, is_learned: Column | bool
) -> Column:
    return F.struct(
        offsets["start"].alias("start"),
        F.array_position(F.lit(list(PII_KINDS)), kind).alias("rank"),
        offsets["end"].alias("end"),
        kind.alias("kind"),
        confidence.alias("confidence"),
        F.lit(is_learned).alias("is_learned"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each regex match's ``value``, ``start`` and ``end``, with the unmatched text ``before`` and ``after`` it."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        return F.transform(
            prefix_scan(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            ),
            build_match,
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        ),
    )


def _find_format_spans(text: Column) -> Column:
    def find_spans(pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            _find_matches(text, pii_format.pattern),
            lambda match: pii_format.is_valid(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: _build_span(
                match, F.lit(pii_format.kind), F.lit(1.0), is_learned=False
            ),
        )

    return F.concat(*map(find_spans, PII_FORMATS))


def _extract_mentions(text: Column, settings: BootstrapSettings) -> Column:
    """Extract candidate identifiers and their context ``patterns``.

    The patterns are the preceding word, the two preceding words, one word on each side, and the
    preceding word plus the punctuation before the identifier and the mark after it, as in ``key="_"``.
    """

    def extract_context(context: Column, group: int) -> Column:
        """Extract the leading non-letters (group 1), first word (2) or second word (3) of a context; null if empty."""
        return F.nullif(
            F.regexp_extract(context, r"^(\P{L}*+)(\p{L}*+)\P{L}*+(\p{L}*+)", group),
            F.lit(""),
        )

    def build_patterns(reversed_before: Column, after: Column) -> Column:
        separator, prev_word, second_prev_word = (
            F.reverse(extract_context(reversed_before, group)) for group in (1, 2, 3)
        )
        left_punct = F.nullif(F.regexp_replace(separator, r"[\s\p{N}]+", ""), F.lit(""))
        right_punct = F.regexp_extract(after, r"^[^\s\p{L}\p{N}]?", 0)
        unigram = F.concat(prev_word, F.lit(" _"))
        space = F.lit(" ")
        word_patterns = (
            unigram,
            F.concat(second_prev_word, space, unigram),
            F.concat(unigram, space, extract_context(after, 2)),
        )
        return F.array_compact(
            F.array(
                *map(
                    F.lower,
                    [
                        *word_patterns,
                        F.concat(prev_word, left_punct, F.lit("_"), right_punct),
                    ],
                )
            )
        )

    def build_mention(match: Column) -> Column:
        patterns = let(
            F.reverse(match["before"]),
            lambda reversed_before: build_patterns(reversed_before, match["after"]),
        )
        return match.dropFields("before", "after").withField("patterns", patterns)

    candidates = F.filter(
        _find_matches(text, _IDENTIFIER_PATTERN),
        lambda match: F.length(match["value"]) >= settings.min_length,
    )
    return F.transform(candidates, build_mention)


def _seed_kind(value: Column) -> Column:
    """Classify an identifier as ``secret``, or else as the first kind for which it contains a valid match."""
    conditions = (
        F.exists(
            F.regexp_extract_all(value, F.lit(pii_format.pattern), 0),
            pii_format.is_valid,
        )
        for pii_format in PII_FORMATS
    )
    kinds = [
        F.when(condition, pii_format.kind)
        for condition, pii_format in zip(conditions, PII_FORMATS)
    ]
    return F.coalesce(F.when(_is_secret(value), SECRET_KIND), *kinds)


def _identifier_shape(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "address")
        .when(value.rlike(r"\p{L}"), "letters")
        .otherwise("digits")
    )


def _bootstrap(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return ``value``, ``kind``, ``confidence`` and ``is_learned`` for all seed and learned identifiers.

    An identifier is never rescored after discovery, so the labeled set only grows and the loop terminates.
    """
    values = edges.select("value").distinct()
    values = materialize(
        values.withColumns(
            {
                "kind": _seed_kind(F.col("value")),
                "make": _identifier_shape(F.col("value")),
            }
        )
    )
    seeds = values.dropna(subset="kind")
    edges = edges.dropna()
    seed_shapes = seeds.select("kind", "make").distinct()

    labeled = seeds.select(
        "value",
        "kind",
        F.lit(1.0).alias("confidence"),
        F.lit(False).alias("is_learned"),
    )
    for iteration in count():
        unlabeled_edges = join_dimension(
            edges.withColumn("make", _identifier_shape(F.col("value"))),
            labeled,
            "value",
            "left_anti",
        )
        candidates = join_dimension(
            unlabeled_edges,
            _select_trusted_patterns(edges, labeled, settings),
            "pattern",
            "inner",
        )
        shape_matches = join_dimension(
            candidates, seed_shapes, ["kind", "make"], "left_semi"
        )
        best_labels = shape_matches.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = materialize(
            best_labels.select(
                "value", "best.kind", "best.confidence", F.lit(True).alias("is_learned")
            )
        )
        if discovered.isEmpty():
            break
        if iteration == settings.iterations:
            warnings.warn(
                f"Identifiers still turned up after {iteration} iterations",
                RuntimeWarning,
                stacklevel=2,
            )
            break
        labeled = labeled.union(discovered)
    return labeled


def _select_trusted_patterns(
    edges: DataFrame, labeled: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    pattern_stats = (
        join_dimension(edges, labeled, "value")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
    )
    weight = F.col("support") * F.when(
        F.col("kind").isNull(), settings.unknown_weight
    ).otherwise(1.0)
    # Round to remove floating-point differences caused by summation order.
    confidence = F.round(
        F.col("evidence") / (1 + F.sum(weight).over(Window.partitionBy("pattern"))), 9
    )
    return (
        pattern_stats.withColumn("confidence", confidence)
        .filter(
            (F.col("confidence") >= settings.min_confidence)
            & (F.col("support") >= settings.min_support)
        )
        .select("pattern", "kind", "confidence")
    )
