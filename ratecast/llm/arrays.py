"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates a lambda's captures per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation (a cumulative sum by default).

    Each pass doubles the stride. Appending to an accumulator instead would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def runs(items: Column, is_run_start: Column) -> Column:
    """Split an array into subarrays, starting a new one wherever the parallel array ``is_run_start`` is true."""
    start_indices = F.array_compact(
        F.transform(is_run_start, lambda is_start, i: F.when(is_start | (i == 0), i))
    )

    def split_at(arr: Column, starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.slice(
                arr, start + 1, F.coalesce(F.get(starts, i + 1), F.size(arr)) - start
            ),
        )

    return let(
        items, lambda arr: let(start_indices, lambda starts: split_at(arr, starts))
    )


def group_overlapping_spans(spans: Column, start_field: str, end_field: str) -> Column:
    """Group overlapping or adjacent spans into subarrays. ``start_field`` must be the first struct field."""

    def group_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return runs(
            sorted_spans,
            F.transform(
                sorted_spans, lambda span, i: span[start_field] > F.get(max_ends, i - 1)
            ),
        )

    return let(
        F.sort_array(spans),
        lambda arr: let(
            prefix_scan(arr[end_field], F.greatest),
            lambda max_ends: group_spans(arr, max_ends),
        ),
    )


def word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. An array with fewer than ``n`` words yields a single shorter n-gram."""

    def build_ngrams(arr: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(arr) - n + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(arr, start, n))
        )

    return let(words, build_ngrams)


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
