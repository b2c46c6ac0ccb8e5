"""Schemas and line validation rules for the six feeds in a delivery.

Spark's CSV and JSON readers are too permissive to detect malformed lines: they coerce numbers to strings,
ignore trailing content after a JSON object, convert empty IDs to null and keep repeated headers. Lines
are therefore read as text and validated here, using only built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.numeric import is_finite
from ratecast.functions.text import trim_white_space

GOOD = "good"
HEADER = "header"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Feed:
    """A feed definition: its file format and the name and Spark type of each field to read."""

    name: str
    format: str
    fields: dict[str, str]

    @property
    def file_name(self) -> str:
        """The name of the feed's file, or directory of part files, within a delivery."""
        return f"{self.name}.{self.format}"

    def parse(self, lines_df: DataFrame, header: str | None = None) -> DataFrame:
        """Parse the ``line`` column into typed fields and add a validation ``status``.

        The status is ``good``, ``header`` for any exact match of a CSV file's ``header``, or a
        rejection reason: ``field_count``, ``bad_rating``, ``not_object`` or ``wrong_type``.
        """
        return (
            self._parse_csv(lines_df, header)
            if self.format == "csv"
            else self._parse_json(lines_df)
        )

    def _parse_csv(self, lines_df: DataFrame, header: str | None) -> DataFrame:
        """Trim each line and split it on every comma. Quotes are treated as literal characters."""
        status = F.when(F.col("line") == F.lit(header), HEADER)
        status = status.when(F.size("_cells") != len(self.fields), "field_count")
        field_cols = []
        for index, (name, dtype) in enumerate(self.fields.items()):
            value = F.get("_cells", index)
            if dtype == "double":
                value = F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast(dtype))
                status = status.when(value.isNull() | ~is_finite(value), f"bad_{name}")
            field_cols.append(value.alias(name))
        split_df = lines_df.withColumn(
            "_cells", F.split(trim_white_space(F.col("line")), ",")
        )
        return split_df.select(
            *lines_df.columns, *field_cols, status.otherwise(GOOD).alias("status")
        )

    def _parse_json(self, lines_df: DataFrame) -> DataFrame:
        """Parse JSON lines, reading string fields as variants so their original JSON type can be checked."""
        field_ddls = (
            f"`{name}` {'variant' if dtype == 'string' else dtype}"
            for name, dtype in self.fields.items()
        )
        options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_mistyped"}
        record = F.from_json(
            "line", ", ".join([*field_ddls, "_mistyped string"]), options
        )
        checks = [F.col("_record._mistyped").isNull()]
        field_cols = []
        for name, dtype in self.fields.items():
            value = F.col("_record")[name]
            if dtype == "string":
                checks.append(
                    value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
                )
                value = value.try_cast(dtype)
            elif dtype == "double":
                checks.append(value.isNull() | is_finite(value))
            elif dtype.startswith("map"):
                value = _deduplicate_map_keys(value)
            field_cols.append(value.alias(name))
        status = F.when(~_is_single_json_object(F.col("line")), "not_object").when(
            reduce(and_, checks), GOOD
        )
        parsed_df = lines_df.withColumn("_record", record)
        return parsed_df.select(
            *lines_df.columns,
            *field_cols,
            status.otherwise("wrong_type").alias("status"),
        )


def is_bad_line() -> Column:
    """Return a predicate matching parsed lines that should be quarantined."""
    return ~F.col("status").isin(GOOD, HEADER)


def _is_single_json_object(line: Column) -> Column:
    """Check that ``line`` is exactly one JSON object with no trailing content.

    The JSON parser stops after the first value. To make it consume the whole line, wrap the line in
    an array followed by a sentinel, which must be parsed as the second element. The sentinel is the
    line's own hash, so the line cannot spoof it.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_end_of_line":'), sentinel, F.lit("}]")
    )
    items = F.from_json(
        wrapped, "array<struct<_end_of_line: string>>", _STRICT_JSON_OPTIONS
    )
    is_sentinel = F.transform(
        items,
        lambda item: F.when(
            item.isNotNull(), item["_end_of_line"].eqNullSafe(sentinel)
        ),
    )
    return is_sentinel.eqNullSafe(F.lit([False, True]))


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each duplicate map key, matching how top-level JSON fields are parsed."""
    keys = F.map_keys(map_col)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(
        has_duplicates, F.map_from_entries(F.filter(F.map_entries(map_col), is_last))
    ).otherwise(map_col)


RATINGS = Feed(
    "ratings", "csv", {"user_id": "string", "business_id": "string", "rating": "double"}
)
CANDIDATES = Feed("candidates", "csv", {"user_id": "string", "business_id": "string"})
BUSINESSES = Feed(
    "businesses",
    "json",
    {
        "business_id": "string",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "int",
        "city": "string",
        "state": "string",
        "attributes": "map<string, string>",
    },
)
USERS = Feed(
    "users",
    "json",
    {"user_id": "string", "review_count": "bigint", "average_stars": "double"},
)
TIPS = Feed(
    "tips", "json", {"business_id": "string", "user_id": "string", "text": "string"}
)
CHECKINS = Feed(
    "checkins", "json", {"business_id": "string", "time": "map<string, bigint>"}
)

FEEDS = {
    feed.name: feed for feed in (RATINGS, CANDIDATES, BUSINESSES, USERS, TIPS, CHECKINS)
}
