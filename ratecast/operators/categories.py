"""Label encoding for cities and states. A dictionary has the columns ``field``, ``category``, ``code``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.skew import join_dimension, add_row_numbers

LOCATION_FIELDS = ["city", "state"]
UNKNOWN_CODE = -1


def build_category_dictionary(businesses: DataFrame) -> DataFrame:
    """Assign zero-based codes to each field's distinct values in bytewise order. Nulls become empty strings."""
    numbered = add_row_numbers(_distinct_categories(businesses), "field", ["category"])
    return numbered.select(
        "field", "category", (F.col("position") - 1).cast("int").alias("code")
    )


def index_new_categories(dictionary: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return entries for values missing from ``dictionary``, with codes continuing after each field's maximum."""
    new_categories = _distinct_categories(businesses).join(
        dictionary, ["field", "category"], "left_anti"
    )
    max_codes = dictionary.groupBy("field").agg(F.max("code").alias("highest"))
    numbered = join_dimension(
        add_row_numbers(new_categories, "field", ["category"]), max_codes, "field"
    )
    code = F.coalesce("highest", F.lit(-1)) + F.col("position")
    return numbered.select("field", "category", code.cast("int").alias("code"))


def encode_locations(businesses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``city`` and ``state`` with ``city_code`` and ``state_code``, using -1 for unknown values."""
    encoded = businesses.fillna("", LOCATION_FIELDS)
    for field in LOCATION_FIELDS:
        codes = (
            dictionary.filter(F.col("field") == field)
            .select("category", "code")
            .toDF(field, f"{field}_code")
        )
        encoded = join_dimension(encoded, codes, field).fillna(
            UNKNOWN_CODE, [f"{field}_code"]
        )
    return encoded.drop(*LOCATION_FIELDS)


def _distinct_categories(businesses: DataFrame) -> DataFrame:
    return (
        businesses.select(*LOCATION_FIELDS)
        .fillna("")
        .unpivot([], LOCATION_FIELDS, "field", "category")
        .distinct()
    )
