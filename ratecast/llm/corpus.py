"""Document keys, and helpers for joining per-document results back to the source rows.

Documents are rows with an integer ``doc_id`` and a ``text``. IDs may be null or duplicated, so
operators use the composite key ``doc``: the ID plus a hash of the text. Keys sort by ID, nulls
last, with ties broken by the hash; "earliest" always means first in this order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.skew import join_dimension, top_k
from ratecast.workspace import configured, materialize_last

DOC_KEY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a corpus directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def materialize_with_cleanup(
    docs: DataFrame, transform: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize ``transform(docs, *args)`` and delete its intermediate scratch tables.

    Per-document results are small relative to the corpus. When every partition is small enough, a shuffled
    hash join avoids sorting the large side. Text is sent to Python in Arrow batches of a few megabytes.
    """
    spark_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    with configured(docs.sparkSession, spark_conf):
        return materialize_last(docs.sparkSession, lambda: transform(docs, *args))


def doc_key() -> Column:
    """Build the composite key column ``doc``."""
    # Match the type that keys have when read from a table. Joining on a different type would add a second shuffle.
    return (
        F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
        .cast(DOC_KEY_TYPE)
        .alias("doc")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and its ``text`` as non-null UTF-8 bytes."""
    return docs.select(doc_key(), null_to_empty("text").cast("binary").alias("text"))


def join_text(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a DataFrame with one row per ``doc``."""
    return join_dimension(
        docs.select(doc_key(), "text"), keyed_df, "doc", "inner"
    ).dropDuplicates(["doc"])


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``doc`` key to avoid column name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def pack_unique_rows(docs: DataFrame) -> DataFrame:
    """Apply :func:`pack_rows` and deduplicate by key. The result does not depend on input row order."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return top_k(pack_rows(docs), "doc", [tiebreaker], 1, "choice").drop("choice")


def unpack_rows(
    packed: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack rows, adding or replacing ``columns``. Recompute ``n_chars``, if present, where ``text`` changes."""
    columns = dict(columns or {})
    if "text" in columns and "n_chars" in packed.schema["row"].dataType.names:
        n_chars_if_unchanged = F.when(
            columns["text"].eqNullSafe(F.col("row.text")), F.col("row.n_chars")
        )
        columns["n_chars"] = n_chars_if_unchanged.otherwise(F.length(columns["text"]))
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")
