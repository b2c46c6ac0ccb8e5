"""Versioned Parquet tables with atomic commits.

Data is always written to a new directory and becomes visible only when a numbered commit file references it.
Nothing is overwritten or deleted, so readers keep a consistent snapshot while the next version is written.
Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from ratecast import filesystem
from ratecast.skew import latest_per_key, join_dimension
from ratecast.sources.buckets import BucketedTable
from ratecast.workspace import materialize


class CommitLog:
    """A log of numbered JSON entries that track the active data directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        return filesystem.count_files(self.spark, f"{self.path}/_commits", "*.json")

    def entry(self, version: int | None = None) -> dict[str, Any]:
        """Return the entry for ``version`` (the latest by default), or an empty dict if the log is empty."""
        version = version or self.version()
        return (
            json.loads(filesystem.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def commit(self, entry: dict[str, Any], previous_entry: dict[str, Any]) -> None:
        """Commit ``entry`` as the version after ``previous_entry``. Fail if another writer committed that version."""
        version = previous_entry.get("version", 0) + 1
        temp_path = f"{self.path}/_commits/{uuid.uuid4().hex}.draft"
        filesystem.write_text(
            self.spark, temp_path, json.dumps({**entry, "version": version})
        )
        filesystem.rename(self.spark, temp_path, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


class Table:
    """A versioned table stored as a base directory plus one delta directory per subsequent write.

    With ``keys``, writes are merge-on-read upserts, so their cost is proportional to the rows
    changed. Every ``max_parts`` parts at the same compaction level are compacted into one. The base
    of a keyed table is excluded from compaction until the deltas reach half its size in bytes,
    which bounds write amplification. If ``bucketed`` is set, the base is bucketed by key to
    speed up :meth:`read_matching`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_parts: int = 32,
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_parts = max_parts
        self.bucketed = bucketed
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._log.version()

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self.version() > 0

    def source_version(self) -> int | None:
        """Return the last recorded version of the upstream table, if this is a derived table."""
        return self._log.entry().get("source_version")

    def has(self, label: str) -> bool:
        """Return whether the table contains a write with this label."""
        return any(
            part["label"] == label for part in self._log.entry().get("parts", [])
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        return self._resolve(self._entry(version))

    def read_part(self, label: str) -> DataFrame:
        """Read the rows added by the write with this label."""
        entry = self._entry()
        parts = [part for part in entry["parts"] if part["label"] == label]
        if not parts:
            raise FileNotFoundError(f"{label} has not been written to {self.path}")
        return self._scan(entry, parts)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``, including any older rows compacted with them."""
        entry = self._entry()
        old_parts = self._entry(version)["parts"]
        new_parts = [part for part in entry["parts"] if part not in old_parts]
        return (
            self._resolve({**entry, "parts": new_parts})
            if new_parts
            else self._resolve(entry).limit(0)
        )

    def read_matching(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the stored rows whose keys appear in ``df``. A bucketed base is pruned and never shuffled."""
        entry = self._entry(version)
        keys_df = df.select(*self.keys)
        base_part, *delta_parts = entry["parts"]
        if "n_buckets" in base_part:
            layout = (
                StructType.fromJson(entry["schema"]),
                self.keys,
                base_part["n_buckets"],
            )
            matched_df = BucketedTable.open(
                self.spark, self._folder(base_part), *layout
            ).matching(keys_df)
        else:
            matched_df = join_dimension(
                self._scan(entry, [base_part]), keys_df, self.keys, "left_semi"
            )
        return self._changed(matched_df, entry, delta_parts, keys_df)

    def replace(self, df: DataFrame, source_version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return a scan of the written data."""
        previous_entry = self._log.entry()
        entry = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "parts": [self._write(df, None, True)],
        }
        self._log.commit({**entry, "source_version": source_version}, previous_entry)
        return self._resolve(entry)

    def add(
        self, df: DataFrame, label: str | None = None, source_version: int | None = None
    ) -> None:
        """Append ``df``, or upsert it if the table has keys, in which case it must have one row per key.

        A write whose ``label`` is already in the table is skipped, which makes retries idempotent.
        Compaction keeps only the latest label. That is enough for a stream, which replays at most one batch.
        """
        if label is not None and self.has(label):
            return
        previous_entry = self._log.entry()
        parts = [
            *previous_entry.get("parts", []),
            self._write(df, label, is_first=not previous_entry),
        ]
        entry = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            **previous_entry,
            "parts": parts,
        }
        entry["source_version"] = source_version or previous_entry.get("source_version")
        self._log.commit({**entry, "parts": self._folded(entry, label)}, previous_entry)

    def merge(self, df: DataFrame, source_version: int | None = None) -> None:
        """Upsert only new or changed rows. Skip the write if there are none and no new ``source_version``."""
        df = materialize(df)
        row_struct = _comparable_row(df.schema)
        stored_df = self.read_matching(df).select(
            *self.keys, row_struct.alias("_stored")
        )
        joined_df = join_dimension(df, stored_df, self.keys)
        changed_df = materialize(
            joined_df.filter(~row_struct.eqNullSafe(F.col("_stored"))).drop("_stored")
        )
        if (
            source_version not in (None, self.source_version())
            or not changed_df.isEmpty()
        ):
            self.add(changed_df, source_version=source_version)

    def _folded(self, entry: dict[str, Any], label: str | None) -> list[dict[str, Any]]:
        base = entry["parts"][:1] if entry["keys"] else []
        parts = entry["parts"][len(base) :]
        # Compact only parts at the same level, so each row is rewritten a logarithmic number of times.
        level = 0
        while len(
            level_parts := [part for part in parts if part.get("folds", 0) == level]
        ) >= max(self.max_parts, 2):
            level += 1
            compacted_part = self._write(
                self._resolve({**entry, "parts": level_parts}), label
            )
            parts = [*parts[: -len(level_parts)], {**compacted_part, "folds": level}]
        if base and level and 2 * self._bytes(parts) >= self._bytes(base):
            return [
                self._write(
                    self._resolve({**entry, "parts": base + parts}),
                    label,
                    is_first=True,
                )
            ]
        return base + parts

    def _bytes(self, parts: list[dict[str, Any]]) -> int:
        return sum(filesystem.size(self.spark, self._folder(part)) for part in parts)

    def _folder(self, part: dict[str, Any]) -> str:
        return f"{self.path}/{part['folder']}"

    def _entry(self, version: int | None = None) -> dict[str, Any]:
        entry = self._log.entry(version)
        if not entry:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return entry

    def _write(
        self, df: DataFrame, label: str | None, is_first: bool = False
    ) -> dict[str, Any]:
        dir_name = f"rows-{uuid.uuid4().hex}"
        part = {"folder": dir_name, "label": label}
        path = f"{self.path}/{dir_name}"
        if is_first and self.bucketed:
            return {
                **part,
                "n_buckets": BucketedTable.write(df, self.keys, path).n_buckets,
            }
        df.write.parquet(path)
        return part

    def _scan(self, entry: dict[str, Any], parts: list[dict[str, Any]]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *map(self._folder, parts)
        )

    def _resolve(self, entry: dict[str, Any]) -> DataFrame:
        """Return the table snapshot described by a commit entry."""
        if not entry["keys"]:
            return self._scan(entry, entry["parts"])
        base_part, *delta_parts = entry["parts"]
        return self._changed(self._scan(entry, [base_part]), entry, delta_parts)

    def _changed(
        self,
        base_df: DataFrame,
        entry: dict[str, Any],
        parts: list[dict[str, Any]],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the upserts in ``parts`` to ``base_df``, optionally only for the keys in ``keys_df``."""
        if not parts:
            return base_df
        keys = entry["keys"]
        part_dfs = (
            self._scan(entry, [part]).withColumn("_part", F.lit(i))
            for i, part in enumerate(parts)
        )
        changes_df = reduce(DataFrame.unionByName, part_dfs)
        if keys_df is not None:
            changes_df = join_dimension(changes_df, keys_df, keys, "left_semi")
        unchanged_df = join_dimension(
            base_df, changes_df.select(*keys), keys, "left_anti"
        )
        latest_df = (
            latest_per_key(changes_df, keys, F.col("_part"))
            if len(parts) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.drop("_part"))


def _comparable_row(schema: StructType) -> Column:
    """Pack all columns into a struct for equality checks. Maps are not comparable, so they become entry arrays."""
    return F.struct(
        *(
            (
                F.map_entries(field.name)
                if isinstance(field.dataType, MapType)
                else field.name
            )
            for field in schema
        )
    )
