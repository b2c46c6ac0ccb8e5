"""Check-in counts. Both functions accept batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_checkin_slots(checkins: DataFrame) -> DataFrame:
    """Explode ``time_slots`` into one ``(business_id, slot, n)`` row per entry."""
    return checkins.select("business_id", F.explode("time_slots").alias("slot", "n"))


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Return ``n_slots`` and total ``checkins`` per business, ignoring null ids and null counts."""
    valid_slots = explode_checkin_slots(checkins).filter(
        F.col("business_id").isNotNull() & F.col("n").isNotNull()
    )
    return valid_slots.groupBy("business_id").agg(
        F.count("*").alias("n_slots"), F.sum("n").alias("checkins")
    )
