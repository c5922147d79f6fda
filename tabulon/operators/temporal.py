"""Joins by time: the record that was in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def with_intervals(versions: DataFrame, key: str, valid_from: str) -> DataFrame:
    """``versions`` with ``valid_to``, when the next version of the same key begins (null for the newest)."""
    following = Window.partitionBy(key).orderBy(valid_from)
    return versions.withColumn("valid_to", F.lead(valid_from).over(following))


def join_in_force(events: DataFrame, intervals: DataFrame, key: str, at: str,
                  columns: list[str], valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """``events`` with ``columns`` of the version of their ``key`` that was in force at time ``at``.

    A version is in force from ``valid_from`` on and no longer at ``valid_to``, so at most one fits
    and every event gives one row. Its columns are null if the event has no key or time, or came before the first version.

    This is an equality join with a condition on the times. Nothing is sorted by time, and an event
    only meets the versions of its own key. The versions are stored first: Spark then knows their
    size, and can either broadcast them or split a key that most events share.
    """
    held = stage(intervals.select(F.col(key).alias("_key"), F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"),
                                  F.struct(*columns).alias("_version")), "versions-in-force")
    fits = ((F.col(key) == F.col("_key")) & (F.col(at) >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    return events.join(held, fits, "left").select(*[events[c] for c in events.columns],
                                                 *[F.col(f"_version.{c}").alias(c) for c in columns])
