"""Comparing the event table with what the feeds and the topic carry: later revisions, lost
types and events that were never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from temblor.functions.clocks import epoch_ms_to_timestamp
from temblor.operators import feed, messages
from temblor.operators.dedup import drop_stored
from temblor.schema import TABLE_COLUMNS

LOST_TYPE = "Feature"
"""What the older loader stored as the type of every event."""


def latest(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """One row per non-null id of two sets of event rows: its latest revision.

    That is the row with the greatest ``updated`` (nulls last). Among equals a stored row wins,
    then the smallest row by all columns in table order, nulls last. The choice is an aggregate
    that combines before the shuffle, so an id with many copies is no burden.
    """
    both = stored.select(*TABLE_COLUMNS, F.lit(0).alias("_origin")).union(
        sent.select(*TABLE_COLUMNS, F.lit(1)))
    values = [part for i, c in enumerate(TABLE_COLUMNS)
              for part in (F.col(c).isNull().alias(f"_null{i}"), F.col(c))]
    row = F.struct(F.col("updated").isNull().alias("_undated"),
                   (-F.unix_micros("updated")).alias("_age"), "_origin", *values)
    best = (both.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("_id")).agg(F.min(row).alias("_best")))
    return best.select(*[F.col("_best")[c].alias(c) for c in TABLE_COLUMNS])


def known_types(sent: DataFrame, documents: DataFrame) -> DataFrame:
    """The magnitude type and event type of each revision (id and ``updated``) that topic
    messages or accepted features of feed documents carry, the smallest where they differ."""
    columns = ["id", "updated", "magType", "type"]
    rows = messages.decoded(sent).select(*columns).union(
        feed.accepted_rows(documents).select(*columns))
    rows = rows.withColumn("updated", epoch_ms_to_timestamp("updated"))
    return (rows.where(F.col("id").isNotNull() & F.col("updated").isNotNull())
            .groupBy(F.col("id").alias("_id"), F.col("updated").alias("_updated"))
            .agg(F.min("magType").alias("_mag_type"),
                 F.min(F.when(F.col("type") != LOST_TYPE, F.col("type"))).alias("_type")))


def with_types(stored: DataFrame, types: DataFrame) -> DataFrame:
    """Every stored row, with ``magType`` and ``type`` filled in where both were lost and
    ``types`` knows the same revision. Only rows that can be mended are joined."""
    lost = (F.col("magType").isNull() & F.col("type").eqNullSafe(LOST_TYPE)
            & F.col("id").isNotNull() & F.col("updated").isNotNull())
    mended = stored.where(lost).join(
        types, (F.col("id") == F.col("_id")) & (F.col("updated") == F.col("_updated")), "left")
    mended = mended.withColumns({"magType": F.col("_mag_type"),
                                 "type": F.coalesce("_type", "type")})
    return stored.where(~lost).select(*TABLE_COLUMNS).union(mended.select(*TABLE_COLUMNS))


def missed_events(documents: DataFrame, sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids that accepted features or topic messages carry and the event table lacks, and where
    each was seen: in a window document, in a daily one, on the topic."""
    fetched = feed.accepted_rows(documents).where(F.col("feed").isin(feed.WINDOW, feed.DAILY))
    seen = fetched.select("id", (F.col("feed") == feed.WINDOW).alias("in_window"),
                          (F.col("feed") == feed.DAILY).alias("in_daily"),
                          F.lit(False).alias("on_topic")).union(
        messages.decoded(sent).select("id", F.lit(False), F.lit(False), F.lit(True)))
    flags = [F.max(c).alias(c) for c in ("in_window", "in_daily", "on_topic")]
    return drop_stored(seen.where(F.col("id").isNotNull()).groupBy("id").agg(*flags), stored)


def event_history(stored: DataFrame, sent: DataFrame, documents: DataFrame) -> DataFrame:
    """Every revision of every event that the table, the topic or the feeds hold: ``id, revision,
    valid_from, valid_to, mag, status, first_generated``.

    A revision is an id and ``updated``, and lasts until the next one. Where its copies differ, the
    smallest magnitude and status count, each by itself. Rows without id or ``updated`` have none.
    Copies are combined before the shuffle; the window only orders an id's distinct revisions.
    """
    columns = ["id", "updated", "generated", "mag", "status"]
    new = messages.decoded(sent).select(*columns).union(
        feed.accepted_rows(documents).select(*columns))
    new = new.withColumns({c: epoch_ms_to_timestamp(c) for c in ("updated", "generated")})
    mag = F.when(~F.isnan("mag"), F.col("mag"))
    versions = (stored.select(*columns).union(new)
                .where(F.col("id").isNotNull() & F.col("updated").isNotNull())
                .groupBy("id", F.col("updated").alias("valid_from"))
                .agg(F.coalesce(F.min(mag), F.min("mag")).alias("mag"),
                     F.min("status").alias("status"), F.min("generated").alias("first_generated")))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    return versions.select("id", F.row_number().over(in_order).alias("revision"), "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"),
                           "mag", "status", "first_generated")
