"""Decoded topic messages: typed rows, rejects, new rows and stale revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from temblor.functions.clocks import epoch_ms_to_timestamp
from temblor.functions.codec import decode_messages, to_table_form
from temblor.operators.dedup import asc_nulls_last, drop_stored, first_copy
from temblor.schema import FIELD_NAMES, TABLE_COLUMNS

NULL_VALUE = "null_value"
EMPTY = "empty"
MALFORMED = "malformed"
NULL_ID = "null_id"


def decoded(messages: DataFrame, compat: bool = False) -> DataFrame:
    """``msg_offset``, the 37 wire fields, ``raw`` and ``decodable`` of every message."""
    return decode_messages(messages.select("msg_offset", "value"), compat=compat)


def reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a decoded message cannot load, null when it can."""
    reason = (F.when(F.col("raw").isNull(), F.lit(NULL_VALUE))
              .when(F.length("raw") == 0, F.lit(EMPTY))
              .when(~F.col("decodable"), F.lit(MALFORMED))
              .when(F.col("id").isNull(), F.lit(NULL_ID)))
    return df.withColumn("reason", reason)


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot load, with reason and raw text; resent copies each listed."""
    return (reject_reason(decoded(messages)).where(F.col("reason").isNotNull())
            .select("msg_offset", "reason", "raw"))


def typed_rows(decoded_messages: DataFrame) -> DataFrame:
    """Table-form rows (38 columns, after ``msg_offset``) of the decodable messages.

    The clock columns in epoch milliseconds are kept as ``_generated_ms`` and
    ``_updated_ms`` for ordering copies.
    """
    rows = decoded_messages.where("decodable").select(
        "msg_offset", *FIELD_NAMES,
        F.col("generated").alias("_generated_ms"), F.col("updated").alias("_updated_ms"))
    return to_table_form(rows).select("msg_offset", *TABLE_COLUMNS, "_generated_ms",
                                      "_updated_ms")


def clocks(decoded_messages: DataFrame) -> DataFrame:
    """The three clocks of decodable messages as whole-second UTC timestamps."""
    return decoded_messages.where("decodable").select(
        "msg_offset", *[epoch_ms_to_timestamp(c).alias(c)
                        for c in ("generated", "time", "updated")])


def first_copy_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: earliest generated, then updated (ms, nulls last), then offset."""
    order = [*asc_nulls_last("_generated_ms"), *asc_nulls_last("_updated_ms"),
             F.col("msg_offset")]
    return first_copy(rows, "id", order)


def new_rows(messages: DataFrame, stored: DataFrame, n_incoming_ids: int | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """The rows a load appends: one per loadable id not stored, first copy by its rule.

    ``stored`` is the event table as it stands (only its ``id`` column is read). ``columns``
    narrows the rows to what the caller needs before copies are compared, so the
    aggregation carries only those columns.
    """
    rows = typed_rows(decoded(messages)).where(F.col("id").isNotNull())
    if columns is not None:
        keep = ["id", *[c for c in columns if c != "id"], "msg_offset", "_generated_ms",
                "_updated_ms"]
        rows = rows.select(*keep)
    return drop_stored(first_copy_per_id(rows), stored, "id", n_incoming_ids)


def new_events_anti_join(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """``msg_offset`` and ``id`` of every decoded message whose id is not stored.

    A null id never matches, so undecodable and id-less messages are kept; copies are kept.
    """
    incoming = decoded(messages).select("msg_offset", "id")
    return drop_stored(incoming, stored, "id")


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids (byte order), numbered, with time and title."""
    top = rows.select("id", "time", "title").orderBy("id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("pos"),
                      "id", "time", "title")


def stale_revisions(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored ids whose newest revision on the topic is newer than every stored version."""
    stored_latest = (stored.where(F.col("id").isNotNull() & F.col("updated").isNotNull())
                     .groupBy("id").agg(F.max("updated").alias("stored_updated")))
    sent = (decoded(messages).where(F.col("decodable") & F.col("id").isNotNull())
            .select("id", "msg_offset", "mag",
                    epoch_ms_to_timestamp("updated").alias("latest_updated"))
            .where(F.col("latest_updated").isNotNull()))
    order = [-F.unix_micros("latest_updated"), F.col("msg_offset")]
    latest = first_copy(sent, "id", order)
    return (latest.join(stored_latest, "id")
            .where(F.col("latest_updated") > F.col("stored_updated"))
            .select("id", "stored_updated", "latest_updated",
                    F.col("mag").alias("latest_mag")))
