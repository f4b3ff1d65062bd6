"""Insert-if-absent loading of feed documents and topic messages into the event table.

Every load runs the same steps on one batch of input:

1. build *candidates*: one table-form row per id (its first copy by the load order),
2. stage the candidates (cutting their lineage, so parsing is never repeated),
3. under the table's writer lock, re-read the stored ids and drop candidates already stored,
4. stage the new rows and append them to the table, partitioned by ``event_date``.

The table is the deduplication state: replaying a batch, or the whole input, adds nothing.
A batch that is retried after a crash keeps the new rows that its first try staged, and appends
those that the table still lacks.

Which copy of an event is loaded does not depend on the batches either. Staged rows keep their place
in the load order, so when a later batch brings an earlier copy of an event that the same loader
appended before, this copy takes the row's place. Events that were stored by others keep their row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from temblor.functions.codec import to_table_form
from temblor.operators import feed, messages, revisions
from temblor.operators.dedup import (
    BROADCAST_ID_LIMIT, asc_nulls_last, drop_stored, first_copy,
)
from temblor.schema import FIELD_NAMES, TABLE_COLUMNS, table_schema
from temblor.sources.event_table import EventTable

WINDOW, DAILY = feed.WINDOW, feed.DAILY
LATEST = 2**63 - 1
ORDER = T.StructType([T.StructField(c, T.LongType(), True)
                      for c in ("generated", "updated", "source", "position")])
# Appended rows with their place in the load order, and what is kept of rows that gave way.
STAGED_SCHEMA = T.StructType([*table_schema(), T.StructField("_order", ORDER, True)])
REPLACED_SCHEMA = T.StructType([f for f in STAGED_SCHEMA
                                if f.name in ("id", "time", "event_date", "_order")])


def load_order(source: str, position: Column) -> Column:
    """A row's place in the load order: generated, then updated (ms, nulls last), source, position.
    """
    return F.struct(F.coalesce("_generated_ms", F.lit(LATEST)).alias("generated"),
                    F.coalesce("_updated_ms", F.lit(LATEST)).alias("updated"),
                    F.col(source).alias("source"), position.cast("long").alias("position")
                    ).cast(ORDER)


def document_rows(parsed: DataFrame, window_filter: bool = True,
                  compat: bool = False) -> DataFrame:
    """Table-form rows of the accepted features of parsed documents (``feed.parse_documents``),
    with ``doc_id`` and ``feature_pos``.

    With ``window_filter`` the rows of window documents are held to their own window and
    magnitude floor; daily rows are never filtered.
    """
    rows = feed.accepted_of(parsed, compat)
    if window_filter:
        rows = rows.where((F.col("feed") != WINDOW) | feed.in_own_window())
    rows = rows.select(*FIELD_NAMES, "doc_id", "feature_pos",
                       F.col("generated").alias("_generated_ms"),
                       F.col("updated").alias("_updated_ms"))
    return to_table_form(rows)


def document_candidates(parsed: DataFrame, window_filter: bool = True,
                        compat: bool = False) -> DataFrame:
    """One row per id: earliest generated, then updated (ms, nulls last), doc_id, position."""
    rows = document_rows(parsed, window_filter, compat)
    return first_copy(rows.withColumn("_order", load_order("doc_id", F.col("feature_pos"))), "id",
                      [F.col("_order")])


def message_candidates(batch: DataFrame, compat: bool = False,
                       decoded: DataFrame | None = None) -> DataFrame:
    """Rows a message batch offers for loading.

    By default: one row per non-null id, its first copy. With ``compat=True``, the old
    loader's rows: every decodable message as decoded in compatibility mode and every
    undecodable one as an all-null row, copies kept. ``decoded`` reuses an earlier
    ``messages.decoded(batch, compat)``.
    """
    dec = decoded if decoded is not None else messages.decoded(batch, compat=compat)
    if not compat:
        rows = messages.typed_rows(dec).where(F.col("id").isNotNull())
        return first_copy(rows.withColumn("_order", load_order("msg_offset", F.lit(0))), "id",
                          [F.col("_order")])
    wire = dec.select(*[F.when(F.col("decodable"), F.col(c)).alias(c) for c in FIELD_NAMES])
    return to_table_form(wire)


def append_new(spark: SparkSession, table: EventTable, candidates: DataFrame, staging: str,
               loaded: DataFrame | None = None) -> DataFrame:
    """Append the candidates whose id is not stored; return the appended rows.

    Candidates with a null id are never matched and so always appended (the compatibility
    loader relies on this). ``loaded`` holds the rows that earlier batches of the same loader
    appended, with their ``_order``; an earlier copy among the candidates replaces such a row.

    ``staging`` belongs to this batch alone. If an earlier try of the batch got as far as staging
    its new rows, these are the batch's new rows, and only those not stored yet are appended. In
    the compatibility mode, rows without an id can't be told apart and are then appended again.
    """
    cand_path, new_path = f"{staging}/candidates", f"{staging}/new"
    if "_order" not in candidates.columns:
        candidates = candidates.withColumn("_order", F.lit(None).cast(ORDER))
    # How many candidates there are, to size the key check, is observed while they are staged.
    facts = Observation("candidates")
    (candidates.select(*STAGED_SCHEMA.names)
     .observe(facts, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(cand_path))
    n = facts.get["n"]
    staged = spark.read.schema(STAGED_SCHEMA).parquet(cand_path)
    with table.writer_lock():
        replaced = None if loaded is None else _replaced(staged, loaded, n, f"{staging}/replaced")
        first_try = read_complete(spark, new_path)
        if first_try is None:
            new = drop_stored(staged, table.scan(), "id", n)
            if replaced is not None:
                new = new.union(staged.join(replaced.select("id"), "id", "left_semi")
                                .select(*staged.columns))
            new.write.mode("overwrite").parquet(new_path)
        rows = spark.read.schema(table_schema()).parquet(new_path)
        if replaced is not None:
            _take_out(table, replaced, rows, f"{staging}/kept")
        if first_try is not None:
            missing_path = f"{staging}/missing"
            drop_stored(rows, table.scan(), "id", n).write.mode("overwrite").parquet(missing_path)
            table.append(spark.read.schema(table_schema()).parquet(missing_path))
        else:
            table.append(rows)
    return rows


def _replaced(staged: DataFrame, loaded: DataFrame, n: int, path: str) -> DataFrame | None:
    """Stage the loaded rows of which the candidates hold an earlier copy; None if there are none.

    A row that was replaced before counts with its latest, which is its earliest, copy.
    """
    spark = staged.sparkSession
    if read_complete(spark, path) is None:
        ids = staged.select("id", F.col("_order").alias("_offered")).where("id is not null")
        known = loaded.select(*REPLACED_SCHEMA.names).join(
            F.broadcast(ids) if n <= BROADCAST_ID_LIMIT else ids, "id")
        current = first_copy(known, "id", [F.col("_order")])
        current.where(F.col("_offered") < F.col("_order")).select(*REPLACED_SCHEMA.names).write.mode(
            "overwrite").parquet(path)
    found = spark.read.schema(REPLACED_SCHEMA).parquet(path)
    return None if found.isEmpty() else found


def _take_out(table: EventTable, replaced: DataFrame, new: DataFrame, path: str) -> None:
    """Remove the events that ``replaced`` names from the table, and with a retried batch also the
    copies in ``new`` that already took their place. Only the days in question are rewritten, unless
    one of them loses its last row."""
    spark = replaced.sparkSession
    ids = replaced.select("id")
    dates = replaced.select("event_date").union(
        new.join(ids, "id", "left_semi").select("event_date"))
    first, last, undated = dates.agg(F.min("event_date"), F.max("event_date"),
                                     F.count_if(F.col("event_date").isNull())).first()
    days = table.scan_near(first, last, 0).where(F.col("event_date").isNotNull())
    days.join(ids, "id", "left_anti").select(*TABLE_COLUMNS).write.mode("overwrite").parquet(path)
    kept = spark.read.schema(table_schema()).parquet(path)
    count = F.count_distinct("event_date")
    if isinstance(table, EventTable) and not undated and \
            days.agg(count).first() == kept.agg(count).first():
        table.replace(path, first, last)
        return
    table.scan().join(ids, "id", "left_anti").select(*TABLE_COLUMNS).write.mode(
        "overwrite").parquet(f"{path}-all")
    table.replace(f"{path}-all")


def read_complete(spark: SparkSession, path: str) -> DataFrame | None:
    """Event rows that a finished write left at ``path``; None if there was none."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return spark.read.schema(table_schema()).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_document_batch(spark: SparkSession, documents: DataFrame, table: EventTable,
                        staging: str, window_filter: bool = True,
                        loaded: DataFrame | None = None) -> DataFrame:
    """Quarantine the rejects of a batch of landed documents and load its new events.

    The parsed batch is kept (memory, spilling to disk) while both outputs are written, so
    every body is parsed once.
    """
    parsed = feed.parse_documents(documents).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.rejections_of(parsed).write.mode("overwrite").parquet(f"{staging}/quarantine")
        return append_new(spark, table, document_candidates(parsed, window_filter), staging,
                          loaded)
    finally:
        parsed.unpersist()


def load_message_batch(spark: SparkSession, batch: DataFrame, table: EventTable,
                       staging: str, compat: bool = False,
                       loaded: DataFrame | None = None) -> DataFrame:
    """Send a batch's unloadable messages to the rejects output and load its new events.

    In compatibility mode nothing is rejected: unloadable messages become all-null rows.
    The decoded batch is kept while both outputs are written, so each value is parsed once.
    """
    dec = messages.decoded(batch, compat=compat).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not compat:
            rejected = messages.reject_reason(dec).where(F.col("reason").isNotNull())
            rejected.select("msg_offset", "reason", "raw").write.mode("overwrite").parquet(
                f"{staging}/rejects")
        return append_new(spark, table, message_candidates(batch, compat, dec), staging, loaded)
    finally:
        dec.unpersist()


def compact(spark: SparkSession, table: EventTable, staging: str) -> DataFrame:
    """Rewrite the table with one row per non-null id; return the new content.

    The kept row has the earliest generated, then updated, then smallest mag, then status
    (nulls last each). Rows without id are dropped. The result is staged before the table is
    replaced, since a table cannot be overwritten while it is being read.
    """
    order = [*asc_nulls_last("generated"), *asc_nulls_last("updated"),
             *asc_nulls_last("mag"), *asc_nulls_last("status")]
    path = f"{staging}/compacted"
    with table.writer_lock():
        # Listed under the lock: a row appended just before it is part of the new content.
        best = first_copy(table.scan(), "id", order)
        best.select(*TABLE_COLUMNS).write.mode("overwrite").parquet(path)
        table.replace(path)
    return table.scan()


def merge_revisions(table: EventTable, sent: DataFrame, staging: str) -> DataFrame:
    """Bring the table up to date with the topic messages ``sent``: one row per event, in its
    latest revision (see ``revisions.latest``). Returns the new content."""
    with table.writer_lock():
        rows = messages.typed_rows(messages.decoded(sent)).select(*TABLE_COLUMNS)
        revisions.latest(table.scan(), rows).write.parquet(f"{staging}/latest")
        table.replace(f"{staging}/latest")
    return table.scan()


def repair_types(table: EventTable, sent: DataFrame, documents: DataFrame,
                 staging: str) -> DataFrame:
    """Restore the magnitude and event types that an older loader lost, from the topic messages
    ``sent`` and landed feed ``documents``. Returns the new content, rows and copies as before."""
    with table.writer_lock():
        repaired = revisions.with_types(table.scan(), revisions.known_types(sent, documents))
        repaired.write.parquet(f"{staging}/repaired")
        table.replace(f"{staging}/repaired")
    return table.scan()


def merge_small_files(spark: SparkSession, table: EventTable, staging: str,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Rewrite the date partitions ``first`` to ``last`` of a Parquet event table into
    fewer, larger files, rows unchanged; return those partitions' rows.

    Every 5-minute append adds a file to each date it touches, so a day collects hundreds of
    small files. Only the named date folders are listed, read and replaced (dynamic partition
    overwrite), each rebalanced into files of the adaptive target size. The rows are staged
    first, since a partition cannot be overwritten while it is read, and the table's writer
    lock is held from the read to the replace, so no concurrent append is lost. Where the
    lock is not available (object stores), merge only days that loaders no longer append to,
    such as days older than the feed's revision horizon.
    """
    path = f"{staging}/merged"
    with table.writer_lock():
        rows = table.scan_near(first, last, 0).where(F.col("event_date").isNotNull())
        rows.write.mode("overwrite").parquet(path)
        table.replace(path, first, last)
    return table.scan_near(first, last, 0).where(F.col("event_date").isNotNull())
