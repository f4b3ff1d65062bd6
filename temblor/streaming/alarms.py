"""Alarms for fetched events that do not appear on the topic in time.

Feed documents and topic messages are read as one stream of two kinds of rows. Each has its own
clock, the latest time seen, and both are expected in order of time. Between batches a small table
remembers the fetched events still within their deadline and, per event and day, when it was first
and last on the topic. An event is judged once the topic's clock has passed its deadline, so it makes
no difference which of the streams runs ahead. A message is forgotten when the documents' clock has
left it behind.

The result of each batch is written to a folder named after the query and the batch. A retried batch
writes the same folder again and starts from the one before, so no alarm is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.functions.codec import decode_messages
from temblor.operators import feed
from temblor.schema import FEED_DOCUMENT_SCHEMA
from temblor.sources.messages import stream_topic
from temblor.streaming.loaders import BatchFolders, read_or_empty, run_available

EARLIEST = dt.timedelta(days=2)
LATEST = dt.timedelta(minutes=5)
"""A message counts from this long before its event was fetched until this long after."""
OPEN = "doc_id bigint, id string, fetched_at timestamp, deadline timestamp, overdue boolean"
SENT = "id string, day date, first timestamp, last timestamp"
CLOCKS = "fetched bigint, published bigint"
"""Microseconds since the epoch."""


def judge(fetched: DataFrame, sent: DataFrame, published: int | None) -> DataFrame:
    """Fetched events that ``sent`` doesn't show in time, ``overdue`` if the topic's clock
    ``published`` has passed their deadline.

    A day's first and last message are enough to know whether one lies between the bounds, since
    these are always on different days.
    """
    names = sent.select(F.col("id").alias("_id"), "first", "last")
    in_time = ((F.col("id") == F.col("_id")) & (F.col("last") >= F.col("fetched_at") - EARLIEST)
               & (F.col("first") <= F.col("deadline")))
    overdue = F.coalesce(F.unix_micros("deadline") < F.lit(published), F.lit(False))
    return fetched.join(names, in_time, "left_anti").withColumn("overdue", overdue)


def unpublished_events(spark: SparkSession, documents: str, topic: str, work_dir: str,
                       checkpoint: str | None = None, kafka_servers: str | None = None,
                       max_per_trigger: int | None = None) -> DataFrame:
    """Watch landed ``documents`` (a folder or glob of Parquet files) and the ``topic``; return
    ``doc_id, id, fetched_at, deadline`` of all alarms so far.

    ``work_dir`` and the checkpoint, by default inside it, belong to this watch alone.
    """
    reader = spark.readStream.schema(FEED_DOCUMENT_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    landed = reader.parquet(documents).select(F.struct("*").alias("document"))
    records = stream_topic(spark, topic, kafka_servers, max_per_trigger=max_per_trigger).select(
        F.struct("msg_offset", "published_at", "value").alias("message"))
    stream = landed.unionByName(records, allowMissingColumns=True)
    checkpoint = checkpoint or f"{work_dir}/checkpoint"
    folders = BatchFolders(spark, work_dir, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        path = folders.enter(batch_id)
        before = f"{folders.query}-{batch_id - 1:09d}"
        docs = batch.where("document IS NOT NULL").select("document.*")
        new = batch.where("message IS NOT NULL").select("message.*")
        earlier = read_or_empty(spark, f"{before}/clocks", CLOCKS)
        behind = earlier.agg(F.max("fetched")).first()[0]
        clocks = batch.select(F.unix_micros("document.fetched_at").alias("fetched"),
                              F.unix_micros("message.published_at").alias("published"))
        clocks = clocks.union(earlier).agg(F.max("fetched"), F.max("published")).first()
        spark.createDataFrame([tuple(clocks)], CLOCKS).write.mode("overwrite").parquet(
            f"{path}/clocks")

        remembered = read_or_empty(spark, f"{before}/sent", SENT)
        if behind is not None:
            remembered = remembered.where(
                F.col("last") >= F.timestamp_micros(F.lit(behind)) - EARLIEST)
        at = F.col("published_at")
        seen = decode_messages(new).where(F.col("id").isNotNull()).select(
            "id", F.to_date(at).alias("day"), at.alias("first"), at.alias("last"))
        sent = seen.union(remembered).groupBy("id", "day").agg(
            F.min("first").alias("first"), F.max("last").alias("last"))
        sent.write.mode("overwrite").parquet(f"{path}/sent")

        fetched = feed.accepted_rows(docs).select("doc_id", "id", "fetched_at").distinct()
        fetched = fetched.withColumn("deadline", F.col("fetched_at") + LATEST).union(
            read_or_empty(spark, f"{before}/open", OPEN).where(~F.col("overdue")).drop("overdue"))
        judge(fetched, spark.read.schema(SENT).parquet(f"{path}/sent"), clocks[1]).write.mode(
            "overwrite").parquet(f"{path}/open")

    run_available(stream, process, checkpoint)
    return read_or_empty(spark, f"{work_dir}/batches/*/open", OPEN).where("overdue").drop("overdue")
