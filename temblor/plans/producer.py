"""The producer job: accepted features of landed feed documents as keyless topic messages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.functions.codec import encode_event
from temblor.operators import feed
from temblor.sources.messages import write_messages


class RejectedInput(ValueError):
    """Raised in compatibility mode when any document or feature breaks the feed contract."""


def publish_features(spark: SparkSession, documents: DataFrame, target: str, work_dir: str,
                     kafka_servers: str | None = None, compat: bool = False) -> DataFrame:
    """Publish one message per accepted feature; quarantine rejected documents and features.

    Every copy is published (a feature repeated in a document, a document landed twice);
    consumers deduplicate. The messages are staged with their document and position first,
    so the returned rows are exactly the ones sent. ``compat=True`` behaves like the original
    producer: any rejected document or feature stops the run before anything is sent, and
    the published rows take the feature wrapper's ``type``.
    """
    parsed = feed.parse_documents(documents).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine = f"{work_dir}/quarantine"
    feed.rejections_of(parsed).write.mode("overwrite").parquet(quarantine)
    if compat:
        first = spark.read.parquet(quarantine).limit(1).collect()
        if first:
            parsed.unpersist()
            raise RejectedInput(f"document {first[0].doc_id}: {first[0].reason}")
    rows = feed.accepted_of(parsed, compat)
    out = rows.select("doc_id", "feature_pos",
                      encode_event(rows, clocks_as_timestamps=False).alias("value"))
    staged_path = f"{work_dir}/produced"
    out.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema("doc_id bigint, feature_pos int, value binary").parquet(staged_path)
    parsed.unpersist()
    write_messages(staged, target, kafka_servers)
    return staged


def publish_whole_documents(spark: SparkSession, documents: DataFrame, target: str,
                            work_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish each document as one run of the original producer: all of its features or none.

    A document that is unusable or has a rejected feature is stopped and listed, with its first
    fault, under ``<work_dir>/stopped``; others are not affected. As in the original, the HTTP
    status does not matter, an id may be null, and ``type`` is the feature wrapper's. Returns the
    rows that were sent.
    """
    parsed = feed.parse_documents(documents, any_status=True)
    rows = feed.with_features(parsed, F.posexplode_outer(F.when(F.col("usable"),
                                                               F.col(feed.FEATURES))))
    reason = (F.when(~F.col("usable"), F.lit(feed.BAD_DOCUMENT))
              .when(F.col("feature_pos").isNotNull(), feed.feature_reason(null_ids=True)))
    flat = feed.flatten_features(rows.withColumn("reason", reason), compat=True)
    schema = "doc_id bigint, feature_pos int, reason string, value binary"
    flat.select("doc_id", "feature_pos", "reason",
                encode_event(flat, clocks_as_timestamps=False).alias("value")).write.parquet(
        f"{work_dir}/checked")
    checked = spark.read.schema(schema).parquet(f"{work_dir}/checked")
    (checked.where(F.col("reason").isNotNull()).groupBy("doc_id")
     .agg(F.min(F.struct("feature_pos", "reason")).alias("first"))
     .select("doc_id", "first.*").write.parquet(f"{work_dir}/stopped"))
    stopped = spark.read.schema("doc_id bigint").parquet(f"{work_dir}/stopped")
    sent = checked.where(F.col("feature_pos").isNotNull()).join(stopped, "doc_id", "left_anti")
    sent = sent.select("doc_id", "feature_pos", "value")
    write_messages(sent, target, kafka_servers)
    return sent
