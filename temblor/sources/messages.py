"""The event topic: keyless JSON messages, on Kafka or in a folder of Parquet files.

Offline, a *message folder* stands in for the topic: Parquet files with the columns of a
topic record (``msg_offset``, ``topic``, ``topic_partition``, ``published_at``, ``value``),
read in batch or as a file stream. With ``kafka_servers`` the same calls use Spark's Kafka
connector (which must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.schema import MESSAGE_SCHEMA

TOPIC = "seismic-events"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("offset").alias("msg_offset"), "topic",
                     F.col("partition").alias("topic_partition"),
                     F.col("timestamp").alias("published_at"), "value")


def write_messages(df: DataFrame, target: str, kafka_servers: str | None = None,
                   topic: str = TOPIC) -> None:
    """Publish the ``value`` column as keyless messages; other columns are not sent.

    To a folder, each write appends new files holding just the values; a topic assigns
    offsets itself. Messages are sent at least once; consumers absorb repeats.
    """
    if kafka_servers:
        (df.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    df.select("value").write.mode("append").parquet(target)


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every value written to a message folder."""
    return spark.read.schema("value binary").parquet(folder)


def read_topic(spark: SparkSession, source: str, kafka_servers: str | None = None,
               topic: str = TOPIC) -> DataFrame:
    """All records of the topic, from the earliest offset, as a batch."""
    if kafka_servers:
        return _from_kafka(spark.read.format("kafka")
                           .option("kafka.bootstrap.servers", kafka_servers)
                           .option("subscribe", topic)
                           .option("startingOffsets", "earliest").load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source)


def stream_topic(spark: SparkSession, source: str, kafka_servers: str | None = None,
                 topic: str = TOPIC, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``source`` is a folder or a glob of Parquet files of topic records. ``max_per_trigger``
    caps files (offline) or offsets (Kafka) per micro-batch.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(source)
