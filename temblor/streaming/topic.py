"""Reading the event topic as a stream: subscribe from the earliest offset, or drain and stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temblor.sources.messages import stream_topic
from temblor.streaming.loaders import run_available

TOPIC_RECORD = "msg_offset bigint, topic_partition int, published_at timestamp, value binary"


def subscribe(spark: SparkSession, source: str, work_dir: str, checkpoint: str | None = None,
              kafka_servers: str | None = None) -> DataFrame:
    """Copy every topic record, from the earliest offset, into a Parquet file sink.

    The file sink commits each micro-batch in its own log next to the checkpoint, so a
    restarted query neither repeats nor skips a record. Returns everything the sink holds.
    """
    records = stream_topic(spark, source, kafka_servers).select(
        "msg_offset", "topic_partition", "published_at", "value")
    sink = f"{work_dir}/records"
    query = (records.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint or f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TOPIC_RECORD).parquet(sink)


def drain(spark: SparkSession, source: str, work_dir: str, checkpoint: str,
          kafka_servers: str | None = None) -> DataFrame:
    """Process every message available now, then stop; return this run's messages.

    Progress is kept in ``checkpoint``: a second run with nothing new processes nothing, and
    after new messages arrive a run processes exactly those.
    """
    records = stream_topic(spark, source, kafka_servers).select("msg_offset", "value")
    done: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        path = f"{work_dir}/drained/{batch_id:09d}"
        batch.write.mode("overwrite").parquet(path)
        done.append(path)

    run_available(records, process, checkpoint)
    if not done:
        return spark.createDataFrame([], "msg_offset bigint, value binary")
    return spark.read.schema("msg_offset bigint, value binary").parquet(*done)
