"""Streaming loaders: landed feed documents and topic messages into the event table.

Each loader is one Structured Streaming query with a ``foreachBatch`` sink that runs the
insert-if-absent step of ``temblor.plans.ingest`` on every micro-batch. The checkpoint keeps
the read progress, so a restart neither repeats nor skips input, and the table itself keeps
the deduplication state, so even a replay from a fresh checkpoint adds no rows. With
``trigger(availableNow=True)`` a run drains what is available and stops.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from temblor.functions.clocks import utc_hour
from temblor.plans import ingest
from temblor.schema import FEED_DOCUMENT_SCHEMA, table_schema
from temblor.sources.event_table import as_event_table
from temblor.sources.messages import stream_topic


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet at ``path`` (a folder or glob), or an empty frame when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class BatchFolders:
    """The folders of one run's batches, under the work folder.

    Their names hold the id that the query keeps in its checkpoint: a retried batch finds its own
    folder again, and a query with a fresh checkpoint never meets another's.
    """

    def __init__(self, spark: SparkSession, work_dir: str, checkpoint: str):
        self.spark, self.work_dir, self.checkpoint = spark, work_dir, checkpoint
        self.done: list[str] = []

    def enter(self, batch_id: int) -> str:
        """The folder of a batch, which from now on counts as part of this run."""
        text = self.spark.read.text(f"{self.checkpoint}/metadata").first()[0]
        self.query = f"{self.work_dir}/batches/{json.loads(text)['id']}"
        path = f"{self.query}-{batch_id:09d}"
        self.done.append(path)
        return path

    def loaded_before(self, batch_id: int) -> DataFrame | None:
        """The rows that this query's earlier batches appended, in all its runs."""
        if not batch_id:
            return None
        rows = self.spark.read.schema(ingest.STAGED_SCHEMA).parquet(f"{self.query}-*/new")
        here = F.col("_metadata.file_path").contains(f"-{batch_id:09d}/new/")
        return rows.where(~here & F.col("_order").isNotNull())

    def appended(self) -> DataFrame:
        """The rows that this run's batches appended, without those that gave way to others."""
        if not self.done:
            return self.spark.createDataFrame([], table_schema())
        rows = self.spark.read.schema(ingest.STAGED_SCHEMA).parquet(
            *[f"{p}/new" for p in self.done])
        if len(self.done) > 1:
            gone = self.spark.read.schema(ingest.REPLACED_SCHEMA).parquet(
                *[f"{p}/replaced" for p in self.done[1:]]).select("id", "_order")
            rows = rows.join(gone, ["id", "_order"], "left_anti")
        return rows.select(*table_schema().names)


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over all available input, then stop."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def load_feed_documents(spark: SparkSession, source: str, table, work_dir: str,
                        feeds: tuple[str, ...] = (ingest.WINDOW, ingest.DAILY),
                        window_filter: bool = True, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed feed documents (a folder or glob of Parquet files) into the event table.

    ``table`` is the path of a Parquet event table or a table object such as a
    ``JdbcEventTable``.

    Documents of the given ``feeds`` are validated (rejects quarantined under ``work_dir``),
    flattened, and their new ids appended. Returns the rows this run appended.
   
    """
    table = as_event_table(spark, table)
    reader = spark.readStream.schema(FEED_DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source).where(F.col("feed").isin(*feeds))
    checkpoint = checkpoint or f"{work_dir}/checkpoint"
    folders = BatchFolders(spark, work_dir, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest.load_document_batch(spark, batch, table, folders.enter(batch_id), window_filter,
                                   folders.loaded_before(batch_id))

    run_available(stream, process, checkpoint)
    return folders.appended()


def load_messages(spark: SparkSession, source: str, table, work_dir: str,
                  checkpoint: str | None = None, kafka_servers: str | None = None,
                  max_per_trigger: int | None = None, compat: bool = False) -> DataFrame:
    """Consume the event topic and append rows whose id is not stored yet.

    ``table`` is the path of a Parquet event table or a table object such as a
    ``JdbcEventTable``.

    Unloadable messages go to ``<work_dir>/batches/*/rejects`` with offset, reason and raw
    text. Returns the rows this run appended.
    """
    table = as_event_table(spark, table)
    stream = stream_topic(spark, source, kafka_servers, max_per_trigger=max_per_trigger)
    checkpoint = checkpoint or f"{work_dir}/checkpoint"
    folders = BatchFolders(spark, work_dir, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest.load_message_batch(spark, batch, table, folders.enter(batch_id), compat,
                                  folders.loaded_before(batch_id))

    run_available(stream, process, checkpoint)
    return folders.appended()


def live_hourly_counts(spark: SparkSession, loader_work_dir: str, work_dir: str,
                       checkpoint: str | None = None) -> DataFrame:
    """Keep per-UTC-hour counts of a loader's appended rows current, in streaming state.

    A second streaming query reads the rows each loader batch appended and maintains a
    stateful ``groupBy(hour).count()``; the state lives in the checkpoint, so a restart
    counts nothing twice. Rows that the loader replaced by an earlier copy are taken off again.
    After every batch the complete counts replace the result table, which is returned as 24
    zero-filled rows.
    """
    changes = (spark.readStream.schema("time timestamp")
               .parquet(f"{loader_work_dir}/batches/*/{{new,replaced}}/*.parquet"))
    gone = F.col("_metadata.file_path").rlike("/replaced/[^/]*$")
    counts = changes.select("time", F.when(gone, -1).otherwise(1).alias("change")).groupBy(
        utc_hour("time").alias("hour")).agg(F.sum("change").alias("n_new"))
    result = f"{work_dir}/hourly"

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.where(F.col("hour").isNotNull()).write.mode("overwrite").parquet(result)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint or f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    current = read_or_empty(spark, result, "hour int, n_new bigint")
    return hours.join(F.broadcast(current), "hour", "left").select(
        "hour", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))
