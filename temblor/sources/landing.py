"""Landed feed files: GeoJSON documents as the fetcher saved them, one file per document.

Reading them gives rows in the shape of the ``feed_documents`` table, so every feed job runs on
landed files as well as on the landing table. A document never splits: each file is one row
(``wholetext``), and parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.schema import FEED_DOCUMENT_SCHEMA


def read_landed_files(spark: SparkSession, path: str, feed: str = "daily") -> DataFrame:
    """Landed documents under ``path`` (a folder or glob) as feed-document rows.

    ``doc_id`` is a hash of the file path, ``fetched_at`` the file's modification time and
    ``http_status`` 200 (only successful responses are landed as files). Window bounds and
    the magnitude floor are not known from a file and stay null.
    """
    files = (spark.read.option("wholetext", "true").text(path)
             .select(F.col("value").alias("body"),
                     F.col("_metadata.file_path").alias("source_path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    cols = []
    for field in FEED_DOCUMENT_SCHEMA.fields:
        name = field.name
        if name == "doc_id":
            c = F.abs(F.xxhash64("source_path"))
        elif name == "feed":
            c = F.lit(feed)
        elif name == "http_status":
            c = F.lit(200)
        elif name in files.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(name))
    return files.select(*cols)
