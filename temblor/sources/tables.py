"""Reading the landed tables with fixed schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from temblor.schema import (
    FEED_DOCUMENT_SCHEMA, FETCH_ATTEMPT_SCHEMA, MESSAGE_SCHEMA, table_schema,
)
from temblor.session import table_path

SCHEMAS: dict[str, T.StructType] = {
    "feed_documents": FEED_DOCUMENT_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPT_SCHEMA,
    "quake_messages": MESSAGE_SCHEMA,
    "quake_events": table_schema(),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a folder of Parquet tables, with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_documents")


def fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def quake_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_messages")


def quake_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_events")
