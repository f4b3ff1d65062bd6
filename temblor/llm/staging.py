"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that nothing before it
    runs again, whichever executors are lost."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark a table for broadcast if it has at most ``most_rows`` rows.

    A larger table is left as it is, for a join that shuffles both sides.
    """
    few = df.limit(most_rows + 1).count() <= most_rows
    return F.broadcast(df) if few else df
