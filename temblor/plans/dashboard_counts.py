"""Dashboard counts that stay current without counting the whole event table again.

The counts of each event date are kept in a table of their own, together with a digest of the names
of the date's files. A refresh compares the digests with the event table's listing, reads only the
dates whose files changed and replaces their counts as a whole. So it doesn't matter how the rows
arrived, how old their dates are, or whether files were merged. A repeated refresh finds nothing to
do, and what an interrupted one left undone is counted by the next.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from temblor.plans.dashboard import aggregates
from temblor.sources.event_table import NULL_PARTITION, EventTable

COUNTS = ("chart string, bucket double, n_events bigint, latest_generated timestamp, "
          "files string, day string")
UNDATED = "none"


def files_by_day(events: DataFrame) -> dict[str, str]:
    """A digest of the file names of each event date, from the listing alone.

    Files outside the date folders, which hold rows of an unfinished replacement, count for every
    date.
    """
    names, loose = defaultdict(list), []
    for path in events.inputFiles():
        folder, name = path.rsplit("/", 2)[-2:]
        if folder.startswith("event_date="):
            day = folder.removeprefix("event_date=")
            names[UNDATED if day == NULL_PARTITION else day].append(name)
        else:
            loose.append(name)
    return {day: hashlib.sha256("\n".join(sorted(files + loose)).encode()).hexdigest()
            for day, files in names.items()}


def _kept(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COUNTS).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)


def events_of(events: DataFrame, days: list[str]) -> DataFrame:
    """The events of the named dates; no other date's files are read."""
    dates = [dt.date.fromisoformat(day) for day in days if day != UNDATED]
    wanted = F.col("event_date").isin(dates)
    if UNDATED in days:
        wanted = F.col("event_date").isNull() | wanted
    return events.where(wanted)


def refresh(table: EventTable, path: str) -> list[str]:
    """Bring the counts kept at ``path`` up to date; return the dates that were counted."""
    spark, events = table.spark, table.scan()
    known = {row.day: row.files for row in
             _kept(spark, path).where("chart = 'table'").select("day", "files").collect()}
    current = files_by_day(events)
    # A date that lost all its files has no digest and is kept with counts of nothing.
    changed = sorted(day for day in known.keys() | current.keys()
                     if known.get(day) != current.get(day, ""))
    if not changed:
        return changed
    day = F.coalesce(F.col("event_date").cast("string"), F.lit(UNDATED))
    counts = aggregates(events_of(events, changed).withColumn("day", day), "day")
    chart = (F.when(F.col("set") == 1, "hour").when(F.col("set") == 2, "magnitude")
             .otherwise("table"))
    counts = counts.select(
        chart.alias("chart"), F.coalesce(F.col("hour").cast("double"), "mag").alias("bucket"),
        "n_events", F.col("latest").alias("latest_generated"), "day")
    digests = spark.createDataFrame([(d, current.get(d, "")) for d in changed],
                                    "day string, files string")
    whole = digests.join(counts.where("chart = 'table'"), "day", "left").select(
        F.lit("table").alias("chart"), "bucket", "n_events", "latest_generated", "files", "day")
    parts = counts.where("chart != 'table' AND bucket IS NOT NULL").select(
        "chart", "bucket", "n_events", "latest_generated", F.lit(None).cast("string"), "day")
    (whole.union(parts).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return changed


def charts(spark: SparkSession, path: str) -> DataFrame:
    """The hourly and the magnitude chart from the kept counts: ``chart, bucket, n_events`` and the
    table's ``latest_generated`` on every row. Hours without events count 0."""
    kept = _kept(spark, path)
    hours = spark.range(24).select(F.lit("hour").alias("chart"),
                                   F.col("id").cast("double").alias("bucket"),
                                   F.lit(0).cast("long").alias("n_events"))
    latest = kept.agg(F.max("latest_generated")).scalar()
    return (hours.union(kept.where("chart != 'table'").select("chart", "bucket", "n_events"))
            .groupBy("chart", "bucket").agg(F.sum("n_events").alias("n_events"))
            .select("*", latest.alias("latest_generated")))
