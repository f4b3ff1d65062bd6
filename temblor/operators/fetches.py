"""The fetch log: due windows, what is still missing, request URLs and retries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.functions.text import DEFAULT_MIN_MAGNITUDE, FEED_SERVICE_BASE, request_url

WINDOW = dt.timedelta(minutes=5)


def _epoch_seconds(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def due_windows(spark: SparkSession, start: dt.datetime, end: dt.datetime,
                width: dt.timedelta = WINDOW) -> DataFrame:
    """Every epoch-aligned window ``[s, s + width)`` with ``start <= s`` and ``s + width <= end``.

    Generated with ``spark.range``, so the windows are spread over partitions however long
    the range is.
    """
    w = int(width.total_seconds())
    first = -(-_epoch_seconds(start) // w) * w
    last = (_epoch_seconds(end) - w) // w * w
    n = max(0, (last - first) // w + 1)
    starts = spark.range(n).select(F.timestamp_seconds(F.lit(first) + F.col("id") * w)
                                   .alias("window_start"))
    return starts.withColumn("window_end",
                             F.col("window_start") + F.make_dt_interval(secs=F.lit(w)))


def window_plan(attempts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Due windows in ``[start, end)`` that no fetch has loaded, with their attempt count."""
    due = due_windows(attempts.sparkSession, start, end)
    tried = (attempts.where((F.col("feed") == "window") & F.col("window_start").isNotNull())
             .groupBy("window_start")
             .agg(F.count(F.lit(1)).alias("n_attempts"),
                  F.max(F.col("state") == "success").alias("loaded")))
    return (due.join(tried, "window_start", "left")
            .where(~F.coalesce("loaded", F.lit(False)))
            .select("window_start", "window_end",
                    F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts")))


def missing_window_requests(attempts: DataFrame, start: dt.datetime, end: dt.datetime,
                            base: str = FEED_SERVICE_BASE,
                            min_magnitude: str = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Catch-up request URLs for every due window not loaded yet."""
    plan = window_plan(attempts, start, end)
    return plan.select("window_start",
                       request_url("window_start", "window_end", F.lit(min_magnitude), base)
                       .alias("request_url"))


def attempt_urls(attempts: DataFrame, base: str = FEED_SERVICE_BASE,
                 min_magnitude: str = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """The request URL of every window fetch attempt with both bounds."""
    rows = attempts.where((F.col("feed") == "window") & F.col("window_start").isNotNull()
                          & F.col("window_end").isNotNull())
    return rows.select("attempt_id",
                       request_url("window_start", "window_end", F.lit(min_magnitude), base)
                       .alias("request_url"))


def retry_report(attempts: DataFrame) -> DataFrame:
    """Windows fetched more than once: attempts, failures and the last attempt's state."""
    last = F.max(F.struct(F.col("try_number").isNotNull(), "try_number",
                          F.col("started_at").isNotNull(), "started_at",
                          "attempt_id", "state"))
    return (attempts.where((F.col("feed") == "window") & F.col("window_start").isNotNull())
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count(F.when(F.col("state") == "failed", 1)).alias("n_failed"),
                 last.alias("_last"))
            .where(F.col("n_attempts") > 1)
            .select("window_start", "n_attempts", "n_failed",
                    F.col("_last.state").alias("final_state")))
