"""The dashboard refresh: all five dashboard results in one job over the event table.

The three aggregates (freshness, hourly chart, magnitude chart) come from a single scan and a
single shuffle, as grouping sets of one aggregation; the map points and the recent entries
each read only the columns they show. Nothing the size of the table is cached or collected:
the refresh stages only the grouping-sets output, whose size is bounded by the buckets (24
hours plus the distinct magnitudes), so the three charts are written without scanning the
table three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from temblor.functions.clocks import utc_hour
from temblor.functions.text import hour_label
from temblor.operators import analytics


def aggregates(events: DataFrame, *keys: str) -> DataFrame:
    """Counts per UTC hour, per exact magnitude and overall (with the latest generated), each
    within the columns ``keys`` if any are given."""
    mag = F.col("mag")
    rows = events.select(
        *keys, F.when(F.col("time").isNotNull(), utc_hour("time")).alias("hour"),
        F.when(mag.isNotNull() & ~F.isnan(mag), F.when(mag == 0, F.lit(0.0)).otherwise(mag))
        .alias("mag"),
        "generated")
    return (rows.groupingSets([[*keys], [*keys, "hour"], [*keys, "mag"]], *keys, "hour", "mag")
            .agg(F.count(F.lit(1)).alias("n_events"), F.max("generated").alias("latest"),
                 F.grouping_id().alias("set")))


def dashboard_results(events: DataFrame, agg: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five results: freshness, map points, hourly chart, magnitude chart, recent rows.

    ``agg`` reuses an already computed ``aggregates(events)``.
    """
    if agg is None:
        agg = aggregates(events)
    # grouping_id: 3 = overall, 1 = per hour, 2 = per magnitude.
    # Aggregated once more, since an empty table has no groups but still one freshness row.
    overall = agg.where(F.col("set") == 3).agg(
        F.max("latest").alias("latest_generated"),
        F.coalesce(F.max(F.col("n_events") > 0), F.lit(False)).alias("has_rows"))
    hours = events.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    per_hour = agg.where((F.col("set") == 1) & F.col("hour").isNotNull()).select(
        "hour", "n_events")
    hourly = hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))
    hourly = analytics.chart(hourly).select(
        "hour", hour_label("hour").alias("hour_label"), "n_events", "is_peak", "upper_bound")
    per_mag = agg.where((F.col("set") == 2) & F.col("mag").isNotNull()).select(
        "mag", "n_events")
    return {
        "freshness": overall,
        "map_points": analytics.map_points(events),
        "hourly_chart": hourly,
        "magnitude_chart": analytics.chart(per_mag),
        "recent_entries": analytics.recent_entries(events),
    }


def refresh(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Compute and write the five results; return one summary row per result."""
    staged = f"{out_dir}/_aggregates"
    aggregates(events).write.mode("overwrite").parquet(staged)
    agg = spark.read.parquet(staged)
    summary = []
    for name, result in dashboard_results(events, agg).items():
        path = f"{out_dir}/{name}"
        # The row count is observed while the result is written, not read back afterwards.
        written = Observation(name)
        result.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        summary.append((name, written.get["n"], path))
    return spark.createDataFrame(summary, "result string, n_rows bigint, path string")
