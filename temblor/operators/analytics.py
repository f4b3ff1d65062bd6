"""Dashboard analytics over the event table: freshness, distributions, peaks, recent entries.

Every result is an aggregate computed where the rows live (partial aggregation before each
shuffle); only the small aggregated output is ever ordered or compared with its own maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from temblor.functions.clocks import utc_date, utc_hour, window_start
from temblor.functions.text import hour_label, hover_text

HOURS_PER_DAY = 24
RECENT_ROWS = 5
LAG_QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01
# Default band widths: magnitude units, and km of depth.
MAGNITUDE_BAND = 0.5
DEPTH_BAND_KM = 10.0


def table_freshness(events: DataFrame) -> DataFrame:
    """Latest non-null ``generated`` and whether the table holds any row at all."""
    return events.agg(F.max("generated").alias("latest_generated"),
                      (F.count(F.lit(1)) > 0).alias("has_rows"))


def _hour_frame(spark: SparkSession) -> DataFrame:
    return spark.range(HOURS_PER_DAY).select(F.col("id").cast("int").alias("hour"))


def hourly_distribution(events: DataFrame) -> DataFrame:
    """Rows per UTC hour of ``time``, all dates pooled: always 24 rows, zeros included."""
    counts = (events.where(F.col("time").isNotNull())
              .groupBy(utc_hour("time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_events")))
    hours = _hour_frame(events.sparkSession)
    return (hours.join(F.broadcast(counts), "hour", "left")
            .select("hour", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")))


# Peak flags and axis bounds compare each bucket of an already aggregated distribution with
# the distribution's maximum. The window below gathers that aggregate in one partition; it is
# bounded by the bucket domain (24 hours, or the distinct magnitudes at the scale's 0.01
# resolution), never by the number of events, and the distribution is computed only once.
def _whole():
    return Window.partitionBy()


def peak_flag(dist: DataFrame, count_col: str = "n_events") -> DataFrame:
    """Add ``is_peak``: the bucket's count equals the largest count (ties all true)."""
    top = F.max(count_col).over(_whole())
    return dist.withColumn("is_peak", F.coalesce(F.col(count_col) == top, F.lit(False)))


def upper_bound(dist: DataFrame, count_col: str = "n_events") -> DataFrame:
    """Add ``upper_bound`` = m + m / 10 (double), m the largest count."""
    m = F.max(count_col).over(_whole()).cast("double")
    return dist.withColumn("upper_bound", m + m / 10)


def chart(dist: DataFrame, count_col: str = "n_events") -> DataFrame:
    """Add both ``is_peak`` and ``upper_bound`` from one pass over the distribution."""
    m = F.max(count_col).over(_whole())
    return dist.select("*", F.coalesce(F.col(count_col) == m, F.lit(False)).alias("is_peak"),
                       (m.cast("double") + m.cast("double") / 10).alias("upper_bound"))


def normalized_mag(events: DataFrame) -> DataFrame:
    """Rows with a real magnitude (not null, not NaN), -0.0 written as 0.0."""
    mag = F.col("mag")
    return (events.where(mag.isNotNull() & ~F.isnan(mag))
            .withColumn("mag", F.when(mag == 0, F.lit(0.0)).otherwise(mag)))


def magnitude_distribution(events: DataFrame) -> DataFrame:
    """Rows per exact magnitude; no binning, no zero rows, null and NaN left out."""
    return (normalized_mag(events).groupBy("mag")
            .agg(F.count(F.lit(1)).alias("n_events")))


def banded_counts(values: DataFrame, column: str, width: float) -> DataFrame:
    """Rows per band ``[k * width, (k + 1) * width)`` of a numeric column.

    Null and NaN values are left out; bands without rows are not listed. The band index is
    ``floor(value / width)``, so the output has one row per occupied band however many
    distinct values the column holds.
    """
    value = F.col(column)
    band = F.floor(value / F.lit(float(width)))
    counts = (values.where(value.isNotNull() & ~F.isnan(value))
              .groupBy(band.alias("_band")).agg(F.count(F.lit(1)).alias("n_events")))
    return counts.select((F.col("_band") * float(width)).alias("band_start"),
                         ((F.col("_band") + 1) * float(width)).alias("band_end"),
                         "n_events")


def magnitude_bands(events: DataFrame, width: float = MAGNITUDE_BAND) -> DataFrame:
    """Stored rows per magnitude band (0.5 wide by default)."""
    return banded_counts(events, "mag", width)


def depth_bands(events: DataFrame, width_km: float = DEPTH_BAND_KM) -> DataFrame:
    """Stored rows per depth band in km (10 km by default); depth is the ``radius`` column,
    negative above sea level."""
    return banded_counts(events, "radius", width_km)


def network_volume(events: DataFrame) -> DataFrame:
    """Stored rows, distinct ids and share of the day's rows per network code and UTC date.

    Rows without a date (undecodable, all-null rows) are left out; a null network code is a
    group of its own. Distinct ids are counted exactly in two aggregations (by date, network
    and id, then by date and network), each combined map-side, so a network holding a large
    share of all rows is spread over tasks by id. The share compares each network with its
    day over the aggregated output, one row per network and day.
    """
    per_id = (events.where(F.col("event_date").isNotNull())
              .groupBy("event_date", "net", "id").agg(F.count(F.lit(1)).alias("n")))
    per_net = (per_id.groupBy("event_date", "net")
               .agg(F.sum("n").cast("long").alias("n_rows"), F.count("id").alias("n_ids")))
    day = Window.partitionBy("event_date")
    return per_net.select("event_date", "net", "n_rows", "n_ids",
                          (F.col("n_rows") / F.sum("n_rows").over(day)).alias("day_share"))


def distribution_upper_bound(events: DataFrame) -> DataFrame:
    """One row: each distribution's axis bound, its largest count plus a tenth.

    Both distributions come from one scan and one shuffle, as two grouping sets.
    """
    mag = F.col("mag")
    rows = events.select(
        F.when(F.col("time").isNotNull(), utc_hour("time")).alias("hour"),
        F.when(mag.isNotNull() & ~F.isnan(mag), F.when(mag == 0, F.lit(0.0)).otherwise(mag))
        .alias("m"))
    sets = (rows.groupingSets([["hour"], ["m"]], "hour", "m")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping("hour").alias("by_mag")))
    h = F.max(F.when(~F.col("by_mag").cast("boolean") & F.col("hour").isNotNull(), F.col("n")))
    k = F.max(F.when(F.col("by_mag").cast("boolean") & F.col("m").isNotNull(), F.col("n")))
    h = F.coalesce(h, F.lit(0)).cast("double")
    k = k.cast("double")
    return sets.agg((h + h / 10).alias("hourly_bound"), (k + k / 10).alias("magnitude_bound"))


def distinct_magnitudes(events: DataFrame) -> DataFrame:
    """Distinct real magnitudes ascending, numbered from 1.

    The numbering window runs over the distinct values only, whose number is bounded by the
    magnitude scale's resolution, not by the table size.
    """
    mags = normalized_mag(events).select("mag").distinct()
    return mags.select(F.row_number().over(Window.orderBy("mag")).cast("int").alias("pos"),
                       "mag")


def recent_entries(events: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` most recent rows by generated, time, id (all descending, nulls last)."""
    order = [F.col("generated").desc_nulls_last(), F.col("time").desc_nulls_last(),
             F.col("id").desc_nulls_last()]
    top = (events.select("generated", "metadata_url", "metadata_title", "title", "time",
                         "geometry_coordinates", "id")
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      *top.columns)


def map_points(events: DataFrame, session_zone: bool = False) -> DataFrame:
    """Latitude, longitude and the HTML hover label of every stored row."""
    label = hover_text("title", "time", "geometry_coordinates", session_zone)
    return events.select("latitude", "longitude", label.alias("hover_text"))


def hover_texts(events: DataFrame) -> DataFrame:
    """Each stored row's id and three-line HTML label."""
    return events.select("id", hover_text("title", "time", "geometry_coordinates")
                         .alias("hover_text"))


def utc_hours(events: DataFrame) -> DataFrame:
    """Id and UTC hour of occurrence of every row with a time."""
    return events.where(F.col("time").isNotNull()).select("id", utc_hour("time").alias("utc_hour"))


def hourly_chart(events: DataFrame) -> DataFrame:
    """The 24-row hourly chart: label, count, peak flag and axis bound."""
    out = chart(hourly_distribution(events))
    return out.select("hour", hour_label("hour").alias("hour_label"), "n_events", "is_peak",
                      "upper_bound")


def magnitude_chart(events: DataFrame) -> DataFrame:
    """The magnitude chart: count per exact magnitude, peak flag and axis bound."""
    return chart(magnitude_distribution(events))


def window_event_counts(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Rows and distinct ids per epoch-aligned window of occurrence time."""
    start = window_start("time", minutes)
    per_id = (events.where(F.col("time").isNotNull())
              .groupBy(start.alias("window_start"), "id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_id.groupBy("window_start")
            .agg(F.sum("n").cast("long").alias("n_events"),
                 F.count("id").alias("n_ids"))
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES"))
                    .alias("window_end"),
                    "n_events", "n_ids"))


def revision_lag_quantiles(events: DataFrame, quantiles=LAG_QUANTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``updated - time`` in seconds, copies and negatives kept."""
    lag = (F.unix_micros("updated") - F.unix_micros("time")) / 1_000_000
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = (events.where(F.col("updated").isNotNull() & F.col("time").isNotNull())
               .agg(F.percentile_approx(lag, qs, accuracy).alias("v")))
    pairs = summary.select(F.posexplode("v").alias("i", "lag_seconds"))
    return pairs.select(F.element_at(qs, F.col("i") + 1).alias("q"),
                        F.col("lag_seconds").cast("double").alias("lag_seconds"))


def distinct_ids_per_date(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ids per event date (HyperLogLog++ sketches)."""
    return (events.where(F.col("event_date").isNotNull() & F.col("id").isNotNull())
            .groupBy("event_date")
            .agg(F.approx_count_distinct("id", rsd).cast("long").alias("n_ids")))


def time_range_filter(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= time < end``; adjacent ranges tile without overlap.

    A matching ``event_date`` predicate lets the scan skip partitions outside the range
    (rows without a date are still checked).
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    prune = (F.col("event_date").isNull()
             | ((F.col("event_date") >= utc_date(s)) & (F.col("event_date") <= utc_date(e))))
    return events.where(prune & (F.col("time") >= s) & (F.col("time") < e))


def min_magnitude_filter(events: DataFrame, floor: float = 0.0) -> DataFrame:
    """Rows with ``mag >= floor``; null and NaN magnitudes never pass."""
    mag = F.col("mag")
    return events.where((mag >= F.lit(float(floor))) & ~F.isnan(mag))


def stored_key_scan(events: DataFrame) -> DataFrame:
    """Distinct non-null stored ids (the scan reads only the ``id`` column)."""
    return events.select("id").where(F.col("id").isNotNull()).distinct()


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values, equal exactly when the rows are equal (nulls equal nulls).

    Doubles are written with ``-0.0`` as ``0.0`` (they compare equal), arrays element by
    element, and nulls explicitly, so the text is a faithful encoding of the row.
    """
    def norm(field):
        c = F.col(field.name)
        if field.dataType.simpleString() == "double":
            return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(field.name)
        if field.dataType.simpleString() == "array<double>":
            return F.transform(c, lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x)).alias(
                field.name)
        return c
    text = F.to_json(F.struct(*[norm(f) for f in df.schema.fields]),
                     {"ignoreNullFields": "false"})
    return F.sha2(text, 256)


def stored_duplicate_ids(events: DataFrame) -> DataFrame:
    """Ids stored in more than one row, with row count and number of distinct versions.

    Versions are told apart by a digest of the whole row, so the shuffle carries about 40
    bytes per row instead of the row itself.
    """
    versions = (events.where(F.col("id").isNotNull())
                .select("id", row_digest(events).alias("_digest"))
                .groupBy("id", "_digest").agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("id")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


FINEST = 6
"""Zoom level of the map's smallest cells, half a degree wide; each level before doubles the width."""


def map_cells(events: DataFrame) -> DataFrame:
    """Distinct events, greatest magnitude and latest time per square map cell, at seven zoom levels.

    Rows are first reduced to the finest cells, of which the Earth has 259,200, and only these are
    taken to the other levels. Distinct ids need no shuffle of their own per level: an id's cells, no
    more than these either, are gathered once and counted in every cell around them.
    """
    x, y = F.col("longitude"), F.col("latitude")
    side = 0.5
    rows = events.where(F.col("id").isNotNull() & x.isNotNull() & y.isNotNull()
                        & ~F.isnan(x) & ~F.isnan(y)).select(
        "id", F.floor(F.when(x == 180, -180.0).otherwise(x) / side).cast("int").alias("x"),
        F.floor(y / side).cast("int").alias("y"),
        F.when(~F.isnan("mag"), F.col("mag")).alias("mag"), "time")

    def around(cell):
        """The cell's surroundings at every level; an arithmetic shift rounds down."""
        return F.array(*[F.struct(F.lit(zoom).alias("zoom"),
                                  F.shiftright(cell["x"], FINEST - zoom).alias("cell_x"),
                                  F.shiftright(cell["y"], FINEST - zoom).alias("cell_y"))
                         for zoom in range(FINEST + 1)])

    cell = F.struct("x", "y")
    per_id = rows.groupBy("id").agg(F.collect_set(cell).alias("cells"))
    touched = F.array_distinct(F.flatten(F.transform("cells", around)))
    counts = per_id.select(F.inline(touched)).select(
        "*", F.lit(1).alias("n"), F.lit(None).cast("double").alias("mag"),
        F.lit(None).cast("timestamp").alias("time"))
    finest = rows.groupBy("x", "y").agg(F.max("mag").alias("mag"), F.max("time").alias("time"))
    facts = finest.select(F.inline(around(cell)), "mag", "time").select(
        "zoom", "cell_x", "cell_y", F.lit(0).alias("n"), "mag", "time")
    return counts.union(facts).groupBy("zoom", "cell_x", "cell_y").agg(
        F.sum("n").alias("n_events"), F.max("mag").alias("max_mag"),
        F.max("time").alias("latest_time"))
