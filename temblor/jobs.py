"""Named jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables (``feed_documents``,
``fetch_attempts``, ``quake_messages``, ``quake_events``, one Parquet table each) and returns
a DataFrame. Jobs that write (loaders, compaction, message producers) work in a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temblor.functions.clocks import MICROS_PER_DAY
from temblor.functions.clocks import utc_hour as utc_hour_of
from temblor.functions.codec import encode_event
from temblor.functions.text import hour_label as label_of_hour
from temblor.operators import analytics, documents, feed, fetches, messages, revisions
from temblor.operators.dedup import asc_nulls_last, first_copy
from temblor.plans import dashboard, producer
from temblor.schema import FIELD_NAMES, TABLE_COLUMNS
from temblor.session import new_work_dir, stream_source
from temblor.sources import tables
from temblor.sources.event_table import EventTable
from temblor.sources.messages import read_message_folder, write_messages
from temblor.streaming import alarms, topic

UTC = dt.timezone.utc


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.quake_events(spark, tables_dir)


# --------------------------------------------------------------------------- dashboard

def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest generated time in the event table and whether it holds any rows."""
    return analytics.table_freshness(_events(spark, tables_dir))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per UTC hour of occurrence, all dates pooled, always 24 rows."""
    return analytics.hourly_distribution(_events(spark, tables_dir))


def magnitude_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per exact magnitude value."""
    return analytics.magnitude_distribution(_events(spark, tables_dir))


def peak_bucket_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 hourly buckets, flagging those whose count equals the maximum."""
    return analytics.peak_flag(analytics.hourly_distribution(_events(spark, tables_dir)))


def distribution_upper_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis bound of the hourly and magnitude charts: largest count plus a tenth."""
    return analytics.distribution_upper_bound(_events(spark, tables_dir))


def distinct_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored magnitudes, ascending, numbered from 1."""
    return analytics.distinct_magnitudes(_events(spark, tables_dir))


def recent_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recent stored entries."""
    return analytics.recent_entries(_events(spark, tables_dir))


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude, longitude and HTML hover label of every stored row."""
    return analytics.map_points(_events(spark, tables_dir))


def hover_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-line HTML label of every stored row."""
    return analytics.hover_texts(_events(spark, tables_dir))


def utc_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour of occurrence of every stored row with a time."""
    return analytics.utc_hours(_events(spark, tables_dir))


def hourly_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly chart data: label, count, peak flag and axis bound."""
    return analytics.hourly_chart(_events(spark, tables_dir))


def hourly_chart_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly chart as the original dashboard built it: map labels with times in the
    session's zone are written first, and an empty table has no chart."""
    events = _events(spark, tables_dir)
    labels = analytics.map_points(events, session_zone=True)
    labels.write.parquet(f"{new_work_dir(spark, 'dashboard-compat')}/map_points")
    return analytics.hourly_chart(events).where(events.select(F.lit(1)).exists())


def magnitude_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude chart data: count, peak flag and axis bound."""
    return analytics.magnitude_chart(_events(spark, tables_dir))


def magnitude_bins(spark: SparkSession, tables_dir: str,
                   width: float = analytics.MAGNITUDE_BAND) -> DataFrame:
    """Stored rows per magnitude band, a volume view bounded by the magnitude range."""
    return analytics.magnitude_bands(_events(spark, tables_dir), width)


def depth_distribution(spark: SparkSession, tables_dir: str,
                       width_km: float = analytics.DEPTH_BAND_KM) -> DataFrame:
    """Stored rows per depth band in km."""
    return analytics.depth_bands(_events(spark, tables_dir), width_km)


def network_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, distinct ids and day share per network code and UTC date."""
    return analytics.network_volume(_events(spark, tables_dir))


def window_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per 5-minute window of occurrence time."""
    return analytics.window_event_counts(_events(spark, tables_dir))


def revision_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the revision lag in seconds."""
    return analytics.revision_lag_quantiles(_events(spark, tables_dir))


def distinct_event_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stored ids per UTC date."""
    return analytics.distinct_ids_per_date(_events(spark, tables_dir))


def time_range_filter(spark: SparkSession, tables_dir: str,
                      start: dt.datetime = dt.datetime(2026, 4, 10, tzinfo=UTC),
                      end: dt.datetime = dt.datetime(2026, 4, 17, tzinfo=UTC)) -> DataFrame:
    """Stored rows with start <= time < end (a week of April 2026 by default)."""
    return analytics.time_range_filter(_events(spark, tables_dir), start, end)


def min_magnitude_filter(spark: SparkSession, tables_dir: str,
                         floor: float = 0.0) -> DataFrame:
    """Stored rows at or above a magnitude floor."""
    return analytics.min_magnitude_filter(_events(spark, tables_dir), floor)


def event_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the event table, with its fixed schema."""
    return _events(spark, tables_dir)


def stored_key_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null stored ids."""
    return analytics.stored_key_scan(_events(spark, tables_dir))


def stored_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once, with row and version counts."""
    return analytics.stored_duplicate_ids(_events(spark, tables_dir))


# --------------------------------------------------------------------------- feeds

def _feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, flattened rows of both feeds, the window feed held to its window and floor."""
    return feed.held_to_window(feed.accepted_rows(tables.feed_documents(spark, tables_dir)))


def distinct_hourly_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per UTC hour over both feeds, each id once, with the peak hour."""
    rows = _feed_rows(spark, tables_dir).select("id", "generated", "updated", "doc_id",
                                                "feature_pos", "time")
    order = [*asc_nulls_last("generated"), *asc_nulls_last("updated"),
             F.col("doc_id"), F.col("feature_pos")]
    events = first_copy(rows, "id", order)
    hour = (F.pmod(F.col("time"), F.lit(MICROS_PER_DAY // 1000)) / 3_600_000).cast("int")
    counts = (events.where(F.col("time").isNotNull()).groupBy(hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_events")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    dist = hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))
    return analytics.peak_flag(dist)


def feed_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents and features with a reason; the rows, with their raw text, are
    written to a quarantine folder and read back from it."""
    docs = tables.feed_documents(spark, tables_dir)
    quarantine = f"{new_work_dir(spark, 'contract-check')}/quarantine"
    feed.rejections(docs).write.parquet(quarantine)
    return spark.read.parquet(quarantine).select("doc_id", "feature_pos", "reason")


def feature_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of each usable document, the feature kept as JSON text."""
    parsed = feed.parse_documents(tables.feed_documents(spark, tables_dir))
    return feed.explode_features(parsed).select(
        "doc_id", "feature_pos",
        feed.value_at(feed.DOC, "$.metadata.generated", "bigint").alias("generated"),
        feed.feature_json().alias("feature"))


def feature_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 37-field wire row of every feature of the usable documents, accepted or not."""
    parsed = feed.parse_documents(tables.feed_documents(spark, tables_dir))
    flat = feed.flatten_features(feed.explode_features(parsed))
    return flat.select("doc_id", "feature_pos", *FIELD_NAMES)


def coordinate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every feature split into longitude, latitude and depth (radius)."""
    parsed = feed.parse_documents(tables.feed_documents(spark, tables_dir))
    flat = feed.flatten_features(feed.explode_features(parsed).withColumn(
        "n_coordinates",
        F.array_size(F.expr(f"try_variant_get({feed.FEATURE}, '$.geometry.coordinates', "
                      "'array<variant>')"))))
    return flat.select("doc_id", "feature_pos", "geometry_coordinates", "longitude",
                       "latitude", "radius",
                       F.col("n_coordinates").cast("int").alias("n_coordinates"))


def id_occurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each id occurs in each fetch (metadata url and generated)."""
    return documents.id_occurrence_counts(tables.feed_documents(spark, tables_dir))


def distinct_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct ids per fetch."""
    return documents.distinct_id_count(tables.feed_documents(spark, tables_dir))


def document_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual feature count of each usable document."""
    return documents.document_count_check(tables.feed_documents(spark, tables_dir))


def feed_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata of every landed whole-day snapshot."""
    docs = tables.feed_documents(spark, tables_dir).where(F.col("feed") == "daily")
    return documents.snapshot_metadata(docs)


def feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows of the window and daily feeds combined, every copy kept."""
    rows = feed.accepted_rows(tables.feed_documents(spark, tables_dir))
    return rows.where(F.col("feed").isin(feed.WINDOW, feed.DAILY)).select(
        "doc_id", "feature_pos", "feed", "id", "generated", "time", "updated", "mag", "status")


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents landed again with a byte-identical body, with their first landing."""
    return documents.repeated_documents(tables.feed_documents(spark, tables_dir))


def late_event_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids only the daily snapshots carry, by reason: late, negative or null magnitude."""
    rows = feed.accepted_rows(tables.feed_documents(spark, tables_dir))
    return documents.late_event_breakdown(rows)


def late_event_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the window feed missed each late event, and the fetch that should have carried it."""
    return documents.late_event_causes(tables.feed_documents(spark, tables_dir),
                                       tables.fetch_attempts(spark, tables_dir))


def document_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable document: features, accepted, rejected, distinct and already stored ids."""
    return documents.document_load_stats(tables.feed_documents(spark, tables_dir),
                                         _events(spark, tables_dir))


def nested_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf of every usable document as (doc_id, path, value)."""
    return documents.nested_flatten(tables.feed_documents(spark, tables_dir))


# --------------------------------------------------------------------------- fetch log

# The month the landed feeds cover, as the default planning range.
PLAN_START = dt.datetime(2026, 4, 1, tzinfo=UTC)
PLAN_END = dt.datetime(2026, 5, 1, tzinfo=UTC)


def window_plan(spark: SparkSession, tables_dir: str, start: dt.datetime = PLAN_START,
                end: dt.datetime = PLAN_END) -> DataFrame:
    """Due 5-minute windows in [start, end) that no fetch has loaded, with attempt counts."""
    return fetches.window_plan(tables.fetch_attempts(spark, tables_dir), start, end)


def missing_window_requests(spark: SparkSession, tables_dir: str,
                            start: dt.datetime = PLAN_START,
                            end: dt.datetime = PLAN_END) -> DataFrame:
    """Catch-up request URLs for every due window not loaded yet."""
    return fetches.missing_window_requests(tables.fetch_attempts(spark, tables_dir),
                                           start, end)


def request_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed service request URL of every window fetch attempt."""
    return fetches.attempt_urls(tables.fetch_attempts(spark, tables_dir))


def fetch_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows fetched more than once: attempts, failures and final state."""
    return fetches.retry_report(tables.fetch_attempts(spark, tables_dir))


# --------------------------------------------------------------------------- messages

def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the 37 wire fields, with its raw text."""
    return messages.decoded(tables.quake_messages(spark, tables_dir)).select(
        "msg_offset", *FIELD_NAMES, "raw")


def epoch_ms_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three clocks of every decodable message as whole-second UTC timestamps."""
    return messages.clocks(messages.decoded(tables.quake_messages(spark, tables_dir)))


def typed_event_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages in the 38 typed columns of the event table."""
    rows = messages.typed_rows(messages.decoded(tables.quake_messages(spark, tables_dir)))
    return rows.select("msg_offset", *TABLE_COLUMNS)


def missed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that the feeds or the topic carry and the table lacks, and how far each one got."""
    return revisions.missed_events(tables.feed_documents(spark, tables_dir),
                                   tables.quake_messages(spark, tables_dir),
                                   _events(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot load, with reason and raw text."""
    return messages.rejects(tables.quake_messages(spark, tables_dir))


def new_events_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose id is not stored (null ids kept)."""
    return messages.new_events_anti_join(tables.quake_messages(spark, tables_dir),
                                         _events(spark, tables_dir))


def new_events_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five of the rows a topic load would append, smallest ids first."""
    rows = messages.new_rows(tables.quake_messages(spark, tables_dir),
                             _events(spark, tables_dir), columns=["time", "title"])
    return messages.preview(rows)


def stale_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events with a newer revision on the topic than any stored version."""
    return messages.stale_revisions(_events(spark, tables_dir),
                                    tables.quake_messages(spark, tables_dir))


# --------------------------------------------------------------------------- sinks and streams

def event_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every stored row to a new, empty date-partitioned event table; read it back."""
    table = EventTable(spark, f"{new_work_dir(spark, 'append')}/events")
    table.reset()
    table.append(_events(spark, tables_dir))
    return table.scan()


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as a UTF-8 JSON message, written to a message folder and read back."""
    events = _events(spark, tables_dir)
    folder = f"{new_work_dir(spark, 'republish')}/messages"
    write_messages(events.select(encode_event(events).alias("value")), folder)
    return read_message_folder(spark, folder)


def message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null message value, written keyless to a new message folder and read back."""
    values = tables.quake_messages(spark, tables_dir).where(F.col("value").isNotNull())
    folder = f"{new_work_dir(spark, 'publish')}/messages"
    write_messages(values, folder)
    return read_message_folder(spark, folder)


def feed_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyless JSON message per accepted feature of every landed document."""
    work = new_work_dir(spark, "produce")
    return producer.publish_features(spark, tables.feed_documents(spark, tables_dir),
                                     f"{work}/messages", work)


def feed_to_messages_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of the original producer, which sends a document's features all or none."""
    work = new_work_dir(spark, "produce-compat")
    return producer.publish_whole_documents(spark, tables.feed_documents(spark, tables_dir),
                                            f"{work}/messages", work)


def message_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from the earliest offset, every record kept."""
    work = new_work_dir(spark, "subscribe")
    return topic.subscribe(spark, stream_source(tables_dir, "quake_messages"), work)


def stream_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One drain of the topic from a fresh checkpoint: every available message, then stop."""
    work = new_work_dir(spark, "drain")
    return topic.drain(spark, stream_source(tables_dir, "quake_messages"), work,
                       f"{work}/checkpoint")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five dashboard results from one scan of the event table, with their row counts."""
    return dashboard.refresh(spark, _events(spark, tables_dir),
                             f"{new_work_dir(spark, 'dashboard')}/results")


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, UTC hour and chart label (``07:00 - 07:59``) of every stored row with a time."""
    events = _events(spark, tables_dir).where(F.col("time").isNotNull())
    return events.select("id", utc_hour_of("time").alias("utc_hour"),
                         label_of_hour(utc_hour_of("time")).alias("hour_label"))


def map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event map summarised by grid cell at seven zoom levels."""
    return analytics.map_cells(_events(spark, tables_dir))


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the revision history of every event as a table, and return it."""
    path = f"{new_work_dir(spark, 'history')}/event_history"
    history = revisions.event_history(_events(spark, tables_dir),
                                      tables.quake_messages(spark, tables_dir),
                                      tables.feed_documents(spark, tables_dir))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def unpublished_event_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm per fetched event that did not appear on the topic in time."""
    return alarms.unpublished_events(spark, stream_source(tables_dir, "feed_documents"),
                                     stream_source(tables_dir, "quake_messages"),
                                     new_work_dir(spark, "alarms"))
