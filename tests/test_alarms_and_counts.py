"""Alarms for unpublished events, kept dashboard counts, causes of late events, map and history."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from temblor.plans import dashboard_counts
from temblor.schema import FEED_DOCUMENT_SCHEMA, METADATA_KEYS, PROPERTY_KEYS, table_schema
from temblor.sources.event_table import EventTable
from temblor.sql import reference_sql
from temblor.streaming import alarms
from tests.compare import spark_rows

START = dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def land(spark, folder, doc_id, at, ids):
    """Add a made-up window document with these events."""
    features = [{"type": "Feature", "id": i, "properties": dict.fromkeys(PROPERTY_KEYS),
                 "geometry": {"coordinates": [1.0, 2.0, 3.0]}} for i in ids]
    body = json.dumps({"metadata": dict.fromkeys(METADATA_KEYS), "features": features})
    row = {"doc_id": doc_id, "feed": "window", "fetched_at": at, "http_status": 200, "body": body}
    spark.createDataFrame([tuple(row.get(f.name) for f in FEED_DOCUMENT_SCHEMA)],
                          FEED_DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def send(spark, folder, offset, at, text):
    """Add a made-up message to the topic's folder."""
    spark.createDataFrame([(offset, "quakes", 0, at, text.encode())],
                          "msg_offset long, topic string, topic_partition int, "
                          "published_at timestamp, value binary").coalesce(1).write.mode(
        "append").parquet(folder)


def test_alarms_over_restarts(spark, scratch):
    docs, topic = f"{scratch}/docs", f"{scratch}/topic"

    def watch():
        found = alarms.unpublished_events(spark, docs, topic, f"{scratch}/watch", max_per_trigger=1)
        return sorted((r.doc_id, r.id) for r in found.collect())

    land(spark, docs, 1, minutes(0), ["sent", "late", "never", "never", "before"])
    send(spark, topic, 1, minutes(-2 * 24 * 60), '{"id": "before"}')
    send(spark, topic, 2, minutes(5), '{"id": "sent"}')
    assert watch() == []  # no deadline has passed: the last message came just in time
    send(spark, topic, 3, minutes(6), '{"id": "late"}')
    assert watch() == [(1, "late"), (1, "never")]
    assert watch() == [(1, "late"), (1, "never")]  # nothing new, nothing repeated
    # The topic runs ahead: its messages are remembered for a document that comes later.
    send(spark, topic, 4, minutes(60), "unreadable")
    land(spark, docs, 2, minutes(10), ["late", "never", "other"])
    assert watch() == [(1, "late"), (1, "never"), (2, "never"), (2, "other")]


def events(spark, *rows):
    """Event rows from (id, day of April or None, magnitude)."""
    made = spark.createDataFrame(
        [(i, None if d is None else dt.datetime(2026, 4, d, 5, tzinfo=dt.timezone.utc), m, START)
         for i, d, m in rows], "id string, time timestamp, mag double, generated timestamp")
    made = made.withColumn("event_date", F.to_date("time"))
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in table_schema()])


def full_count(spark, table, scratch):
    """The charts of counts that are made anew."""
    path = f"{scratch}/anew-{len(table.scan().inputFiles())}"
    dashboard_counts.refresh(table, path)
    return spark_rows(dashboard_counts.charts(spark, path))


def test_counts_read_changed_days_only(spark, scratch):
    table, counts = EventTable(spark, f"{scratch}/events"), f"{scratch}/counts"
    table.reset()
    assert dashboard_counts.refresh(table, counts) == []
    assert dashboard_counts.charts(spark, counts).count() == 24
    table.append(events(spark, ("a", 1, 1.0), ("b", 2, -0.0), ("c", 3, float("nan")), ("d", None, 0.0)))
    assert dashboard_counts.refresh(table, counts) == ["2026-04-01", "2026-04-02", "2026-04-03", "none"]
    assert dashboard_counts.refresh(table, counts) == []
    table.append(events(spark, ("a", 1, 1.0), ("e", None, 2.0)))  # an old day, and a copy
    assert dashboard_counts.refresh(table, counts) == ["2026-04-01", "none"]
    got = {(r.chart, r.bucket): r.n_events for r in dashboard_counts.charts(spark, counts).collect()}
    assert {k: n for k, n in got.items() if n} == {
        ("hour", 5.0): 4, ("magnitude", 0.0): 2, ("magnitude", 1.0): 2, ("magnitude", 2.0): 1}
    assert spark_rows(dashboard_counts.charts(spark, counts)) == full_count(spark, table, scratch)
    plan = dashboard_counts.events_of(table.scan(), ["2026-04-01"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [")[1][:80]


def test_counts_forget_days_without_rows(spark, scratch):
    table, counts = EventTable(spark, f"{scratch}/events"), f"{scratch}/counts"
    table.append(events(spark, ("a", 1, 1.0), ("b", 2, 3.0)))
    dashboard_counts.refresh(table, counts)
    events(spark, ("b", 2, 3.0)).write.parquet(f"{scratch}/kept")
    table.replace(f"{scratch}/kept")
    assert dashboard_counts.refresh(table, counts) == ["2026-04-01", "2026-04-02"]
    assert spark_rows(dashboard_counts.charts(spark, counts)) == full_count(spark, table, scratch)
    assert dashboard_counts.refresh(table, counts) == []
