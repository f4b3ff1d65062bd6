"""Retries, reruns and concurrent writers of the event table, and strict JSON input."""

import datetime as dt
import json
import subprocess
import sys

import pytest

from temblor.functions.codec import decode_messages
from temblor.operators import documents, feed
from temblor.plans import dashboard, ingest
from temblor.schema import FEED_DOCUMENT_SCHEMA, METADATA_KEYS, PROPERTY_KEYS, table_schema
from temblor.sources.event_table import EventTable
from temblor.streaming import loaders


def event_rows(spark, *ids):
    """Made-up event rows that hold little but an id."""
    time = dt.datetime(2026, 4, 10)
    rows = [{"id": i, "time": time, "event_date": time.date()} for i in ids]
    return spark.createDataFrame([tuple(r.get(f.name) for f in table_schema()) for r in rows],
                                 table_schema())


def feed_document(doc_id, *ids, mag="5.1", tail=""):
    """A made-up landed daily document with one feature per id."""
    features = [{"type": "Feature", "id": i,
                 "properties": {k: None for k in PROPERTY_KEYS} | {"mag": "MAG"},
                 "geometry": {"type": "Point", "coordinates": [1.5, 2.5, 3.5]}} for i in ids]
    body = {"type": "FeatureCollection", "metadata": {k: 1 for k in METADATA_KEYS},
            "features": features}
    row = {"doc_id": doc_id, "feed": "daily", "source_path": "x", "http_status": 200,
           "fetched_at": dt.datetime(2026, 4, 11),
           "body": json.dumps(body).replace('"MAG"', mag) + tail}
    return tuple(row.get(f.name) for f in FEED_DOCUMENT_SCHEMA)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_a_retried_batch_reports_its_rows_and_stores_them_once(spark, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.append(event_rows(spark, "a"))
    for _ in range(2):
        new = ingest.append_new(spark, table, event_rows(spark, "a", "b"), f"{scratch}/batch")
        assert ids(new) == ["b"]
    assert ids(table.scan()) == ["a", "b"]


def test_a_batch_that_died_before_its_append_is_completed(spark, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.reset()
    event_rows(spark, "b", "c").write.parquet(f"{scratch}/batch/new")
    new = ingest.append_new(spark, table, event_rows(spark, "b", "c"), f"{scratch}/batch")
    assert ids(new) == ids(table.scan()) == ["b", "c"]


def test_a_rerun_returns_only_its_own_rows(spark, scratch):
    source, events, work = (f"{scratch}/{x}" for x in ("docs", "events", "work"))
    for doc_id, expected in ((1, ["a", "b"]), (None, []), (2, ["c"])):
        if doc_id:
            rows = [feed_document(doc_id, "a", *expected)]
            spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA).write.mode("append").parquet(source)
        assert ids(loaders.load_feed_documents(spark, source, events, work)) == expected


def test_compaction_keeps_a_row_appended_just_before_its_lock(spark, scratch):
    class Raced(EventTable):
        def writer_lock(self):
            self.append(event_rows(spark, "late"))
            return super().writer_lock()

    table = Raced(spark, f"{scratch}/events")
    table.append(event_rows(spark, "a", "a"))
    assert ids(ingest.compact(spark, table, f"{scratch}/work")) == ["a", "late"]


def test_the_lock_of_a_dead_process_is_free(spark, scratch):
    code = (f"import os; from temblor.sources.event_table import EventTable\n"
            f"lock = EventTable(None, {scratch + '/events'!r}).writer_lock(); lock.__enter__()\n"
            "os._exit(1)")
    assert subprocess.run([sys.executable, "-c", code], check=False).returncode == 1
    with EventTable(spark, f"{scratch}/events").writer_lock():
        pass


def test_a_store_without_locks_needs_the_callers_word(spark):
    with pytest.raises(RuntimeError, match="single_writer"):
        with EventTable(spark, "s3a://bucket/events").writer_lock():
            pass
    with EventTable(spark, "s3a://bucket/events", single_writer=True).writer_lock():
        pass


def test_a_missing_table_reads_as_empty(spark, scratch):
    assert EventTable(spark, f"{scratch}/missing").scan().count() == 0


@pytest.mark.parametrize("value,ok", [
    ('{"id":"a"}', True), ('{"id":"a","mag":"x"}', True), ('{"id":"a"} junk', False),
    ('{"id":"a"}{"id":"b"}', False), ('{"id":"a"},{"id":"b"}', False), ("{'id':'a'}", False),
    ('{"id":"a","mag":NaN}', False), ("5", False), ("", False), (None, False)])
def test_a_message_is_exactly_one_json_object(spark, value, ok):
    row = decode_messages(spark.createDataFrame([(value,)], "value string")).first()
    assert (row.decodable, row.id) == (ok, "a" if ok else None)


@pytest.mark.parametrize("tail,n", [("", 1), (" junk", 0), ("{}", 0), (",{}", 0), (',"z":1', 0)])
def test_a_document_is_exactly_one_json_object(spark, tail, n):
    docs = spark.createDataFrame([feed_document(1, "a", tail=tail)], FEED_DOCUMENT_SCHEMA)
    assert feed.accepted_rows(docs).count() == n
    assert feed.rejections(docs).count() == 1 - n


@pytest.mark.parametrize("mag,value", [("5.1", 5.1), ("5", 5.0), ('"5.1"', None), ("true", None)])
def test_a_double_field_takes_only_numbers(spark, mag, value):
    docs = spark.createDataFrame([feed_document(1, "a", mag=mag)], FEED_DOCUMENT_SCHEMA)
    assert feed.accepted_rows(docs).first().mag == value


def test_flattened_document_keeps_its_paths(spark):
    docs = spark.createDataFrame([feed_document(1, "a")], FEED_DOCUMENT_SCHEMA)
    leaves = {r.path: r.value for r in documents.nested_flatten(docs).collect()}
    assert leaves["type"] == "FeatureCollection" and leaves["metadata_count"] == "1"
    assert leaves["features_0_geometry_coordinates_2"] == "3.5"
    assert leaves["features_0_properties_mag"] == "5.1" and leaves["features_0_id"] == "a"


def test_an_empty_table_has_one_freshness_row(spark):
    fresh = dashboard.dashboard_results(event_rows(spark))["freshness"].collect()
    assert [tuple(r) for r in fresh] == [(None, False)]
