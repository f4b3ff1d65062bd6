"""Replacing the event table safely, and publishing whole documents."""

import datetime as dt
import json

from temblor.functions.codec import decode_messages
from temblor.plans import ingest, producer
from temblor.schema import FEED_DOCUMENT_SCHEMA
from temblor.sources.event_table import EventTable
from tests.test_recovery import event_rows, feed_document, ids


class Interrupted(EventTable):
    """A table whose replacement stops after its old content is gone."""

    def _finish_replacement(self):
        if self._unfinished() is not None:
            event_rows(self.spark).write.mode("overwrite").parquet(self.path)
            raise KeyboardInterrupt


def interrupt(table, staged, **days):
    try:
        Interrupted(table.spark, table.path).replace(staged, **days)
    except KeyboardInterrupt:
        return
    raise AssertionError("not interrupted")


def test_an_interrupted_replacement_loses_no_row(spark, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.append(event_rows(spark, "a", "a", "b"))
    event_rows(spark, "a", "b").write.parquet(f"{scratch}/staged")
    interrupt(table, f"{scratch}/staged")
    assert ids(table.scan()) == ["a", "b"]
    day = dt.date(2026, 4, 10)
    assert ids(table.scan_near(day, day, 0)) == ["a", "b"]
    table.append(event_rows(spark, "c"))
    assert ids(table.scan()) == ["a", "b", "c"]
    assert ids(ingest.compact(spark, table, f"{scratch}/work")) == ["a", "b", "c"]


def test_merging_revisions_twice_changes_nothing(spark, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.append(event_rows(spark, "a", "a", "b", None))
    # Made-up messages: a later revision, an event that is not stored, and one without an id.
    sent = [{"id": "a", "updated": 5000, "mag": 1.5}, {"id": "a", "updated": 4000},
            {"id": "c", "mag": 2.0}, {"id": "c", "mag": 1.0}, {"id": None}]
    sent = spark.createDataFrame([(i, json.dumps(m).encode()) for i, m in enumerate(sent)],
                                 "msg_offset long, value binary")
    for run in range(2):
        rows = ingest.merge_revisions(table, sent, f"{scratch}/{run}").collect()
        assert sorted((r.id, r.mag) for r in rows) == [("a", 1.5), ("b", None), ("c", 1.0)]


def test_a_document_is_published_whole_or_not_at_all(spark, scratch):
    docs = [feed_document(1, "a", None), feed_document(2, "b", "c"), feed_document(3, tail="x"),
            feed_document(4)]
    # Made-up fault: one of document 2's features lacks its geometry.
    body = json.loads(docs[1][-1])
    del body["features"][1]["geometry"]
    docs[1] = (*docs[1][:-1], json.dumps(body))
    sent = producer.publish_whole_documents(
        spark, spark.createDataFrame(docs, FEED_DOCUMENT_SCHEMA), f"{scratch}/topic", scratch)
    rows = decode_messages(sent).collect()
    assert sorted((r.doc_id, r.feature_pos, r.id, r.type) for r in rows) == [
        (1, 0, "a", "Feature"), (1, 1, None, "Feature")]
    stopped = spark.read.parquet(f"{scratch}/stopped").collect()
    assert sorted((r.doc_id, r.feature_pos, r.reason) for r in stopped if r.doc_id == 2) == [
        (2, 1, "missing_key")]
    assert {r.doc_id for r in stopped} == {2, 3}
