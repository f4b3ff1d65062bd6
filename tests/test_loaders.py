"""Loaders: expected rows, replays and restarts that add nothing, batch-size invariance."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from temblor.plans import ingest
from temblor.session import stream_source
from temblor.sources import tables
from temblor.schema import table_schema
from temblor.sources.event_table import EventTable
from temblor.streaming import loaders, topic
from tests import feed_reference as ref
from tests.compare import norm
from tests.test_message_jobs import _new_rows, ts

UTC = dt.timezone.utc


def stored_copy(spark, tables_dir, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.reset()
    table.append(tables.quake_events(spark, tables_dir))
    return table


def key_rows(df):
    return sorted((tuple(norm(x) for x in (r.id, r.generated, r.time, r.updated, r.mag, r.title))
                  for r in df.select("id", "generated", "time", "updated", "mag", "title")
                  .collect()), key=repr)


def expected_rows(flat_rows):
    return sorted((tuple(norm(x) for x in (r["id"], ts(r["generated"]), ts(r["time"]),
                                          ts(r["updated"]), r["mag"], r["title"]))
                   for r in flat_rows), key=repr)


def _stored_ids(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "quake_events.parquet"), columns=["id"])
    return {i for i in t.column("id").to_pylist() if i is not None}


@pytest.mark.parametrize("feeds", [("window",), ("daily",), ("window", "daily")])
def test_document_loader(spark, sf001, scratch, feeds):
    table = stored_copy(spark, sf001, scratch)
    before = table.scan().count()
    source = stream_source(sf001, "feed_documents")
    got = loaders.load_feed_documents(spark, source, table.path, f"{scratch}/run1", feeds=feeds)
    stored = _stored_ids(sf001)
    rows = [r for r in ref.accepted_rows(sf001, window_filter=True) if r["feed"] in feeds]
    best = ref.first_copies(rows, ref.load_order)
    expected = expected_rows(r for i, r in best.items() if i not in stored)
    assert key_rows(got) == expected
    assert table.scan().count() == before + len(expected)
    # A replay from a fresh checkpoint adds nothing; so does a restart on the same one.
    again = loaders.load_feed_documents(spark, source, table.path, f"{scratch}/run2", feeds=feeds)
    assert again.count() == 0
    same = loaders.load_feed_documents(spark, source, table.path, f"{scratch}/run3", feeds=feeds,
                                       checkpoint=f"{scratch}/run1/checkpoint")
    assert same.count() == 0
    assert table.scan().count() == before + len(expected)


def test_document_quarantine_keeps_raw_text(spark, odd, scratch):
    table = stored_copy(spark, odd, scratch)
    loaders.load_feed_documents(spark, stream_source(odd, "feed_documents"), table.path,
                                f"{scratch}/run")
    quarantine = spark.read.parquet(f"{scratch}/run/batches/*/quarantine")
    assert quarantine.count() > 0
    bad_docs = quarantine.where(F.col("reason") == "bad_document")
    assert bad_docs.count() == sum(1 for d in ref.load_documents(odd) if ref.parse(d) is None)


def split_topic(tables_dir, folder, parts):
    t = pq.read_table(os.path.join(tables_dir, "quake_messages.parquet")).sort_by("msg_offset")
    os.makedirs(folder)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        # Distinct modification times keep the file stream in offset order.
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (stamp, stamp))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_message_loader(spark, scale, scratch, request):
    tables_dir = request.getfixturevalue(scale)
    table = stored_copy(spark, tables_dir, scratch)
    source = stream_source(tables_dir, "quake_messages")
    got = loaders.load_messages(spark, source, table.path, f"{scratch}/run1")
    assert key_rows(got) == expected_rows(_new_rows(tables_dir).values())
    rejects = spark.read.parquet(f"{scratch}/run1/batches/*/rejects")
    assert rejects.count() > 0
    assert loaders.load_messages(spark, source, table.path, f"{scratch}/run2").count() == 0


def test_message_loader_batch_invariant(spark, sf001, scratch):
    folder = f"{scratch}/topic"
    split_topic(sf001, folder, 6)
    one = stored_copy(spark, sf001, f"{scratch}/one")
    many = stored_copy(spark, sf001, f"{scratch}/many")
    loaders.load_messages(spark, folder, one.path, f"{scratch}/one/run")
    loaders.load_messages(spark, folder, many.path, f"{scratch}/many/run", max_per_trigger=1)
    assert key_rows(one.scan()) == key_rows(many.scan())


def test_compat_loader_keeps_every_copy(spark, sf001, scratch):
    table = stored_copy(spark, sf001, scratch)
    got = loaders.load_messages(spark, stream_source(sf001, "quake_messages"), table.path,
                                f"{scratch}/run", compat=True)
    assert got.where(F.col("magType").isNotNull()).count() == 0
    stored = _stored_ids(sf001)
    msgs = pq.read_table(os.path.join(sf001, "quake_messages.parquet")).num_rows
    from tests.test_message_jobs import decode
    expected = sum(1 for _o, _r, ok, f in decode(sf001) if not ok or f["id"] not in stored)
    assert got.count() == expected
    assert msgs >= expected


def test_compaction_is_idempotent(spark, odd, scratch):
    table = stored_copy(spark, odd, scratch)
    first = key_rows(ingest.compact(spark, table, f"{scratch}/c1"))
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) == len(_stored_ids(odd))
    assert key_rows(ingest.compact(spark, table, f"{scratch}/c2")) == first


def test_compaction_keeps_the_earliest_version(spark, odd, scratch):
    table = stored_copy(spark, odd, scratch)
    kept = {r.id: (r.generated, r.updated, r.mag, r.status)
            for r in ingest.compact(spark, table, f"{scratch}/c").collect()}
    rows = pq.read_table(os.path.join(odd, "quake_events.parquet"),
                         columns=["id", "generated", "updated", "mag", "status"]).to_pylist()

    def order(r):
        # Earliest generated, then updated, then smallest mag, then status; nulls last.
        return tuple((r[c] is None, r[c] if r[c] is not None else 0)
                     for c in ("generated", "updated", "mag", "status"))
    best = {}
    for r in rows:
        if r["id"] is not None and (r["id"] not in best or order(r) < order(best[r["id"]])):
            best[r["id"]] = r
    assert set(kept) == set(best)
    for i, r in best.items():
        want = (r["generated"], r["updated"], r["mag"], r["status"])
        assert tuple(norm(x) for x in kept[i]) == tuple(norm(x) for x in want), i


def _files_by_date(table):
    out = {}
    for f in table.scan().inputFiles():
        out.setdefault(f.split("/event_date=")[1].split("/")[0], set()).add(f)
    return out


def test_merging_small_files_keeps_rows_and_other_dates(spark, sf001, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.reset()
    events = tables.quake_events(spark, sf001)
    for _ in range(3):
        table.append(events)
    dates = sorted(d for d in _files_by_date(table) if d != "__HIVE_DEFAULT_PARTITION__")
    first, last = dt.date.fromisoformat(dates[0]), dt.date.fromisoformat(dates[3])
    rows_before = key_rows(table.scan())
    files_before = _files_by_date(table)
    merged = ingest.merge_small_files(spark, table, f"{scratch}/m", first, last)
    assert key_rows(table.scan()) == rows_before
    assert merged.count() == sum(1 for r in table.scan().select("event_date").collect()
                                 if r.event_date and first <= r.event_date <= last)
    files_after = _files_by_date(table)
    for d in dates[:4]:
        assert len(files_after[d]) < len(files_before[d])
    for d in files_before:
        if d not in dates[:4]:
            assert files_after[d] == files_before[d], d


def test_reset_leaves_an_empty_table_ready_for_appends(spark, odd, scratch):
    table = stored_copy(spark, odd, scratch)
    table.reset()
    assert table.scan().count() == 0
    assert table.scan().schema == table_schema()
    table.append(tables.quake_events(spark, odd).limit(3))
    assert table.scan().count() == 3


def test_drain_resumes_from_checkpoint(spark, sf001, scratch):
    folder = f"{scratch}/topic"
    split_topic(sf001, folder, 2)
    first_file = os.path.join(folder, "part-001.parquet")
    held = f"{scratch}/held.parquet"
    os.rename(first_file, held)
    ck = f"{scratch}/ck"
    n1 = topic.drain(spark, folder, f"{scratch}/d1", ck).count()
    assert topic.drain(spark, folder, f"{scratch}/d2", ck).count() == 0
    os.rename(held, first_file)
    n3 = topic.drain(spark, folder, f"{scratch}/d3", ck).count()
    total = pq.read_table(os.path.join(sf001, "quake_messages.parquet")).num_rows
    assert n1 + n3 == total


def test_live_hourly_counts_match_appended_rows(spark, sf001, scratch):
    table = stored_copy(spark, sf001, scratch)
    appended = loaders.load_messages(spark, stream_source(sf001, "quake_messages"), table.path,
                                     f"{scratch}/loader")
    counts = loaders.live_hourly_counts(spark, f"{scratch}/loader", f"{scratch}/counts")
    rows = {r.hour: r.n_new for r in counts.collect()}
    assert sorted(rows) == list(range(24))
    assert sum(rows.values()) == appended.where(F.col("time").isNotNull()).count()
    # Restarting the counting query on its checkpoint counts nothing twice.
    again = loaders.live_hourly_counts(spark, f"{scratch}/loader", f"{scratch}/counts")
    assert {r.hour: r.n_new for r in again.collect()} == rows
