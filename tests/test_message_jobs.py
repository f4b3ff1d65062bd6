"""Message jobs against a plain-Python decoding of the same topic records."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from temblor import jobs
from temblor.schema import FIELDS
from tests.compare import norm, spark_rows

UTC = dt.timezone.utc


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _field(kind, v):
    if v is None:
        return None
    if kind in ("int", "bigint"):
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "string":
        return v if isinstance(v, str) else json.dumps(v)
    if kind == "array<double>":
        if not isinstance(v, list):
            return None
        return [float(x) if isinstance(x, (int, float)) else None for x in v]
    raise AssertionError(kind)


def decode(tables_dir):
    path = os.path.join(tables_dir, "quake_messages.parquet")
    for m in pq.read_table(path).to_pylist():
        raw = None if m["value"] is None else m["value"].decode("utf-8")
        obj = None
        if raw:
            try:
                obj = json.loads(raw)
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            obj = None
        fields = {f.name: (_field(f.wire.simpleString(), obj.get(f.name)) if obj else None)
                  for f in FIELDS}
        yield m["msg_offset"], raw, obj is not None, fields


def ts(ms):
    if ms is None:
        return None
    seconds = int(ms / 1000) if ms >= 0 else -int(-ms / 1000)
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_json_decode(spark, tables_dir):
    expected = Counter(tuple(norm(x) for x in (off, *f.values(), raw))
                       for off, raw, _ok, f in decode(tables_dir))
    assert spark_rows(jobs.json_decode(spark, tables_dir)) == expected


def test_epoch_clocks(spark, tables_dir):
    expected = Counter(tuple(norm(x) for x in (off, ts(f["generated"]), ts(f["time"]),
                                               ts(f["updated"])))
                       for off, _raw, ok, f in decode(tables_dir) if ok)
    assert spark_rows(jobs.epoch_ms_to_timestamp(spark, tables_dir)) == expected


def _stored_ids(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "quake_events.parquet"), columns=["id"])
    return {i for i in t.column("id").to_pylist() if i is not None}


def _new_rows(tables_dir):
    stored = _stored_ids(tables_dir)
    best = {}
    for off, _raw, ok, f in decode(tables_dir):
        if not ok or f["id"] is None or f["id"] in stored:
            continue
        key = (f["generated"] is None, f["generated"] or 0, f["updated"] is None,
               f["updated"] or 0, off)
        if f["id"] not in best or key < best[f["id"]][0]:
            best[f["id"]] = (key, f)
    return {i: f for i, (_k, f) in best.items()}


def test_new_events_preview(spark, tables_dir):
    rows = _new_rows(tables_dir)
    first = sorted(rows, key=lambda i: i.encode())[:5]
    expected = Counter(tuple(norm(x) for x in (pos, i, ts(rows[i]["time"]), rows[i]["title"]))
                       for pos, i in enumerate(first, 1))
    assert spark_rows(jobs.new_events_preview(spark, tables_dir)) == expected


def test_stale_revisions(spark, tables_dir):
    events = pq.read_table(os.path.join(tables_dir, "quake_events.parquet"),
                           columns=["id", "updated"]).to_pylist()
    stored = {}
    for e in events:
        if e["id"] is not None and e["updated"] is not None:
            stored[e["id"]] = max(stored.get(e["id"], e["updated"]), e["updated"])
    latest = {}
    for off, _raw, ok, f in decode(tables_dir):
        if not ok or f["id"] is None or f["updated"] is None:
            continue
        u = ts(f["updated"])
        key = (u, -off)
        if f["id"] not in latest or key > latest[f["id"]][0]:
            latest[f["id"]] = (key, f["mag"])
    expected = Counter()
    for i, ((u, _o), mag) in latest.items():
        if i in stored and u > stored[i]:
            expected[tuple(norm(x) for x in (i, stored[i], u, mag))] += 1
    assert spark_rows(jobs.stale_revisions(spark, tables_dir)) == expected
