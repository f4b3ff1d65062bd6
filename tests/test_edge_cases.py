"""Hand-written inputs for the corner cases of each operator, in default and compat modes.

All rows here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from temblor.functions import (
    epoch_ms_to_timestamp, hover_text, plain_double_text, request_url, utc_hour,
)
from temblor.functions.codec import encode_event
from temblor.operators import analytics, documents, feed, messages
from temblor.operators.dedup import asc_nulls_last, drop_stored, first_copy
from temblor.plans import ingest
from temblor.schema import FEED_DOCUMENT_SCHEMA, MESSAGE_SCHEMA, table_schema
from temblor.sources.event_table import rows_near_dates

UTC = dt.timezone.utc


def naive(ts):
    return ts.replace(tzinfo=None) if ts else ts


# ---------------------------------------------------------------- clocks and text

def test_epoch_ms_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1704067200999,), (-1500,), (None,)], "ms long")
    got = [r.t for r in df.select(epoch_ms_to_timestamp("ms").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59), None]


def test_utc_hour_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1730626200000,)], "ms long")
        row = df.select(utc_hour(epoch_ms_to_timestamp("ms")).alias("h"),
                        F.unix_seconds(epoch_ms_to_timestamp("ms")).alias("s")).first()
        assert (row.h, row.s) == (9, 1730626200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_plain_double_text(spark):
    values = [10.0, -0.5, 14.35, 0.0001, -1.25e-5, 1.5e7, 123456789.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_double_text(F.col("x")).alias("t")).collect()]
    assert got == ["10.0", "-0.5", "14.35", "0.0001", "-0.0000125", "15000000.0",
                   "123456789.5", "0.0"]


def test_hover_text_escapes_and_blanks(spark):
    t = dt.datetime(2026, 4, 1, 7, 19, 29, tzinfo=UTC)
    df = spark.createDataFrame([(None, t, [10.0, -0.5, 14.35]), ("a<b & c>", None, None)],
                               "title string, time timestamp, c array<double>")
    first, second = [r.h for r in df.select(hover_text("title", "time", "c").alias("h"))
                     .collect()]
    span = '<span style="font-size: 20px;">'
    assert first == (f"{span}</span><br>{span}Time:</span> {span}2026-04-01 07:19:29+00:00"
                     f"</span><br>{span}Geometry coordinates:</span> {span}[10.0, -0.5, 14.35]"
                     "</span>")
    assert second.startswith(f"{span}a&lt;b &amp; c&gt;</span>")
    assert second.endswith(f"{span}</span>")


def test_request_url_drops_zone_and_fraction(spark):
    s = dt.datetime(2026, 4, 1, 0, 5, 0, 123000, tzinfo=UTC)
    df = spark.createDataFrame([(s, s + dt.timedelta(minutes=5))], "s timestamp, e timestamp")
    url = df.select(request_url("s", "e").alias("u")).first().u
    assert url.endswith("?format=geojson&starttime=2026-04-01T00:05:00"
                        "&endtime=2026-04-01T00:10:00&minmagnitude=0")


# ---------------------------------------------------------------- messages

def _messages(spark, values):
    rows = [(i, "seismic-events", 0, None, None if v is None else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_default_and_compat(spark):
    msg = json.dumps({"magType": "md", "gap": 25.5, "tz": -480, "radius": 10, "id": "x1"})
    df = _messages(spark, [msg])
    row = messages.decoded(df).first()
    assert (row.magType, row.gap, row.tz, row.radius) == ("md", 25.5, "-480", 10.0)
    old = messages.decoded(df, compat=True).first()
    assert (old.magType, old.gap, old.tz) == (None, None, "-480")
    whole = messages.decoded(_messages(spark, ['{"gap": 25.0}']), compat=True).first()
    assert whole.gap is None


def test_reject_reasons(spark):
    df = _messages(spark, [None, "", "{bad", "[1, 2]", '{"id": null}', '{"id": "ok"}'])
    got = {r.msg_offset: r.reason for r in messages.rejects(df).collect()}
    assert got == {0: "null_value", 1: "empty", 2: "malformed", 3: "malformed", 4: "null_id"}


def test_compat_loader_keeps_unreadable_rows(spark):
    df = _messages(spark, ["{bad", '{"id": "a", "time": 1}', '{"id": "a", "time": 1}'])
    rows = ingest.message_candidates(df, compat=True).collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r.id is None) == 1


def test_same_new_id_twice_keeps_earlier_generated(spark):
    a = json.dumps({"id": "a", "generated": 2000, "mag": 1.0})
    b = json.dumps({"id": "a", "generated": 1000, "mag": 2.0})
    rows = ingest.message_candidates(_messages(spark, [a, b])).collect()
    assert [(r.id, r.mag) for r in rows] == [("a", 2.0)]


def test_stored_id_keeps_stored_row(spark):
    incoming = spark.createDataFrame([("a", 5.0), ("b", 1.0), (None, 0.0)], "id string, mag double")
    stored = spark.createDataFrame([("a",), (None,)], "id string")
    for n in (None, 3):
        got = {(r.id, r.mag) for r in drop_stored(incoming, stored, "id", n).collect()}
        assert got == {(None, 0.0), ("b", 1.0)}


def test_encode_decode_round_trip(spark, sf001):
    from temblor.sources import tables
    from temblor.functions.codec import to_table_form
    from temblor.schema import FIELD_NAMES
    events = tables.quake_events(spark, sf001)
    values = events.select(encode_event(events).alias("value"), "event_date")
    decoded = messages.decode_messages(values)
    back = to_table_form(decoded.select(*FIELD_NAMES))
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in events.columns])), 256)
    assert (events.select(key.alias("k")).exceptAll(back.select(key.alias("k"))).count()
            == 0)
    assert back.count() == events.count()


# ---------------------------------------------------------------- feed documents

def _doc(spark, body, doc_id=1, feed_name="window", status=200):
    start = dt.datetime(2026, 4, 1, tzinfo=UTC)
    row = (doc_id, feed_name, "p", start, start + dt.timedelta(minutes=5), 0.0, start, status,
           body if isinstance(body, str) or body is None else json.dumps(body))
    return spark.createDataFrame([row], FEED_DOCUMENT_SCHEMA)


META = {"generated": 1, "url": "u", "title": "t", "status": 200, "api": "1.0", "count": 1}
PROPS = {k: None for k in ("mag", "place", "time", "updated", "url", "detail", "status",
                           "tsunami", "sig", "net", "code", "ids", "sources", "types", "nst",
                           "dmin", "rms", "gap", "magType", "title")}


def _feature(**changes):
    f = {"type": "Feature", "properties": dict(PROPS), "geometry": {"coordinates": [1, 2, 3]},
         "id": "ev1"}
    f["properties"].update(changes.pop("properties", {}))
    f.update(changes)
    return f


def test_empty_features_give_no_rows(spark):
    doc = _doc(spark, {"metadata": META, "features": []})
    assert feed.check_features(feed.parse_documents(doc)).count() == 0
    assert feed.rejections(doc).count() == 0


def test_optional_keys_absent_and_null_mag_accepted(spark):
    doc = _doc(spark, {"metadata": META, "features": [_feature()]})
    rows = feed.accepted_rows(doc).collect()
    assert len(rows) == 1 and rows[0].mag is None and rows[0].tz is None
    assert rows[0].radius == 3.0


def test_bad_features_rejected_alone(spark):
    no_mag = _feature()
    del no_mag["properties"]["mag"]
    short = _feature(geometry={"coordinates": [1, 2]}, id="ev2")
    null_geometry = _feature(geometry=None, id="ev3")
    doc = _doc(spark, {"metadata": META,
                       "features": [no_mag, short, null_geometry, _feature(id="ev4")]})
    got = {r.feature_pos: r.reason for r in feed.rejections(doc).collect()}
    assert got == {0: "missing_key", 1: "short_coordinates", 2: "short_coordinates"}
    assert [r.id for r in feed.accepted_rows(doc).collect()] == ["ev4"]


def test_bad_documents(spark):
    for body, status in (("<html>busy</html>", 503), ('{"metadata": {', 200), (None, None),
                         ({"metadata": {"url": "u"}, "features": []}, 200),
                         ({"metadata": META, "features": {}}, 200)):
        got = [(r.feature_pos, r.reason) for r in feed.rejections(
            _doc(spark, body, status=status)).collect()]
        assert got == [(None, "bad_document")]


def test_event_type_default_and_compat(spark):
    doc = _doc(spark, {"metadata": META,
                       "features": [_feature(properties={"type": "quarry blast"})]})
    assert feed.accepted_rows(doc).first().type == "quarry blast"
    assert feed.accepted_rows(doc, compat=True).first().type == "Feature"


def test_json_leaves_default_and_compat(spark):
    body = '{"a":{"b":1},"c":[1,{"d":2}],"e":null,"f":[]}'
    df = spark.createDataFrame([(1, body)], "k long, j string").select(
        "k", F.expr("parse_json(j)").alias("v"))
    got = sorted((r.path, r.value) for r in documents.json_leaves(df, "k", "v").collect())
    assert got == [("a_b", "1"), ("c_0", "1"), ("c_1_d", "2"), ("e", None)]
    old = sorted(r.path for r in documents.json_leaves(df, "k", "v", compat=True).collect())
    assert old == ["a_b", "c_1_d", "e"]


def test_window_filter_edges(spark):
    start = dt.datetime(2026, 4, 1, tzinfo=UTC)
    end_ms = int((start + dt.timedelta(minutes=5)).timestamp() * 1000)
    rows = [(end_ms - 1, 0.0), (end_ms, 1.0), (end_ms - 2, -0.5), (end_ms - 3, None)]
    df = spark.createDataFrame(
        [(start, start + dt.timedelta(minutes=5), 0.0, t, m) for t, m in rows],
        "window_start timestamp, window_end timestamp, min_magnitude double, time long, "
        "mag double")
    assert [r.time for r in feed.window_filter(df).collect()] == [end_ms - 1]


# ---------------------------------------------------------------- event table analytics

def _events(spark, rows):
    return spark.createDataFrame(rows, table_schema())


def _row(**values):
    return tuple(values.get(f.name) for f in table_schema().fields)


def test_two_peaks_and_zero_fill(spark):
    events = _events(spark, [_row(time=dt.datetime(2026, 4, 1, 7, 30, tzinfo=UTC)),
                             _row(time=dt.datetime(2026, 4, 2, 8, 0, tzinfo=UTC)), _row()])
    rows = analytics.peak_flag(analytics.hourly_distribution(events)).collect()
    assert len(rows) == 24
    assert sum(1 for r in rows if r.n_events == 0) == 22
    assert sorted(r.hour for r in rows if r.is_peak) == [7, 8]


def test_empty_table(spark):
    events = _events(spark, [])
    fresh = analytics.table_freshness(events).first()
    assert (fresh.latest_generated, fresh.has_rows) == (None, False)
    hours = analytics.peak_flag(analytics.hourly_distribution(events)).collect()
    assert [r.n_events for r in hours] == [0] * 24 and all(r.is_peak for r in hours)
    assert analytics.magnitude_distribution(events).count() == 0
    assert analytics.recent_entries(events).count() == 0
    assert analytics.distinct_magnitudes(events).count() == 0
    bounds = analytics.distribution_upper_bound(events).first()
    assert (bounds.hourly_bound, bounds.magnitude_bound) == (0.0, None)
    assert analytics.revision_lag_quantiles(events).count() == 0


def test_recent_entries_break_ties_by_id(spark):
    g = dt.datetime(2026, 4, 1, tzinfo=UTC)
    events = _events(spark, [_row(generated=g, time=g, id=f"id{i}") for i in range(6)])
    got = [(r.pos, r.id) for r in analytics.recent_entries(events).collect()]
    assert got == [(1, "id5"), (2, "id4"), (3, "id3"), (4, "id2"), (5, "id1")]


def test_magnitudes_floor_and_signed_zero(spark):
    events = _events(spark, [_row(mag=-0.5), _row(mag=0.0), _row(mag=-0.0), _row(mag=None),
                             _row(mag=float("nan"))])
    assert analytics.min_magnitude_filter(events).count() == 2
    dist = {r.mag: r.n_events for r in analytics.magnitude_distribution(events).collect()}
    assert dist == {-0.5: 1, 0.0: 2}
    assert str(analytics.distinct_magnitudes(events).collect()[-1].mag) == "0.0"


def test_window_counts_end_belongs_to_next_window(spark):
    edge = dt.datetime(2026, 4, 1, 0, 5, tzinfo=UTC)
    events = _events(spark, [_row(time=edge, id="a"), _row(time=edge, id="a"),
                             _row(time=edge - dt.timedelta(seconds=1), id="b")])
    got = {naive(r.window_start): (r.n_events, r.n_ids)
           for r in analytics.window_event_counts(events).collect()}
    assert got == {dt.datetime(2026, 4, 1, 0, 5): (2, 1), dt.datetime(2026, 4, 1): (1, 1)}


def test_first_copy_orders_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("a", 7, 3)],
                               "id string, g long, n int")
    got = first_copy(df, "id", asc_nulls_last("g")).first()
    assert (got.g, got.n) == (5, 2)


def test_strict_producer_stops_on_a_bad_feature(spark, scratch):
    import pytest

    from temblor.plans import producer
    bad = _feature(geometry={"coordinates": [1, 2]})
    doc = _doc(spark, {"metadata": META, "features": [_feature(), bad]})
    with pytest.raises(producer.RejectedInput):
        producer.publish_features(spark, doc, f"{scratch}/topic", scratch, compat=True)
    sent = producer.publish_features(spark, doc, f"{scratch}/topic2", f"{scratch}/w2")
    assert sent.count() == 1


def test_landed_files_read_as_documents(spark, sf001, scratch):
    import os

    from temblor.sources import tables
    from temblor.sources.landing import read_landed_files
    daily = [r for r in tables.feed_documents(spark, sf001).where("feed = 'daily'").collect()
             if r.body is not None]
    for r in daily:
        with open(os.path.join(scratch, f"{r.doc_id}.geojson"), "w", encoding="utf-8") as fh:
            fh.write(r.body)
    landed = read_landed_files(spark, scratch)
    assert sorted(r.body for r in landed.collect()) == sorted(r.body for r in daily)
    metas = documents.snapshot_metadata(landed).collect()
    assert all(m.parsed for m in metas)
    assert sum(m.n_features for m in metas) == feed.check_features(
        feed.parse_documents(landed)).count()


def test_json_leaves_mixed_arrays_walk_to_the_bottom(spark):
    body = '{"c":[1,{"d":[{"e":{"f":2}}]}],"g":{}}'
    df = spark.createDataFrame([(1, body)], "k long, j string").select(
        "k", F.expr("parse_json(j)").alias("v"))
    got = sorted((r.path, r.value) for r in documents.json_leaves(df, "k", "v").collect())
    assert got == [("c_0", "1"), ("c_1_d_0_e_f", "2")]


def test_nesting_depth():
    assert documents.nesting_depth("OBJECT<a: OBJECT<b: BIGINT>>") == (2, True)
    assert documents.nesting_depth("OBJECT<`a<b`: ARRAY<VARIANT>>") == (2, False)


def test_dashboard_results_match_the_single_queries(spark, odd):
    from temblor.plans import dashboard
    from temblor.sources import tables
    events = tables.quake_events(spark, odd)
    results = dashboard.dashboard_results(events)
    singles = {"freshness": analytics.table_freshness(events),
               "hourly_chart": analytics.hourly_chart(events),
               "magnitude_chart": analytics.magnitude_chart(events),
               "recent_entries": analytics.recent_entries(events)}
    for name, df in singles.items():
        got = sorted(map(tuple, results[name].collect()), key=repr)
        assert got == sorted(map(tuple, df.collect()), key=repr), name
    assert results["map_points"].count() == events.count()


def test_dashboard_refresh_writes_the_single_queries(spark, odd, scratch):
    from temblor.plans import dashboard
    from temblor.sources import tables
    events = tables.quake_events(spark, odd)
    summary = {r.result: r for r in dashboard.refresh(spark, events, scratch).collect()}
    singles = {"freshness": analytics.table_freshness(events),
               "hourly_chart": analytics.hourly_chart(events),
               "magnitude_chart": analytics.magnitude_chart(events),
               "recent_entries": analytics.recent_entries(events),
               "map_points": analytics.map_points(events)}
    assert set(summary) == set(singles)
    for name, df in singles.items():
        got = sorted(map(tuple, spark.read.parquet(summary[name].path).collect()), key=repr)
        assert got == sorted(map(tuple, df.collect()), key=repr), name
        assert summary[name].n_rows == len(got)


def test_row_digest_treats_signed_zero_and_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", 0.0, None), ("a", -0.0, None), ("a", 0.0, "x")],
                               "id string, mag double, t string")
    digests = [r.d for r in df.select(analytics.row_digest(df).alias("d")).collect()]
    assert digests[0] == digests[1] != digests[2]


def test_bands_edges_signed_zero_and_missing_values(spark):
    rows = [(1.0,), (1.49,), (1.5,), (-0.0,), (0.0,), (-0.3,), (float("nan"),), (None,)]
    df = spark.createDataFrame(rows, "mag double")
    got = sorted(tuple(r) for r in analytics.banded_counts(df, "mag", 0.5).collect())
    assert got == [(-0.5, 0.0, 1), (0.0, 0.5, 2), (1.0, 1.5, 2), (1.5, 2.0, 1)]


def test_depth_bands_include_negative_depths(spark):
    df = spark.createDataFrame([(-3.2,), (0.0,), (9.99,), (10.0,), (700.5,)], "radius double")
    got = sorted(tuple(r) for r in analytics.depth_bands(df).collect())
    assert got == [(-10.0, 0.0, 1), (0.0, 10.0, 2), (10.0, 20.0, 1), (700.0, 710.0, 1)]


def test_network_volume_counts_copies_ids_and_shares(spark):
    day = dt.date(2026, 4, 10)
    rows = [("us", "a", day), ("us", "a", day), ("us", "b", day), (None, "c", day),
            ("ak", None, day), (None, None, None)]
    df = spark.createDataFrame(rows, "net string, id string, event_date date")
    got = {r.net: (r.n_rows, r.n_ids, r.day_share)
           for r in analytics.network_volume(df).collect()}
    assert got == {"us": (3, 2, 0.6), None: (1, 1, 0.2), "ak": (1, 0, 0.2)}


def test_dated_key_scan_keeps_nearby_and_dateless_rows(spark):
    rows = [("a", dt.date(2026, 4, 8)), ("b", dt.date(2026, 4, 9)), ("c", dt.date(2026, 4, 12)),
            ("d", dt.date(2026, 4, 13)), ("e", None)]
    stored = spark.createDataFrame(rows, "id string, event_date date")
    near = rows_near_dates(stored, dt.date(2026, 4, 10), dt.date(2026, 4, 11), 1)
    assert sorted(r.id for r in near.collect()) == ["b", "c", "e"]
    undated = rows_near_dates(stored, None, None, 1)
    assert [r.id for r in undated.collect()] == ["e"]


def test_dated_table_scan_reads_nearby_folders_and_dateless_rows(spark, scratch):
    from temblor.sources.event_table import EventTable
    table = EventTable(spark, f"{scratch}/events")
    assert table.scan_near(dt.date(2026, 4, 10), dt.date(2026, 4, 10), 1).count() == 0
    table.reset()
    rows = [(f"id{i}", d) for i, d in enumerate(
        [dt.date(2026, 4, 8), dt.date(2026, 4, 9), dt.date(2026, 4, 12), None])]
    base = spark.createDataFrame(rows, "id string, event_date date")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema().fields
              if f.name not in ("id", "event_date")]
    table.append(base.select("id", "event_date", *filler))
    near = table.scan_near(dt.date(2026, 4, 10), dt.date(2026, 4, 11), 1)
    assert sorted(r.id for r in near.collect()) == ["id1", "id2", "id3"]
    assert table.scan_near(dt.date(2030, 1, 1), dt.date(2030, 1, 1), 0).count() == 1
    wide = table.scan_near(dt.date(2020, 1, 1), dt.date(2026, 4, 30), 0)
    assert wide.count() == 4


def test_empty_candidates_append_nothing(spark, scratch):
    from temblor.sources.event_table import EventTable
    table = EventTable(spark, f"{scratch}/events")
    table.reset()
    empty = spark.createDataFrame([], table_schema())
    for attempt in (1, 2):
        got = ingest.append_new(spark, table, empty, f"{scratch}/stage-{attempt}")
        assert got.count() == 0
    assert table.scan().count() == 0


def test_second_writer_is_refused_with_the_lock_named(spark, scratch):
    import pytest
    from temblor.sources.event_table import EventTable
    table = EventTable(spark, f"{scratch}/events")
    with table.writer_lock():
        with pytest.raises(RuntimeError, match="events.lock"):
            with table.writer_lock():
                pass
    with table.writer_lock():
        pass
