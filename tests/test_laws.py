"""Laws stated by the jobs: approximations within bounds, encode/decode agreement, tilings."""

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from temblor import jobs
from temblor.operators import messages
from temblor.schema import FIELD_NAMES
from tests.compare import norm

UTC = dt.timezone.utc


def _events(tables_dir, columns):
    return pq.read_table(os.path.join(tables_dir, "quake_events.parquet"),
                         columns=columns).to_pylist()


def test_distinct_ids_per_date_within_five_percent(spark, sf001):
    exact = {}
    for r in _events(sf001, ["event_date", "id"]):
        if r["event_date"] is not None and r["id"] is not None:
            exact.setdefault(r["event_date"], set()).add(r["id"])
    got = {r.event_date: r.n_ids for r in jobs.distinct_event_count_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    lags = sorted((r["updated"] - r["time"]).total_seconds()
                  for r in _events(sf001, ["time", "updated"])
                  if r["time"] is not None and r["updated"] is not None)
    n = len(lags)
    got = {r.q: r.lag_seconds for r in jobs.revision_lag_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert value in lags[lo - 1:hi]


def test_published_messages_decode_to_flattened_features(spark, sf001):
    produced = jobs.feed_to_messages(spark, sf001)
    decoded = messages.decode_messages(produced).select("doc_id", "feature_pos", *FIELD_NAMES)
    flat = jobs.feature_flatten(spark, sf001)
    accepted = flat.join(jobs.feed_union(spark, sf001).select("doc_id", "feature_pos"),
                         ["doc_id", "feature_pos"], "left_semi")
    a = Counter(tuple(norm(x) for x in r) for r in decoded.collect())
    b = Counter(tuple(norm(x) for x in r) for r in accepted.collect())
    assert a == b and sum(a.values()) == produced.count()


def test_time_ranges_tile(spark, sf001):
    from temblor.operators import analytics
    from temblor.sources import tables
    events = tables.quake_events(spark, sf001)
    cuts = [dt.datetime(2026, 3, 25, tzinfo=UTC), dt.datetime(2026, 4, 10, tzinfo=UTC),
            dt.datetime(2026, 4, 17, 12, 30, tzinfo=UTC), dt.datetime(2026, 5, 10, tzinfo=UTC)]
    parts = sum(analytics.time_range_filter(events, a, b).count()
                for a, b in zip(cuts, cuts[1:]))
    whole = events.where((F.col("time") >= cuts[0]) & (F.col("time") < cuts[-1])).count()
    assert parts == whole


def test_hourly_counts_sum_to_rows_with_time(spark, odd):
    total = sum(r.n_events for r in jobs.hourly_distribution(spark, odd).collect())
    assert total == sum(1 for r in _events(odd, ["time"]) if r["time"] is not None)


def test_window_plan_rows_plus_loaded_make_the_month(spark, sf001):
    plan = jobs.window_plan(spark, sf001).count()
    attempts = pq.read_table(os.path.join(sf001, "fetch_attempts.parquet")).to_pylist()
    start, end = jobs.PLAN_START, jobs.PLAN_END
    loaded = {a["window_start"] for a in attempts
              if a["feed"] == "window" and a["state"] == "success" and a["window_start"]
              and start <= a["window_start"] and a["window_start"] + dt.timedelta(minutes=5) <= end
              and a["window_start"].timestamp() % 300 == 0}
    assert plan + len(loaded) == 8640
