"""A key holding a third of all rows: results match brute force, and every aggregation over
it is combined map-side, so the hot key reaches the shuffle as one row per task."""

import contextlib
import datetime as dt
import io
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from temblor.operators import analytics
from temblor.operators.dedup import asc_nulls_last, drop_stored, first_copy

N_ROWS = 30_000
HOT = "hot"


def plan(df) -> str:
    """The physical plan as a tree, the final operator first and the scan last."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    return buf.getvalue()


@pytest.fixture(scope="module")
def rows():
    # Made-up events: a third of the rows share one id and one network code.
    rng = random.Random(7)
    day0 = dt.date(2026, 4, 1)
    out = []
    for i in range(N_ROWS):
        hot = i % 3 == 0
        gen = rng.randrange(1_000) if rng.random() > 0.05 else None
        out.append((HOT if hot else f"id{rng.randrange(N_ROWS // 4)}",
                    gen, rng.randrange(5), i,
                    "us" if hot else rng.choice(["ak", "nc", "ci", None]),
                    day0 + dt.timedelta(days=rng.randrange(3))))
    return out


@pytest.fixture(scope="module")
def events(spark, rows):
    schema = "id string, generated int, version int, pos int, net string, event_date date"
    return spark.createDataFrame(rows, schema).repartition(8)


def test_first_copy_of_a_hot_id(events, rows):
    got = {r.id: r.pos for r in first_copy(
        events, "id", [*asc_nulls_last("generated"), F.col("pos")]).collect()}
    best = {}
    for r in rows:
        key = (r[1] is None, r[1] if r[1] is not None else 0, r[3])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r[3])
    assert got == {k: v[1] for k, v in best.items()}
    text = plan(first_copy(events, "id", [F.col("pos")]))
    assert "partial_min" in text
    assert text.index("partial_min") > text.index("Exchange hashpartitioning(id")


def test_stored_duplicates_with_a_hot_id(events, rows):
    df = events.select("id", "version")
    got = {r.id: (r.n_rows, r.n_versions)
           for r in analytics.stored_duplicate_ids(df).collect()}
    versions = defaultdict(Counter)
    for r in rows:
        versions[r[0]][r[2]] += 1
    expected = {k: (sum(c.values()), len(c)) for k, c in versions.items() if sum(c.values()) > 1}
    assert got == expected
    assert "partial_count" in plan(analytics.stored_duplicate_ids(df))


def test_network_volume_with_a_hot_network(events, rows):
    got = {(r.event_date, r.net): (r.n_rows, r.n_ids)
           for r in analytics.network_volume(events).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r[5], r[4])].append(r[0])
    assert got == {k: (len(v), len(set(v))) for k, v in groups.items()}
    text = plan(analytics.network_volume(events))
    assert text.index("partial_count") > text.index("Exchange hashpartitioning(event_date")


@pytest.mark.parametrize("n_incoming_ids", [None, 10])
def test_dropping_stored_ids_keeps_hot_copies(spark, events, rows, n_incoming_ids):
    stored = spark.createDataFrame([(HOT,), ("id1",)], "id string")
    incoming = events.select("id", "pos")
    kept = drop_stored(incoming, stored, "id", n_incoming_ids)
    assert sorted(r.pos for r in kept.collect()) == sorted(
        r[3] for r in rows if r[0] not in (HOT, "id1"))
    fresh = spark.createDataFrame([("nothing",)], "id string")
    kept_all = drop_stored(incoming, fresh, "id", n_incoming_ids)
    assert kept_all.where(F.col("id") == HOT).count() == sum(1 for r in rows if r[0] == HOT)
