"""Feed-document jobs against a brute-force Python reading of the same documents."""

import json
from collections import Counter

import pytest

from temblor import jobs
from tests import feed_reference as ref
from tests.compare import norm, spark_rows

SCALES = ["sf001", "odd"]


def as_counter(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(params=SCALES)
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_contract_check(spark, tables_dir):
    expected = []
    for doc in ref.load_documents(tables_dir):
        body = ref.parse(doc)
        if body is None:
            expected.append((doc["doc_id"], None, "bad_document"))
            continue
        for pos, feat in enumerate(body["features"]):
            why = ref.reason(feat)
            if why:
                expected.append((doc["doc_id"], pos, why))
    got = jobs.feed_contract_check(spark, tables_dir)
    assert spark_rows(got) == as_counter(expected)


def test_feature_flatten(spark, tables_dir):
    expected = [(d["doc_id"], pos, *flat.values()) for d, pos, _f, _r, flat in
                ref.features(tables_dir)]
    got = jobs.feature_flatten(spark, tables_dir)
    assert spark_rows(got) == as_counter(expected)


def test_feature_explode_round_trips(spark, tables_dir):
    expected = {(d["doc_id"], pos): feat for d, pos, feat, _r, _f in ref.features(tables_dir)}
    got = jobs.feature_explode(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        assert json.loads(row.feature) == expected[(row.doc_id, row.feature_pos)]


def test_distinct_hourly_peak(spark, tables_dir):
    best = ref.first_copies(ref.accepted_rows(tables_dir, window_filter=True), ref.load_order)
    hours = Counter((r["time"] % 86_400_000) // 3_600_000 for r in best.values()
                    if r["time"] is not None)
    counts = [hours.get(h, 0) for h in range(24)]
    top = max(counts)
    expected = [(h, counts[h], counts[h] == top) for h in range(24)]
    got = jobs.distinct_hourly_peak(spark, tables_dir)
    assert spark_rows(got) == as_counter(expected)


def test_late_event_breakdown(spark, tables_dir):
    rows = list(ref.accepted_rows(tables_dir, window_filter=False))
    window_ids = {r["id"] for r in rows if r["feed"] == "window"}
    latest = {}
    for r in rows:
        if r["feed"] != "daily" or r["id"] in window_ids:
            continue
        key = (r["updated"] is not None, r["updated"] or 0, r["doc_id"], r["feature_pos"])
        if r["id"] not in latest or key > latest[r["id"]][0]:
            latest[r["id"]] = (key, r)
    cats = Counter()
    for _k, r in latest.values():
        cats["null_magnitude" if r["mag"] is None else
             "negative_magnitude" if r["mag"] < 0 else "late"] += 1
    got = jobs.late_event_breakdown(spark, tables_dir)
    assert spark_rows(got) == as_counter(cats.items())


def test_fetch_counts(spark, tables_dir):
    per = Counter()
    for d, _pos, feat, _r, flat in ref.features(tables_dir):
        fid = feat.get("id") if isinstance(feat, dict) else None
        per[(flat["metadata_url"], flat["generated"], ref.as_text(fid))] += 1
    got = jobs.id_occurrence_counts(spark, tables_dir)
    assert spark_rows(got) == as_counter((*k, n) for k, n in per.items())
    ids = Counter((u, g) for (u, g, _i) in per)
    got = jobs.distinct_id_count(spark, tables_dir)
    assert spark_rows(got) == as_counter((*k, n) for k, n in ids.items())


def test_document_count_check(spark, tables_dir):
    expected = []
    for doc in ref.load_documents(tables_dir):
        body = ref.parse(doc)
        if body is not None:
            declared = ref.as_int(body["metadata"]["count"])
            actual = len(body["features"])
            expected.append((doc["doc_id"], declared, actual, declared == actual))
    assert spark_rows(jobs.document_count_check(spark, tables_dir)) == as_counter(expected)


def test_repeated_documents(spark, tables_dir):
    docs = [d for d in ref.load_documents(tables_dir) if d["body"] is not None]
    first = {}
    for d in sorted(docs, key=lambda d: (d["fetched_at"], d["doc_id"])):
        first.setdefault(d["body"], d["doc_id"])
    expected = [(d["doc_id"], first[d["body"]]) for d in docs
                if first[d["body"]] != d["doc_id"]]
    assert spark_rows(jobs.repeated_documents(spark, tables_dir)) == as_counter(expected)


def _leaves(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _leaves(v, k if path is None else f"{path}_{k}", out)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            _leaves(v, str(i) if path is None else f"{path}_{i}", out)
    else:
        out.append((path, value))


def _leaf_key(v):
    if v is None:
        return None
    try:
        return ("n", float(v))
    except ValueError:
        return ("s", v)


def test_nested_flatten(spark, sf001):
    expected = Counter()
    for doc in ref.load_documents(sf001):
        body = ref.parse(doc)
        if body is None:
            continue
        out = []
        _leaves(body, None, out)
        for path, v in out:
            text = None if v is None else (
                "true" if v is True else "false" if v is False else str(v))
            expected[(doc["doc_id"], path, _leaf_key(text))] += 1
    got = Counter((r.doc_id, r.path, _leaf_key(r.value))
                  for r in jobs.nested_flatten(spark, sf001).collect())
    assert got == expected


def test_document_load_stats_zero_documents(spark, tables_dir):
    rows = {r.doc_id: r for r in jobs.document_load_stats(spark, tables_dir).collect()}
    usable = [d for d in ref.load_documents(tables_dir) if ref.parse(d) is not None]
    assert set(rows) == {d["doc_id"] for d in usable}
    for r in rows.values():
        assert r.n_features == r.n_accepted + r.n_rejected
        assert 0 <= r.n_stored <= r.n_ids <= r.n_accepted
