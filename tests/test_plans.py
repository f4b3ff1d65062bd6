"""Physical plans: pruning, pushdown, one parse per input, no Python in the data path."""

import contextlib
import datetime as dt
import io
import re

import pytest

from temblor import jobs
from temblor.operators import analytics, feed, messages
from temblor.operators.dedup import drop_stored
from temblor.plans import ingest
from temblor.sources import tables
from temblor.sources.event_table import EventTable, rows_near_dates

UTC = dt.timezone.utc
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def events_table(spark, sf001, tmp_path_factory):
    table = EventTable(spark, str(tmp_path_factory.mktemp("plans") / "events"))
    table.reset()
    table.append(tables.quake_events(spark, sf001))
    return table


@pytest.mark.parametrize("name", [
    "distinct_hourly_peak", "feature_flatten", "json_decode", "hourly_chart", "map_points",
    "stale_revisions", "late_event_breakdown", "document_load_stats", "window_plan",
])
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_key_scan_reads_only_id(spark, events_table):
    text = plan(analytics.stored_key_scan(events_table.scan()))
    assert re.search(r"ReadSchema: struct<id:string>", text)


def test_time_range_prunes_partitions(spark, events_table):
    df = analytics.time_range_filter(events_table.scan(), dt.datetime(2026, 4, 10, tzinfo=UTC),
                                     dt.datetime(2026, 4, 17, tzinfo=UTC))
    filters = re.findall(r"PartitionFilters: \[(.*)\]", plan(df))
    assert filters and "event_date" in filters[0]


def test_each_body_parsed_once(spark, sf001):
    docs = tables.feed_documents(spark, sf001)
    assert plan(feed.accepted_rows(docs)).count("from_json(") == 1
    assert plan(feed.rejections(docs)).count("from_json(") == 1
    msgs = tables.quake_messages(spark, sf001)
    assert plan(messages.rejects(msgs)).count("from_json(") == 1


@pytest.mark.parametrize("name", [
    "distinct_hourly_peak", "feed_union", "late_event_breakdown", "document_load_stats",
])
def test_feed_jobs_parse_each_body_once(spark, sf001, name):
    assert plan(getattr(jobs, name)(spark, sf001)).count("from_json(") == 1


def test_window_plan_reads_the_fetch_log_once(spark, sf001):
    text = plan(jobs.window_plan(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_magnitude_floor_reaches_the_scan(spark, events_table):
    text = plan(analytics.min_magnitude_filter(events_table.scan(), 2.5))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and "GreaterThanOrEqual(mag,2.5)" in pushed[0]


def test_dated_key_scan_prunes_partitions(spark, events_table):
    near = rows_near_dates(events_table.scan().select("id", "event_date"),
                           dt.date(2026, 4, 10), dt.date(2026, 4, 10), 1)
    filters = re.findall(r"PartitionFilters: \[(.*)\]", plan(near))
    assert filters and "event_date" in filters[0]


def test_dated_key_scan_lists_only_its_date_folders(spark, events_table):
    near = events_table.scan_near(dt.date(2026, 4, 10), dt.date(2026, 4, 11), 1)
    folders = {f.split("/event_date=")[1].split("/")[0] for f in near.inputFiles()}
    assert folders and folders <= {"2026-04-09", "2026-04-10", "2026-04-11", "2026-04-12",
                                   "__HIVE_DEFAULT_PARTITION__"}


def test_charts_aggregate_once(spark, sf001):
    for df in (jobs.hourly_chart(spark, sf001), jobs.magnitude_chart(spark, sf001),
               jobs.distribution_upper_bound(spark, sf001)):
        text = plan(df)
        assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
        assert "Subquery" not in text


def test_small_batch_does_not_shuffle_the_history(spark, sf001, events_table):
    candidates = ingest.message_candidates(tables.quake_messages(spark, sf001))
    text = plan(drop_stored(candidates, events_table.scan(), "id", 10))
    assert "LeftSemi" in text and "BroadcastHashJoin" in text
    stored_scan = text.split("Scan parquet")[1:]
    assert stored_scan


def test_first_copy_aggregates_partially(spark, sf001):
    text = plan(ingest.message_candidates(tables.quake_messages(spark, sf001)))
    assert "partial_min" in text
