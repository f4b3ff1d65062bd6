"""The database-backed event table, as far as it can be checked without a database.

No database runs here, so these tests cover how reads are split, that an unreachable table
is an error rather than an empty history, and that loaders take a table object as readily
as a Parquet path.
"""

import datetime as dt

import pytest

from temblor.session import stream_source
from temblor.sources import tables
from temblor.sources.event_table import EventTable, as_event_table
from temblor.sources.jdbc_table import JdbcEventTable, range_read_options
from temblor.streaming import loaders

# A made-up address: no database listens there and no driver for it is installed.
UNREACHABLE = "jdbc:postgresql://127.0.0.1:1/quakes"


def test_reads_split_on_dates():
    opts = range_read_options("event_date", dt.date(2026, 4, 1), dt.date(2026, 4, 30), 16)
    assert opts == {"partitionColumn": "event_date", "lowerBound": "2026-04-01",
                    "upperBound": "2026-04-30", "numPartitions": "16"}


def test_single_value_or_empty_table_reads_in_one_query():
    one_day = dt.date(2026, 4, 1)
    assert range_read_options("event_date", one_day, one_day, 16)["numPartitions"] == "1"
    assert range_read_options("event_date", None, None, 16) == {}
    assert range_read_options("event_date", one_day, None, 16) == {}


def test_unreachable_table_is_an_error_not_an_empty_history(spark):
    table = JdbcEventTable(spark, UNREACHABLE, "events", {"user": "reader"})
    assert not table.exists()
    with pytest.raises(Exception):
        table.scan()
    assert table.path == f"{UNREACHABLE}#events"


def test_paths_and_table_objects_both_name_event_tables(spark, scratch):
    by_path = as_event_table(spark, f"{scratch}/events")
    assert isinstance(by_path, EventTable) and by_path.path == f"{scratch}/events"
    jdbc = JdbcEventTable(spark, UNREACHABLE, "events")
    assert as_event_table(spark, jdbc) is jdbc


def test_loader_takes_a_table_object(spark, odd, scratch):
    table = EventTable(spark, f"{scratch}/events")
    table.reset()
    table.append(tables.quake_events(spark, odd))
    before = table.scan().count()
    got = loaders.load_messages(spark, stream_source(odd, "quake_messages"), table,
                                f"{scratch}/run")
    assert got.count() > 0
    assert table.scan().count() == before + got.count()
