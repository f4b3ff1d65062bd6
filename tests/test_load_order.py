"""The loaded rows do not depend on how, or in which order, the input arrives."""

import datetime as dt
import json

import pytest

from temblor.functions.clocks import utc_hour
from temblor.schema import FIELD_NAMES, MESSAGE_SCHEMA
from temblor.sources.event_table import EventTable
from temblor.sources.tables import quake_messages
from temblor.streaming import loaders
from tests.compare import spark_rows
from tests.test_recovery import event_rows

DAY = 86_400_000
APRIL_10 = int(dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)


def message(offset, event, generated, time=APRIL_10):
    """A made-up message that holds little but an id and its clocks."""
    value = dict.fromkeys(FIELD_NAMES) | {"id": event, "generated": generated, "time": time}
    return offset, "topic", 0, dt.datetime(2026, 4, 11), json.dumps(value).encode()


def load(spark, folder, batches, before=()):
    """Load each batch as a file of its own, every second one in a new run."""
    table = EventTable(spark, f"{folder}/events")
    table.append(event_rows(spark, *before))
    new = []
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/topic")
        if k % 2 or k == len(batches) - 1:
            new.append(loaders.load_messages(spark, f"{folder}/topic", table, folder,
                                             max_per_trigger=1))
    counts = loaders.live_hourly_counts(spark, folder, f"{folder}/counts")
    return table, new, {r.hour: r.n_new for r in counts.collect() if r.n_new}


def test_an_earlier_copy_takes_the_place_of_a_later_one(spark, scratch):
    late = [message(9, "a", 300, APRIL_10 + DAY), message(8, "stored", 100), message(7, "b", 200)]
    early = [message(3, "a", 100, APRIL_10 + 7_200_000), message(4, "b", 900)]
    earliest = [message(5, "a", 50, APRIL_10 + 3_600_000), message(6, "c", None)]
    table, new, counts = load(spark, scratch, [late, early, earliest, late, [message(1, "c", 5)]],
                              before=["stored"])
    got = {r.id: (r.generated and r.generated.timestamp(), r.event_date.day)
           for r in table.scan().collect()}
    assert table.scan().count() == 4
    assert got == {"a": (0, 10), "b": (0, 10), "c": (0, 10), "stored": (None, 10)}
    assert counts == {0: 2, 1: 1}
    assert sorted(r.id for r in new[0].collect()) == ["a", "b"]


@pytest.mark.parametrize("parts", [4])
def test_files_in_reverse_order_load_the_same_rows(spark, sf001, scratch, parts):
    sent = quake_messages(spark, sf001).orderBy("msg_offset").collect()
    size = -(-len(sent) // parts)
    pieces = [sent[k:k + size] for k in range(0, len(sent), size)]
    whole, _, counts = load(spark, f"{scratch}/one", [sent])
    split, _, split_counts = load(spark, f"{scratch}/many", pieces[::-1])
    assert spark_rows(whole.scan()) == spark_rows(split.scan())
    assert counts == split_counts
    hours = whole.scan().groupBy(utc_hour("time").alias("hour")).count().collect()
    assert counts == {r.hour: r["count"] for r in hours}
