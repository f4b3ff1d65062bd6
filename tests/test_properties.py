"""Properties over generated inputs: clocks agree with Python's calendar, the message codec
loses nothing, and first-copy selection equals a brute-force choice.

Each example is one DataFrame of many generated rows, so an example costs one Spark job.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from temblor.functions import epoch_ms_to_timestamp, utc_date, utc_hour, window_start
from temblor.functions.codec import decode_messages, encode_event, to_table_form
from temblor.operators.dedup import asc_nulls_last, first_copy
from temblor.schema import FIELD_NAMES, FIELDS, table_schema

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow, HealthCheck.data_too_large])

# Epoch milliseconds from 1900 to 2100.
MILLIS = st.integers(min_value=-2_208_988_800_000, max_value=4_102_444_800_000)


def _utc(v: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp as an aware UTC datetime (sessions here render UTC)."""
    if v is None:
        return None
    return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)


@SETTINGS
@given(st.lists(st.one_of(st.none(), MILLIS), min_size=1, max_size=200))
def test_clocks_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ms long")
    ts = epoch_ms_to_timestamp("ms")
    rows = df.select("i", ts.alias("t"), utc_hour(ts).alias("h"), utc_date(ts).alias("d"),
                     window_start(ts).alias("w")).collect()
    for r in rows:
        ms = values[r.i]
        if ms is None:
            assert (r.t, r.h, r.d, r.w) == (None, None, None, None)
            continue
        want = EPOCH + dt.timedelta(seconds=math.trunc(ms / 1000))
        assert _utc(r.t) == want
        assert r.h == want.hour and r.d == want.date()
        assert _utc(r.w) == want - dt.timedelta(minutes=want.minute % 5, seconds=want.second)


# Made-up field values: text with quotes, escapes, non-ASCII and HTML; numbers at the edges.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=["Cs"]),
                                    max_size=12))
INTS = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
DOUBLES = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
COORDS = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.floats(
    min_value=-1e6, max_value=1e6, allow_nan=False)), max_size=4))
WHOLE_SECONDS = st.integers(min_value=-2_208_988_800, max_value=4_102_444_800).map(
    lambda s: EPOCH + dt.timedelta(seconds=s))


def _value(field):
    kind = field.wire.simpleString()
    if field.clock:
        return st.one_of(st.none(), WHOLE_SECONDS)
    if field.name == "geometry_coordinates":
        return COORDS
    return {"string": TEXT, "int": INTS, "double": DOUBLES}[kind]


EVENT = st.tuples(*[_value(f) for f in FIELDS])


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=60))
def test_encode_then_decode_is_lossless(spark, events):
    schema = table_schema()
    rows = [(*e, None) for e in events]
    df = spark.createDataFrame(rows, schema).drop("event_date")
    values = df.select(F.monotonically_increasing_id().alias("k"), encode_event(df).alias("value"),
                       *FIELD_NAMES)
    back = to_table_form(decode_messages(values.select("k", "value")).select("k", *FIELD_NAMES))
    got = {r.k: r for r in back.collect()}
    for r in values.collect():
        b = got[r.k]
        for name in FIELD_NAMES:
            x, y = r[name], b[name]
            if isinstance(x, dt.datetime):
                x, y = _utc(x), _utc(y)
            assert x == y or (x != x and y != y), (name, x, y)


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.integers(0, 5)),
                          st.integers(0, 10**6)),
                min_size=1, max_size=80, unique_by=lambda r: r[3])


@SETTINGS
@given(ROWS)
def test_first_copy_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, g int, u int, pos int").repartition(3)
    got = {r.id: r.pos for r in first_copy(
        df, "id", [*asc_nulls_last("g"), *asc_nulls_last("u"), F.col("pos")]).collect()}

    def key(r):
        return (r[1] is None, r[1] or 0, r[2] is None, r[2] or 0, r[3])
    want = {}
    for r in rows:
        if r[0] is not None and (r[0] not in want or key(r) < key(want[r[0]])):
            want[r[0]] = r
    assert got == {k: v[3] for k, v in want.items()}
