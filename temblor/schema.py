"""The one field list of a seismic event, and the schemas derived from it.

An event travels in three shapes:

* the *feed* shape: a GeoJSON feature inside a FeatureCollection document,
* the *wire* shape: a flat JSON message of 37 fields, clocks as epoch milliseconds,
* the *table* shape: the same 37 columns with the three clocks as timestamps, plus
  ``event_date`` (the UTC date of ``time``), the partition column of the event table.

Every schema below is built from ``FIELDS`` so the shapes cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    wire: T.DataType
    source: str  # where the value sits in a feed feature: "metadata.x", "properties.x", ...
    clock: bool = False  # epoch milliseconds on the wire, timestamp in the table
    optional: bool = False  # the key may be absent from a feature's properties


_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()

# The 37 event fields in wire and table order.
FIELDS: tuple[Field, ...] = (
    Field("generated", _L, "metadata.generated", clock=True),
    Field("metadata_url", _S, "metadata.url"),
    Field("metadata_title", _S, "metadata.title"),
    Field("metadata_status", _I, "metadata.status"),
    Field("api", _S, "metadata.api"),
    Field("count", _I, "metadata.count"),
    Field("mag", _D, "properties.mag"),
    Field("place", _S, "properties.place"),
    Field("time", _L, "properties.time", clock=True),
    Field("updated", _L, "properties.updated", clock=True),
    Field("tz", _S, "properties.tz", optional=True),
    Field("url", _S, "properties.url"),
    Field("detail", _S, "properties.detail"),
    Field("felt", _I, "properties.felt", optional=True),
    Field("cdi", _D, "properties.cdi", optional=True),
    Field("mmi", _D, "properties.mmi", optional=True),
    Field("alert", _S, "properties.alert", optional=True),
    Field("status", _S, "properties.status"),
    Field("tsunami", _I, "properties.tsunami"),
    Field("sig", _I, "properties.sig"),
    Field("net", _S, "properties.net"),
    Field("code", _S, "properties.code"),
    Field("ids", _S, "properties.ids"),
    Field("sources", _S, "properties.sources"),
    Field("types", _S, "properties.types"),
    Field("nst", _I, "properties.nst"),
    Field("dmin", _D, "properties.dmin"),
    Field("rms", _D, "properties.rms"),
    Field("gap", _D, "properties.gap"),
    Field("magType", _S, "properties.magType"),
    Field("type", _S, "properties.type", optional=True),
    Field("title", _S, "properties.title"),
    Field("geometry_coordinates", T.ArrayType(_D), "geometry.coordinates"),
    Field("longitude", _D, "geometry.coordinates[0]"),
    Field("latitude", _D, "geometry.coordinates[1]"),
    Field("radius", _D, "geometry.coordinates[2]"),  # depth in km
    Field("id", _S, "id"),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)
CLOCKS: tuple[str, ...] = tuple(f.name for f in FIELDS if f.clock)

# Keys a feed document's metadata object must carry.
METADATA_KEYS: tuple[str, ...] = ("generated", "url", "title", "status", "api", "count")
# Keys every feature object must carry (values may be null).
FEATURE_KEYS: tuple[str, ...] = ("type", "properties", "geometry", "id")
# Keys a feature's properties must carry; tz, felt, cdi, mmi, alert and type may be absent.
PROPERTY_KEYS: tuple[str, ...] = (
    "mag", "place", "time", "updated", "url", "detail", "status", "tsunami", "sig",
    "net", "code", "ids", "sources", "types", "nst", "dmin", "rms", "gap", "magType", "title",
)


def wire_schema(compat: bool = False) -> T.StructType:
    """Schema of a decoded message.

    ``compat=True`` gives the old loader's decoding: ``gap`` as an integer (so any number
    written with a decimal point decodes to null) and the key ``magtype``, which never
    matches the ``magType`` key producers write, so the value is always lost.
    """
    out = []
    for f in FIELDS:
        name, dtype = f.name, f.wire
        if compat and name == "gap":
            dtype = _I
        if compat and name == "magType":
            name = "magtype"
        out.append(T.StructField(name, dtype, True))
    return T.StructType(out)


def table_schema() -> T.StructType:
    """The fixed 38-column schema of the event table."""
    cols = [
        T.StructField(f.name, T.TimestampType() if f.clock else f.wire, True) for f in FIELDS
    ]
    cols.append(T.StructField("event_date", T.DateType(), True))
    return T.StructType(cols)


TABLE_COLUMNS: tuple[str, ...] = FIELD_NAMES + ("event_date",)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", _L, True),
    T.StructField("topic", _S, True),
    T.StructField("topic_partition", _I, True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", _L, True),
    T.StructField("feed", _S, True),
    T.StructField("source_path", _S, True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("min_magnitude", _D, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", _I, True),
    T.StructField("body", _S, True),
])

FETCH_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", _L, True),
    T.StructField("feed", _S, True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("try_number", _I, True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("state", _S, True),
    T.StructField("doc_id", _L, True),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("run", _I, True),
    T.StructField("feed", _S, True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("try_number", _I, True),
    T.StructField("request_url", _S, True),
    T.StructField("state", _S, True),
    T.StructField("doc_id", _L, True),
    T.StructField("n_features", _L, True),
])
