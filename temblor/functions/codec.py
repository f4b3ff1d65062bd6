"""The message codec: event rows to UTF-8 JSON bytes and back.

Decoding is permissive, against the fixed wire schema: each field takes the key of exactly its
name (case included), an absent key or a value that does not fit its type gives null for that
field alone, numbers sent for text fields keep their JSON text, and a value that is not one
JSON object decodes to null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temblor.functions.clocks import epoch_ms_to_timestamp, timestamp_to_epoch_ms, utc_date
from temblor.schema import CLOCKS, FIELD_NAMES, FIELDS, wire_schema
from temblor.session import spread

_CORRUPT = "_unparsed"


def encode_event(df: DataFrame, clocks_as_timestamps: bool = True) -> Column:
    """UTF-8 JSON object of the 37 wire fields in order, every null written out.

    With ``clocks_as_timestamps`` the three clocks are table timestamps and are written as
    epoch milliseconds; otherwise they are already milliseconds.
    """
    cols = []
    for name in FIELD_NAMES:
        c = F.col(name)
        if clocks_as_timestamps and name in CLOCKS:
            c = timestamp_to_epoch_ms(c)
        cols.append(c.alias(name))
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.encode(text, "UTF-8")


def decode_messages(df: DataFrame, value: str = "value", compat: bool = False) -> DataFrame:
    """Add the 37 decoded wire fields, ``raw`` (the value as text) and ``decodable``.

    ``decodable`` is true when the value is one JSON object; otherwise every field is null.
    ``compat=True`` decodes as the old loader did (``gap`` as an integer, ``magType`` lost).
    """
    schema = wire_schema(compat).add(_CORRUPT, "string")
    raw = F.col(value).cast("string")
    parsed = F.from_json(raw, schema, {"mode": "PERMISSIVE",
                                      "columnNameOfCorruptRecord": _CORRUPT})
    # A Variant array takes nothing but strict JSON; one object must be all that it holds.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))),
                              "$", "array<variant>")
    is_object = (F.array_size(whole) == 1) & F.schema_of_variant(
        F.get(whole, F.lit(0))).startswith("OBJECT")
    # The parsed struct comes out of a one-element generator so that filters on
    # ``decodable`` cannot be pushed below it with the parse inlined (and run twice).
    out = spread(df).withColumn("raw", raw).select("*", F.explode(F.array(
        F.struct(parsed.alias("fields"), is_object.alias("is_object")))).alias("_both"))
    out = out.select("*", F.col("_both.fields").alias("_msg"),
                     F.coalesce("_both.is_object", F.lit(False)).alias("decodable"))
    fields = []
    for f in wire_schema(compat).fields:
        target = "magType" if f.name == "magtype" else f.name
        c = F.when(F.col("decodable"), F.col(f"_msg.{f.name}"))
        if compat and target == "magType":
            c = F.lit(None).cast("string")
        if compat and target == "gap":
            c = c.cast("double")
        fields.append(c.alias(target))
    keep = [c for c in df.columns if c not in FIELD_NAMES]
    return out.select(*keep, *fields, "raw", "decodable")


def to_table_form(df: DataFrame) -> DataFrame:
    """Wire rows to table rows: clocks become whole-second UTC timestamps, event_date added.

    Columns other than the 37 fields pass through, after them.
    """
    extra = [c for c in df.columns if c not in FIELD_NAMES]
    cols = [
        (epoch_ms_to_timestamp(F.col(f.name)) if f.clock else F.col(f.name)).alias(f.name)
        for f in FIELDS
    ]
    out = df.select(*cols, *extra)
    return out.withColumn("event_date", utc_date("time")).select(
        *FIELD_NAMES, "event_date", *extra)
