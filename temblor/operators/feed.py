"""Feed documents: validation, explosion into features and flattening into wire rows.

Each landed body is read once, into its metadata and the text of each feature, and each of these
small parts becomes a Variant. So a document of any size can be loaded (a Variant holds 128 MiB at
most), field extractions navigate binary values, and no row leaves the JVM.

A document is *usable* when it landed with HTTP 200 and its body is one JSON object whose
``metadata`` object has the keys generated, url, title, status, api and count and whose
``features`` is an array. A feature of a usable document is *accepted* when it has the keys
type, properties, geometry and id, a non-null id, the required property keys (values may be
null) and at least three coordinates. Rejected documents and features carry a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temblor.schema import FEATURE_KEYS, FIELDS, METADATA_KEYS, PROPERTY_KEYS
from temblor.session import spread

BAD_DOCUMENT = "bad_document"
MISSING_KEY = "missing_key"
SHORT_COORDINATES = "short_coordinates"

DOC = "_doc"  # the parsed body without its features
FEATURES = "_features"  # the text of each element of features, null if that is no array
FEATURE = "_feature"  # one element of features


def has_path(variant: str, path: str) -> Column:
    """True when the JSON path exists (its value may be JSON null)."""
    return F.expr(f"variant_get({variant}, '{path}')").isNotNull()


def value_at(variant: str, path: str, dtype: str) -> Column:
    """The value at a JSON path as ``dtype``, or null when absent or not convertible.

    Integer fields take only JSON integers: a number written with a fraction or decimal point
    gives null rather than being truncated. Double fields take only JSON numbers.
    """
    value = F.expr(f"try_variant_get({variant}, '{path}', '{dtype}')")
    kind = F.expr(f"schema_of_variant(variant_get({variant}, '{path}'))")
    if dtype in ("int", "bigint"):
        value = F.when(kind == "BIGINT", value)
    elif dtype == "double":
        value = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), value)
    return value


def parsed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed exactly once per row.

    The value comes out of a one-element generator, so filters on anything derived from it
    stay above the generator: the optimizer cannot inline a costly parse into a pushed-down
    filter and evaluate it again there.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def read_bodies(docs: DataFrame) -> DataFrame:
    """Add ``_doc``, the body's metadata as ``{"metadata": ...}``, and ``_features``.

    Both are null unless the body is exactly one JSON object. The body is read as the only
    element of an array, so that text or a second object behind the first is noticed.
    """
    body = F.from_json(F.concat(F.lit("["), "body", F.lit("]")),
                       "array<struct<metadata: string, features: array<string>>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    read = parsed_once(docs, body, "_body")
    only = F.when(F.array_size("_body") == 1, F.get("_body", F.lit(0)))
    # A string of metadata loses its quotes here, but no string is an object with keys.
    metadata = F.concat(F.lit('{"metadata":'), F.coalesce(only["metadata"], F.lit("null")),
                        F.lit("}"))
    doc = F.when(only.isNotNull(), F.try_parse_json(metadata))
    return parsed_once(read.withColumn(FEATURES, only["features"]), doc, DOC).drop("_body")


def parse_documents(docs: DataFrame, any_status: bool = False) -> DataFrame:
    """Add the parsed body (see ``read_bodies``) and ``usable`` to landed feed documents.

    With ``any_status``, the body alone decides whether a document is usable."""
    parsed = read_bodies(spread(docs))
    usable = F.col(DOC).isNotNull()
    if not any_status:
        usable = usable & (F.col("http_status") == 200)
    for key in METADATA_KEYS:
        usable = usable & has_path(DOC, f"$.metadata.{key}")
    usable = usable & F.col(FEATURES).isNotNull()
    return parsed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def explode_features(parsed: DataFrame) -> DataFrame:
    """One row per element of ``features`` of each usable document, with ``feature_pos``.

    Empty feature arrays give no rows. Copies of a feature inside a document stay as rows.
    """
    return with_features(parsed.where("usable"), F.posexplode(FEATURES))


def with_features(parsed: DataFrame, generator: Column) -> DataFrame:
    """Explode feature texts with ``generator`` into ``feature_pos`` and the parsed feature."""
    rows = parsed.select("*", generator.alias("feature_pos", "_text")).drop(FEATURES)
    feature = F.try_parse_json(F.coalesce("_text", F.lit("null")))
    return parsed_once(rows.withColumn("feature_pos", F.col("feature_pos").cast("int")),
                       feature, FEATURE).drop("_text")


def feature_reason(feature: str = FEATURE, null_ids: bool = False) -> Column:
    """Null for an accepted feature, else ``missing_key`` or ``short_coordinates``.

    With ``null_ids``, an id may be null as long as its key is there."""
    missing = F.lit(False) if null_ids else F.expr(
        f"try_variant_get({feature}, '$.id', 'string')").isNull()
    for key in FEATURE_KEYS:
        missing = missing | ~has_path(feature, f"$.{key}")
    for key in PROPERTY_KEYS:
        missing = missing | ~has_path(feature, f"$.properties.{key}")
    coordinates = F.expr(f"try_variant_get({feature}, '$.geometry.coordinates', 'array<variant>')")
    short = F.coalesce(F.size(coordinates) < 3, F.lit(True))
    return (F.when(missing, F.lit(MISSING_KEY))
            .when(short, F.lit(SHORT_COORDINATES)))


def check_features(parsed: DataFrame) -> DataFrame:
    """Every feature of the usable documents with ``reason`` (null when accepted)."""
    return explode_features(parsed).withColumn("reason", feature_reason())


def _feature_column(field, compat: bool) -> Column:
    src = field.source
    wire = field.wire.simpleString()
    if src.startswith("metadata."):
        return value_at(DOC, f"$.{src}", wire)
    if field.name == "type" and compat:
        return value_at(FEATURE, "$.type", "string")
    if src.startswith("properties."):
        return value_at(FEATURE, f"$.{src}", wire)
    coords = value_at(FEATURE, "$.geometry.coordinates", "array<double>")
    if src == "geometry.coordinates":
        return coords
    if src.startswith("geometry.coordinates["):
        return F.get(coords, int(src[len("geometry.coordinates["):-1]))
    return value_at(FEATURE, f"$.{src}", wire)


def flatten_features(features: DataFrame, compat: bool = False) -> DataFrame:
    """The 37 wire fields of each exploded feature, after the columns it already has.

    Metadata fields come from the document, the others from the feature; ``type`` is the
    event type (``properties.type``), or with ``compat=True`` the feature wrapper's type as the
    old producer took it. Absent keys and missing coordinates give null.
    """
    cols = [_feature_column(f, compat).alias(f.name) for f in FIELDS]
    keep = [c for c in features.columns if c not in (DOC, FEATURES, FEATURE, "body")]
    return features.select(*keep, *cols)


def feature_json(feature: str = FEATURE) -> Column:
    """A feature element as JSON text."""
    return F.expr(f"to_json({feature})")


def document_metadata(parsed: DataFrame) -> DataFrame:
    """Generated time, declared count and number of features of each parsed document."""
    return parsed.select(
        "*",
        value_at(DOC, "$.metadata.generated", "bigint").alias("generated"),
        value_at(DOC, "$.metadata.count", "int").alias("count"),
        F.array_size(FEATURES).alias("n_features"),
    )


def accepted_rows(documents: DataFrame, compat: bool = False) -> DataFrame:
    """Flattened wire rows of the accepted features, keyed by ``doc_id`` and ``feature_pos``."""
    return accepted_of(parse_documents(documents), compat)


def accepted_of(parsed: DataFrame, compat: bool = False) -> DataFrame:
    """``accepted_rows`` of documents already passed through ``parse_documents``."""
    checked = check_features(parsed)
    return flatten_features(checked.where(F.col("reason").isNull()), compat)


def rejections(documents: DataFrame) -> DataFrame:
    """Rejected documents (``feature_pos`` null) and features, with reason and raw text.

    ``raw`` is the body for a rejected document and the feature's JSON for a feature; this is
    the quarantine output of every loader. Documents are parsed once: an unusable document
    explodes to a single row of nulls, which becomes its ``bad_document`` row.
    """
    return rejections_of(parse_documents(documents))


def rejections_of(parsed: DataFrame) -> DataFrame:
    """``rejections`` of documents already passed through ``parse_documents``."""
    rows = with_features(parsed.select("doc_id", "usable", "body", FEATURES),
                         F.posexplode_outer(F.when(F.col("usable"), F.col(FEATURES))))
    reason = (F.when(~F.col("usable"), F.lit(BAD_DOCUMENT))
              .when(F.col("feature_pos").isNotNull(), feature_reason()))
    raw = F.when(~F.col("usable"), F.col("body")).otherwise(feature_json())
    return (rows.select("doc_id", F.col("feature_pos").cast("int").alias("feature_pos"),
                        reason.alias("reason"), raw.alias("raw"))
            .where(F.col("reason").isNotNull()))


WINDOW, DAILY = "window", "daily"


def in_own_window() -> Column:
    """True for a row inside its own document's window and at or above its floor.

    Uses the document columns ``window_start``, ``window_end`` and ``min_magnitude`` and the
    row's ``time`` (epoch ms) and ``mag``; a null magnitude never passes the floor.
    """
    start_ms = F.unix_millis("window_start")
    end_ms = F.unix_millis("window_end")
    return ((F.col("time") >= start_ms) & (F.col("time") < end_ms)
            & (F.col("mag") >= F.col("min_magnitude")) & ~F.isnan("mag"))


def window_filter(rows: DataFrame) -> DataFrame:
    """Keep window-feed rows inside their own document's window and at or above its floor."""
    return rows.where(in_own_window())


def held_to_window(rows: DataFrame) -> DataFrame:
    """Keep every row of the window and daily feeds, window rows only inside their window.

    One predicate over one pass of the rows: splitting by feed and unioning the parts would
    parse every document once per part.
    """
    feed = F.col("feed")
    return rows.where(((feed == WINDOW) & in_own_window()) | (feed == DAILY))
