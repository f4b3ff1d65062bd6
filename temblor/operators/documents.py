"""Audits of landed feed documents: counts per fetch, repeats, snapshots and load statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temblor.operators import feed


def fetch_features(documents: DataFrame) -> DataFrame:
    """Every feature of the usable documents with its fetch (metadata url and generated)."""
    checked = feed.check_features(feed.parse_documents(documents))
    return checked.select(
        "doc_id", "feature_pos", "feed", "reason",
        feed.value_at(feed.DOC, "$.metadata.url", "string").alias("metadata_url"),
        feed.value_at(feed.DOC, "$.metadata.generated", "bigint").alias("generated"),
        feed.value_at(feed.FEATURE, "$.id", "string").alias("id"),
    )


def id_occurrence_counts(documents: DataFrame) -> DataFrame:
    """Features per (fetch, id); a null or absent id is one group. Nothing is removed."""
    return (fetch_features(documents)
            .groupBy("metadata_url", "generated", "id")
            .agg(F.count(F.lit(1)).alias("n_events")))


def distinct_id_count(documents: DataFrame) -> DataFrame:
    """Exact distinct ids per fetch, a null id counting as one value."""
    per_id = id_occurrence_counts(documents)
    return (per_id.groupBy("metadata_url", "generated")
            .agg(F.count(F.lit(1)).alias("n_ids")))


def document_count_check(documents: DataFrame) -> DataFrame:
    """Declared ``metadata.count`` against the number of features each usable document has."""
    meta = feed.document_metadata(feed.parse_documents(documents)).where("usable")
    return meta.select(
        "doc_id", F.col("count").alias("declared"), F.col("n_features").alias("actual"),
        F.coalesce(F.col("count") == F.col("n_features"), F.lit(False)).alias("matches"))


def snapshot_metadata(snapshots: DataFrame) -> DataFrame:
    """Metadata of landed whole-day snapshots, whatever state each one is in.

    ``parsed`` is true when the snapshot landed with HTTP 200 and its body is one JSON object
    holding a ``metadata`` object. Values that cannot be read are null.
    """
    parsed = feed.read_bodies(snapshots)
    meta_kind = F.expr(f"schema_of_variant(variant_get({feed.DOC}, '$.metadata'))")
    ok = (F.col("http_status") == 200) & meta_kind.startswith("OBJECT")
    return parsed.select(
        "doc_id", "source_path", F.coalesce(ok, F.lit(False)).alias("parsed"),
        feed.value_at(feed.DOC, "$.metadata.generated", "bigint").alias("generated"),
        feed.value_at(feed.DOC, "$.metadata.count", "int").alias("count"),
        F.array_size(feed.FEATURES).alias("n_features"))


def repeated_documents(documents: DataFrame) -> DataFrame:
    """Documents whose body repeats an earlier landing's body, pointed to the first landing.

    Bodies are grouped by their SHA-256 digest and length, so only 40 bytes per document are
    shuffled however large the bodies are. The earliest landing (by fetched_at, then doc_id)
    of each group is the target and is itself not listed.
    """
    keyed = (documents.where(F.col("body").isNotNull())
             .select("doc_id", "fetched_at",
                     F.sha2("body", 256).alias("digest"), F.length("body").alias("n")))
    firsts = (keyed.groupBy("digest", "n")
              .agg(F.min(F.struct(F.col("fetched_at").isNull(), "fetched_at", "doc_id"))
                   .alias("_first"))
              .select("digest", "n", F.col("_first.doc_id").alias("first_doc_id")))
    return (keyed.join(firsts, ["digest", "n"])
            .where(F.col("doc_id") != F.col("first_doc_id"))
            .select("doc_id", "first_doc_id"))


def daily_only_events(rows: DataFrame) -> DataFrame:
    """``id, category, time`` of every id that only the daily feed carries.

    ``rows`` are accepted, flattened features of both feeds. Category (late, or a negative or null
    magnitude) and time come from the daily copy with the greatest ``updated`` (nulls lowest), then
    the greatest doc_id, then the first position.

    One aggregation by id answers both questions (is the id in any window document, and which
    daily copy is its latest), so the documents are read once and the rows shuffled once,
    after map-side combining; a hot id costs one row per task.
    """
    is_daily = F.col("feed") == feed.DAILY
    latest_daily = F.when(is_daily, F.struct(
        F.col("updated").isNull().alias("u_null"), (-F.col("updated")).alias("u"),
        (-F.col("doc_id")).alias("d"), "feature_pos", "mag", "time"))
    per_id = (rows.where(F.col("id").isNotNull() & F.col("feed").isin(feed.WINDOW, feed.DAILY))
              .groupBy("id")
              .agg(F.max(F.col("feed") == feed.WINDOW).alias("in_window"),
                   F.min(latest_daily).alias("latest")))
    only_daily = per_id.where(~F.col("in_window") & F.col("latest").isNotNull())
    mag = F.col("latest.mag")
    category = (F.when(mag.isNull(), "null_magnitude")
                .when(mag < 0, "negative_magnitude")
                .otherwise("late"))
    return only_daily.select("id", category.alias("category"), "latest.time")


def late_event_breakdown(rows: DataFrame) -> DataFrame:
    """How many ids only the daily feed carries, by category (see ``daily_only_events``)."""
    return (daily_only_events(rows).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_ids")))


def late_event_causes(documents: DataFrame, attempts: DataFrame) -> DataFrame:
    """Why no window document carries a late event: ``id, window_start, cause, attempt_id``.

    The fetch attempts of the event's 5-minute window are reduced to the one that got furthest, the
    latest among equals, before they meet the events:

    - ``not_requested``: there was none,
    - ``not_loaded``: none succeeded,
    - ``unreadable``: one succeeded, but left no usable document,
    - ``not_carried``: a usable document came without the event.

    Late events without a time are left out.
    """
    parsed = feed.parse_documents(documents)
    late = daily_only_events(feed.accepted_of(parsed)).where("category = 'late'")
    width = 5 * 60 * 1000
    late = late.where(F.col("time").isNotNull()).select("id", F.timestamp_millis(
        F.col("time") - F.pmod("time", F.lit(width))).alias("window_start"))
    tries = attempts.where((F.col("feed") == feed.WINDOW) & F.col("window_start").isNotNull())
    usable = parsed.where("usable").select("doc_id", F.lit(True).alias("usable"))
    loaded = F.col("state") == "success"
    reached = F.when(loaded & F.col("usable"), 3).when(loaded, 2).otherwise(1)
    furthest = (tries.select("window_start", "state", "started_at", "attempt_id", "doc_id")
                .join(usable, "doc_id", "left").groupBy("window_start")
                .agg(F.max(F.struct(reached.alias("reached"), "started_at", "attempt_id"))
                     .alias("attempt")))
    got = F.col("attempt.reached")
    cause = (F.when(got == 3, "not_carried").when(got == 2, "unreadable")
             .when(got == 1, "not_loaded").otherwise("not_requested"))
    return late.join(furthest, "window_start", "left").select(
        "id", "window_start", cause.alias("cause"), "attempt.attempt_id")


def document_load_stats(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Per usable document: features, accepted, rejected, distinct ids and already stored ids.

    ``stored`` is the event table (its ``id`` column is all that is read). Each document is
    parsed once: its features are reduced to one row per (document, accepted id), with the
    rejected features and featureless documents under a null id, and only those rows meet
    the stored ids.
    """
    parsed = feed.parse_documents(documents).where("usable")
    rows = feed.with_features(parsed.select("doc_id", "feed", feed.FEATURES),
                              F.posexplode_outer(feed.FEATURES))
    accepted = F.col("feature_pos").isNotNull() & feed.feature_reason().isNull()
    rows = rows.select("doc_id", "feed", "feature_pos", accepted.alias("accepted"),
                       F.when(accepted, feed.value_at(feed.FEATURE, "$.id", "string")).alias("id"))
    per_pair = rows.groupBy("doc_id", "feed", "id").agg(
        F.count("feature_pos").alias("n_features"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"))
    stored_ids = (stored.select("id").where(F.col("id").isNotNull()).distinct()
                  .withColumn("stored", F.lit(1)))
    marked = per_pair.join(stored_ids, "id", "left")
    out = marked.groupBy("doc_id", "feed").agg(
        F.sum("n_features").cast("long").alias("n_features"),
        F.sum("n_accepted").cast("long").alias("n_accepted"),
        F.count("id").alias("n_ids"),
        F.count("stored").alias("n_stored"))
    return out.select("doc_id", "feed", "n_features", "n_accepted",
                      (F.col("n_features") - F.col("n_accepted")).alias("n_rejected"),
                      "n_ids", "n_stored")


# One walk step: an object becomes its members, an array its elements (paths extended with
# the key or position), and a scalar stays as it is. Empty containers yield nothing.
_STEP = """coalesce(
  transform(map_entries(try_variant_get(v, '$', 'map<string,variant>')),
            e -> named_struct('path', concat_ws('_', path, e.key), 'v', e.value,
                              'in_array', false)),
  transform(try_variant_get(v, '$', 'array<variant>'),
            (x, i) -> named_struct('path', concat_ws('_', path, cast(i AS STRING)), 'v', x,
                                   'in_array', true)),
  array(named_struct('path', path, 'v', v, 'in_array', in_array)))"""
_IS_CONTAINER = ("try_variant_get(v, '$', 'map<string,variant>') IS NOT NULL "
                 "OR try_variant_get(v, '$', 'array<variant>') IS NOT NULL")


def nesting_depth(schema: str) -> tuple[int, bool]:
    """Container nesting depth of a ``schema_of_variant`` string, and whether it is exact.

    Names in backquotes are skipped. A ``VARIANT`` element type means arrays mixed kinds of
    values, so deeper nesting may hide behind it and the depth is only a lower bound.
    """
    depth = deepest = 0
    quoted = False
    plain = []
    for ch in schema:
        if ch == "`":
            quoted = not quoted
        elif not quoted:
            plain.append(ch)
            if ch == "<":
                depth += 1
                deepest = max(deepest, depth)
            elif ch == ">":
                depth -= 1
    return deepest, "VARIANT" not in "".join(plain)


def json_leaves(values: DataFrame, key: str, variant: str, compat: bool = False,
                root: Column | None = None, in_array: bool = False) -> DataFrame:
    """Every leaf of a Variant column as ``(key, path, value)``.

    The path joins object keys and array positions with ``_``, from the root or from the path
    ``root`` where the value lies (``in_array`` says that it lies in an array). Leaves are
    scalars, JSON null included; empty objects and arrays give no row; colliding paths stay
    separate rows. ``compat=True`` drops scalars that sit directly inside an array (such as
    coordinates), as the old flattener did.

    One aggregate (``schema_of_variant_agg``, combined map-side) finds how deep the values
    nest; the walk is then that many generator steps in a single stage, with no shuffle and
    nothing written in between. Only when mixed-kind arrays hide part of the structure does
    it check for containers left after a round and continue.
    """
    schema = values.agg(F.expr(f"schema_of_variant_agg({variant})")).first()[0]
    if schema is None:
        return values.sparkSession.createDataFrame(
            [], f"{key} {values.schema[key].dataType.simpleString()}, path string, value string")
    steps, exact = nesting_depth(schema)
    rows = values.select(F.col(key), (F.lit(None) if root is None else root).cast("string").alias("path"),
                         F.col(variant).alias("v"), F.lit(in_array).alias("in_array"))
    while True:
        for _ in range(max(steps, 1)):
            rows = (rows.select(key, F.explode(F.expr(_STEP)).alias("n"))
                    .select(key, "n.path", "n.v", "n.in_array"))
        if exact or rows.where(F.expr(_IS_CONTAINER)).isEmpty():
            break
    if compat:
        rows = rows.where(~F.col("in_array"))
    return rows.select(key, "path", F.expr("variant_get(v, '$', 'string')").alias("value"))


def nested_flatten(documents: DataFrame, compat: bool = False) -> DataFrame:
    """Every leaf of every usable document body as ``(doc_id, path, value)``.

    Top-level values are walked one by one, and of ``features`` each element, so that a document
    of any size fits. A top-level string that starts like an object or array and parses as one
    is read as one.
    """
    usable = feed.parse_documents(documents).where("usable")
    rows = feed.with_features(usable.select("doc_id", feed.FEATURES), F.posexplode(feed.FEATURES))
    features = json_leaves(rows, "doc_id", feed.FEATURE, compat,
                           F.concat(F.lit("features_"), F.col("feature_pos")), True)
    top = usable.select("doc_id", F.explode(F.from_json("body", "map<string,string>"))
                        .alias("path", "value")).where("path != 'features'")
    inner = F.when(F.col("value").rlike(r"^[\[{]"), F.try_parse_json("value"))
    top = feed.parsed_once(top, inner, "inner")
    scalars = top.where("inner IS NULL").select("doc_id", "path", "value")
    nested = json_leaves(top.where("inner IS NOT NULL"), "doc_id", "inner", compat, F.col("path"))
    return features.union(scalars).union(nested)
