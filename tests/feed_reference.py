"""A plain-Python reading of the feed contract, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from temblor.schema import FEATURE_KEYS, FIELDS, METADATA_KEYS, PROPERTY_KEYS


def load_documents(tables_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, "feed_documents.parquet")).to_pylist()


def parse(doc: dict):
    """The parsed body when the document is usable, else None."""
    if doc["http_status"] != 200 or doc["body"] is None:
        return None
    try:
        body = json.loads(doc["body"])
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    meta = body.get("metadata")
    if not isinstance(meta, dict) or any(k not in meta for k in METADATA_KEYS):
        return None
    if not isinstance(body.get("features"), list):
        return None
    return body


def reason(feature) -> str | None:
    if not isinstance(feature, dict) or any(k not in feature for k in FEATURE_KEYS):
        return "missing_key"
    props = feature["properties"]
    if feature["id"] is None or not isinstance(props, dict):
        return "missing_key"
    if any(k not in props for k in PROPERTY_KEYS):
        return "missing_key"
    geom = feature["geometry"]
    coords = geom.get("coordinates") if isinstance(geom, dict) else None
    if not isinstance(coords, list) or len(coords) < 3:
        return "short_coordinates"
    return None


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def as_float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def flatten(meta: dict, feature: dict) -> dict:
    props = feature.get("properties") if isinstance(feature.get("properties"), dict) else {}
    geom = feature.get("geometry") if isinstance(feature.get("geometry"), dict) else {}
    coords = geom.get("coordinates")
    coords = [as_float(c) for c in coords] if isinstance(coords, list) else None
    out = {}
    for f in FIELDS:
        kind = f.wire.simpleString()
        if f.source.startswith("metadata."):
            raw = meta.get(f.source.split(".", 1)[1])
        elif f.source.startswith("properties."):
            raw = props.get(f.source.split(".", 1)[1])
        elif f.source == "geometry.coordinates":
            out[f.name] = coords
            continue
        elif f.source.startswith("geometry.coordinates["):
            i = int(f.source[-2])
            out[f.name] = coords[i] if coords is not None and len(coords) > i else None
            continue
        else:
            raw = feature.get(f.source)
        conv = {"bigint": as_int, "int": as_int, "double": as_float, "string": as_text}[kind]
        out[f.name] = conv(raw)
    return out


def features(tables_dir: str):
    """(doc, feature_pos, feature, reason, flat row) for every feature of usable documents."""
    for doc in load_documents(tables_dir):
        body = parse(doc)
        if body is None:
            continue
        for pos, feat in enumerate(body["features"]):
            flat = flatten(body["metadata"], feat if isinstance(feat, dict) else {})
            yield doc, pos, feat, reason(feat), flat


def first_copies(rows, order):
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        key = order(r)
        if r["id"] not in best or key < best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def nulls_last(v):
    return (v is None, v if v is not None else 0)


def load_order(r):
    return (nulls_last(r["generated"]), nulls_last(r["updated"]), r["doc_id"], r["feature_pos"])


def accepted_rows(tables_dir: str, window_filter: bool):
    for doc, pos, _feat, why, flat in features(tables_dir):
        if why is not None:
            continue
        row = {**flat, "doc_id": doc["doc_id"], "feature_pos": pos, "feed": doc["feed"]}
        if window_filter and doc["feed"] == "window":
            if doc["window_start"] is None or doc["window_end"] is None:
                continue
            if doc["min_magnitude"] is None:
                continue
            start = int(doc["window_start"].timestamp() * 1000)
            end = int(doc["window_end"].timestamp() * 1000)
            t, mag = row["time"], row["mag"]
            if t is None or not (start <= t < end):
                continue
            if mag is None or mag != mag or mag < doc["min_magnitude"]:
                continue
        yield row
