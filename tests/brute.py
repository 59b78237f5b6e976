"""Plain-Python restatements of the message rules, used to test the Spark jobs."""

from __future__ import annotations

import json
import re

from rollcall import schemas

LISTED = set(schemas.ENTITIES)
OPS = {"r", "c", "u", "d"}


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _obj(raw: bytes | None):
    if raw is None:
        return None
    try:
        v = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def topic_table(topic: str) -> str:
    m = re.match(r"^.+\.school_data\.([^.]+)$", topic)
    return m.group(1) if m else ""


def classify(topic: str, key: bytes | None, value: bytes | None):
    """(status, reason, merged envelope, image) of one change message."""
    table = topic_table(topic)
    if table not in LISTED:
        return "filtered", None, None, None
    if value is None:
        return "tombstone", None, None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "quarantined", "not_utf8", None, None
    try:
        v = json.loads(text)
    except ValueError:
        return "quarantined", "bad_json", None, None
    if not isinstance(v, dict):
        return "quarantined", "bad_json", None, None
    merged = {**(_obj(key) or {}), **v}
    op = merged.get("op")
    ts = merged.get("ts_ms")
    source = merged.get("source")
    image = merged.get("before") if op == "d" else merged.get("after")
    if (op not in OPS or not _is_int(ts) or not isinstance(source, dict)
            or source.get("table") is None or not isinstance(image, dict)):
        return "quarantined", "missing_field", merged, None
    entity = schemas.ENTITIES[table]
    for name, kind in entity.fields:
        if kind in (schemas.INT, schemas.DATE):
            val = image.get(name)
            if val is not None and not _is_int(val):
                return "quarantined", "bad_type", merged, None
    return "valid", None, merged, image


def flat_record(merged: dict, image: dict) -> dict:
    rec = {k: v for k, v in image.items() if k not in ("op", "cdc_ts", "source_table")}
    rec.update(op=merged["op"], cdc_ts=merged["ts_ms"], source_table=merged["source"]["table"])
    return rec


def decode_flat(value: bytes | None, entity: schemas.Entity, strict: bool = True):
    """The parsed record of a flat lake message, or None when it does not parse."""
    obj = _obj(value)
    if obj is None:
        return None
    for name, kind in entity.fields:
        if kind in (schemas.INT, schemas.DATE):
            if obj.get(name) is not None and not _is_int(obj.get(name)):
                return None
    if strict:
        if not (isinstance(obj.get("op"), str) and _is_int(obj.get("cdc_ts"))
                and isinstance(obj.get("source_table"), str)):
            return None
    else:
        if obj.get("cdc_ts") is not None and not _is_int(obj.get("cdc_ts")):
            return None
        for name in ("op", "source_table"):
            if obj.get(name) is not None and not isinstance(obj.get(name), str):
                return None
    return obj
