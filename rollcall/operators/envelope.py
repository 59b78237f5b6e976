"""Change messages: filtering, routing, validation, flattening and typing.

Two message shapes arrive as ``(topic, partition, offset, key, value,
timestamp)`` rows:

* **change envelopes** on ``<prefix>.<schema>.<table>`` topics: a JSON key
  ``{"id": n}`` and a JSON value with ``before``/``after`` row images, ``op``,
  ``ts_ms`` and ``source``; deletes carry the row in ``before`` and are
  followed by a tombstone (NULL value);
* **flat records** on ``l1_lake_<table>`` topics: one JSON object with the
  row's columns plus ``op``, ``cdc_ts`` and ``source_table``.

Values are parsed once into a VARIANT with ``try_parse_json``; field types
are checked with ``schema_of_variant`` before anything is extracted, so
text in an integer field is caught instead of being silently cast.  Every
step is a per-row column expression: the decoding runs inside the scan's
stage with no shuffle and works unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.calendar import (date_from_epoch_days, epoch_days, epoch_millis,
                                         timestamp_from_epoch_millis)
from rollcall.schemas import DATE, INT, TEXT

LISTED_TABLES = tuple(schemas.ENTITIES)
MESSAGE_KEY = ("topic", "partition", "offset")

# Quarantine reasons, in the order they are tested.
NOT_UTF8, BAD_JSON, MISSING_FIELD, BAD_TYPE = "not_utf8", "bad_json", "missing_field", "bad_type"
# Message classes of a change topic.
FILTERED, TOMBSTONE, QUARANTINED, VALID = "filtered", "tombstone", "quarantined", "valid"
OPS = ("r", "c", "u", "d")


# ---------------------------------------------------------------------------
# Topics
# ---------------------------------------------------------------------------

def _escaped(text: str) -> str:
    return text.replace(".", r"\.")


def topic_table(topic: Column | str = "topic", schema: str = schemas.CAPTURED_SCHEMA) -> Column:
    """Table part of ``<prefix>.<schema>.<table>``; '' when the topic has another form."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.regexp_extract(t, rf"^.+\.{_escaped(schema)}\.([^.]+)$", 1)


def is_listed_topic(topic: Column | str = "topic", tables: Iterable[str] = LISTED_TABLES,
                    schema: str = schemas.CAPTURED_SCHEMA) -> Column:
    """True for topics of the captured schema's listed tables (exact text)."""
    return topic_table(topic, schema).isin(list(tables))


def filter_tables(messages: DataFrame, tables: Iterable[str] = LISTED_TABLES,
                  schema: str = schemas.CAPTURED_SCHEMA) -> DataFrame:
    """Keep messages of the listed tables of one schema; rows pass unchanged."""
    return messages.where(is_listed_topic("topic", tables, schema))


def route_topic(topic: Column | str = "topic", schema: str = schemas.CAPTURED_SCHEMA) -> Column:
    """``<anything>.<schema>.<table>`` becomes ``<table>``; other topics pass unchanged."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.regexp_replace(t, rf"^(.*)\.{_escaped(schema)}\.(.*)$", "$2")


def lake_topic(source_table: Column | str) -> Column:
    s = F.col(source_table) if isinstance(source_table, str) else source_table
    return F.concat(F.lit(schemas.LAKE_TOPIC_PREFIX), s)


# ---------------------------------------------------------------------------
# JSON helpers
# ---------------------------------------------------------------------------

def utf8_text(b: Column | str) -> Column:
    """Bytes as text, NULL when they are not valid UTF-8."""
    b = F.col(b) if isinstance(b, str) else b
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def json_object(text: Column) -> Column:
    """Parsed JSON as a VARIANT when the text is a JSON object, else NULL.

    The parser stops after the first value, so the text is parsed as the only
    element of an array: anything behind the object then breaks the array or
    adds an element.  Text that parses is an object exactly when its first
    non-blank character is '{'; testing that is far cheaper than asking the
    parsed value for its schema.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    braced = text.rlike(r"^[ \t\r\n]*\{") & F.rtrim(F.translate(text, "\t\r\n", "   ")).endswith("}")
    return F.when(braced & F.variant_get(alone, "$[1]", "variant").isNull(), F.variant_get(alone, "$[0]", "variant"))


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pin ``df``'s columns so later filters do not re-evaluate their expressions.

    Catalyst pushes a filter below the projections that define its columns
    by inlining their expressions; for decoded messages that would parse
    the JSON again for every reference inside the predicate.  Wrapping each
    row in a one-element array and inlining it yields the same rows, and
    filters on generated columns stay above the generator, so every decoded
    column is computed once per message.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _field(v: Column, name: str) -> Column:
    """A top-level field as VARIANT: SQL NULL when absent, variant null for JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def _is_integer(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("BIGINT")


def _is_text(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def merge_objects(key_obj: Column, value_obj: Column) -> Column:
    """Key and value objects merged one level deep as MAP<STRING, VARIANT>.

    On a shared name the value's field wins, even when it is JSON null.
    """
    k = F.variant_get(key_obj, "$", "map<string,variant>")
    v = F.variant_get(value_obj, "$", "map<string,variant>")
    return F.map_concat(F.map_filter(k, lambda name, _: ~F.map_contains_key(v, name)), v)


def _typed_image_fields() -> dict[str, str]:
    """Every row field of the captured tables with its wire kind."""
    out: dict[str, str] = {}
    for entity in schemas.ENTITIES.values():
        for name, kind in entity.fields:
            out.setdefault(name, kind)
    return out


WIRE_FIELDS = _typed_image_fields()


def _wire_type(name: str, kind: str) -> str:
    if kind == TEXT:
        return "string"
    if kind == DATE:
        return "int"
    types = {e.static_schema[name].dataType.simpleString()
             for e in schemas.ENTITIES.values() if name in e.columns}
    return types.pop()


def wire_struct(fields: dict[str, str]) -> str:
    """DDL of a struct holding ``fields``, with every integer and date read as BIGINT.

    Reading them wide keeps a number that is too large for its column
    visible to :func:`in_range` instead of turning it into NULL.
    """
    return "struct<" + ",".join(f"{n}:{'string' if k == TEXT else 'bigint'}" for n, k in fields.items()) + ">"


def in_range(row: Column, fields: Iterable[tuple[str, str]]) -> Column:
    """True when every number of ``fields`` fits the type of its column."""
    ok = F.lit(True)
    for name, kind in fields:
        if _wire_type(name, kind) == "int":
            ok = ok & F.coalesce(row[name].between(-(1 << 31), (1 << 31) - 1), F.lit(True))
    return ok


def wire_columns(row: Column, fields: Iterable[tuple[str, str]]) -> list[Column]:
    """The fields of a :func:`wire_struct` row as columns of their own types."""
    return [row[name].try_cast(_wire_type(name, kind)).alias(name) for name, kind in fields]


def integer_fields_ok(object_schema: Column, fields: Iterable[str]) -> Column:
    """True when none of ``fields`` holds anything but an integer or null.

    ``object_schema`` is ``schema_of_variant`` of a JSON object, such as
    ``OBJECT<attend_dt: BIGINT, id: STRING>``; a missing field is fine.
    Reading one schema string per record keeps the check to a single
    expression whatever the number of fields.
    """
    names = "|".join(fields)
    if not names:
        return F.lit(True)
    wrong = rf"(?:<|, )(?:{names}): (?!(?:BIGINT|VOID)(?:,|>))"
    return ~object_schema.rlike(wrong)


# ---------------------------------------------------------------------------
# Change envelopes
# ---------------------------------------------------------------------------

def classify_envelopes(messages: DataFrame, tables: Iterable[str] = LISTED_TABLES,
                       schema: str = schemas.CAPTURED_SCHEMA) -> DataFrame:
    """Add the class, quarantine reason and decoded fields of each change message.

    Added columns: ``table`` (from the topic), ``status`` (filtered,
    tombstone, quarantined, valid), ``reason`` (first failing check of a
    quarantined message), ``op``, ``ts_ms``, ``source_table``, ``image``
    (VARIANT row image: ``after``, or ``before`` for deletes) and one column
    per row field of the captured tables.  Key and value objects are merged
    one level deep, the value winning.
    """
    tables = list(tables)
    # Three projections so each JSON text is parsed once: Catalyst does not
    # merge a projection into the next when that would repeat the parse.
    df = messages.select("*", topic_table("topic", schema).alias("table"))
    # Messages of other topics are only counted as filtered: never parse them.
    listed = F.col("table").isin(tables)
    df = df.select("*", F.when(listed, utf8_text("value")).alias("_text"),
                   F.when(listed, utf8_text("key")).alias("_key_text"))
    df = df.select("*", json_object(F.col("_text")).alias("_value"),
                   json_object(F.col("_key_text")).alias("_key"))

    def top(name: str) -> Column:
        return F.coalesce(_field(F.col("_value"), name), _field(F.col("_key"), name))

    op = F.try_variant_get(top("op"), "$", "string")
    ts = top("ts_ms")
    df = df.select(
        "*",
        op.alias("op"),
        F.when(_is_integer(ts), F.variant_get(ts, "$", "bigint")).alias("ts_ms"),
        F.coalesce(_is_integer(ts), F.lit(False)).alias("_ts_ok"),
        F.try_variant_get(top("source"), "$.table", "string").alias("source_table"),
        top("before").alias("_before"),
        top("after").alias("_after"),
    )
    image = F.when(F.col("op") == F.lit("d"), F.col("_before")).otherwise(F.col("_after"))
    df = df.withColumn("image", F.when(F.schema_of_variant(image).startswith("OBJECT"), image))
    df = df.select("*", F.schema_of_variant("image").alias("_image_schema"),
                   F.try_variant_get("image", "$", wire_struct(WIRE_FIELDS)).alias("_row"))
    # Per table: every integer or date field of its image holds a fitting integer or null.
    type_ok = None
    for entity in schemas.ENTITIES.values():
        ints = [n for n, k in entity.fields if k in (INT, DATE)]
        check = integer_fields_ok(F.col("_image_schema"), ints) & in_range(F.col("_row"), entity.fields)
        type_ok = (F.when(F.col("table") == F.lit(entity.source_table), check) if type_ok is None
                   else type_ok.when(F.col("table") == F.lit(entity.source_table), check))
    type_ok = type_ok.otherwise(F.lit(True))
    missing = (~F.coalesce(F.col("op").isin(*OPS), F.lit(False)) | ~F.col("_ts_ok")
               | F.col("source_table").isNull() | F.col("image").isNull())
    reason = (F.when(F.col("_text").isNull(), F.lit(NOT_UTF8))
              .when(F.col("_value").isNull(), F.lit(BAD_JSON))
              .when(missing, F.lit(MISSING_FIELD))
              .when(~type_ok, F.lit(BAD_TYPE)))
    status = (F.when(~F.col("table").isin(tables), F.lit(FILTERED))
              .when(F.col("value").isNull(), F.lit(TOMBSTONE))
              .when(reason.isNotNull(), F.lit(QUARANTINED))
              .otherwise(F.lit(VALID)))
    df = df.select("*", status.alias("status"), reason.alias("_reason"))
    df = df.select(
        *[c for c in df.columns if c not in ("_reason", "_row")],
        F.when(F.col("status") == F.lit(QUARANTINED), F.col("_reason")).alias("reason"),
        F.when(F.col("status") == F.lit(VALID), F.col("_row")).alias("_row"))
    return evaluated_once(
        df.select("*", *wire_columns(F.col("_row"), WIRE_FIELDS.items()))
        .drop("_row", "_text", "_key_text", "_value", "_key", "_ts_ok", "_before", "_after",
              "_image_schema"))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are identical."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def with_value(messages: DataFrame) -> DataFrame:
    """Messages that are not tombstones."""
    return messages.where(F.col("value").isNotNull())


def change_messages(messages: DataFrame, tables: Iterable[str] = LISTED_TABLES) -> DataFrame:
    """Messages of the listed tables that carry a value, redelivered copies once.

    Other topics and tombstones go before the shuffle that finds the copies.
    """
    return dedup_messages(with_value(filter_tables(messages, tables)))


def flat_record(image: Column, op: Column, cdc_ts: Column, source_table: Column) -> Column:
    """JSON text of the image's columns plus op, cdc_ts and source_table.

    The three change fields overwrite same-named row columns; NULLs are
    written as null.
    """
    row = F.variant_get(image, "$", "map<string,variant>")
    meta_names = ["op", "cdc_ts", "source_table"]
    meta = F.create_map(
        F.lit("op"), op.cast("variant"),
        F.lit("cdc_ts"), cdc_ts.cast("variant"),
        F.lit("source_table"), source_table.cast("variant"))
    kept = F.map_filter(row, lambda k, _: ~k.isin(*meta_names))
    return F.to_json(F.map_concat(kept, meta))


def flatten(classified: DataFrame) -> DataFrame:
    """Valid messages as flat keyed records.

    Columns: destination, topic_partition, topic_offset, id, op, cdc_ts,
    record (JSON), plus the typed row fields for downstream typing.
    """
    valid = classified.where(F.col("status") == F.lit(VALID))
    return valid.select(
        F.col("source_table").alias("destination"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("id"),
        F.col("op"),
        F.col("ts_ms").alias("cdc_ts"),
        flat_record(F.col("image"), F.col("op"), F.col("ts_ms"), F.col("source_table")).alias("record"),
        F.col("source_table"),
        F.col("topic"),
        *[F.col(name) for name in WIRE_FIELDS if name != "id"],
    )


FLAT_OUTPUT = ("destination", "topic_partition", "topic_offset", "id", "op", "cdc_ts", "record")


def quarantined(classified: DataFrame) -> DataFrame:
    """Malformed messages of listed tables with their reason; bytes unchanged."""
    return (classified.where(F.col("status") == F.lit(QUARANTINED))
            .select("topic", F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("topic_offset"), "reason", "key", "value"))


def typed_changelog(flat: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Flat records of one table typed as changelog rows.

    Integer ids become decimal text, epoch days DATEs and epoch milliseconds
    a TIMESTAMP (never read as seconds).  ``seq`` is the message offset,
    which orders a row's changes within its partition.
    """
    cols = []
    for name, kind in entity.fields:
        target = entity.changelog_schema[name].dataType
        if kind == DATE:
            cols.append(date_from_epoch_days(name).alias(name))
        else:
            cols.append(F.col(name).cast(target).alias(name))
    return flat.select(*cols, F.col("op"),
                       timestamp_from_epoch_millis("cdc_ts").alias("cdc_ts"),
                       F.col("source_table"),
                       F.col("topic_offset").alias("seq"))


# ---------------------------------------------------------------------------
# Flat lake records
# ---------------------------------------------------------------------------

CHANGE_FIELDS = "op:string,cdc_ts:bigint,source_table:string"


def decode_flat_messages(messages: DataFrame, entity: schemas.Entity,
                         strict: bool = True) -> DataFrame:
    """Parse flat records of one table into its wire columns.

    A record parses when it is UTF-8 JSON whose integer and date fields are
    integers or null.  With ``strict`` (ingest) ``op`` and ``source_table``
    must be text and ``cdc_ts`` an integer; otherwise they may be null.
    Added columns: ``parsed``, the row columns, ``op``, ``cdc_ts``,
    ``source_table`` and ``raw`` (the value as text, invalid bytes replaced,
    only when the record did not parse).
    """
    df = messages.select("*", utf8_text("value").alias("_text"))
    df = df.select("*", json_object(F.col("_text")).alias("_obj"))
    df = df.select("*", F.schema_of_variant("_obj").alias("_schema"))
    ints = [n for n, k in entity.fields if k in (INT, DATE)]
    obj, schema_text = F.col("_obj"), F.col("_schema")
    op, cdc_ts, src = _field(obj, "op"), _field(obj, "cdc_ts"), _field(obj, "source_table")
    if strict:
        ok = (integer_fields_ok(schema_text, ints) & _is_text(op) & _is_integer(cdc_ts)
              & _is_text(src))
    else:
        ok = (integer_fields_ok(schema_text, ints + ["cdc_ts"])
              & ~schema_text.rlike(r"(?:<|, )(?:op|source_table): (?!(?:STRING|VOID)(?:,|>))"))
    layout = wire_struct(dict(entity.fields))[:-1] + "," + CHANGE_FIELDS + ">"
    df = df.select(*messages.columns, F.when(obj.isNotNull() & ok, F.try_variant_get(obj, "$", layout)).alias("_row"))
    row = F.col("_row")
    parsed = row.isNotNull() & in_range(row, entity.fields)
    df = df.select(*messages.columns, parsed.alias("parsed"), F.when(parsed, row).alias("_row"),
                   F.when(~parsed, F.make_valid_utf8("value")).alias("raw"))
    return evaluated_once(df.select(*messages.columns, "parsed", *wire_columns(row, entity.fields),
                                    "_row.op", "_row.cdc_ts", "_row.source_table", "raw"))


def lake_changelog(messages: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Typed changelog rows from one table's flat lake topic; unparsed records left out.

    The topic filter is applied before decoding, so only that topic's
    records are parsed.
    """
    topic = schemas.LAKE_TOPIC_PREFIX + entity.source_table
    return lake_changelog_from_decoded(
        decode_lake_records(messages.where(F.col("topic") == F.lit(topic))), entity)


def lake_quarantine(messages: DataFrame) -> DataFrame:
    """Flat lake messages of the captured tables that do not parse for their table."""
    return lake_quarantine_from_decoded(decode_lake_records(messages))


def decode_lake_records(messages: DataFrame) -> DataFrame:
    """Flat lake records of every captured table, decoded in one pass.

    Each record is checked against its topic's table (integer and date
    fields hold integers or null; ``op`` and ``source_table`` are text;
    ``cdc_ts`` is an integer).  Keeps the message columns and adds
    ``table`` (from the topic), ``parsed``, every row field of the captured
    tables, ``op``, ``cdc_ts`` and ``source_table``.  Topics of other tables
    never parse.
    """
    table = F.regexp_extract("topic", rf"^{schemas.LAKE_TOPIC_PREFIX}(.+)$", 1)
    df = messages.select("*", table.alias("table"), utf8_text("value").alias("_text"))
    df = df.select("*", json_object(F.col("_text")).alias("_obj"))
    df = df.select("*", F.schema_of_variant("_obj").alias("_schema"))
    obj, schema_text = F.col("_obj"), F.col("_schema")
    layout = wire_struct(WIRE_FIELDS)[:-1] + "," + CHANGE_FIELDS + ">"
    df = df.select("*", F.try_variant_get(obj, "$", layout).alias("_row"))
    row = F.col("_row")
    types_ok = None
    for entity in schemas.ENTITIES.values():
        ints = [n for n, k in entity.fields if k in (INT, DATE)]
        check = integer_fields_ok(schema_text, ints) & in_range(row, entity.fields)
        cond = F.col("table") == F.lit(entity.source_table)
        types_ok = F.when(cond, check) if types_ok is None else types_ok.when(cond, check)
    types_ok = types_ok.otherwise(F.lit(False))
    ok = (obj.isNotNull() & types_ok & _is_text(_field(obj, "op"))
          & _is_integer(_field(obj, "cdc_ts")) & _is_text(_field(obj, "source_table")))
    parsed = F.coalesce(ok, F.lit(False))
    df = df.select(*messages.columns, "table", parsed.alias("parsed"), F.when(parsed, row).alias("_row"))
    return evaluated_once(df.select(*messages.columns, "table", "parsed", *wire_columns(row, WIRE_FIELDS.items()),
                                    "_row.op", "_row.cdc_ts", "_row.source_table"))


def decode_lake_messages(messages: DataFrame) -> DataFrame:
    """Flat lake records of any captured table with ``parsed``, ``source_table``,
    ``op``, ``cdc_ts`` and ``id``."""
    return decode_lake_records(messages).select(*messages.columns, "parsed", "source_table", "op",
                                                "cdc_ts", "id")


def lake_changelog_from_decoded(decoded: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Typed changelog rows of one table from :func:`decode_lake_records` output."""
    rows = decoded.where(F.col("parsed") & (F.col("table") == F.lit(entity.source_table)))
    return typed_changelog(rows.withColumnRenamed("offset", "topic_offset"), entity)


def lake_quarantine_from_decoded(decoded: DataFrame) -> DataFrame:
    """Records of the captured tables' topics that do not parse."""
    return (decoded.where(~F.col("parsed") & F.col("table").isin(*LISTED_TABLES))
            .select("topic", F.col("partition").alias("topic_partition"),
                    F.col("offset").alias("topic_offset"), "key", "value"))


def rekey_serialize(messages: DataFrame) -> DataFrame:
    """Flat records keyed by table name and encoded as JSON bytes.

    Records that are not UTF-8 JSON objects with a ``source_table`` are left
    out; every field is kept, NULLs written as null.
    """
    obj = json_object(utf8_text("value"))
    source_table = F.try_variant_get(obj, "$.source_table", "string")
    return (messages.select(obj.alias("_obj"), source_table.alias("_table"))
            .where(F.col("_table").isNotNull())
            .select(lake_topic("_table").alias("topic"),
                    F.col("_table").cast("binary").alias("key"),
                    F.to_json("_obj").cast("binary").alias("value")))


# ---------------------------------------------------------------------------
# Encoding typed changelog rows as change envelopes
# ---------------------------------------------------------------------------

def encode_envelopes(changelog: DataFrame, entity: schemas.Entity,
                     schema: str = schemas.CAPTURED_SCHEMA) -> DataFrame:
    """Typed changelog rows as change messages: JSON key and envelope, no embedded schema.

    The row image goes to ``after`` for r, c and u and to ``before`` for d;
    ids are written as integers and dates as epoch days.  Columns: seq, key,
    value.
    """
    image_cols = []
    for name, kind in entity.fields:
        if kind == DATE:
            image_cols.append(epoch_days(name).alias(name))
        elif kind == INT:
            image_cols.append(F.col(name).try_cast(entity.static_schema[name].dataType).alias(name))
        else:
            image_cols.append(F.col(name).alias(name))
    image = F.struct(*image_cols)
    is_delete = F.col("op") == F.lit("d")
    envelope = F.struct(
        F.when(is_delete, image).alias("before"),
        F.when(~is_delete, image).alias("after"),
        F.col("op").alias("op"),
        epoch_millis("cdc_ts").alias("ts_ms"),
        F.struct(F.lit(schema).alias("schema"), F.col("source_table").alias("table")).alias("source"),
    )
    options = {"ignoreNullFields": "false"}
    key = F.struct(F.col("id").try_cast("bigint").alias("id"))
    return changelog.select(
        "seq",
        F.to_json(key, options).cast("binary").alias("key"),
        F.to_json(envelope, options).cast("binary").alias("value"))
