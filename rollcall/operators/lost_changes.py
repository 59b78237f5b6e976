"""Changes that never reached the lake.

A change message carries its row before and after the change.  When the image
before differs from what the row's previous message left behind, a change in
between was lost or damaged on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import envelope
from rollcall.operators.ordered import previous_value

START_MISSING, CHANGE_MISSING = "start_missing", "change_missing"


def _state(image: Column) -> Column:
    """The declared columns of a row image as JSON texts; NULL without an image.

    Values are compared as written, so a text never equals a number.
    """
    def texts(entity: schemas.Entity) -> Column:
        return F.array(*(F.nullif(F.to_json(F.variant_get(image, f"$.{name}", "variant")), F.lit("null"))
                         for name in entity.columns))

    state = F.lit(None).cast("array<string>")
    for table, entity in schemas.ENTITIES.items():
        state = F.when(F.col("table") == table, texts(entity)).otherwise(state)
    return F.when(F.schema_of_variant(image).startswith("OBJECT"), state)


def lost_changes(messages: DataFrame) -> DataFrame:
    """Messages whose image before does not continue the row's previous message.

    A row's messages are ordered by their log position (``source.lsn``), then
    by offset; messages without a row id or position are left out.  Snapshot
    messages restate a row and are never reported themselves.
    """
    classified = envelope.classify_envelopes(envelope.change_messages(messages))
    valid = classified.where((F.col("status") == envelope.VALID) & F.col("id").isNotNull())
    whole = valid.select("topic", "partition", "offset", "id", "op", "table",
                         envelope.json_object(envelope.utf8_text("value")).alias("_value"),
                         envelope.json_object(envelope.utf8_text("key")).alias("_key"))

    def part(name: str) -> Column:
        return F.coalesce(*(F.variant_get(side, f"$.{name}", "variant") for side in ("_value", "_key")))

    whole = whole.select("*", part("before").alias("_before"), part("after").alias("_after"),
                         F.variant_get(part("source"), "$.lsn", "variant").alias("_lsn"))
    position = F.when(F.schema_of_variant("_lsn") == "BIGINT", F.variant_get("_lsn", "$", "bigint"))
    left_behind = F.when(F.col("op") != "d", _state(F.col("_after")))
    changes = envelope.evaluated_once(whole.select(
        "topic", "partition", "offset", "id", "op", position.alias("lsn"), _state(F.col("_before")).alias("_found"),
        F.struct(position.alias("lsn"), left_behind.alias("state")).alias("_left"))).where(F.col("lsn").isNotNull())
    known = previous_value(changes, ["topic", "id"], ["lsn", "offset", "partition"], "_left", "_previous")
    return (known.where((F.col("op") != "r") & ~F.col("_found").eqNullSafe(F.col("_previous.state")))
            .select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"), "id", "op", "lsn",
                    F.col("_previous.lsn").alias("previous_lsn"),
                    F.when(F.col("_previous").isNull(), START_MISSING).otherwise(CHANGE_MISSING).alias("kind")))
