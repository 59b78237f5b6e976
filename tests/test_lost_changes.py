"""Lost changes on a small feed made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from rollcall import schemas
from rollcall.operators.lost_changes import lost_changes


def _message(offset: int, lsn: int | None, op: str, before: dict | None, after: dict | None) -> tuple:
    value = {"before": before, "after": after, "op": op, "ts_ms": 5, "source": {"table": "course", "lsn": lsn}}
    return ("x.school_data.course", 0, offset, b"{}", json.dumps(value).encode(), dt.datetime(2024, 1, 1))


def test_gaps_between_images_are_found(spark):
    def row(id_, name):
        return {"id": id_, "name": name}

    feed = [_message(1, 10, "c", None, row(1, "a")), _message(2, 20, "u", row(1, "a"), row(1, "b")),
            _message(3, 9_000_000, "u", row(1, "x"), row(1, None)),                # the change from b to x is lost
            _message(4, 9_000_001, "u", {"id": 1}, row(1, "null")),                # a missing name equals a null one
            _message(5, 9_000_002, "u", row(1, None), row(1, "c")),                # the text "null" does not
            _message(6, 9_000_003, "d", row(1, "c"), None), _message(7, 9_000_004, "c", None, row(1, "d")),
            _message(8, 5, "u", row(2, "a"), row(2, "b")),                         # nothing came before
            _message(9, 7, "r", None, row(3, "a")), _message(10, 8, "u", row(3, "a"), row(3, "b")),
            _message(11, 9, "r", None, row(3, "z")), _message(12, 12, "u", row(3, "z"), row(3, "y")),
            _message(13, None, "u", row(3, "q"), row(3, "q"))]
    messages = spark.createDataFrame([*reversed(feed), feed[2]], schemas.MESSAGE)
    got = {(r.topic_offset, r.id, r.op, r.lsn, r.previous_lsn, r.kind) for r in lost_changes(messages).collect()}
    assert got == {(3, 1, "u", 9_000_000, 20, "change_missing"), (5, 1, "u", 9_000_002, 9_000_001, "change_missing"),
                   (8, 2, "u", 5, None, "start_missing")}
    assert lost_changes(messages.limit(0)).count() == 0
