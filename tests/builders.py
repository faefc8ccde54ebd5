"""Small hand-built inputs for the operator tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

TOPIC = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

BASE_MS = 1_622_505_600_000  # 2021-06-01 08:00:00 +08:00
DAY = 86_400_000


def topic(spark, payloads):
    """A topic table from (msg_id, payload) pairs; dict payloads become JSON text."""
    rows = []
    for msg_id, p in payloads:
        text = p if (p is None or isinstance(p, str)) else json.dumps(p, ensure_ascii=False)
        rows.append((msg_id, dt.datetime(2021, 6, 1, 0, 0, 0) + dt.timedelta(seconds=msg_id), text))
    return spark.createDataFrame(rows, TOPIC)


def page(mid, ts, page_id="home", last=None, is_new="0", item=None, displays=None, during=1000, **common):
    event = {
        "common": {"mid": mid, "is_new": is_new, "vc": common.get("vc", "v1"), "ch": common.get("ch", "web"), "ar": common.get("ar", "110000")},
        "page": {"page_id": page_id, "during_time": during},
        "ts": ts,
    }
    if last is not None:
        event["page"]["last_page_id"] = last
    if item is not None:
        event["page"]["item"] = item
    if displays is not None:
        event["displays"] = displays
    return event


def start(mid, ts, is_new="0"):
    return {"common": {"mid": mid, "is_new": is_new}, "start": {"entry": "icon", "loading_time": 100}, "ts": ts}


def change(table, type_, data, ts=1_622_505_600):
    return {"database": "shop", "table": table, "type": type_, "ts": ts, "data": data}


RULE = T.StructType([T.StructField(c, T.StringType()) for c in (
    "source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend")])


def rules(spark, rows):
    return spark.createDataFrame(rows, RULE)
