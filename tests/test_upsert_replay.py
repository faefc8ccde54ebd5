"""Dimension and order state against a sequential Python replay of the change log."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

from sample_data import data_dir
from shoptide.plans import jobs

SNAPSHOTS = ("user_info", "sku_info", "spu_info", "base_trademark", "base_category3", "base_province")


def _messages(base):
    t = pq.read_table(f"{base}/db_changes.parquet").to_pylist()
    first = {}
    for r in t:
        p = r["payload"]
        if p not in first or r["msg_id"] < first[p]:
            first[p] = r["msg_id"]
    return sorted((m, p) for p, m in first.items())


def _change(payload):
    try:
        doc = json.loads(payload, parse_float=str, parse_int=str)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or doc.get("table") is None:
        return None
    data = doc.get("data")
    if not isinstance(data, dict) or not data:
        return None
    typ = doc.get("type")
    text = {k: (None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)) for k, v in data.items()}
    return doc["table"], ("insert" if typ == "bootstrap-insert" else typ), text


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return (v + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    return str(v)


def replay_dims(base):
    rules = pq.read_table(f"{base}/table_process.parquet").to_pylist()
    by_key = {(r["source_table"], r["operate_type"]): r for r in rules}
    state = {}
    for name in SNAPSHOTS:
        rule = by_key.get((name, "insert"))
        if rule is None or (rule["sink_type"] or "").lower() != "hbase":
            continue
        cols = [c.strip() for c in (rule["sink_columns"] or "").split(",") if c.strip()]
        pk = rule["sink_pk"] or "id"
        for row in pq.read_table(f"{base}/{name}.parquet").to_pylist():
            kept = {k: _text(v) for k, v in row.items() if not cols or k in cols}
            if kept.get(pk) is not None:
                state[(rule["sink_table"], kept[pk])] = kept
    for _, payload in _messages(base):
        ch = _change(payload)
        if ch is None:
            continue
        table, op, data = ch
        rule = by_key.get((table, op))
        if rule is None or (rule["sink_type"] or "").lower() != "hbase":
            continue
        if rule["sink_columns"]:
            keep = rule["sink_columns"].split(",")
            data = {k: v for k, v in data.items() if k in keep}
        pk = rule["sink_pk"] or "id"
        key = data.get(pk)
        if key is None:
            continue
        if op == "delete":
            state.pop((rule["sink_table"], key), None)
        else:
            state.setdefault((rule["sink_table"], key), {}).update(data)
    return state


def test_dim_upsert_matches_replay(spark):
    base = data_dir("sf0.01")
    want = replay_dims(base)
    got = {(r["dim_table"], r["pk"]): r["attrs"] for r in jobs.dim_upsert(spark, base).collect()}
    assert set(got) == set(want)
    for key, attrs in want.items():
        row = got[key]
        assert {k: v for k, v in row.items() if k in attrs} == attrs, key
        assert all(v is None for k, v in row.items() if k not in attrs), key


def _order_replay(base):
    state = {}
    for _, payload in _messages(base):
        ch = _change(payload)
        if ch is None or ch[0] != "order_info" or ch[1] not in ("insert", "update", "delete"):
            continue
        key = ch[2].get("id")
        if key is None:
            continue
        if ch[1] == "delete":
            state.pop(key, None)
        else:
            state.setdefault(key, {}).update(ch[2])
    return state


def test_orders_current_matches_replay(spark):
    base = data_dir("sf0.01")
    state = _order_replay(base)
    got = {str(r["id"]): r for r in jobs.orders_current(spark, base).collect()}
    assert set(got) == set(state)
    for key, row in state.items():
        g = got[key]
        assert g["order_status"] == row.get("order_status")
        assert g["create_time"] == row.get("create_time") and g["operate_time"] == row.get("operate_time")
        assert g["total_amount"] == (Decimal(row["total_amount"]).quantize(Decimal("0.01")) if row.get("total_amount") else None)


def test_order_status_day_matches_replay(spark):
    base = data_dir("sf0.01")
    want = {}
    for row in _order_replay(base).values():
        created = row.get("create_time")
        key = (created[:10] if created else None, row.get("order_status"))
        n, amount = want.get(key, (0, Decimal("0")))
        extra = Decimal(row["total_amount"]) if row.get("total_amount") else Decimal("0")
        want[key] = (n + 1, amount + extra)
    got = {
        (str(r["day"]) if r["day"] else None, r["order_status"]): (r["orders"], r["total_amount"])
        for r in jobs.order_status_day(spark, base).collect()
    }
    assert got == {k: (n, a.quantize(Decimal("0.01"))) for k, (n, a) in want.items()}
