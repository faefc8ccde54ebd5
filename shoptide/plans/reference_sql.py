"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, brute-force statement of one job over the
input tables registered as views under their own names.  The test suite runs
them in DuckDB and compares with the Spark jobs.  They are written for
clarity, not speed, and cover jobs whose results carry no wall-clock values.
"""

# Distinct messages of the behaviour log and their parse checks.
_LOG_EVENTS = """
log_msgs AS (
  SELECT min(msg_id) AS msg_id, arg_min(msg_time, msg_id) AS msg_time, payload
  FROM app_log GROUP BY payload
),
log_checked AS (
  SELECT *,
    CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'unparsable'
         WHEN json_type(payload) <> 'OBJECT' THEN 'unparsable'
         WHEN coalesce(json_type(payload, '$.common'), '') <> 'OBJECT' THEN 'no_common'
         WHEN coalesce(json_type(payload, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts'
    END AS reason
  FROM log_msgs
),
log_events AS (
  SELECT msg_id, payload,
    CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts,
    json_extract_string(payload, '$.common.mid') AS mid,
    json_extract_string(payload, '$.common.is_new') AS claim,
    CASE WHEN json_type(payload, '$.start') = 'OBJECT' AND len(json_keys(payload, '$.start')) > 0
         THEN 'start' ELSE 'page' END AS kind
  FROM log_checked WHERE reason IS NULL
),
log_days AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS day FROM log_events
),
first_days AS (
  SELECT mid, min(day) AS first_day FROM log_days WHERE mid IS NOT NULL AND claim = '1' GROUP BY mid
),
repaired AS (
  SELECT l.*, CASE WHEN l.claim = '1' AND f.first_day IS NOT NULL AND l.day <> f.first_day THEN '0'
                   ELSE l.claim END AS is_new
  FROM log_days l LEFT JOIN first_days f ON l.mid = f.mid
),
pages AS (
  SELECT msg_id, mid, ts, day, is_new,
    json_extract_string(payload, '$.common.ar') AS ar,
    json_extract_string(payload, '$.common.ch') AS ch,
    json_extract_string(payload, '$.common.vc') AS vc,
    json_extract_string(payload, '$.page.page_id') AS page_id,
    json_extract_string(payload, '$.page.last_page_id') AS last_page_id,
    CASE WHEN json_type(payload, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(payload, '$.page.during_time') AS BIGINT) END AS during_time
  FROM repaired WHERE kind = 'page'
),
entries AS (
  SELECT * FROM pages WHERE mid IS NOT NULL AND coalesce(last_page_id, '') = ''
)
"""

LOG_SPLIT_SQL = "WITH " + _LOG_EVENTS + """
SELECT c.msg_id,
  CASE WHEN c.reason IS NOT NULL THEN 'reject' ELSE r.kind END AS kind,
  r.mid, r.ts, r.is_new
FROM log_checked c LEFT JOIN repaired r ON c.msg_id = r.msg_id
"""

LOG_REJECTS_SQL = "WITH " + _LOG_EVENTS + """
SELECT msg_id, msg_time, payload, reason FROM log_checked WHERE reason IS NOT NULL
"""

NEW_FLAG_REPAIR_SQL = "WITH " + _LOG_EVENTS + """
SELECT l.mid, f.first_day AS first_new_day, count(*) AS claims,
  count(*) FILTER (WHERE l.day <> f.first_day) AS repaired
FROM log_days l JOIN first_days f ON l.mid = f.mid
WHERE l.claim = '1'
GROUP BY l.mid, f.first_day
"""

VISIT_ENTRIES_SQL = "WITH " + _LOG_EVENTS + """
SELECT msg_id, mid, page_id, ts FROM pages WHERE coalesce(last_page_id, '') = ''
"""

UNIQUE_VISIT_SQL = "WITH " + _LOG_EVENTS + """
SELECT mid, day AS visit_date, msg_id, ts, page_id, ar, ch, vc, is_new
FROM (SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, msg_id) AS rn FROM entries)
WHERE rn = 1
"""

# A bounce has no other page of the device at or after it (ties broken by
# msg_id) and less than the timeout later: stated as a NOT EXISTS.
USER_JUMP_DETAIL_SQL = "WITH " + _LOG_EVENTS + """
SELECT e.msg_id, e.mid, e.page_id, e.ts, e.ar, e.ch, e.vc, e.is_new
FROM entries e
WHERE NOT EXISTS (
  SELECT 1 FROM pages f
  WHERE f.mid = e.mid AND f.msg_id <> e.msg_id
    AND f.ts >= e.ts AND f.ts < e.ts + 10000
    AND (f.ts > e.ts OR f.msg_id > e.msg_id)
)
"""

BOUNCE_TIMEOUT_SWEEP_SQL = "WITH " + _LOG_EVENTS + """,
timeouts AS (SELECT unnest([10000, 60000, 1800000, 21600000])::BIGINT AS timeout_ms),
nexts AS (
  SELECT e.msg_id, e.day, e.ts,
    (SELECT min(f.ts) FROM pages f
      WHERE f.mid = e.mid AND f.msg_id <> e.msg_id AND f.ts >= e.ts
        AND (f.ts > e.ts OR f.msg_id > e.msg_id)) AS next_ts
  FROM entries e
)
SELECT n.day, t.timeout_ms, count(*) AS entries,
  count(*) FILTER (WHERE n.next_ts IS NULL OR n.next_ts >= n.ts + t.timeout_ms) AS bounces
FROM nexts n, timeouts t
GROUP BY n.day, t.timeout_ms
"""

LATE_LOG_EVENTS_SQL = "WITH " + _LOG_EVENTS + """,
marks AS (
  SELECT msg_id, mid, ts,
    max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark
  FROM log_events
)
SELECT msg_id, mid, ts, watermark, watermark - ts AS lag_ms FROM marks WHERE ts < watermark
"""

# Visitor statistics without the emission time, as the base of the daily reports.
_VISITOR_STATS = _LOG_EVENTS + """,
visits AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, msg_id) AS rn FROM entries)
  WHERE rn = 1
),
jumps AS (
  SELECT e.* FROM entries e
  WHERE NOT EXISTS (
    SELECT 1 FROM pages f WHERE f.mid = e.mid AND f.msg_id <> e.msg_id
      AND f.ts >= e.ts AND f.ts < e.ts + 10000 AND (f.ts > e.ts OR f.msg_id > e.msg_id))
),
measures AS (
  SELECT ts, vc, ch, ar, is_new, 0 AS uv, 1 AS pv,
    CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END AS sv, 0 AS uj,
    coalesce(during_time, 0) AS dur
  FROM pages WHERE mid IS NOT NULL
  UNION ALL SELECT ts, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM visits
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM jumps
),
vstats AS (
  SELECT ts - (ts % 10000) AS stt_ms, vc, ch, ar, is_new,
    sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
    sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
  FROM measures GROUP BY ALL
),
vdays AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((stt_ms + 28800000) / 86400000) AS INTEGER) AS day,
    CAST(floor(((stt_ms + 28800000) % 86400000) / 3600000) AS INTEGER) AS hr
  FROM vstats
)
"""

VISITORS_BY_NEW_FLAG_SQL = "WITH " + _VISITOR_STATS + """
SELECT day, is_new, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
  sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum
FROM vdays GROUP BY day, is_new
"""

VISITORS_BY_HOUR_SQL = "WITH " + _VISITOR_STATS + """
SELECT day, hr, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(uj_ct)::BIGINT AS uj_ct,
  coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0)::BIGINT AS new_uv
FROM vdays GROUP BY day, hr
"""

PV_TOTAL_DAY_SQL = "WITH " + _VISITOR_STATS + """
SELECT day, sum(pv_ct)::BIGINT AS pv_ct, count(*) AS stat_rows FROM vdays GROUP BY day
"""

UV_TOTAL_DAY_SQL = "WITH " + _VISITOR_STATS + """
SELECT day, sum(uv_ct)::BIGINT AS uv_ct, count(*) AS stat_rows FROM vdays GROUP BY day
"""

# Change records ----------------------------------------------------------

_CHANGES = """
chg_msgs AS (
  SELECT min(msg_id) AS msg_id, arg_min(msg_time, msg_id) AS msg_time, payload
  FROM db_changes GROUP BY payload
),
chg_checked AS (
  SELECT *,
    CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'unparsable'
         WHEN json_type(payload) <> 'OBJECT' THEN 'unparsable'
         WHEN json_extract_string(payload, '$.table') IS NULL THEN 'no_table'
         WHEN coalesce(json_type(payload, '$.data'), '') <> 'OBJECT'
           OR len(json_keys(payload, '$.data')) = 0 THEN 'no_data'
    END AS reason
  FROM chg_msgs
),
changes AS (
  SELECT msg_id, payload, json_extract_string(payload, '$.table') AS tbl,
    json_extract_string(payload, '$.type') AS typ
  FROM chg_checked WHERE reason IS NULL
)
"""

CHANGE_REJECTS_SQL = "WITH " + _CHANGES + """
SELECT msg_id, msg_time, payload, reason FROM chg_checked WHERE reason IS NOT NULL
"""


def _fact_sql(table: str, types: str, columns: str) -> str:
    return "WITH " + _CHANGES + f""",
facts AS (
  SELECT msg_id, {columns}
  FROM changes WHERE tbl = '{table}' AND typ IN ({types})
)
SELECT * EXCLUDE (msg_id, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_id) AS rn FROM facts WHERE id IS NOT NULL
) WHERE rn = 1
"""


def _long(name: str) -> str:
    return f"TRY_CAST(json_extract_string(payload, '$.data.{name}') AS BIGINT) AS {name}"


def _money(name: str) -> str:
    return f"TRY_CAST(json_extract_string(payload, '$.data.{name}') AS DECIMAL(16,2)) AS {name}"


def _text(name: str) -> str:
    return f"json_extract_string(payload, '$.data.{name}') AS {name}"


ORDER_FACTS_SQL = _fact_sql(
    "order_info", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("user_id"), _long("province_id"), _text("order_status"),
               _money("total_amount"), _money("activity_reduce_amount"), _money("coupon_reduce_amount"),
               _money("original_total_amount"), _money("feight_fee"), _text("expire_time"),
               _text("create_time"), _text("operate_time")]),
)

ORDER_DETAIL_FACTS_SQL = _fact_sql(
    "order_detail", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("order_id"), _long("sku_id"), _text("sku_name"), _money("order_price"),
               _long("sku_num"), _money("split_total_amount"), _money("split_activity_amount"),
               _money("split_coupon_amount"), _text("create_time")]),
)

ORDER_LINES_SQL = (
    "WITH o AS (" + ORDER_FACTS_SQL + "), d AS (" + ORDER_DETAIL_FACTS_SQL + """)
SELECT d.id AS detail_id, d.order_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
  d.split_total_amount, d.split_activity_amount, d.split_coupon_amount,
  o.province_id, o.user_id, o.order_status, o.total_amount, o.activity_reduce_amount,
  o.coupon_reduce_amount, o.original_total_amount, o.feight_fee, o.expire_time, o.create_time, o.operate_time
FROM d JOIN o ON d.order_id = o.id AND substr(d.create_time, 1, 10) = substr(o.create_time, 1, 10)
"""
)

ORDER_LINES_TOLERANCE_SQL = (
    "WITH o AS (" + ORDER_FACTS_SQL + "), d AS (" + ORDER_DETAIL_FACTS_SQL + """)
SELECT d.id AS detail_id, d.order_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
  d.split_total_amount, d.split_activity_amount, d.split_coupon_amount,
  o.province_id, o.user_id, o.order_status, o.total_amount, o.activity_reduce_amount,
  o.coupon_reduce_amount, o.original_total_amount, o.feight_fee, o.expire_time, o.create_time, o.operate_time
FROM d JOIN o ON d.order_id = o.id
WHERE abs(epoch(try_strptime(d.create_time, '%Y-%m-%d %H:%M:%S'))
        - epoch(try_strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))) <= 5
"""
)

UNJOINED_ORDER_LINES_SQL = (
    "WITH o AS (" + ORDER_FACTS_SQL + "), d AS (" + ORDER_DETAIL_FACTS_SQL + """),
j AS (
  SELECT d.id AS detail_id, d.order_id, d.create_time AS line_time, o.create_time AS order_time,
    CASE WHEN o.id IS NULL THEN 'no_order'
         WHEN d.create_time IS NULL OR o.create_time IS NULL THEN 'null_time'
         WHEN substr(d.create_time, 1, 10) <> substr(o.create_time, 1, 10) THEN 'other_day' END AS reason
  FROM d LEFT JOIN o ON d.order_id = o.id
)
SELECT * FROM j WHERE reason IS NOT NULL
"""
)

# More log tables -------------------------------------------------------------

START_LOG_SQL = "WITH " + _LOG_EVENTS + """
SELECT msg_id, mid,
  json_extract_string(payload, '$.common.ar') AS ar, json_extract_string(payload, '$.common.ch') AS ch,
  json_extract_string(payload, '$.common.vc') AS vc, json_extract_string(payload, '$.common.uid') AS uid,
  is_new,
  CASE WHEN json_type(payload, '$.start.entry') = 'VARCHAR' THEN json_extract_string(payload, '$.start.entry') END AS entry,
  CASE WHEN json_type(payload, '$.start.loading_time') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(payload, '$.start.loading_time') AS BIGINT) END AS loading_time,
  ts
FROM repaired WHERE kind = 'start'
"""

PAGE_LOG_SQL = "WITH " + _LOG_EVENTS + """
SELECT msg_id, mid,
  json_extract_string(payload, '$.common.ar') AS ar, json_extract_string(payload, '$.common.ch') AS ch,
  json_extract_string(payload, '$.common.vc') AS vc, json_extract_string(payload, '$.common.uid') AS uid,
  is_new,
  json_extract_string(payload, '$.page.page_id') AS page_id,
  json_extract_string(payload, '$.page.last_page_id') AS last_page_id,
  json_extract_string(payload, '$.page.item') AS item,
  json_extract_string(payload, '$.page.item_type') AS item_type,
  CASE WHEN json_type(payload, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(payload, '$.page.during_time') AS BIGINT) END AS during_time,
  ts
FROM repaired WHERE kind = 'page'
"""

DISPLAY_LOG_SQL = "WITH " + _LOG_EVENTS + """,
elements AS (
  SELECT e.msg_id, json_extract_string(e.payload, '$.page.page_id') AS page_id, i,
    json_extract(e.payload, '$.displays[' || i || ']') AS d
  FROM log_events e,
    range(CASE WHEN json_type(e.payload, '$.displays') = 'ARRAY' THEN CAST(json_array_length(e.payload, '$.displays') AS BIGINT) ELSE 0 END) t(i)
  WHERE e.kind = 'page'
)
SELECT msg_id, CAST(i + 1 AS INTEGER) AS idx, page_id,
  json_extract_string(d, '$.display_type') AS display_type,
  json_extract_string(d, '$.item') AS item,
  json_extract_string(d, '$.item_type') AS item_type,
  CASE WHEN json_type(d, '$.order') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(d, '$.order') AS INTEGER) END AS display_order,
  CASE WHEN json_type(d, '$.pos_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(d, '$.pos_id') AS INTEGER) END AS pos_id
FROM elements
"""

SEARCH_PHRASES_SQL = "WITH " + _LOG_EVENTS + """
SELECT msg_id, mid, json_extract_string(payload, '$.page.item') AS fullword, ts
FROM log_events
WHERE kind = 'page' AND json_extract_string(payload, '$.page.page_id') = 'good_list'
  AND json_extract_string(payload, '$.page.item') IS NOT NULL
"""

# Change records: cleaning, routing, provisioning -------------------------------

_CHANGE_MAPS = _CHANGES + """,
change_rows AS (
  SELECT msg_id, tbl AS source_table,
    CASE WHEN typ = 'bootstrap-insert' THEN 'insert' ELSE typ END AS operate_type,
    CASE WHEN json_type(payload, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.ts') AS BIGINT) END AS commit_ts,
    json_extract_string(payload, '$.data.id') AS pk,
    map_from_entries(list_transform(json_keys(payload, '$.data'),
      lambda k: {'key': k, 'value': json_extract_string(payload, '$.data."' || k || '"')})) AS data
  FROM changes
)
"""

CHANGE_CLEAN_SQL = "WITH " + _CHANGE_MAPS + """
SELECT msg_id, source_table, operate_type, commit_ts, pk, data FROM change_rows
"""

CHANGE_ROUTING_SQL = "WITH " + _CHANGE_MAPS + """
SELECT c.msg_id, c.source_table, c.operate_type,
  CASE lower(r.sink_type) WHEN 'kafka' THEN 'fact' ELSE 'dim' END AS kind,
  r.sink_table,
  CASE WHEN coalesce(r.sink_pk, '') = '' THEN 'id' ELSE r.sink_pk END AS sink_pk,
  CASE WHEN coalesce(r.sink_columns, '') = '' THEN c.data
       ELSE map_from_entries(list_filter(map_entries(c.data), lambda e: list_contains(string_split(r.sink_columns, ','), e.key)))
  END AS data
FROM change_rows c
JOIN table_process r ON r.source_table = c.source_table AND r.operate_type = c.operate_type
WHERE lower(r.sink_type) IN ('kafka', 'hbase')
"""

DIM_PROVISION_SQL = """
SELECT sink_table AS dim_table,
  CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END AS pk,
  CASE WHEN coalesce(sink_columns, '') = '' THEN []::VARCHAR[]
       ELSE list_filter(list_transform(string_split(sink_columns, ','), lambda c: trim(c)), lambda c: c <> '') END AS columns,
  sink_extend AS extend
FROM (
  SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY source_table) AS rn
  FROM table_process WHERE operate_type = 'insert' AND lower(sink_type) = 'hbase'
) WHERE rn = 1
"""

PAYMENT_FACTS_SQL = "WITH " + _CHANGES + """
SELECT msg_id, """ + ", ".join([
    _long("id"), _long("order_id"), _long("user_id"), _text("payment_type"), _money("total_amount"),
    _text("subject"), _text("payment_status"), _text("create_time"), _text("callback_time"),
]) + """
FROM changes WHERE tbl = 'payment_info' AND typ = 'update'
"""

FAVOR_FACTS_SQL = _fact_sql(
    "favor_info", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("user_id"), _long("sku_id"), _long("spu_id"), _text("is_cancel"), _text("create_time")]),
)

CART_FACTS_SQL = _fact_sql(
    "cart_info", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("user_id"), _long("sku_id"), _money("cart_price"), _long("sku_num"),
               _text("sku_name"), _text("create_time")]),
)

REFUND_FACTS_SQL = _fact_sql(
    "order_refund_info", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("user_id"), _long("order_id"), _long("sku_id"), _text("refund_type"),
               _long("refund_num"), _money("refund_amount"), _text("create_time")]),
)

COMMENT_FACTS_SQL = _fact_sql(
    "comment_info", "'insert', 'bootstrap-insert'",
    ", ".join([_long("id"), _long("user_id"), _long("sku_id"), _long("spu_id"), _long("order_id"),
               _text("appraise"), _text("create_time")]),
)

# Wide orders and payments (ages as of the run date) ---------------------------------

_WIDE_FLAGGED = (
    "o AS (" + ORDER_FACTS_SQL + "), d AS (" + ORDER_DETAIL_FACTS_SQL + """),
lines AS (
  SELECT d.id AS detail_id, d.order_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
    d.split_total_amount, d.split_activity_amount, d.split_coupon_amount,
    o.province_id, o.user_id, o.order_status, o.total_amount, o.activity_reduce_amount,
    o.coupon_reduce_amount, o.original_total_amount, o.feight_fee, o.expire_time, o.create_time, o.operate_time
  FROM d JOIN o ON d.order_id = o.id AND substr(d.create_time, 1, 10) = substr(o.create_time, 1, 10)
),
wide_flagged AS (
  SELECT l.detail_id, l.order_id, l.sku_id,
    CASE WHEN s.id IS NOT NULL THEN s.sku_name ELSE l.sku_name END AS sku_name,
    l.order_price, l.sku_num, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
    l.province_id, l.user_id, l.order_status, l.total_amount, l.activity_reduce_amount, l.coupon_reduce_amount,
    l.original_total_amount, l.feight_fee, l.expire_time, l.create_time, l.operate_time,
    CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee,
    substr(l.create_time, 1, 10) AS create_date, substr(l.create_time, 12, 2) AS create_hour,
    p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
    p.iso_3166_2 AS province_3166_2_code,
    CAST(floor(datediff('day', u.birthday, CAST(epoch_ms(epoch_ms(now()) + 28800000) AS DATE)) / 365) AS INTEGER) AS user_age,
    u.gender AS user_gender, s.spu_id, s.tm_id, s.category3_id, sp.spu_name, t.tm_name, c.name AS category3_name,
    p.id IS NOT NULL AS prov_hit, u.id IS NOT NULL AS user_hit, s.id IS NOT NULL AS sku_hit,
    sp.id IS NOT NULL AS spu_hit, c.id IS NOT NULL AS c3_hit, t.id IS NOT NULL AS tm_hit
  FROM lines l
  LEFT JOIN base_province p ON p.id = l.province_id
  LEFT JOIN user_info u ON u.id = l.user_id
  LEFT JOIN sku_info s ON s.id = l.sku_id
  LEFT JOIN spu_info sp ON sp.id = s.spu_id
  LEFT JOIN base_trademark t ON t.id = s.tm_id
  LEFT JOIN base_category3 c ON c.id = s.category3_id
)
"""
)

ORDER_WIDE_SQL = "WITH " + _WIDE_FLAGGED + """
SELECT * EXCLUDE (prov_hit, user_hit, sku_hit, spu_hit, c3_hit, tm_hit) FROM wide_flagged
"""

DIM_LOOKUP_MISSES_SQL = "WITH " + _WIDE_FLAGGED + """
SELECT 'province' AS dimension, count(*) FILTER (WHERE province_id IS NULL) AS null_keys,
  count(province_id) AS lookups, count(*) FILTER (WHERE province_id IS NOT NULL AND NOT prov_hit) AS misses FROM wide_flagged
UNION ALL SELECT 'user', count(*) FILTER (WHERE user_id IS NULL), count(user_id),
  count(*) FILTER (WHERE user_id IS NOT NULL AND NOT user_hit) FROM wide_flagged
UNION ALL SELECT 'sku', count(*) FILTER (WHERE sku_id IS NULL), count(sku_id),
  count(*) FILTER (WHERE sku_id IS NOT NULL AND NOT sku_hit) FROM wide_flagged
UNION ALL SELECT 'spu', count(*) FILTER (WHERE spu_id IS NULL), count(spu_id),
  count(*) FILTER (WHERE spu_id IS NOT NULL AND NOT spu_hit) FROM wide_flagged
UNION ALL SELECT 'category3', count(*) FILTER (WHERE category3_id IS NULL), count(category3_id),
  count(*) FILTER (WHERE category3_id IS NOT NULL AND NOT c3_hit) FROM wide_flagged
UNION ALL SELECT 'trademark', count(*) FILTER (WHERE tm_id IS NULL), count(tm_id),
  count(*) FILTER (WHERE tm_id IS NOT NULL AND NOT tm_hit) FROM wide_flagged
"""

_PAYMENTS = """,
pays AS (""" + PAYMENT_FACTS_SQL + """),
pays_t AS (SELECT *, epoch(try_strptime(callback_time, '%Y-%m-%d %H:%M:%S')) AS cb FROM pays),
wide_t AS (SELECT *, epoch(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS ot FROM wide_flagged)
"""

PAYMENT_WIDE_SQL = "WITH " + _WIDE_FLAGGED + _PAYMENTS + """
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
  w.detail_id, w.order_id, w.sku_id, w.sku_name, w.order_price, w.sku_num, w.split_total_amount,
  w.split_activity_amount, w.split_coupon_amount, w.province_id, p.user_id, w.order_status, p.total_amount,
  w.activity_reduce_amount, w.coupon_reduce_amount, w.original_total_amount, w.feight_fee,
  w.create_time AS order_create_time, w.split_feight_fee, w.province_name, w.province_area_code,
  w.province_iso_code, w.province_3166_2_code, w.user_age, w.user_gender, w.spu_id, w.tm_id, w.category3_id,
  w.spu_name, w.tm_name, w.category3_name
FROM pays_t p JOIN wide_t w ON w.order_id = p.order_id AND w.ot BETWEEN p.cb - 1800 AND p.cb
"""

UNMATCHED_PAYMENTS_SQL = "WITH " + _WIDE_FLAGGED + _PAYMENTS + """,
per AS (
  SELECT p.msg_id, p.id AS payment_id, p.order_id, p.callback_time,
    count(w.detail_id) AS n_lines,
    count(w.detail_id) FILTER (WHERE w.ot BETWEEN p.cb - 1800 AND p.cb) AS n_in
  FROM pays_t p LEFT JOIN wide_t w ON w.order_id = p.order_id
  GROUP BY ALL
)
SELECT msg_id, payment_id, order_id, callback_time,
  CASE WHEN callback_time IS NULL THEN 'no_callback' WHEN n_lines = 0 THEN 'no_order_lines' ELSE 'out_of_range' END AS reason
FROM per WHERE callback_time IS NULL OR n_in = 0
"""

PROVINCE_AMOUNTS_DAY_SQL = "WITH " + _WIDE_FLAGGED + """
SELECT CAST(substr(create_time, 1, 10) AS DATE) AS day, province_id, max(province_name) AS province_name,
  CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(20,2)) AS order_amount
FROM wide_flagged WHERE try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

# Windowed statistics without their emission time ---------------------------------

_STT_TEXT = "strftime(make_timestamp((stt_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S')"
_EDT_TEXT = "strftime(make_timestamp((stt_ms + {size} + 28800000) * 1000), '%Y-%m-%d %H:%M:%S')"

VISITOR_STATS_WITHOUT_TS_SQL = "WITH " + _VISITOR_STATS + f"""
SELECT {_STT_TEXT} AS stt, {_EDT_TEXT.format(size=10000)} AS edt, vc, ch, ar, is_new,
  uv_ct, pv_ct, sv_ct, uj_ct, dur_sum
FROM vstats
"""

VISITOR_STATS_HOURLY_WITHOUT_TS_SQL = "WITH " + _VISITOR_STATS + f""",
hourly AS (
  SELECT ts - ((ts + 28800000) % 3600000) AS stt_ms, vc, ch, ar, is_new,
    sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
    sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
  FROM measures GROUP BY ALL
)
SELECT {_STT_TEXT} AS stt, {_EDT_TEXT.format(size=3600000)} AS edt, vc, ch, ar, is_new,
  uv_ct, pv_ct, sv_ct, uj_ct, dur_sum
FROM hourly
"""

HOURLY_SERIES_SQL = "WITH " + _VISITOR_STATS + """,
days AS (SELECT DISTINCT day FROM vdays),
grid AS (SELECT day, h FROM days, range(24) t(h)),
per AS (
  SELECT day, hr, sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(uv_ct) FILTER (WHERE is_new = '1') AS new_uv
  FROM vdays GROUP BY day, hr
)
SELECT g.day, lpad(CAST(g.h AS VARCHAR), 2, '0') AS hr,
  coalesce(per.uv, 0)::BIGINT AS uv, coalesce(per.pv, 0)::BIGINT AS pv, coalesce(per.new_uv, 0)::BIGINT AS new_uv
FROM grid g LEFT JOIN per ON per.day = g.day AND per.hr = g.h
"""

PROVINCE_STATS_WITHOUT_TS_SQL = "WITH " + _WIDE_FLAGGED + """,
timed AS (
  SELECT *, CAST(epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800000 AS ms
  FROM wide_flagged
),
per AS (
  SELECT ms - (ms % 10000) AS stt_ms, province_id, max(province_name) AS province_name,
    max(province_area_code) AS area_code, max(province_iso_code) AS iso_code, max(province_3166_2_code) AS iso_3166_2,
    CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(16,2)) AS order_amount, count(DISTINCT order_id) AS order_count
  FROM timed WHERE ms IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(make_timestamp((stt_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
  strftime(make_timestamp((stt_ms + 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
  province_id, province_name, area_code, iso_code, iso_3166_2, order_amount, order_count
FROM per
"""

# Daily top products.  Every line of an order shares the order's time and so
# its window: the per-window distinct order count summed over a group's SKUs
# and windows is the number of distinct (order, SKU) pairs.
_DAILY_PRODUCT_LINES = "WITH " + _WIDE_FLAGGED + """,
product_lines AS (
  SELECT CAST(substr(w.create_time, 1, 10) AS DATE) AS day, w.order_id, w.sku_id, w.split_total_amount,
    s.spu_id, sp.spu_name, s.tm_id, t.tm_name, s.category3_id, c.name AS category3_name
  FROM wide_flagged w
  LEFT JOIN sku_info s ON s.id = w.sku_id
  LEFT JOIN spu_info sp ON sp.id = s.spu_id
  LEFT JOIN base_trademark t ON t.id = s.tm_id
  LEFT JOIN base_category3 c ON c.id = s.category3_id
  WHERE w.sku_id IS NOT NULL AND try_strptime(w.create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""


def _top_sql(id_col: str, name_col: str, limit: int) -> str:
    return _DAILY_PRODUCT_LINES + f""",
grouped AS (
  SELECT day, {id_col}, {name_col}, CAST(sum(coalesce(split_total_amount, 0)) AS DECIMAL(20,2)) AS order_amount,
    count(DISTINCT (order_id, sku_id)) AS order_ct
  FROM product_lines GROUP BY day, {id_col}, {name_col}
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY order_amount DESC, {id_col} ASC NULLS LAST,
    {name_col} ASC NULLS LAST) AS INTEGER) AS rank
  FROM grouped WHERE order_amount > 0
)
SELECT day, rank, {id_col}, {name_col}, order_amount, order_ct FROM ranked WHERE rank <= {limit}
"""


TOP_SPU_DAY_SQL = _top_sql("spu_id", "spu_name", 10)
TOP_CATEGORY_DAY_SQL = _top_sql("category3_id", "category3_name", 4)
TOP_TRADEMARK_DAY_SQL = _top_sql("tm_id", "tm_name", 20)

# Scorecard: class totals per day, ratios rounded half up with integer
# arithmetic (floor((2 * a * 10^d + b) / (2 * b)) / 10^d), zero without visits.
_SCORECARD_METRICS = "WITH " + _VISITOR_STATS + """,
cls AS (
  SELECT day, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS c,
    sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj, sum(dur_sum) AS dur
  FROM vdays GROUP BY ALL
),
classes AS (SELECT d.day, t.c FROM (SELECT DISTINCT day FROM vdays) d, (VALUES ('new'), ('old')) t(c)),
totals AS (
  SELECT k.day, k.c, coalesce(uv, 0)::HUGEINT AS uv, coalesce(pv, 0)::HUGEINT AS pv, coalesce(sv, 0)::HUGEINT AS sv,
    coalesce(uj, 0)::HUGEINT AS uj, coalesce(dur, 0)::HUGEINT AS dur
  FROM classes k LEFT JOIN cls ON cls.day = k.day AND cls.c = k.c
),
m AS (
  SELECT day, c,
    CAST(uv AS DECIMAL(20,2)) AS visitors,
    CAST(pv AS DECIMAL(20,2)) AS page_views,
    CASE WHEN uv = 0 OR sv = 0 THEN CAST(0 AS DECIMAL(20,2))
         ELSE CAST(CAST((20000 * uj + sv) // (2 * sv) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) END AS bounce_rate,
    CASE WHEN uv = 0 OR sv = 0 THEN CAST(0 AS DECIMAL(20,2))
         ELSE CAST(CAST((((2 * dur + sv) // (2 * sv)) + 50) // 100 AS DECIMAL(20,2)) * 0.1 AS DECIMAL(20,2)) END AS visit_seconds,
    CASE WHEN uv = 0 OR sv = 0 THEN CAST(0 AS DECIMAL(20,2))
         ELSE CAST(CAST((200 * pv + sv) // (2 * sv) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) END AS pages_per_visit
  FROM totals
)
"""


VISITOR_SCORECARD_SQL = _SCORECARD_METRICS + "\nUNION ALL\n".join(
    f"""SELECT day, '{metric}' AS metric, max({metric}) FILTER (WHERE c = 'new') AS new,
  max({metric}) FILTER (WHERE c = 'old') AS old FROM m GROUP BY day
"""
    for metric in ("visitors", "page_views", "bounce_rate", "visit_seconds", "pages_per_visit")
)

# GMV per day: order-line amounts by order day, over every day from the first
# to the last day with any product activity (clicks, impressions, favourites,
# cart adds, reviews, orders, payments, refunds) on a numeric SKU.
GMV_DAY_SQL = "WITH " + _LOG_EVENTS + ", " + _WIDE_FLAGGED + _PAYMENTS + """,
fav AS (""" + FAVOR_FACTS_SQL + """),
crt AS (""" + CART_FACTS_SQL + """),
com AS (""" + COMMENT_FACTS_SQL + """),
ref AS (""" + REFUND_FACTS_SQL + """),
paid AS (
  SELECT w.sku_id, p.create_time AS pay_time
  FROM pays_t p JOIN wide_t w ON w.order_id = p.order_id AND w.ot BETWEEN p.cb - 1800 AND p.cb
),
shown AS (
  SELECT e.day, json_extract(e.payload, '$.displays[' || i || ']') AS d
  FROM log_days e,
    range(CASE WHEN json_type(e.payload, '$.displays') = 'ARRAY' THEN CAST(json_array_length(e.payload, '$.displays') AS BIGINT) ELSE 0 END) t(i)
  WHERE e.kind = 'page'
),
activity_days AS (
  SELECT day FROM log_days
  WHERE kind = 'page' AND json_extract_string(payload, '$.page.page_id') = 'good_detail'
    AND TRY_CAST(json_extract_string(payload, '$.page.item') AS BIGINT) IS NOT NULL
  UNION ALL SELECT day FROM shown
  WHERE json_extract_string(d, '$.item_type') = 'sku_id' AND TRY_CAST(json_extract_string(d, '$.item') AS BIGINT) IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM fav WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM crt WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM com WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM ref WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM wide_flagged WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(try_strptime(pay_time, '%Y-%m-%d %H:%M:%S') AS DATE) FROM paid WHERE sku_id IS NOT NULL
),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM activity_days WHERE day IS NOT NULL),
daily AS (
  SELECT CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, sum(coalesce(split_total_amount, 0)) AS gmv
  FROM wide_flagged WHERE sku_id IS NOT NULL AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1
)
SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(daily.gmv, 0) AS DECIMAL(20,2)) AS gmv
FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM span) g
LEFT JOIN daily ON daily.day = CAST(g.day AS DATE)
"""

# Current orders: per order id and field, the value of the newest insert or
# update after the order's last delete; orders whose last change is a delete
# have no such values and so no row.
ORDERS_CURRENT_SQL = "WITH " + _CHANGES + """,
ev AS (
  SELECT msg_id, typ, payload, json_extract_string(payload, '$.data.id') AS pk
  FROM changes WHERE tbl = 'order_info' AND typ IN ('insert', 'bootstrap-insert', 'update', 'delete')
),
last_delete AS (SELECT pk, max(msg_id) AS del FROM ev WHERE typ = 'delete' AND pk IS NOT NULL GROUP BY pk),
cells AS (
  SELECT e.pk, e.msg_id, k, json_extract_string(e.payload, '$.data."' || k || '"') AS v
  FROM ev e, unnest(json_keys(e.payload, '$.data')) t(k)
  WHERE e.typ <> 'delete' AND e.pk IS NOT NULL
),
alive AS (
  SELECT c.* FROM cells c LEFT JOIN last_delete d ON c.pk = d.pk WHERE d.del IS NULL OR c.msg_id > d.del
),
latest AS (
  SELECT pk, k, v FROM (
    SELECT *, row_number() OVER (PARTITION BY pk, k ORDER BY msg_id DESC) AS rn FROM alive
  ) WHERE rn = 1
)
SELECT TRY_CAST(pk AS BIGINT) AS id,
  TRY_CAST(max(v) FILTER (WHERE k = 'user_id') AS BIGINT) AS user_id,
  TRY_CAST(max(v) FILTER (WHERE k = 'province_id') AS BIGINT) AS province_id,
  max(v) FILTER (WHERE k = 'order_status') AS order_status,
  TRY_CAST(max(v) FILTER (WHERE k = 'total_amount') AS DECIMAL(16,2)) AS total_amount,
  max(v) FILTER (WHERE k = 'create_time') AS create_time,
  max(v) FILTER (WHERE k = 'operate_time') AS operate_time
FROM latest GROUP BY pk
"""

ORDER_STATUS_DAY_SQL = "WITH cur AS (" + ORDERS_CURRENT_SQL + """)
SELECT TRY_CAST(substr(create_time, 1, 10) AS DATE) AS day, order_status, count(*) AS orders,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM cur GROUP BY 1, 2
"""

# Current SKUs: snapshot values (insert-rule columns, trimmed) as the oldest
# cells, then routed sku_info changes (rule columns matched exactly) in msg_id
# order; a delete drops everything older for that id.
DIM_SKU_CURRENT_SQL = "WITH " + _CHANGES + """,
sku_rules AS (
  SELECT operate_type, sink_columns, CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END AS pkcol
  FROM table_process WHERE source_table = 'sku_info' AND lower(sink_type) = 'hbase'
),
ev AS (
  SELECT c.msg_id, r.operate_type AS op, c.payload, r.sink_columns, r.pkcol
  FROM changes c JOIN sku_rules r
    ON c.tbl = 'sku_info' AND r.operate_type = CASE WHEN c.typ = 'bootstrap-insert' THEN 'insert' ELSE c.typ END
),
kept AS (
  SELECT e.msg_id, e.op, e.pkcol, k, json_extract_string(e.payload, '$.data."' || k || '"') AS v
  FROM ev e, unnest(json_keys(e.payload, '$.data')) t(k)
  WHERE coalesce(e.sink_columns, '') = '' OR list_contains(string_split(e.sink_columns, ','), k)
),
keyed AS (
  SELECT kept.*, max(v) FILTER (WHERE k = pkcol) OVER (PARTITION BY msg_id) AS pk FROM kept
),
last_delete AS (SELECT pk, max(msg_id) AS del FROM keyed WHERE op = 'delete' AND pk IS NOT NULL GROUP BY pk),
insert_cols AS (
  SELECT list_filter(list_transform(string_split(sink_columns, ','), lambda c: trim(c)), lambda c: c <> '') AS cols
  FROM sku_rules WHERE operate_type = 'insert'
),
snap AS (
  SELECT CAST(id AS VARCHAR) AS pk, -1 AS msg_id, k, v FROM (
    SELECT id, CAST(spu_id AS VARCHAR) AS spu_id, CAST(tm_id AS VARCHAR) AS tm_id,
      CAST(category3_id AS VARCHAR) AS category3_id, CAST(price AS VARCHAR) AS price, sku_name,
      CAST(id AS VARCHAR) AS id_text
    FROM sku_info
  ) UNPIVOT INCLUDE NULLS (v FOR k IN (id_text AS 'id', spu_id, tm_id, category3_id, price, sku_name))
  WHERE list_contains((SELECT cols FROM insert_cols), k)
),
cells AS (
  SELECT pk, msg_id, k, v FROM keyed WHERE op <> 'delete' AND pk IS NOT NULL
  UNION ALL SELECT pk, msg_id, k, v FROM snap
),
alive AS (
  SELECT c.* FROM cells c LEFT JOIN last_delete d ON c.pk = d.pk WHERE d.del IS NULL OR c.msg_id > d.del
),
latest AS (
  SELECT pk, k, v FROM (SELECT *, row_number() OVER (PARTITION BY pk, k ORDER BY msg_id DESC) AS rn FROM alive)
  WHERE rn = 1
)
SELECT TRY_CAST(pk AS BIGINT) AS id,
  TRY_CAST(max(v) FILTER (WHERE k = 'spu_id') AS BIGINT) AS spu_id,
  TRY_CAST(max(v) FILTER (WHERE k = 'tm_id') AS BIGINT) AS tm_id,
  TRY_CAST(max(v) FILTER (WHERE k = 'category3_id') AS BIGINT) AS category3_id,
  TRY_CAST(max(v) FILTER (WHERE k = 'price') AS DECIMAL(10,2)) AS price,
  max(v) FILTER (WHERE k = 'sku_name') AS sku_name
FROM latest GROUP BY pk
"""


def _current_dim_sql(source: str, snapshot_text: str, columns: tuple, typed: str) -> str:
    """Current rows of one dimension: snapshot cells, then its routed changes in msg_id order."""
    unpivot = ", ".join(["id_text AS 'id'", *columns])
    return "WITH " + _CHANGES + f""",
dim_rules AS (
  SELECT operate_type, sink_columns, CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END AS pkcol
  FROM table_process WHERE source_table = '{source}' AND lower(sink_type) = 'hbase'
),
ev AS (
  SELECT c.msg_id, r.operate_type AS op, c.payload, r.sink_columns, r.pkcol
  FROM changes c JOIN dim_rules r
    ON c.tbl = '{source}' AND r.operate_type = CASE WHEN c.typ = 'bootstrap-insert' THEN 'insert' ELSE c.typ END
),
kept AS (
  SELECT e.msg_id, e.op, e.pkcol, k, json_extract_string(e.payload, '$.data."' || k || '"') AS v
  FROM ev e, unnest(json_keys(e.payload, '$.data')) t(k)
  WHERE coalesce(e.sink_columns, '') = '' OR list_contains(string_split(e.sink_columns, ','), k)
),
keyed AS (SELECT kept.*, max(v) FILTER (WHERE k = pkcol) OVER (PARTITION BY msg_id) AS pk FROM kept),
last_delete AS (SELECT pk, max(msg_id) AS del FROM keyed WHERE op = 'delete' AND pk IS NOT NULL GROUP BY pk),
insert_cols AS (
  SELECT list_filter(list_transform(string_split(sink_columns, ','), lambda c: trim(c)), lambda c: c <> '') AS cols
  FROM dim_rules WHERE operate_type = 'insert'
),
snap AS (
  SELECT pk, -1 AS msg_id, k, v FROM ({snapshot_text})
  UNPIVOT INCLUDE NULLS (v FOR k IN ({unpivot}))
  WHERE list_contains((SELECT cols FROM insert_cols), k)
),
cells AS (
  SELECT pk, msg_id, k, v FROM keyed WHERE op <> 'delete' AND pk IS NOT NULL
  UNION ALL SELECT pk, msg_id, k, v FROM snap
),
alive AS (SELECT c.* FROM cells c LEFT JOIN last_delete d ON c.pk = d.pk WHERE d.del IS NULL OR c.msg_id > d.del),
latest AS (
  SELECT pk, k, v FROM (SELECT *, row_number() OVER (PARTITION BY pk, k ORDER BY msg_id DESC) AS rn FROM alive)
  WHERE rn = 1
)
SELECT {typed} FROM latest GROUP BY pk
"""


DIM_USER_CURRENT_SQL = _current_dim_sql(
    "user_info",
    "SELECT CAST(id AS VARCHAR) AS pk, CAST(id AS VARCHAR) AS id_text, login_name, name, user_level, gender, "
    "CAST(birthday AS VARCHAR) AS birthday FROM user_info",
    ("login_name", "name", "user_level", "gender", "birthday"),
    "TRY_CAST(pk AS BIGINT) AS id, max(v) FILTER (WHERE k = 'login_name') AS login_name, "
    "max(v) FILTER (WHERE k = 'name') AS name, max(v) FILTER (WHERE k = 'user_level') AS user_level, "
    "max(v) FILTER (WHERE k = 'gender') AS gender, "
    "TRY_CAST(max(v) FILTER (WHERE k = 'birthday') AS DATE) AS birthday",
)

# Raw archive rows: one per msg_id (copies are identical), arrival day in UTC+08:00.
LOG_INGEST_SQL = """
SELECT msg_id, strftime(any_value(msg_time) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt, any_value(payload) AS payload
FROM app_log GROUP BY msg_id
"""
