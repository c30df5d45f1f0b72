"""Reference SQL for DuckDB of the change-stream queries over the message log."""

_CANAL_TOPICS = "'ods.equity.binlog', 'ods.company.binlog', 'ods.staff.binlog'"
_EMPTY = "MAP {}::MAP(VARCHAR, VARCHAR)"

EVENTS_CTE = f"""
WITH r AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, record_value
  FROM topic_records WHERE topic IN ({_CANAL_TOPICS})),
m AS (SELECT topic, kafka_partition, kafka_offset, CAST(record_value AS JSON) AS j FROM r WHERE json_valid(record_value)),
ok AS (
  SELECT * FROM m
  WHERE json_type(j) = 'OBJECT' AND NOT coalesce(TRY_CAST(j->>'$.isDdl' AS BOOLEAN), false)
    AND j->>'$.type' IN ('INSERT', 'UPDATE', 'DELETE') AND json_type(j, '$.data') = 'ARRAY'),
ex AS (
  SELECT topic, kafka_partition, kafka_offset, j,
         CAST(unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS INTEGER) AS pos
  FROM ok),
rows AS (
  SELECT topic, kafka_partition, kafka_offset, pos, j->>'$.database' AS db, j->>'$.table' AS table_name,
         j->>'$.type' AS op, TRY_CAST(j->>'$.es' AS BIGINT) AS ts_ms,
         json_transform(json_extract(j, '$.data[' || pos || ']'), '"MAP(VARCHAR, VARCHAR)"') AS row,
         json_transform(json_extract(j, '$.old[' || pos || ']'), '"MAP(VARCHAR, VARCHAR)"') AS old
  FROM ex),
events AS (
  SELECT topic, kafka_partition, kafka_offset, pos, db, table_name, op, ts_ms,
    CASE WHEN op = 'INSERT' THEN {_EMPTY} WHEN op = 'DELETE' THEN row
         ELSE map_from_entries(list_transform(map_entries(row), lambda e: {{'key': e.key,
              'value': CASE WHEN old IS NOT NULL AND list_contains(map_keys(old), e.key) THEN old[e.key] ELSE e.value END}})) END
      AS before,
    CASE WHEN op = 'DELETE' THEN {_EMPTY} ELSE row END AS after
  FROM rows WHERE row IS NOT NULL),
changed AS (
  SELECT *, list_sort(CASE WHEN op = 'INSERT' THEN map_keys(after) WHEN op = 'DELETE' THEN map_keys(before)
    ELSE list_filter(map_keys(after), lambda k: NOT list_contains(map_keys(before), k) OR before[k] IS DISTINCT FROM after[k])
    END) AS changed
  FROM events),
kept AS (SELECT * FROM changed WHERE op <> 'UPDATE' OR changed <> ['updated_at'])
"""

DECODE_CANAL_CHANGES_SQL = EVENTS_CTE + "SELECT topic, kafka_partition, kafka_offset, pos, db, table_name, op, ts_ms, before, after FROM events"

CHANGED_COLUMNS_SQL = EVENTS_CTE + "SELECT topic, kafka_partition, kafka_offset, pos, changed FROM changed"

DROP_TOUCH_UPDATES_SQL = EVENTS_CTE + "SELECT topic, kafka_partition, kafka_offset, pos, table_name, op FROM kept"

AFFECTED_COMPANIES_SQL = EVENTS_CTE + """
SELECT DISTINCT CAST(v AS BIGINT) AS company_id FROM (
  SELECT unnest([before['company_id'], after['company_id']]) AS v FROM kept
  WHERE table_name IN ('shareholders', 'companies', 'company_tags', 'officers', 'disclosed_controllers'))
WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) > 0
"""

CHANGE_AUDIT_SQL = EVENTS_CTE + """
SELECT topic, kafka_partition, kafka_offset, pos, db, table_name, op,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS commit_time,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g') AS commit_time_ms
FROM events
"""

ROUTE_CHANGES_SQL = EVENTS_CTE + """
, keyed AS (
  SELECT *, CASE table_name WHEN 'shareholders' THEN 'record_id' WHEN 'companies' THEN 'company_id'
              WHEN 'company_tags' THEN 'tag_row_id' WHEN 'officers' THEN 'officer_id'
              WHEN 'disclosed_controllers' THEN 'disclosure_id' END AS key_col
  FROM events)
SELECT topic, kafka_partition, kafka_offset, pos, table_name AS route,
       CASE WHEN op = 'DELETE' THEN 'delete' ELSE 'upsert' END AS action,
       CASE WHEN regexp_full_match((CASE WHEN op = 'DELETE' THEN before ELSE after END)[key_col], '-?[0-9]+')
            THEN TRY_CAST((CASE WHEN op = 'DELETE' THEN before ELSE after END)[key_col] AS BIGINT) END AS row_key
FROM keyed WHERE key_col IS NOT NULL
"""

MIRROR_TABLE_CHANGES_SQL = EVENTS_CTE + """
, ev AS (SELECT * FROM events WHERE table_name = 'shareholders'),
keyed AS (
  SELECT TRY_CAST((CASE WHEN op = 'DELETE' THEN before ELSE after END)['record_id'] AS BIGINT) AS k, op, after,
         ts_ms, topic, kafka_partition, kafka_offset, pos
  FROM ev
  UNION ALL
  SELECT TRY_CAST(before['record_id'] AS BIGINT), 'DELETE', after, ts_ms, topic, kafka_partition, kafka_offset, pos
  FROM ev WHERE op = 'UPDATE' AND TRY_CAST(before['record_id'] AS BIGINT) IS NOT NULL
    AND TRY_CAST(before['record_id'] AS BIGINT) IS DISTINCT FROM TRY_CAST(after['record_id'] AS BIGINT)),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC, topic DESC, kafka_partition DESC,
                                 kafka_offset DESC, pos DESC) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1)
SELECT record_id, company_id, holder_name_id, holder_name, holder_kind, ratio, ref_year, is_history, deleted, updated_at
FROM shareholders WHERE record_id NOT IN (SELECT k FROM last)
UNION ALL
SELECT TRY_CAST(after['record_id'] AS BIGINT), TRY_CAST(after['company_id'] AS BIGINT),
       TRY_CAST(after['holder_name_id'] AS BIGINT), after['holder_name'], TRY_CAST(after['holder_kind'] AS INTEGER),
       TRY_CAST(after['ratio'] AS DECIMAL(24,12)), TRY_CAST(after['ref_year'] AS INTEGER),
       CASE after['is_history'] WHEN '1' THEN true WHEN '0' THEN false END,
       CASE after['deleted'] WHEN '1' THEN true WHEN '0' THEN false END,
       TRY_CAST(after['updated_at'] AS TIMESTAMP)
FROM last WHERE op <> 'DELETE'
"""

_REGISTER_DATA = "company_id, holder_name_id, holder_name, holder_kind, ratio, ref_year, is_history, deleted"

REGISTER_HISTORY_SQL = MIRROR_TABLE_CHANGES_SQL.split("last AS (")[0] + f"""
moments AS (
  SELECT record_id, NULL::BIGINT AS ts_ms, false AS gone, {_REGISTER_DATA} FROM shareholders
  UNION ALL
  SELECT k, ts_ms, op = 'DELETE', TRY_CAST(after['company_id'] AS BIGINT), TRY_CAST(after['holder_name_id'] AS BIGINT),
         after['holder_name'], TRY_CAST(after['holder_kind'] AS INTEGER), TRY_CAST(after['ratio'] AS DECIMAL(24,12)),
         TRY_CAST(after['ref_year'] AS INTEGER), CASE after['is_history'] WHEN '1' THEN true WHEN '0' THEN false END,
         CASE after['deleted'] WHEN '1' THEN true WHEN '0' THEN false END
  FROM (SELECT *, row_number() OVER (PARTITION BY k, ts_ms ORDER BY topic DESC, kafka_partition DESC, kafka_offset DESC,
                                     pos DESC) AS rn FROM keyed WHERE k IS NOT NULL) WHERE rn = 1),
states AS (SELECT *, CASE WHEN NOT gone THEN row({_REGISTER_DATA}) END AS state FROM moments),
begun AS (
  SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY record_id ORDER BY ts_ms NULLS FIRST) AS previous FROM states)
  WHERE state IS DISTINCT FROM previous),
spans AS (SELECT *, lead(ts_ms) OVER (PARTITION BY record_id ORDER BY ts_ms NULLS FIRST) AS end_ms FROM begun)
SELECT record_id, CAST(row_number() OVER (PARTITION BY record_id ORDER BY ts_ms NULLS FIRST) AS INTEGER) AS version,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(end_ms * 1000) AS valid_to, {_REGISTER_DATA}
FROM spans WHERE NOT gone
"""

PROPAGATE_KEYS_SQL = EVENTS_CTE + """
, changed_ids AS (
  SELECT DISTINCT CAST(v AS BIGINT) AS company_id FROM (
    SELECT unnest([before['company_id'], after['company_id']]) AS v FROM events WHERE table_name = 'companies')
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) > 0)
SELECT DISTINCT record_id FROM shareholders
WHERE company_id IN (SELECT company_id FROM changed_ids)
   OR (holder_kind = 2 AND holder_name_id IN (SELECT company_id FROM changed_ids))
"""

BACKFILL_CHANGES_SQL = """
SELECT 'corp_ods' AS db, 'shareholders' AS table_name, 'INSERT' AS op, CAST(0 AS BIGINT) AS ts_ms,
       MAP {}::MAP(VARCHAR, VARCHAR) AS before,
       MAP(['record_id', 'company_id', 'holder_name_id', 'holder_kind', 'ratio', 'deleted'],
           [CAST(record_id AS VARCHAR), CAST(company_id AS VARCHAR), CAST(holder_name_id AS VARCHAR),
            CAST(holder_kind AS VARCHAR), CAST(ratio AS VARCHAR),
            CASE WHEN deleted THEN '1' WHEN NOT deleted THEN '0' END]) AS after
FROM shareholders WHERE ref_year = 2024
"""

# Quote bare numeric member values so they keep their spelling when read as text
# (RE2 has no look-around, so the neighbouring characters are captured and put back).
_QUOTE_NUMBERS = (
    "regexp_replace({v}, '([^\\\\\\\\])(\"\\\\s*:\\\\s*)(-?(?:0|[1-9][0-9]*)(?:\\\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    "(\\\\s*[,}}\\\\]])', '\\\\1\\\\2\"\\\\3\"\\\\4', 'g')"
)

_DEBEZIUM_CTE = f"""
WITH r AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
         {_QUOTE_NUMBERS.format(v="record_value")} AS q
  FROM topic_records WHERE topic = 'cdc.ipdb.patent'),
m AS (SELECT topic, kafka_partition, kafka_offset, CAST(q AS JSON) AS j FROM r WHERE json_valid(q)),
ev AS (
  SELECT topic, kafka_partition, kafka_offset, j->>'$.source.db' AS db, j->>'$.source.table' AS table_name,
         CASE j->>'$.op' WHEN 'c' THEN 'INSERT' WHEN 'r' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS op,
         TRY_CAST(j->>'$.source.ts_ms' AS BIGINT) AS ts_ms,
         coalesce(CASE WHEN json_type(j, '$.before') = 'OBJECT'
                       THEN json_transform(json_extract(j, '$.before'), '"MAP(VARCHAR, VARCHAR)"') END, {_EMPTY}) AS before,
         coalesce(CASE WHEN json_type(j, '$.after') = 'OBJECT'
                       THEN json_transform(json_extract(j, '$.after'), '"MAP(VARCHAR, VARCHAR)"') END, {_EMPTY}) AS after
  FROM m WHERE json_type(j) = 'OBJECT')
"""

DECODE_DEBEZIUM_CHANGES_SQL = _DEBEZIUM_CTE + """
SELECT topic, kafka_partition, kafka_offset, db, table_name, op, ts_ms, before, after FROM ev WHERE op IS NOT NULL
"""

_FIX_TIME = """CASE e.key
  WHEN 'publish_date' THEN strftime(DATE '1970-01-01' + TRY_CAST(e.value AS INTEGER), '%Y-%m-%d')
  WHEN 'updated_at' THEN strftime(make_timestamp(CAST(floor(TRY_CAST(e.value AS BIGINT) / 1000) AS BIGINT) * 1000000),
                                  '%Y-%m-%d %H:%M:%S')
  WHEN 'created_at' THEN strftime(make_timestamp((CAST(floor(epoch(TRY_CAST(e.value AS TIMESTAMPTZ))) AS BIGINT) + 28800)
                                                 * 1000000), '%Y-%m-%d %H:%M:%S')
  ELSE e.value END"""

NORMALIZE_CHANGE_TIMES_SQL = _DEBEZIUM_CTE + f"""
SELECT topic, kafka_partition, kafka_offset, op,
       map_from_entries(list_transform(map_entries(before), lambda e: {{'key': e.key, 'value': {_FIX_TIME}}})) AS before,
       map_from_entries(list_transform(map_entries(after), lambda e: {{'key': e.key, 'value': {_FIX_TIME}}})) AS after
FROM ev WHERE op IS NOT NULL
"""

_API_CTE = f"""
WITH r AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
         {_QUOTE_NUMBERS.format(v="record_value")} AS q
  FROM topic_records WHERE topic = 'openapi.record'),
m AS (
  SELECT topic, kafka_partition, kafka_offset, json_transform(CAST(q AS JSON), '"MAP(VARCHAR, VARCHAR)"') AS a
  FROM r WHERE json_valid(q) AND json_type(CAST(q AS JSON)) = 'OBJECT')
"""

JSON_AS_CHANGES_SQL = _API_CTE + f"""
SELECT topic, kafka_partition, kafka_offset, 'INSERT' AS op, CAST(0 AS BIGINT) AS ts_ms, {_EMPTY} AS before, a AS after FROM m
"""

_MS_TEXT = """CASE WHEN TRY_CAST({v} AS BIGINT) BETWEEN -62135625600000 AND 253402271999999
  THEN strftime(make_timestamp((TRY_CAST({v} AS BIGINT) + 28800000) * 1000), '%Y-%m-%d %H:%M:%S.%g') END"""

NORMALIZE_API_LOG_SQL = _API_CTE + f"""
SELECT kafka_partition, kafka_offset, a['orgName'] AS org_name, a['orderCode'] AS order_code, a['token'] AS token,
       a['interfaceId'] AS interface_id, a['interfaceName'] AS interface_name, a['billingRules'] AS billing_rules,
       a['requestIp'] AS request_ip, a['cost'] AS cost, a['errorCode'] AS error_code, a['errorMessage'] AS error_message,
       a['chargeStatus'] AS charge_status, a['returnStatus'] AS return_status, a['params'] AS params,
       {_MS_TEXT.format(v="a['requestTimestamp']")} AS request_time,
       {_MS_TEXT.format(v="a['responseTimestamp']")} AS response_time,
       coalesce(substr({_MS_TEXT.format(v="a['requestTimestamp']")}, 1, 10), '0000-00-00') AS request_date
FROM m
"""

BILL_API_CALLS_SQL = _API_CTE + f"""
, arrivals AS (
  SELECT DISTINCT kafka_partition, kafka_offset, strftime(arrived + INTERVAL 8 HOUR, '%Y-%m') AS bill_month
  FROM topic_records WHERE topic = 'openapi.record'),
calls AS (
  SELECT a['orgName'] AS org_name, a['interfaceId'] AS interface_id, a['billingRules'] AS billing_rules, bill_month,
         substr({_MS_TEXT.format(v="a['requestTimestamp']")}, 1, 7) AS call_month,
         coalesce(a['chargeStatus'] = '1', false) AS charged,
         CASE WHEN regexp_full_match(a['cost'], '[+-]?[0-9]+([.][0-9]+)?')
              THEN CAST(regexp_extract(a['cost'], '[+-]?[0-9]+([.][0-9]{{1,6}})?') AS DECIMAL(38,6)) END AS cost
  FROM m JOIN arrivals USING (kafka_partition, kafka_offset))
SELECT org_name, interface_id, billing_rules, bill_month, call_month, count(*) AS calls,
       count(*) FILTER (charged) AS charged_calls,
       CAST(coalesce(sum(cost) FILTER (charged), 0) AS DECIMAL(38,6)) AS amount
FROM calls GROUP BY ALL
"""

_LAST_BY_KEY = """
, keyed AS (
  SELECT TRY_CAST((CASE WHEN op = 'DELETE' THEN before ELSE after END)['{key}'] AS BIGINT) AS k, op, after,
         ts_ms, topic, kafka_partition, kafka_offset, pos
  FROM ev),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC, topic DESC, kafka_partition DESC,
                                 kafka_offset DESC, pos DESC) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1)
"""

_COMPANY_ROW = """TRY_CAST({m}['company_id'] AS BIGINT), {m}['name'], {m}['reg_status'], {m}['reg_capital'],
       TRY_CAST({m}['display_mode'] AS INTEGER), TRY_CAST({m}['latest_source'] AS INTEGER), {m}['credit_code'],
       TRY_CAST({m}['updated_at'] AS TIMESTAMP)"""

UPSERT_ROWS_SQL = EVENTS_CTE + """, ev AS (SELECT * FROM events WHERE table_name = 'companies')""" + \
    _LAST_BY_KEY.format(key="company_id") + f"""
SELECT company_id, name, reg_status, reg_capital, display_mode, latest_source, credit_code, updated_at FROM companies
WHERE company_id NOT IN (SELECT k FROM last WHERE op <> 'DELETE')
UNION ALL
SELECT {_COMPANY_ROW.format(m="after")} FROM last WHERE op <> 'DELETE'
"""

MERGE_COLUMNS_SQL = EVENTS_CTE + """, ev AS (SELECT * FROM events WHERE table_name = 'companies' AND op <> 'DELETE')""" + \
    _LAST_BY_KEY.format(key="company_id") + """
SELECT coalesce(c.company_id, l.k) AS company_id,
       CASE WHEN l.k IS NOT NULL THEN l.after['name'] ELSE c.name END AS name,
       CASE WHEN l.k IS NOT NULL THEN l.after['reg_status'] ELSE c.reg_status END AS reg_status,
       CASE WHEN l.k IS NOT NULL THEN l.after['reg_capital'] ELSE c.reg_capital END AS reg_capital,
       CASE WHEN l.k IS NOT NULL THEN TRY_CAST(l.after['display_mode'] AS INTEGER) ELSE c.display_mode END AS display_mode,
       CASE WHEN l.k IS NOT NULL THEN TRY_CAST(l.after['latest_source'] AS INTEGER) ELSE c.latest_source END AS latest_source,
       c.credit_code,
       CASE WHEN c.company_id IS NULL THEN TRY_CAST(l.after['updated_at'] AS TIMESTAMP) ELSE c.updated_at END AS updated_at
FROM companies c FULL JOIN last l ON l.k = c.company_id
"""

REPLACE_GROUPS_SQL = MIRROR_TABLE_CHANGES_SQL.replace(
    "\nSELECT record_id, company_id, holder_name_id, holder_name, holder_kind",
    """
, dirty AS (
  SELECT DISTINCT CAST(v AS BIGINT) AS company_id FROM (
    SELECT unnest([before['company_id'], after['company_id']]) AS v FROM ev)
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) > 0),
mirrored AS (
SELECT record_id, company_id, holder_name_id, holder_name, holder_kind""",
    1,
) + """)
SELECT record_id, company_id, holder_name_id, ratio, deleted FROM shareholders
WHERE company_id NOT IN (SELECT company_id FROM dirty)
UNION ALL
SELECT record_id, company_id, holder_name_id, ratio, deleted FROM mirrored WHERE company_id IN (SELECT company_id FROM dirty)
"""


MAPPED_LOAD_SQL = EVENTS_CTE + """, ev AS (SELECT * FROM events WHERE table_name = 'company_tags')""" + \
    _LAST_BY_KEY.format(key="tag_row_id") + """
, tag_rows AS (
  SELECT tag_row_id, company_id, listing, tag_id, deleted, updated_at FROM company_tags
  WHERE tag_row_id NOT IN (SELECT k FROM last)
  UNION ALL
  SELECT TRY_CAST(after['tag_row_id'] AS BIGINT), TRY_CAST(after['company_id'] AS BIGINT), after['listing'],
         TRY_CAST(after['tag_id'] AS INTEGER), CASE after['deleted'] WHEN '1' THEN true WHEN '0' THEN false END,
         TRY_CAST(after['updated_at'] AS TIMESTAMP)
  FROM last WHERE op <> 'DELETE')
SELECT tag_row_id, company_id, tag_id,
       coalesce(tag_id IN (34,35,36,37,38,39,40,43,44,46,47,48,49,51,52,53,54,55,56,57,58,59,60,61,67,68), false) AS is_closed,
       updated_at
FROM tag_rows WHERE listing = 'profile_tag' AND NOT coalesce(deleted, false)
"""

EXPORT_TYPED_SQL = EVENTS_CTE + """
, img AS (
  SELECT topic, kafka_partition, kafka_offset, pos, op, CASE WHEN op = 'DELETE' THEN before ELSE after END AS m
  FROM events WHERE table_name = 'shareholders')
SELECT topic, kafka_partition, kafka_offset, pos, op,
       CAST(trunc(TRY_CAST(m['record_id'] AS DECIMAL(38,18)), 0) AS DECIMAL(20,0)) AS record_id,
       CASE WHEN regexp_full_match(m['company_id'], '\\s*-?[0-9]+\\s*') THEN TRY_CAST(trim(m['company_id']) AS BIGINT) END
         AS company_id,
       CASE WHEN regexp_full_match(m['holder_name_id'], '\\s*-?[0-9]+\\s*') THEN TRY_CAST(trim(m['holder_name_id']) AS BIGINT) END
         AS holder_name_id,
       CASE WHEN regexp_full_match(m['holder_kind'], '\\s*-?[0-9]+\\s*') THEN TRY_CAST(trim(m['holder_kind']) AS BIGINT) END
         AS holder_kind,
       TRY_CAST(trunc(TRY_CAST(m['ratio'] AS DECIMAL(38,18)), 12) AS DECIMAL(24,12)) AS ratio,
       CASE WHEN regexp_full_match(m['ref_year'], '\\s*-?[0-9]+\\s*') THEN TRY_CAST(trim(m['ref_year']) AS BIGINT) END
         AS ref_year,
       m['updated_at'] AS updated_at
FROM img
"""

ENCODE_CANAL_MESSAGES_SQL = _DEBEZIUM_CTE + """
, e AS (
  SELECT *, list_sort(CASE WHEN op = 'INSERT' THEN map_keys(after) WHEN op = 'DELETE' THEN map_keys(before)
    ELSE list_filter(map_keys(after), lambda k: NOT list_contains(map_keys(before), k) OR before[k] IS DISTINCT FROM after[k])
    END) AS changed
  FROM ev WHERE op IS NOT NULL)
SELECT topic, kafka_partition, kafka_offset,
  CAST(json_object('database', db, 'table', table_name, 'type', op, 'es', ts_ms, 'isDdl', false,
    'data', [CASE WHEN op = 'DELETE' THEN before ELSE after END],
    'old', CASE WHEN op = 'UPDATE' THEN [map_from_entries(list_transform(changed, lambda k: {'key': k, 'value': before[k]}))] END)
    AS VARCHAR) AS message
FROM e
"""


def _impacted_sql() -> str:
    from stakeflow.plans.ownership_sql import OWNERSHIP_PATHS_CTE

    events = EVENTS_CTE.strip()
    assert events.startswith("WITH")
    return OWNERSHIP_PATHS_CTE.rstrip() + ",\n" + events[len("WITH"):] + """
, seeds0 AS (
  SELECT DISTINCT CAST(v AS BIGINT) AS company_id FROM (
    SELECT unnest([before['company_id'], after['company_id']]) AS v FROM kept
    WHERE table_name IN ('shareholders', 'companies', 'company_tags', 'officers', 'disclosed_controllers'))
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) > 0),
tagged AS (
  SELECT DISTINCT CAST(v AS BIGINT) AS company_id FROM (
    SELECT unnest([before['company_id'], after['company_id']]) AS v FROM kept WHERE table_name = 'company_tags')
  WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) > 0),
held AS (
  SELECT company_id FROM shareholders
  WHERE ref_year = 2024 AND NOT deleted AND NOT is_history AND holder_kind = 2
    AND holder_name_id IN (SELECT company_id FROM tagged)),
seeds AS (SELECT company_id FROM seeds0 UNION SELECT company_id FROM held),
on_path AS (
  SELECT DISTINCT p.company_id FROM (SELECT company_id, unnest(nodes) AS node FROM paths) p
  JOIN seeds s ON CAST(s.company_id AS VARCHAR) = p.node)
SELECT company_id FROM seeds UNION SELECT company_id FROM on_path
"""


IMPACTED_COMPANIES_SQL = _impacted_sql()

_COMPANY_TEXT_COLUMNS = [
    ("name", "name"), ("credit_code", "credit_code"), ("org_type", "org_type"), ("reg_status", "reg_status"),
    ("reg_capital", "reg_capital"), ("entity_property", "CAST(entity_property AS VARCHAR)"),
    ("display_mode", "CAST(display_mode AS VARCHAR)"), ("latest_source", "CAST(latest_source AS VARCHAR)"),
    ("head_company_id", "CAST(head_company_id AS VARCHAR)"), ("province", "province"), ("city", "city"),
    ("updated_at", "strftime(updated_at, '%Y-%m-%d %H:%M:%S')"),
]

UPSERT_CELLS_CTE = EVENTS_CTE + ", stored AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT reverse(CAST(company_id AS VARCHAR)) AS row_key, '{name}' AS cell, {expr} AS value FROM companies "
    f"WHERE {expr} IS NOT NULL"
    for name, expr in _COMPANY_TEXT_COLUMNS
) + """),
ev AS (
  SELECT reverse(after['company_id']) AS row_key, e.key AS cell,
         CASE WHEN lower(e.value) = 'null' THEN NULL ELSE e.value END AS value,
         ts_ms, topic, kafka_partition, kafka_offset, pos
  FROM (SELECT *, unnest(map_entries(after)) AS e FROM events WHERE table_name = 'companies' AND op <> 'DELETE')
  WHERE e.key <> 'company_id' AND after['company_id'] IS NOT NULL),
cells AS (
  SELECT row_key, cell, value, 0 AS src, NULL AS ts_ms, NULL AS topic, NULL AS kafka_partition, NULL AS kafka_offset,
         NULL AS pos FROM stored
  UNION ALL SELECT row_key, cell, value, 1, ts_ms, topic, kafka_partition, kafka_offset, pos FROM ev),
last AS (
  SELECT row_key, cell, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, cell ORDER BY src DESC, ts_ms DESC NULLS LAST, topic DESC,
                                 kafka_partition DESC, kafka_offset DESC, pos DESC) AS rn FROM cells)
  WHERE rn = 1),
table_cells AS (SELECT row_key, map_from_entries(list({'key': cell, 'value': value} ORDER BY cell)) AS cells
                FROM last GROUP BY row_key)
"""

UPSERT_CELLS_SQL = UPSERT_CELLS_CTE + "SELECT row_key, cells FROM table_cells"

READ_CELLS_SQL = UPSERT_CELLS_CTE + """
SELECT k.company_id, CAST(to_json(t.cells) AS VARCHAR) AS json
FROM (SELECT DISTINCT company_id FROM disclosed_controllers WHERE company_id IS NOT NULL) k
JOIN table_cells t ON t.row_key = reverse(CAST(k.company_id AS VARCHAR))
"""
