"""Reference SQL for DuckDB of the audience, cleaning, record and audit queries."""

_VALID_NAME = "({c} IS NOT NULL AND NOT regexp_full_match({c}, '(?i)[\\s\\p{{Z}}]*(null)?[\\s\\p{{Z}}]*'))"
_IS_COMPANY = "(regexp_full_match({c}, '[0-9]+') AND {c} <> '0' AND length({c}) < 17)"
_IS_ENTITY = f"({_IS_COMPANY} OR (regexp_full_match({{c}}, '[A-Za-z0-9]+') AND length({{c}}) >= 17))"
_CLOSED = "34,35,36,37,38,39,40,43,44,46,47,48,49,51,52,53,54,55,56,57,58,59,60,61,67,68"

_HALVES = """
WITH o AS (
  SELECT sku_id, user_id, created < TIMESTAMP '2024-07-01 00:00:00' AS first_half
  FROM user_actions WHERE action = 'order' AND sku_id IS NOT NULL AND user_id IS NOT NULL),
a AS (SELECT DISTINCT sku_id, user_id FROM o WHERE first_half),
b AS (SELECT DISTINCT sku_id, user_id FROM o WHERE NOT first_half)
"""

AUDIENCE_SIZE_SQL = """
SELECT sku_id, count(DISTINCT user_id) AS size FROM user_actions
WHERE action = 'order' AND user_id IS NOT NULL GROUP BY sku_id
"""
AUDIENCE_AND_SQL = _HALVES + "SELECT * FROM a INTERSECT SELECT * FROM b"
AUDIENCE_OR_SQL = _HALVES + "SELECT * FROM a UNION SELECT * FROM b"
AUDIENCE_XOR_SQL = _HALVES + "(SELECT * FROM a EXCEPT SELECT * FROM b) UNION (SELECT * FROM b EXCEPT SELECT * FROM a)"
AUDIENCE_MINUS_SQL = _HALVES + "SELECT * FROM a EXCEPT SELECT * FROM b"
AUDIENCE_TO_STRING_SQL = _HALVES + """
, k AS (SELECT DISTINCT sku_id FROM user_actions WHERE action = 'order' AND sku_id IS NOT NULL),
s AS (SELECT sku_id, count(*) AS n, string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id) AS ids FROM a GROUP BY sku_id)
SELECT k.sku_id, CASE WHEN s.n IS NULL THEN '{}' WHEN s.n = 1 THEN '{' || s.ids || '}' ELSE '[' || s.ids || ']' END AS text
FROM k LEFT JOIN s USING (sku_id)
"""
AUDIENCE_MEMBERS_SQL = _HALVES + """
, k AS (SELECT DISTINCT sku_id FROM user_actions WHERE action = 'order' AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS set_size FROM a GROUP BY sku_id)
SELECT a.sku_id, a.user_id, n.set_size FROM a JOIN n USING (sku_id)
UNION ALL
SELECT k.sku_id, 0, 0 FROM k WHERE k.sku_id NOT IN (SELECT sku_id FROM a)
"""
IN_AUDIENCE_SQL = _HALVES + """
SELECT u.action_id, EXISTS (SELECT 1 FROM a WHERE a.sku_id = u.sku_id AND a.user_id = u.user_id) AS in_audience
FROM user_actions u
WHERE u.action = 'order' AND u.sku_id IS NOT NULL AND u.user_id IS NOT NULL AND u.created >= TIMESTAMP '2024-07-01 00:00:00'
"""
ROLL_UP_AUDIENCES_SQL = """
SELECT CASE WHEN sku_id BETWEEN 50 AND 70 THEN 'a' WHEN sku_id BETWEEN 71 AND 73 THEN 'b' ELSE 'other' END AS band,
       count(DISTINCT user_id) AS size
FROM user_actions WHERE action = 'order' AND user_id IS NOT NULL GROUP BY 1
"""

VALIDATE_ENTITIES_SQL = f"""
SELECT disclosure_id, failed, len(failed) = 0 AS is_valid FROM (
  SELECT disclosure_id,
         list_filter([CASE WHEN NOT coalesce({_IS_ENTITY.format(c="controller_id")}, false) THEN 'invalid_id' END,
                      CASE WHEN NOT coalesce({_VALID_NAME.format(c="controller_name")}, false) THEN 'invalid_name' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM disclosed_controllers)
"""

VALIDATE_DATES_SQL = """
SELECT 'publish_time' AS kind, tender_id AS row_id, publish_time AS value,
       coalesce(regexp_full_match(publish_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                AND publish_time BETWEEN '1900-01-01 00:00:00' AND '2025-01-01 00:00:00', false) AS valid
FROM tenders
UNION ALL
SELECT 'publish_year', patent_id, publish_year,
       coalesce(regexp_full_match(publish_year, '\\d{4}') AND publish_year BETWEEN '1900' AND '2025', false)
FROM patents
"""

CLASSIFY_STATUS_SQL = """
SELECT company_id,
       CASE WHEN coalesce(contains(reg_status, '注销') AND NOT contains(reg_status, '未注销'), false) THEN 1
            WHEN coalesce(contains(reg_status, '吊销'), false) THEN 2 ELSE 0 END AS status_code,
       coalesce(reg_status IN ('存续', '开业', '登记', '在业', '在营', '正常', '经营', '在营在册', '有效', '在业在册',
                               '迁入', '迁出', '迁他县市', '成立中', '设立中', '正常执业', '仍注册', '核准设立',
                               '设立许可', '核准许可登记', '核准认许', '核准报备'), false) AS is_active
FROM companies
"""

FORMAT_RATIOS_SQL = """
SELECT record_id,
       CAST(trunc(abs(ratio), 12) AS DECIMAL(38,12)) AS abs12,
       CAST(trunc(ratio, 6) AS DECIMAL(26,6)) AS ratio6,
       CAST(trunc(ratio * 100, 4) AS DECIMAL(30,4)) AS percent4,
       replace(rtrim(rtrim(CAST(CAST(trunc(ratio * 100, 4) AS DECIMAL(30,4)) AS VARCHAR), '0'), '.'), '.', '_') || '%' AS compact
FROM shareholders WHERE ratio IS NOT NULL
"""

SANITIZE_DELIMITED_SQL = """
SELECT officer_id, regexp_replace(name, '["'',\\s]', '', 'g') AS name,
       regexp_replace(replace(position, ',', '，'), '["''\\s]', '', 'g') AS position
FROM officers
"""

UNION_KEYS_SQL = f"""
SELECT company_id, CAST(count(DISTINCT src) AS INTEGER) AS sources FROM (
  SELECT company_id, 1 AS src FROM companies WHERE contains(reg_status, '注销') AND NOT contains(reg_status, '未注销')
  UNION ALL
  SELECT company_id, 2 FROM company_tags WHERE NOT deleted AND listing = 'profile_tag' AND tag_id IN ({_CLOSED})
  UNION ALL
  SELECT company_id, 3 FROM company_tags WHERE NOT deleted AND listing = 'stop_list')
GROUP BY company_id
"""

ROW_DIFF_SQL = """
WITH o AS (SELECT DISTINCT company_id, holder_name_id, ratio FROM shareholders WHERE NOT deleted AND ref_year = 2023),
n AS (SELECT DISTINCT company_id, holder_name_id, ratio FROM shareholders WHERE NOT deleted AND ref_year = 2024)
SELECT 'delete' AS op, * FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
UNION ALL
SELECT 'insert', * FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
"""

ROLL_FORWARD_YEAR_SQL = """
WITH new AS (SELECT record_id, company_id, holder_name_id, ratio, ref_year FROM shareholders WHERE ref_year = 2024),
old AS (SELECT * FROM shareholders WHERE ref_year = 2023 AND NOT deleted),
first AS (SELECT arg_min(ratio, record_id) AS ratio, company_id, holder_name_id FROM old GROUP BY company_id, holder_name_id)
SELECT * FROM new
UNION ALL
SELECT NULL, f.company_id, f.holder_name_id, f.ratio, 2024 FROM first f
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.company_id IS NOT DISTINCT FROM f.company_id
                  AND n.holder_name_id IS NOT DISTINCT FROM f.holder_name_id)
"""

UPDATE_WHERE_SQL = """
SELECT record_id,
       CASE WHEN ratio > 1 AND ratio < 100 THEN CAST(ratio / 100 AS DECIMAL(24,12)) ELSE ratio END AS ratio,
       coalesce(ratio > 1 AND ratio < 100, false) AS touched,
       CASE WHEN ratio > 1 AND ratio < 100 THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM shareholders
"""

SETTLED_ORDER_ITEMS_SQL = """
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, o.o_orderdate, l.l_extendedprice
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderdate >= TIMESTAMP '1995-01-01' AND o.o_orderdate < TIMESTAMP '1995-04-01'
  AND o.o_orderstatus = 'F' AND l.l_returnflag IS DISTINCT FROM 'R'
"""

ORDERED_PAGE_SQL = "SELECT company_id, name FROM companies ORDER BY company_id LIMIT 1000 OFFSET 2000"

MERGE_TENURE_PERIODS_SQL = """
WITH r AS (
  SELECT company_id, staff_id, start_date, coalesce(end_date, DATE '9999-12-31') AS e
  FROM officers WHERE staff_id IS NOT NULL AND start_date IS NOT NULL AND NOT deleted),
f AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY company_id, staff_id ORDER BY start_date, e
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_date THEN 0 ELSE 1 END AS brk
  FROM r),
g AS (SELECT *, sum(brk) OVER (PARTITION BY company_id, staff_id ORDER BY start_date, e ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT company_id, staff_id, min(start_date) AS start_date,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS end_date, count(*) AS periods
FROM g GROUP BY company_id, staff_id, run
"""

PARTNER_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT staff_id AS person_id, company_id FROM officers
           WHERE staff_kind = 2 AND staff_id IS NOT NULL AND NOT deleted AND NOT is_history),
p AS (SELECT a.person_id, b.person_id AS partner_id, a.company_id FROM r a JOIN r b
      ON a.company_id = b.company_id AND a.person_id <> b.person_id),
t AS (SELECT person_id, partner_id, count(*) AS times_together FROM p GROUP BY ALL),
s AS (SELECT person_id, sum(times_together) AS times_all, count(*) AS partner_count FROM t GROUP BY person_id)
SELECT p.person_id, p.partner_id, p.company_id, t.times_together, CAST(s.times_all AS BIGINT) AS times_all, s.partner_count
FROM p JOIN t USING (person_id, partner_id) JOIN s USING (person_id)
"""

_TAGS = """
SELECT user_id,
  max(created) FILTER (WHERE action = 'order' AND order_status = 1 AND amount > 0 AND sku_id BETWEEN 50 AND 70) AS paid_a,
  max(created) FILTER (WHERE action = 'order' AND order_status = 1 AND amount > 0 AND sku_id BETWEEN 71 AND 73) AS paid_b,
  max(created) FILTER (WHERE action = 'order' AND order_status NOT IN (1, -10) AND sku_id BETWEEN 50 AND 70) AS unpaid_a,
  max(created) FILTER (WHERE action = 'order' AND order_status NOT IN (1, -10) AND sku_id BETWEEN 71 AND 73) AS unpaid_b,
  min(created) FILTER (WHERE action = 'impression' AND event_name = 'paywall_show') AS first_paywall
FROM user_actions WHERE {where} GROUP BY user_id
"""
_ANY_TAG = "coalesce(paid_a, paid_b, unpaid_a, unpaid_b, first_paywall) IS NOT NULL"

_AS_OF = "updated <= TIMESTAMP '2025-01-01 00:00:00'"
USER_TAGS_SQL = f"SELECT * FROM ({_TAGS.format(where=_AS_OF)}) WHERE {_ANY_TAG}"

CARRY_FORWARD_TAGS_SQL = f"""
WITH s AS (SELECT * FROM ({_TAGS.format(where="updated < TIMESTAMP '2024-07-01 00:00:00'")}) WHERE {_ANY_TAG}),
n AS (SELECT * FROM ({_TAGS.format(where="updated >= TIMESTAMP '2024-07-01 00:00:00'")}) WHERE {_ANY_TAG})
SELECT coalesce(n.user_id, s.user_id) AS user_id,
       coalesce(n.paid_a, s.paid_a) AS paid_a, coalesce(n.paid_b, s.paid_b) AS paid_b,
       coalesce(n.unpaid_a, s.unpaid_a) AS unpaid_a, coalesce(n.unpaid_b, s.unpaid_b) AS unpaid_b,
       coalesce(n.first_paywall, s.first_paywall) AS first_paywall
FROM n FULL JOIN s ON n.user_id = s.user_id
"""

PATENT_OWNERS_SQL = f"""
SELECT DISTINCT patent_id, CAST(o AS BIGINT) AS owner_id, patent_type, coalesce(publish_year, '0') AS publish_year,
       CASE WHEN status_detail IS NULL OR trim(status_detail) = '' THEN '其他' ELSE status_detail END AS status_detail,
       detail_status
FROM (SELECT *, trim(unnest(string_split(owner_ids, ';'))) AS o FROM patents
      WHERE NOT deleted AND detail_id IS NOT NULL AND NOT detail_deleted AND detail_status IS NOT NULL)
WHERE {_IS_COMPANY.format(c="o")}
"""

UNPROCESSED_TENDERS_SQL = """
SELECT tender_id, uuid FROM tenders WHERE NOT deleted AND rule_parse IS NULL AND model_parse IS NULL
"""

LINK_COMPANY_NAMES_SQL = """
WITH idx AS (SELECT name, CAST(min(company_id) AS VARCHAR) AS id FROM companies WHERE name IS NOT NULL GROUP BY name)
SELECT n.name, coalesce(idx.id, '') AS company_id
FROM (SELECT DISTINCT holder_name AS name FROM listed_filings WHERE holder_is_org = '1') n LEFT JOIN idx USING (name)
"""

CONSUMER_LAG_SQL = """
WITH seen AS (
  SELECT topic, kafka_partition, max(kafka_offset) AS last_offset, arg_max(arrived, kafka_offset) AS last_arrived
  FROM topic_records WHERE arrived <= TIMESTAMP '2024-12-01 00:00:00' GROUP BY ALL),
ends AS (SELECT topic, kafka_partition, max(kafka_offset) AS end_offset FROM topic_records GROUP BY ALL)
SELECT s.topic, s.kafka_partition, s.last_offset, s.last_arrived, e.end_offset,
       e.end_offset - s.last_offset AS lag, e.end_offset - s.last_offset > 100 AS alert
FROM seen s JOIN ends e USING (topic, kafka_partition)
"""

READ_TOPICS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value, arrived FROM topic_records
WHERE arrived >= TIMESTAMP '2024-07-01 00:00:00'
  AND topic IN ('ods.equity.binlog', 'ods.company.binlog', 'ods.staff.binlog', 'cdc.ipdb.patent', 'openapi.record')
"""

PUBLISH_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, record_key, record_value, arrived FROM topic_records
  WHERE topic IN ('ods.equity.binlog', 'ods.company.binlog', 'ods.staff.binlog')
    AND regexp_full_match(record_key, '-?[0-9]+') AND TRY_CAST(record_key AS BIGINT) IS NOT NULL)
SELECT topic, kafka_partition, kafka_offset, CAST(((CAST(record_key AS BIGINT) % 8) + 8) % 8 AS INTEGER) AS out_partition,
       row_number() OVER (PARTITION BY ((CAST(record_key AS BIGINT) % 8) + 8) % 8
                          ORDER BY arrived, topic, kafka_partition, kafka_offset) AS seq,
       record_value AS message
FROM r
"""

INSERT_MISSING_SQL = """
WITH c AS (SELECT holder_name_id AS company_id, min(holder_name) AS name FROM shareholders
           WHERE holder_kind = 2 AND holder_name_id IS NOT NULL GROUP BY holder_name_id)
SELECT company_id, name, credit_code, updated_at FROM companies
UNION ALL
SELECT company_id, name, NULL, NULL FROM c WHERE company_id NOT IN (SELECT company_id FROM companies)
"""

CORPORATE_GROUPS_SQL = f"""
WITH RECURSIVE
live AS (SELECT company_id, holder_name_id, coalesce(ratio, 0) AS r FROM shareholders
         WHERE ref_year = 2024 AND NOT deleted AND NOT is_history AND holder_kind = 2 AND holder_name_id IS NOT NULL),
top AS (SELECT company_id, max(r) AS m FROM live GROUP BY company_id),
edges AS (SELECT DISTINCT l.holder_name_id AS parent, l.company_id AS child FROM live l JOIN top t USING (company_id) WHERE l.r = t.m),
roots AS (SELECT company_id FROM companies WHERE {_VALID_NAME.format(c="name")} AND credit_code IS NOT NULL
          AND company_id NOT IN (SELECT company_id FROM shareholders WHERE ref_year = 2024 AND NOT deleted
                                 AND NOT is_history AND holder_name_id IS NOT NULL)),
walk(root_id, company_id, level, path) AS (
  SELECT company_id, company_id, 0, CAST(company_id AS VARCHAR) FROM roots
  UNION ALL
  SELECT w.root_id, e.child, w.level + 1, w.path || ',' || CAST(e.child AS VARCHAR)
  FROM walk w JOIN edges e ON e.parent = w.company_id
  WHERE NOT list_contains(string_split(w.path, ','), CAST(e.child AS VARCHAR)) AND w.level < 64)
SELECT root_id, company_id, level, path FROM (
  SELECT *, row_number() OVER (PARTITION BY root_id, company_id ORDER BY level, path) AS rn FROM walk)
WHERE rn = 1
"""

EXTRACT_AMOUNTS_SQL = """
SELECT tender_id,
       list_transform(regexp_extract_all(content, '(\\d+(?:\\.\\d+)?)(万?)元', 0),
         lambda m: CAST(trunc(CAST(regexp_extract(m, '(\\d+(?:\\.\\d+)?)', 1) AS DECIMAL(30,12))
                   * CAST(CASE WHEN contains(m, '万') THEN 10000 ELSE 1 END AS DECIMAL(5,0)), 4) AS DECIMAL(24,4))) AS amounts
FROM tenders WHERE content IS NOT NULL
"""


NORMALIZE_ROLES_SQL = """
SELECT officer_id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(
            regexp_replace(
              regexp_replace(translate(position, '（）', '()'), '[，,;；。]', '、', 'g'),
            '\\s', '', 'g'),
          '未知', '主要人员', 'g'),
        '_', '.', 'g'),
      '、+', '、', 'g'),
    '^、|、$', '', 'g'),
  '[0-9]@', '', 'g') AS roles
FROM officers WHERE position IS NOT NULL
"""

NORMALIZE_CAPITAL_SQL = """
WITH p AS (
  SELECT company_id, reg_capital AS raw, regexp_replace(reg_capital, '[^0-9.]', '', 'g') AS num,
         regexp_replace(reg_capital, '[^\\p{Han}]', '', 'g') AS unit0
  FROM companies),
u AS (
  SELECT *, CASE WHEN unit0 = '' THEN CASE WHEN length(regexp_extract(num, '^([0-9]*)', 1)) >= 5 THEN '元' ELSE '万元' END
                 WHEN unit0 = '万' THEN '万元' ELSE unit0 END AS unit
  FROM p)
SELECT company_id,
  CASE WHEN raw IS NULL THEN CAST(-1 AS DECIMAL(38,12))
       ELSE coalesce(CAST(trunc(TRY_CAST(num AS DECIMAL(30,14)) * CAST(CASE WHEN contains(unit, '万') THEN 1000000 ELSE 100 END AS DECIMAL(7,0)), 12)
                          AS DECIMAL(38,12)), -1) END AS amount,
  CASE WHEN raw IS NULL THEN '人民币'
       WHEN contains(unit, '人民币') OR unit IN ('万元', '元') THEN '人民币'
       WHEN contains(unit, '美国') OR contains(unit, '美元') OR contains(unit, '美币') THEN '美元'
       WHEN contains(unit, '香港') OR contains(unit, '港元') OR contains(unit, '港币') THEN '港元'
       WHEN contains(unit, '澳门') OR contains(unit, '澳元') OR contains(unit, '澳币') THEN '澳门元'
       WHEN contains(unit, '台湾') OR contains(unit, '台元') OR contains(unit, '台币') THEN '新台币'
       WHEN contains(unit, '日本') OR contains(unit, '日元') OR contains(unit, '日币') THEN '日元'
       WHEN contains(unit, '欧洲') OR contains(unit, '欧元') OR contains(unit, '欧币') THEN '欧元'
       WHEN contains(unit, '英国') OR contains(unit, '英镑') OR contains(unit, '英元') OR contains(unit, '英币') THEN '英镑'
       WHEN contains(unit, '韩国') OR contains(unit, '韩元') OR contains(unit, '韩币') THEN '韩元'
       ELSE replace(replace(unit, '万元', ''), '万', '') END AS currency
FROM u
"""

NORMALIZE_TIMES_SQL = """
WITH w AS (
  SELECT tender_id,
    CASE WHEN regexp_full_match(publish_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(publish_time, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(publish_time, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(publish_time, '%Y-%m-%d')
         WHEN regexp_full_match(publish_time, '\\d{14}') THEN try_strptime(publish_time, '%Y%m%d%H%M%S')
         WHEN regexp_full_match(publish_time, '\\d{8}') THEN try_strptime(publish_time, '%Y%m%d') END AS ts
  FROM tenders)
SELECT tender_id, CAST(epoch(ts) AS BIGINT) - 8 * 3600 AS epoch_s, CAST(ts AS DATE) AS pub_date,
       strftime(CAST(ts AS DATE) + 1, '%Y-%m-%d') AS next_day, '20241225' AS days_ago_pt
FROM w
"""

OFFLOAD_CONTENT_SQL = """
SELECT tender_id, uuid, title,
       CASE WHEN content IS NOT NULL AND NOT regexp_full_match(content, '\\s*') THEN 'tender/' || CAST(tender_id AS VARCHAR) END
         AS content_ref,
       deleted
FROM tenders
"""

MISSING_CONTENT_SQL = """
SELECT tender_id FROM tenders WHERE NOT deleted AND (content IS NULL OR regexp_full_match(content, '\\s*'))
"""

EXTRACT_LISTED_PARTIES_SQL = """
WITH p AS (
  SELECT tender_id, json_transform(rule_parse, '{"buyers": ["VARCHAR"], "winners": ["VARCHAR"]}') AS j
  FROM tenders WHERE json_valid(rule_parse) AND json_type(CAST(rule_parse AS JSON)) = 'OBJECT'),
idx AS (SELECT name, CAST(min(company_id) AS VARCHAR) AS id FROM companies WHERE name IS NOT NULL GROUP BY name),
b AS (
  SELECT tender_id, list_filter(list_transform(flatten(list_transform(coalesce(j.buyers, []), lambda x: string_split(coalesce(x, ''), '、'))),
           lambda x: trim(x)), lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '\\s*') AND x <> '无') AS buyers,
         list_filter(list_transform(flatten(list_transform(coalesce(j.winners, []), lambda x: string_split(coalesce(x, ''), ';'))),
           lambda x: trim(x)), lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '\\s*') AND x <> '无') AS winners
  FROM p),
bx AS (SELECT tender_id, unnest(range(1, len(buyers) + 1)) AS i, unnest(buyers) AS n FROM b),
wx AS (SELECT tender_id, unnest(range(1, len(winners) + 1)) AS i, unnest(winners) AS n FROM b),
bids AS (SELECT bx.tender_id, list(coalesce(idx.id, '') ORDER BY bx.i) AS ids FROM bx LEFT JOIN idx ON idx.name = bx.n
         GROUP BY bx.tender_id),
wids AS (SELECT wx.tender_id, list(coalesce(idx.id, '') ORDER BY wx.i) AS ids FROM wx LEFT JOIN idx ON idx.name = wx.n
         GROUP BY wx.tender_id)
SELECT b.tender_id, b.buyers, coalesce(bids.ids, []) AS buyer_ids, b.winners, coalesce(wids.ids, []) AS winner_ids
FROM b LEFT JOIN bids ON bids.tender_id = b.tender_id LEFT JOIN wids ON wids.tender_id = b.tender_id
"""

_OWNERS = f"""
WITH owners AS ({PATENT_OWNERS_SQL})
"""

PATENT_FACETS_SQL = _OWNERS + """
, long AS (
  SELECT owner_id AS company_id, patent_id, 'patent_type' AS facet, patent_type AS label FROM owners
  UNION ALL SELECT owner_id, patent_id, 'publish_year', publish_year FROM owners
  UNION ALL SELECT owner_id, patent_id, 'status_detail', status_detail FROM owners),
counts AS (
  SELECT company_id, facet, label, count(DISTINCT patent_id) AS num FROM long WHERE label IS NOT NULL
  GROUP BY company_id, facet, label),
lists AS (
  SELECT company_id, facet, list({'label': label, 'num': num} ORDER BY label) AS counts FROM counts GROUP BY company_id, facet),
grid AS (SELECT company_id, unnest(['patent_type', 'publish_year', 'status_detail']) AS facet FROM companies)
SELECT g.company_id, g.facet, coalesce(l.counts, []) AS counts
FROM grid g LEFT JOIN lists l ON l.company_id = g.company_id AND l.facet = g.facet
"""

PATENT_YEAR_TYPE_STACK_SQL = _OWNERS + """
, years AS (SELECT owner_id AS company_id, publish_year, count(DISTINCT patent_id) AS num FROM owners GROUP BY ALL),
types AS (
  SELECT owner_id AS company_id, publish_year, patent_type, count(DISTINCT patent_id) AS num FROM owners
  WHERE patent_type IS NOT NULL GROUP BY ALL),
inner_lists AS (
  SELECT company_id, publish_year, list({'label': patent_type, 'num': num} ORDER BY patent_type) AS stack
  FROM types GROUP BY ALL)
SELECT y.company_id,
       list({'label': y.publish_year, 'num': y.num, 'stack': coalesce(i.stack, [])} ORDER BY y.publish_year) AS stack
FROM years y LEFT JOIN inner_lists i ON i.company_id = y.company_id AND i.publish_year = y.publish_year
GROUP BY y.company_id
"""

_QUOTED = (
    "regexp_replace({v}, '([^\\\\\\\\])(\"\\\\s*:\\\\s*)(-?(?:0|[1-9][0-9]*)(?:\\\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    "(\\\\s*[,}}\\\\]])', '\\\\1\\\\2\"\\\\3\"\\\\4', 'g')"
)
_OK_NAME = "lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '\\s*') AND x <> '无'"

EXTRACT_NESTED_PARTIES_SQL = f"""
WITH q AS (SELECT tender_id, {_QUOTED.format(v="model_parse")} AS q FROM tenders),
p AS (
  SELECT tender_id, json_transform(CAST(q AS JSON),
    '{{"parties": [{{"action": [{{"client": [{{"name": "VARCHAR"}}], "supplier": {{"entity": [{{"name": "VARCHAR", "price": "VARCHAR"}}]}}}}]}}]}}') AS j
  FROM q WHERE json_valid(q) AND json_type(CAST(q AS JSON)) = 'OBJECT'),
acts AS (SELECT tender_id, flatten(list_transform(coalesce(j.parties, []), lambda p: coalesce(p.action, []))) AS actions FROM p),
b AS (
  SELECT tender_id,
    list_filter(flatten(list_transform(actions, lambda a: list_transform(coalesce(a.client, []), lambda c: c.name))), {_OK_NAME})
      AS buyers,
    flatten(list_transform(actions, lambda a: coalesce(a.supplier.entity, []))) AS ents
  FROM acts),
c AS (
  SELECT tender_id, buyers, list_filter(list_transform(ents, lambda e: e.name), {_OK_NAME}) AS winners,
         list_filter(list_transform(ents, lambda e: e.price), lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '\\s*'))
           AS winner_prices
  FROM b),
idx AS (SELECT name, CAST(min(company_id) AS VARCHAR) AS id FROM companies WHERE name IS NOT NULL GROUP BY name),
bx AS (SELECT tender_id, unnest(range(1, len(buyers) + 1)) AS i, unnest(buyers) AS n FROM c),
wx AS (SELECT tender_id, unnest(range(1, len(winners) + 1)) AS i, unnest(winners) AS n FROM c),
bids AS (SELECT bx.tender_id, list(coalesce(idx.id, '') ORDER BY bx.i) AS ids FROM bx LEFT JOIN idx ON idx.name = bx.n
         GROUP BY bx.tender_id),
wids AS (SELECT wx.tender_id, list(coalesce(idx.id, '') ORDER BY wx.i) AS ids FROM wx LEFT JOIN idx ON idx.name = wx.n
         GROUP BY wx.tender_id)
SELECT c.tender_id, c.buyers, coalesce(bids.ids, []) AS buyer_ids, c.winners, coalesce(wids.ids, []) AS winner_ids,
       coalesce(c.winner_prices, []) AS winner_prices
FROM c LEFT JOIN bids ON bids.tender_id = c.tender_id LEFT JOIN wids ON wids.tender_id = c.tender_id
"""
