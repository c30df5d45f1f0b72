"""Reference SQL of the ownership queries, for DuckDB over the same tables.

Tests run these over views named after the tables and compare the results
with the Spark jobs.  The path expansion is a recursive CTE with the same
rules, exact decimal products and per-hop truncation.
"""

# Closed profile tag ids: 34-40, 43, 44, 46-49, 51-61, 67, 68.
_CLOSED = "34,35,36,37,38,39,40,43,44,46,47,48,49,51,52,53,54,55,56,57,58,59,60,61,67,68"

_IS_COMPANY = "(regexp_full_match({c}, '[0-9]+') AND {c} <> '0' AND length({c}) < 17)"
_IS_ENTITY = f"({_IS_COMPANY} OR (regexp_full_match({{c}}, '[A-Za-z0-9]+') AND length({{c}}) >= 17))"
_VALID_NAME = "({c} IS NOT NULL AND NOT regexp_full_match({c}, '(?i)[\\s\\p{{Z}}]*(null)?[\\s\\p{{Z}}]*'))"

_PRODUCT = """CASE WHEN {w} < 100
    THEN CAST(trunc(CAST({w} AS DECIMAL(24,22)) * {r}, 22) AS DECIMAL(38,22))
    ELSE CAST(CAST(CAST(floor({w}) AS DECIMAL(17,0)) * {r} AS DECIMAL(37,22))
         + CAST(trunc(CAST({w} - floor({w}) AS DECIMAL(24,22)) * {r}, 22) AS DECIMAL(37,22)) AS DECIMAL(38,22))
  END"""

OWNERSHIP_PATHS_CTE = f"""
WITH RECURSIVE
links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id),
reg AS (
  SELECT s.company_id,
         CASE WHEN s.holder_kind = 2 THEN CAST(s.holder_name_id AS VARCHAR)
              WHEN s.holder_kind = 1 THEN l.person_id END AS holder_id,
         abs(coalesce(s.ratio, 0)) AS r
  FROM shareholders s
  LEFT JOIN links l ON s.holder_kind = 1 AND l.company_id = s.company_id AND l.name_id = s.holder_name_id
  WHERE s.ref_year = 2024 AND NOT s.deleted AND NOT s.is_history),
edges AS (SELECT company_id, holder_id, CAST(r AS DECIMAL(13,12)) AS ratio FROM reg WHERE r < 10),
tags AS (
  SELECT company_id,
         bool_or(listing = 'profile_tag' AND tag_id IN ({_CLOSED})) AS closed,
         bool_or(listing = 'stop_list') AS stop
  FROM company_tags WHERE NOT deleted GROUP BY company_id),
has_edges AS (SELECT DISTINCT company_id FROM edges),
keyed AS (
  SELECT e.*, CASE WHEN {_IS_COMPANY.format(c="e.holder_id")} THEN TRY_CAST(e.holder_id AS BIGINT) END AS holder_key
  FROM edges e WHERE e.holder_id IS NOT NULL AND {_IS_ENTITY.format(c="e.holder_id")}),
ann AS (
  SELECT k.company_id, k.holder_id, k.holder_key, k.ratio,
         coalesce(t.stop, false) AS stop,
         k.holder_key IS NULL AND length(k.holder_id) = 17 AS person,
         h.company_id IS NOT NULL AS has_edges
  FROM keyed k
  LEFT JOIN tags t ON t.company_id = k.holder_key
  LEFT JOIN has_edges h ON h.company_id = k.holder_key
  WHERE NOT coalesce(t.closed, false)),
roots AS (SELECT company_id FROM companies WHERE {_VALID_NAME.format(c="name")} AND company_id > 0),
paths(company_id, holder_id, level, nodes, ratios, weight, is_end, is_cycle, ext, holder_key) AS (
  SELECT company_id, holder_id, level, nodes, ratios, weight,
         NOT cyc AND (stop OR person OR NOT has_edges), cyc, NOT cyc AND NOT stop AND NOT person AND has_edges, holder_key
  FROM (
    SELECT r.company_id, a.holder_id, 1 AS level, [CAST(r.company_id AS VARCHAR), a.holder_id] AS nodes,
           [a.ratio] AS ratios, {_PRODUCT.format(w="CAST(1 AS DECIMAL(38,22))", r="a.ratio")} AS weight,
           false AS cyc, a.stop, a.person, a.has_edges, a.holder_key
    FROM roots r JOIN ann a ON a.company_id = r.company_id
    WHERE a.holder_id <> CAST(r.company_id AS VARCHAR)
      AND {_PRODUCT.format(w="CAST(1 AS DECIMAL(38,22))", r="a.ratio")} >= 0.000001)
  UNION ALL
  SELECT company_id, holder_id, level, nodes, ratios,
         CASE WHEN cyc THEN CAST(0 AS DECIMAL(38,22)) ELSE prod END,
         NOT cyc AND (stop OR person OR NOT has_edges), cyc, NOT cyc AND NOT stop AND NOT person AND has_edges, holder_key
  FROM (
    SELECT p.company_id, a.holder_id, p.level + 1 AS level, list_append(p.nodes, a.holder_id) AS nodes,
           list_append(p.ratios, a.ratio) AS ratios, {_PRODUCT.format(w="p.weight", r="a.ratio")} AS prod,
           list_contains(p.nodes, a.holder_id) AS cyc, a.stop, a.person, a.has_edges, a.holder_key
    FROM paths p JOIN ann a ON a.company_id = p.holder_key
    WHERE p.ext AND a.holder_id <> CAST(p.company_id AS VARCHAR)
      AND {_PRODUCT.format(w="p.weight", r="a.ratio")} >= 0.000001)
)
"""

OWNERSHIP_PATHS_SQL = OWNERSHIP_PATHS_CTE + """
SELECT company_id, holder_id, level, nodes, ratios, weight, is_end, is_cycle FROM paths
"""

LOOK_THROUGH_CTE = OWNERSHIP_PATHS_CTE + f"""
, summary AS (
  SELECT company_id, holder_id, sum(weight) AS total, coalesce(sum(weight) FILTER (WHERE level = 1), 0) AS direct,
         max(list_min(ratios)) AS bottleneck, min(level) AS first_level, max(level) AS last_level,
         count(*) AS path_count, bool_or(is_end) AS is_end
  FROM paths GROUP BY company_id, holder_id),
dim AS (
  SELECT CAST(company_id AS VARCHAR) AS holder_id, 'company' AS holder_kind FROM companies WHERE {_VALID_NAME.format(c="name")}
  UNION ALL
  SELECT DISTINCT person_id, 'person' FROM persons WHERE person_id IS NOT NULL),
kept AS (
  SELECT s.company_id, s.holder_id, d.holder_kind,
         CAST(trunc(s.direct, 6) AS DECIMAL(26,6)) AS direct, CAST(trunc(s.total, 6) AS DECIMAL(26,6)) AS total,
         CAST(trunc(s.bottleneck, 6) AS DECIMAL(26,6)) AS bottleneck,
         CAST(s.first_level AS INTEGER) AS first_level, CAST(s.last_level AS INTEGER) AS last_level,
         s.path_count, s.is_end
  FROM summary s JOIN dim d ON d.holder_id = s.holder_id
  WHERE s.first_level <= 3 OR s.total >= 0.01),
look AS (
  SELECT * FROM kept
  UNION ALL
  SELECT r.company_id, CAST(r.company_id AS VARCHAR), 'company', 1, 1, 1, 1, 1, 1, true
  FROM roots r WHERE r.company_id NOT IN (SELECT company_id FROM kept)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, holder_id ORDER BY weight DESC, level ASC,
         array_to_string(nodes, ',') ASC,
         array_to_string(list_transform(ratios, lambda r: CAST(r AS VARCHAR)), ',') ASC) AS rk
  FROM paths)
"""

LOOK_THROUGH_SQL = LOOK_THROUGH_CTE + "SELECT * FROM look"

TOP_PATHS_SQL = LOOK_THROUGH_CTE + """
SELECT company_id, holder_id, CAST(rk AS INTEGER) AS rank, nodes, weight FROM ranked WHERE rk <= 10
"""

HOLDING_TOTALS_SQL = LOOK_THROUGH_CTE + """
SELECT l.company_id, l.holder_id, l.direct, CAST(l.total - l.direct AS DECIMAL(26,6)) AS indirect, l.total,
       coalesce(list(r.nodes ORDER BY r.rk) FILTER (WHERE r.rk IS NOT NULL), []) AS top_paths,
       CAST(count(r.rk) AS INTEGER) AS kept_paths, coalesce(bool_or(r.is_cycle), false) AS has_cycle
FROM look l LEFT JOIN (SELECT * FROM ranked WHERE rk <= 11) r
  ON r.company_id = l.company_id AND r.holder_id = l.holder_id
WHERE l.holder_id <> CAST(l.company_id AS VARCHAR)
GROUP BY l.company_id, l.holder_id, l.direct, l.total
"""

_CHAIR = ("(contains({p}, '董事长') AND NOT contains({p}, '副董事长') AND NOT contains({p}, '名誉董事长') "
          "AND NOT contains({p}, '执行董事长'))")
_CHAIR_OR_EXEC = ("((contains({p}, '董事长') OR contains({p}, '执行董事')) AND NOT contains({p}, '副董事长') "
                  "AND NOT contains({p}, '名誉董事长') AND NOT contains({p}, '执行董事长'))")

CONTROLLERS_CTE = LOOK_THROUGH_CTE + f"""
, comps AS (
  SELECT company_id, substr(credit_code, 1, 2) AS prefix, coalesce(entity_property IN (15, 16), false) AS partnership
  FROM companies WHERE {_VALID_NAME.format(c="name")} AND substr(credit_code, 1, 2) IN ('31', '91', '92', '93')),
ents AS (
  SELECT CAST(company_id AS VARCHAR) AS id FROM companies WHERE {_VALID_NAME.format(c="name")}
  UNION SELECT person_id FROM persons WHERE {_VALID_NAME.format(c="name")}),
disc AS (SELECT * FROM disclosed_controllers WHERE NOT deleted),
step1 AS (
  SELECT d.company_id, d.controller_id,
         coalesce(CAST(trunc(TRY_CAST(d.percent AS DECIMAL(30,12)) * 0.01, 6) AS DECIMAL(26,6)), 0) AS ratio, 1 AS rule
  FROM disc d JOIN comps c ON c.company_id = d.company_id
  WHERE {_IS_ENTITY.format(c="d.controller_id")} AND d.controller_id IN (SELECT id FROM ents)),
rest AS (SELECT * FROM comps WHERE company_id NOT IN (SELECT company_id FROM disc)),
holders AS (
  SELECT l.*, r.prefix, r.partnership FROM look l JOIN rest r ON r.company_id = l.company_id
  WHERE l.holder_id <> CAST(l.company_id AS VARCHAR)),
ends AS (SELECT * FROM holders WHERE is_end),
mx AS (SELECT company_id, max(total) AS m FROM ends GROUP BY company_id),
cands AS (
  SELECT e.*, count(*) OVER (PARTITION BY e.company_id) AS n
  FROM ends e JOIN mx ON mx.company_id = e.company_id WHERE e.total = mx.m AND mx.m >= 0.30),
officers_now AS (SELECT * FROM officers WHERE NOT deleted AND NOT is_history),
titled AS (
  SELECT DISTINCT company_id, staff_id FROM officers_now
  WHERE staff_id IS NOT NULL AND {_CHAIR_OR_EXEC.format(p="position")}),
step2 AS (SELECT company_id, holder_id AS controller_id, total AS ratio, 2 AS rule FROM cands WHERE n = 1),
step3 AS (
  SELECT c.company_id, c.holder_id AS controller_id, c.total AS ratio, 3 AS rule FROM cands c
  WHERE c.n > 1 AND (c.holder_kind = 'company' OR c.prefix = '93'
        OR EXISTS (SELECT 1 FROM titled t WHERE t.company_id = c.company_id AND t.staff_id = c.holder_id))),
decided AS (SELECT company_id FROM step2 UNION SELECT company_id FROM step3),
fallback AS (SELECT * FROM rest WHERE prefix <> '93' AND company_id NOT IN (SELECT company_id FROM decided)),
people AS (
  SELECT DISTINCT o.company_id, o.staff_id FROM officers_now o JOIN fallback f ON f.company_id = o.company_id
  WHERE {_IS_ENTITY.format(c="o.staff_id")} AND o.staff_id IN (SELECT id FROM ents)
    AND CASE WHEN f.partnership THEN coalesce(o.is_legal_rep, false) ELSE coalesce({_CHAIR.format(p="o.position")}, false) END),
step4 AS (
  SELECT p.company_id, p.staff_id AS controller_id, coalesce(h.total, 0) AS ratio, 4 AS rule
  FROM people p LEFT JOIN holders h ON h.company_id = p.company_id AND h.holder_id = p.staff_id),
ctrl AS (
  SELECT company_id, controller_id, CAST(max(ratio) AS DECIMAL(26,6)) AS ratio, min(rule) AS rule FROM (
    SELECT * FROM step1 UNION ALL SELECT * FROM step2 UNION ALL SELECT * FROM step3 UNION ALL SELECT * FROM step4)
  GROUP BY company_id, controller_id),
hs AS (
  SELECT l.* FROM look l
  WHERE l.holder_id <> CAST(l.company_id AS VARCHAR) AND l.company_id IN (SELECT company_id FROM rest)
    AND NOT EXISTS (SELECT 1 FROM ctrl c WHERE c.company_id = l.company_id AND c.controller_id = l.holder_id)),
onp AS (
  SELECT DISTINCT r.company_id, unnest(r.nodes) AS node FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.company_id, p.holder_id ORDER BY p.weight DESC, p.level ASC,
           array_to_string(p.nodes, ','), array_to_string(list_transform(p.ratios, lambda r: CAST(r AS VARCHAR)), ',')) AS k
    FROM paths p JOIN ctrl c ON c.company_id = p.company_id AND c.controller_id = p.holder_id) r
  WHERE r.k <= 10),
ability AS (
  SELECT company_id, holder_id, total, bottleneck, CASE WHEN r5 THEN 5 ELSE 6 END AS rule, false AS is_controller
  FROM (SELECT h.*, (h.holder_kind = 'company' AND h.total >= 0.50 AND NOT h.is_end
                     AND EXISTS (SELECT 1 FROM onp WHERE onp.company_id = h.company_id AND onp.node = h.holder_id)) AS r5
        FROM hs h)
  WHERE r5 OR bottleneck >= 0.50)
"""

ACTUAL_CONTROLLERS_SQL = CONTROLLERS_CTE + "SELECT company_id, controller_id, ratio, rule FROM ctrl"

CONTROL_ABILITY_SQL = CONTROLLERS_CTE + "SELECT * FROM ability"

CONTROL_COUNTS_SQL = CONTROLLERS_CTE + """
, ents_all AS (
  SELECT CAST(company_id AS VARCHAR) AS entity_id FROM companies
  UNION SELECT person_id FROM persons WHERE person_id IS NOT NULL),
pc AS (SELECT CAST(company_id AS VARCHAR) AS entity_id, count(DISTINCT controller_id) AS n FROM ctrl GROUP BY 1),
rws AS (SELECT company_id, controller_id AS entity_id FROM ctrl UNION ALL SELECT company_id, holder_id FROM ability),
pe AS (SELECT entity_id, count(DISTINCT company_id) AS n FROM rws GROUP BY 1)
SELECT e.entity_id, coalesce(pc.n, 0) AS controller_count, coalesce(pe.n, 0) AS control_count
FROM ents_all e LEFT JOIN pc ON pc.entity_id = e.entity_id LEFT JOIN pe ON pe.entity_id = e.entity_id
"""

HOLDER_TAGS_SQL = LOOK_THROUGH_CTE + f"""
, listed AS (SELECT DISTINCT company_id FROM shareholders WHERE NOT deleted AND source IN (100, -100)),
names AS (
  SELECT CAST(company_id AS VARCHAR) AS holder_id, name FROM companies WHERE {_VALID_NAME.format(c="name")}
  UNION ALL
  SELECT person_id, min(name) FROM persons WHERE person_id IS NOT NULL GROUP BY person_id),
tagged AS (
  SELECT l.company_id, l.holder_id, l.direct, c.name AS company_name, n.name AS holder_name,
         coalesce(substr(c.credit_code, 1, 2) IN ('31', '91', '92', '93'), false)
           AND NOT coalesce(c.entity_property IN (15, 16), false) AS elig,
         c.company_id IN (SELECT company_id FROM listed) AS is_listed
  FROM look l JOIN companies c ON c.company_id = l.company_id LEFT JOIN names n ON n.holder_id = l.holder_id)
SELECT company_id, holder_id, direct, elig AND is_listed AND direct >= 0.05 AS is_major, elig AND direct >= 0.50 AS is_controlling
FROM tagged
WHERE ((elig AND is_listed AND direct >= 0.05) OR (elig AND direct >= 0.50))
  AND NOT coalesce(trim(holder_name) = trim(company_name), false) AND holder_id <> CAST(company_id AS VARCHAR)
"""

DIRECT_HOLDINGS_SQL = """
WITH links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id),
choice AS (
  SELECT company_id, coalesce(display_mode IN (2, 3) AND latest_source = 4, false) AS use_filings
  FROM companies WHERE display_mode IS NOT NULL OR latest_source IS NOT NULL),
lf AS (SELECT * FROM listed_filings WHERE NOT deleted AND company_id IN (SELECT company_id FROM choice WHERE use_filings)),
latest AS (SELECT company_id, max(announced) AS m FROM lf GROUP BY company_id),
rows AS (
  SELECT lf.company_id, lf.holder_name_id, lf.holder_name,
         CASE lf.holder_is_org WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 3 END AS holder_kind,
         TRY_CAST(trunc(abs(coalesce(lf.percent * 0.01, 0)), 12) AS DECIMAL(13,12)) AS ratio,
         TRY_CAST(trunc(abs(coalesce(lf.shares_held, 0)), 12) AS DECIMAL(38,12)) AS amount,
         -100 AS source,
         CASE lf.share_type WHEN '1' THEN '普通股' WHEN '2' THEN 'H股' WHEN '3' THEN '普通股A' WHEN '4' THEN '普通股B'
              ELSE '其他' END AS share_class
  FROM lf JOIN latest ON latest.company_id = lf.company_id WHERE lf.announced = latest.m
  UNION ALL
  SELECT s.company_id, s.holder_name_id, s.holder_name, s.holder_kind,
         TRY_CAST(trunc(abs(coalesce(s.ratio, 0)), 12) AS DECIMAL(13,12)),
         TRY_CAST(trunc(abs(coalesce(TRY_CAST(s.subscribed_capital AS DECIMAL(38,12)), 0)), 12) AS DECIMAL(38,12)),
         s.source, s.share_class
  FROM shareholders s
  WHERE s.ref_year = 2024 AND NOT s.deleted AND s.company_id IN (SELECT company_id FROM choice WHERE NOT use_filings))
SELECT r.company_id,
       CASE WHEN r.holder_kind = 1 THEN coalesce(l.person_id, CAST(r.holder_name_id AS VARCHAR))
            ELSE CAST(r.holder_name_id AS VARCHAR) END AS holder_id,
       r.holder_name, r.holder_kind, r.ratio, r.amount, r.source, r.share_class
FROM rows r LEFT JOIN links l ON r.holder_kind = 1 AND l.company_id = r.company_id AND l.name_id = r.holder_name_id
"""

CONTROL_BOTTLENECK_SQL = OWNERSHIP_PATHS_CTE + """
SELECT company_id, holder_id, CAST(trunc(max(list_min(ratios)), 6) AS DECIMAL(26,6)) AS bottleneck
FROM paths GROUP BY company_id, holder_id
"""

COMPANY_FLAGS_SQL = f"""
WITH tags AS (
  SELECT company_id,
         bool_or(listing = 'profile_tag' AND tag_id IN ({_CLOSED})) AS closed,
         bool_or(listing = 'stop_list') AS stop
  FROM company_tags WHERE NOT deleted GROUP BY company_id),
listed AS (SELECT DISTINCT company_id FROM shareholders WHERE NOT deleted AND source IN (100, -100))
SELECT c.company_id, coalesce(t.closed, false) AS is_closed, coalesce(t.stop, false) AS is_stop_listed,
       l.company_id IS NOT NULL AS is_listed, coalesce(c.entity_property IN (15, 16), false) AS is_partnership
FROM companies c LEFT JOIN tags t USING (company_id) LEFT JOIN listed l USING (company_id)
"""

RESOLVE_PERSON_IDS_SQL = """
WITH links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id)
SELECT s.record_id, s.company_id, s.holder_name_id,
       coalesce(l.person_id, CAST(s.holder_name_id AS VARCHAR)) AS person_id, l.person_id IS NOT NULL AS resolved
FROM shareholders s LEFT JOIN links l ON l.company_id = s.company_id AND l.name_id = s.holder_name_id
WHERE s.holder_kind = 1 AND s.holder_name_id IS NOT NULL
"""

TOP_HOLDERS_SQL = """
WITH live AS (
  SELECT * FROM shareholders WHERE ref_year = 2024 AND NOT deleted AND NOT is_history AND ratio IS NOT NULL)
SELECT record_id, company_id, holder_name_id, ratio FROM live
WHERE ratio = (SELECT max(ratio) FROM live l2 WHERE l2.company_id = live.company_id)
"""

LATEST_FILING_SQL = """
WITH live AS (SELECT * FROM listed_filings WHERE NOT deleted)
SELECT filing_id, company_id, announced, holder_name_id, percent FROM live
WHERE announced = (SELECT max(announced) FROM live l2 WHERE l2.company_id = live.company_id)
"""

GROUP_ROOTS_SQL = f"""
SELECT company_id FROM companies
WHERE {_VALID_NAME.format(c="name")} AND credit_code IS NOT NULL
  AND company_id NOT IN (
    SELECT company_id FROM shareholders
    WHERE ref_year = 2024 AND NOT deleted AND NOT is_history AND holder_name_id IS NOT NULL)
"""

EXACT_DISTINCT_SQL = """
SELECT holder_name_id AS holder_id, count(DISTINCT company_id) AS companies
FROM shareholders
WHERE holder_kind = 2 AND ref_year = 2024 AND NOT deleted AND holder_name_id IS NOT NULL
GROUP BY holder_name_id
"""

RELATION_EDGES_SQL = CONTROLLERS_CTE + f"""
, legal AS (
  SELECT staff_id AS source_id, company_id, CASE WHEN is_history THEN 'HIS_LEGAL' ELSE 'LEGAL' END AS relation,
         coalesce(position, '') AS attribute
  FROM officers WHERE NOT deleted AND is_legal_rep AND staff_kind IN (1, 2)),
inv AS (
  SELECT CASE WHEN s.holder_kind = 2 THEN CAST(s.holder_name_id AS VARCHAR) ELSE l.person_id END AS source_id, s.company_id,
         CASE WHEN s.is_history THEN 'HIS_INVEST' ELSE 'INVEST' END AS relation,
         coalesce(CAST(s.ratio AS VARCHAR), '') AS attribute
  FROM shareholders s
  LEFT JOIN links l ON s.holder_kind = 1 AND l.company_id = s.company_id AND l.name_id = s.holder_name_id
  WHERE s.ref_year = 2024 AND NOT s.deleted AND s.holder_kind IN (1, 2)),
alle AS (
  SELECT * FROM legal UNION ALL SELECT * FROM inv
  UNION ALL SELECT CAST(head_company_id AS VARCHAR), company_id, 'BRANCH', '' FROM companies WHERE head_company_id IS NOT NULL
  UNION ALL SELECT controller_id, company_id, 'AC', '' FROM ctrl)
SELECT DISTINCT source_id, company_id AS target_id, relation, attribute FROM alle
WHERE {_IS_ENTITY.format(c="source_id")}
  AND company_id IN (SELECT company_id FROM companies WHERE {_VALID_NAME.format(c="name")})
"""

RESOLVE_ENTITIES_SQL = """
WITH links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id),
ids AS (
  SELECT DISTINCT CASE WHEN s.holder_kind = 2 THEN CAST(s.holder_name_id AS VARCHAR)
                       WHEN s.holder_kind = 1 THEN l.person_id END AS holder_id
  FROM shareholders s
  LEFT JOIN links l ON s.holder_kind = 1 AND l.company_id = s.company_id AND l.name_id = s.holder_name_id
  WHERE s.ref_year = 2024 AND NOT s.deleted AND NOT s.is_history)
SELECT i.holder_id, CASE WHEN length(i.holder_id) = 17 THEN 'person' ELSE 'company' END AS kind,
       coalesce(p.name, c.name) AS name, coalesce(p.name_id, c.company_id) AS name_id,
       coalesce(p.home_company_id, c.company_id) AS home_company_id
FROM ids i
LEFT JOIN persons p ON length(i.holder_id) = 17 AND p.person_id = i.holder_id
LEFT JOIN companies c ON length(i.holder_id) <> 17 AND CAST(c.company_id AS VARCHAR) = i.holder_id
WHERE i.holder_id IS NOT NULL
"""

PRUNE_DANGLING_EDGES_SQL = """
WITH links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id),
e AS (
  SELECT DISTINCT CASE WHEN s.holder_kind = 2 THEN CAST(s.holder_name_id AS VARCHAR)
                       WHEN s.holder_kind = 1 THEN l.person_id END AS from_id, s.company_id AS to_id
  FROM shareholders s
  LEFT JOIN links l ON s.holder_kind = 1 AND l.company_id = s.company_id AND l.name_id = s.holder_name_id
  WHERE s.ref_year = 2024 AND NOT s.deleted AND NOT s.is_history)
SELECT from_id, to_id FROM e
WHERE from_id IN (SELECT CAST(company_id AS VARCHAR) FROM companies UNION SELECT person_id FROM persons)
  AND to_id IN (SELECT company_id FROM companies)
"""

EXPORT_OWNERSHIP_GRAPH_SQL = f"""
WITH links AS (
  SELECT company_id, name_id, min(person_id) AS person_id
  FROM person_links WHERE NOT deleted AND person_id IS NOT NULL GROUP BY company_id, name_id),
reg0 AS (
  SELECT s.*, CASE WHEN s.holder_kind = 2 THEN CAST(s.holder_name_id AS VARCHAR) ELSE l.person_id END AS holder_id
  FROM shareholders s
  LEFT JOIN links l ON s.holder_kind = 1 AND l.company_id = s.company_id AND l.name_id = s.holder_name_id
  WHERE s.ref_year = 2024 AND NOT s.deleted AND NOT s.is_history AND s.holder_kind IN (1, 2)),
reg AS (SELECT * FROM reg0 WHERE holder_id IS NOT NULL AND {_IS_ENTITY.format(c="holder_id")}),
seen AS (
  SELECT CAST(company_id AS VARCHAR) AS id, 'company' AS kind, company_name AS seen_name FROM reg
  UNION ALL
  SELECT holder_id, CASE WHEN holder_kind = 1 THEN 'person' ELSE 'company' END, holder_name FROM reg),
ids AS (SELECT id, kind, min(seen_name) AS seen_name FROM seen GROUP BY id, kind),
cur AS (SELECT CAST(company_id AS VARCHAR) AS id, name AS cur_name FROM companies UNION ALL SELECT person_id, name FROM persons),
closed AS (
  SELECT DISTINCT CAST(company_id AS VARCHAR) AS id FROM company_tags
  WHERE NOT deleted AND listing = 'profile_tag' AND tag_id IN ({_CLOSED}))
SELECT 'node' AS element, i.id AS from_id, CAST(NULL AS VARCHAR) AS to_id, i.kind,
       regexp_replace(coalesce(c.cur_name, i.seen_name), '["'',\\s]', '', 'g') AS name,
       CASE WHEN i.kind = 'company' THEN i.id NOT IN (SELECT id FROM closed) END AS alive,
       CAST(NULL AS DECIMAL(26,6)) AS ratio
FROM ids i LEFT JOIN cur c ON c.id = i.id
UNION ALL
SELECT 'edge', holder_id, CAST(company_id AS VARCHAR), NULL, NULL, NULL, CAST(trunc(ratio, 6) AS DECIMAL(26,6)) FROM reg
"""

REVOKE_UNLISTED_SQL = HOLDER_TAGS_SQL.replace(
    "\nSELECT company_id, holder_id, direct, elig AND is_listed AND direct >= 0.05 AS is_major",
    "\n, holder_tag_rows AS (\nSELECT company_id, holder_id, direct, elig AND is_listed AND direct >= 0.05 AS is_major",
    1,
) + """)
SELECT company_id, holder_id,
       is_major AND company_id IN (SELECT company_id FROM listed_filings WHERE NOT deleted) AS is_major, is_controlling
FROM holder_tag_rows
WHERE (is_major AND company_id IN (SELECT company_id FROM listed_filings WHERE NOT deleted)) OR is_controlling
"""

WRITE_SHARDED_SQL = LOOK_THROUGH_CTE + """
SELECT company_id, holder_id, CAST(((company_id % 100) + 100) % 100 AS INTEGER) AS shard, total FROM look
"""

EXPORT_RELATION_GRAPH_SQL = RELATION_EDGES_SQL.replace(
    "\nSELECT DISTINCT source_id, company_id AS target_id, relation, attribute FROM alle",
    "\n, rel AS (\nSELECT DISTINCT source_id, company_id AS target_id, relation, attribute FROM alle",
    1,
) + """)
, cnodes AS (
  SELECT 'company' AS element, CAST(company_id AS VARCHAR) AS id, CAST(NULL AS VARCHAR) AS to_id,
         CAST(NULL AS VARCHAR) AS relation, regexp_replace(name, '["'',\\s]', '', 'g') AS name,
         CASE WHEN coalesce(contains(reg_status, '注销') AND NOT contains(reg_status, '未注销'), false) THEN 1
              WHEN coalesce(contains(reg_status, '吊销'), false) THEN 2 ELSE 0 END AS status_code,
         CAST(NULL AS VARCHAR) AS attribute
  FROM companies),
pnodes AS (
  SELECT 'person' AS element, person_id AS id, CAST(NULL AS VARCHAR) AS to_id, CAST(NULL AS VARCHAR) AS relation,
         regexp_replace(name, '["'',\\s]', '', 'g') AS name, CAST(NULL AS INTEGER) AS status_code,
         CAST(NULL AS VARCHAR) AS attribute
  FROM persons WHERE person_id IS NOT NULL),
serve AS (
  SELECT staff_id AS source_id, company_id AS target_id, CASE WHEN is_history THEN 'HIS_SERVE' ELSE 'SERVE' END AS relation,
         coalesce(position, '') AS attribute
  FROM officers WHERE NOT deleted AND staff_kind = 2 AND staff_id IS NOT NULL),
graph_edges AS (SELECT * FROM rel UNION ALL SELECT * FROM serve),
enodes AS (
  SELECT 'edge', e.source_id, CAST(e.target_id AS VARCHAR), e.relation, NULL, CAST(NULL AS INTEGER),
         regexp_replace(replace(e.attribute, ',', '，'), '["''\\s]', '', 'g')
  FROM graph_edges e
  WHERE e.source_id IN (SELECT id FROM cnodes UNION SELECT id FROM pnodes)
    AND CAST(e.target_id AS VARCHAR) IN (SELECT id FROM cnodes))
SELECT DISTINCT * FROM (SELECT * FROM cnodes UNION ALL SELECT * FROM pnodes UNION ALL SELECT * FROM enodes)
"""

BENEFICIARY_COUNTS_SQL = LOOK_THROUGH_CTE + """
, ben AS (SELECT * FROM look WHERE holder_kind = 'person' AND is_end AND total >= 0.25),
ents AS (SELECT CAST(company_id AS VARCHAR) AS entity_id FROM companies UNION SELECT person_id FROM persons),
pc AS (SELECT CAST(company_id AS VARCHAR) AS entity_id, count(DISTINCT holder_id) AS n FROM ben GROUP BY 1),
pp AS (SELECT holder_id AS entity_id, count(DISTINCT company_id) AS n FROM ben GROUP BY 1)
SELECT e.entity_id, coalesce(pc.n, 0) AS beneficiaries, coalesce(pp.n, 0) AS companies
FROM ents e LEFT JOIN pc ON pc.entity_id = e.entity_id LEFT JOIN pp ON pp.entity_id = e.entity_id
"""

CIRCULAR_HOLDINGS_SQL = """
WITH RECURSIVE stakes AS (
  SELECT holder_name_id AS parent, company_id AS child, abs(ratio) AS ratio FROM shareholders
  WHERE ref_year = 2024 AND NOT deleted AND NOT is_history AND holder_kind = 2 AND holder_name_id IS NOT NULL
    AND abs(ratio) > 0 AND abs(ratio) < 10),
reach(a, b) AS (
  SELECT parent, child FROM stakes
  UNION
  SELECT r.a, s.child FROM reach r JOIN stakes s ON r.b = s.parent),
members AS (
  SELECT x.a AS company_id, min(x.b) AS ring_id, count(*) AS ring_size
  FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT m.company_id, m.ring_id, m.ring_size, CAST(sum(s.ratio) AS DECIMAL(38,12)) AS held_inside
FROM members m JOIN stakes s ON s.child = m.company_id JOIN members h ON h.company_id = s.parent AND h.ring_id = m.ring_id
GROUP BY ALL
"""
