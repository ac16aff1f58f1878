"""DuckDB SQL for the reporting hierarchy queries, using the default settings."""

from fieldtally.plans.extracts_sql import ACTIVE_ROSTER, ACTIVE_TERRITORIES

RESOLVE_PARENTS = f"""
SELECT node_code, coalesce(sheet.parent_code, crm.parent_territory) AS parent_code, parent_name, hq,
       sheet.employee_code, crm.full_name AS holder_name
FROM (SELECT node_code FROM org_nodes UNION SELECT territory FROM roster)
LEFT JOIN (SELECT DISTINCT ON (node_code) * FROM org_nodes ORDER BY row_id DESC) sheet
    USING (node_code)
LEFT JOIN (SELECT DISTINCT ON (territory) * FROM ({ACTIVE_TERRITORIES}) ORDER BY roster_id DESC) crm
    ON crm.territory = node_code
WHERE node_code IS NOT NULL
"""

TEAM_HIERARCHY = f"""
WITH nodes AS ({RESOLVE_PARENTS}),
reps AS (
    SELECT DISTINCT ON (employee_code) * FROM ({ACTIVE_ROSTER})
    WHERE designation = 'TBM' AND employee_code IS NOT NULL ORDER BY roster_id DESC)
SELECT r.employee_code, division, full_name, territory,
       t.parent_code AS area_code, t.parent_name AS area_name,
       a.parent_code AS zone_code, coalesce(a.parent_name, z.holder_name) AS zone_name,
       z.hq AS zone_hq,
       z.parent_code AS national_code, coalesce(z.parent_name, n.holder_name) AS national_name
FROM reps r
LEFT JOIN nodes t ON t.node_code = r.territory
LEFT JOIN nodes a ON a.node_code = t.parent_code
LEFT JOIN nodes z ON z.node_code = a.parent_code
LEFT JOIN nodes n ON n.node_code = z.parent_code
WHERE division IS DISTINCT FROM 'NP'
"""

HIERARCHY_CONFLICTS = """
WITH links AS (
    SELECT DISTINCT node_code, parent_code FROM org_nodes
    WHERE node_code IS NOT NULL AND parent_code IS NOT NULL)
SELECT node_code, 'several_parents' AS issue FROM links GROUP BY node_code HAVING count(*) > 1
UNION
SELECT node_code, 'unknown_parent' FROM links l
WHERE NOT EXISTS (SELECT 1 FROM org_nodes o WHERE o.node_code = l.parent_code)
  AND NOT EXISTS (SELECT 1 FROM roster WHERE territory = l.parent_code)
UNION
SELECT territory, 'parent_differs' FROM roster
WHERE parent_territory IS NOT NULL AND territory IN (SELECT node_code FROM links)
  AND NOT EXISTS (
      SELECT 1 FROM links WHERE node_code = territory AND parent_code = parent_territory)
UNION
SELECT territory, 'not_in_sheets' FROM roster
WHERE active AND territory IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM org_nodes WHERE node_code = territory)
"""

_HIERARCHY_CTE = f"""
WITH RECURSIVE nodes AS ({RESOLVE_PARENTS}),
walks AS (
    SELECT node_code, node_code AS reached, 0 AS steps, [node_code] AS path FROM nodes
    UNION ALL
    SELECT w.node_code, n.parent_code, steps + 1, path || [n.parent_code]
    FROM walks w JOIN nodes n ON n.node_code = w.reached
    WHERE n.parent_code IS NOT NULL AND NOT list_contains(path, n.parent_code))
"""

ORG_ANCESTORS = f"""
{_HIERARCHY_CTE}
SELECT node_code, reached AS ancestor_code, steps AS distance FROM walks WHERE steps > 0
"""

ORG_ROOTS = f"""
{_HIERARCHY_CTE}
SELECT w.node_code,
       CASE WHEN n.node_code IS NULL THEN 'dangling'
            WHEN n.parent_code IS NULL THEN 'rooted'
            WHEN n.parent_code = w.node_code THEN 'in_loop'
            ELSE 'below_loop' END AS outcome,
       if(n.parent_code IS NULL, reached, list_min(path[list_position(path, n.parent_code):]))
           AS root_code,
       if(n.parent_code IS NULL, steps, NULL) AS depth
FROM (SELECT DISTINCT ON (node_code) * FROM walks ORDER BY steps DESC) w
LEFT JOIN nodes n ON n.node_code = w.reached
"""

ORG_SUBTREE_EFFORT = f"""
{_HIERARCHY_CTE}
SELECT reached AS node_code, count(DISTINCT w.node_code) AS team_nodes,
       coalesce(sum(doctor_calls) FILTER (steps = 0), 0)::BIGINT AS own_calls,
       count(report_id) AS team_reports, coalesce(sum(doctor_calls), 0)::BIGINT AS team_calls
FROM walks w
LEFT JOIN daily_work ON territory = w.node_code AND status IS DISTINCT FROM 'Saved'
WHERE reached IN (SELECT node_code FROM nodes)
GROUP BY reached
"""
