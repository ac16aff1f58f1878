"""DuckDB SQL for the zone and national manager queries, using the default settings."""

from fieldtally.plans.coverage_sql import ratio_sql
from fieldtally.plans.extracts_sql import ACTIVE_ROSTER
from fieldtally.plans.organization_sql import RESOLVE_PARENTS, TEAM_HIERARCHY
from fieldtally.plans.scorecards_sql import MANAGER_SCORECARD, REP_SCORECARD

_MEMBERS = f"""
SELECT zone_code, national_code, s.*
FROM ({TEAM_HIERARCHY})
JOIN (SELECT DISTINCT ON (employee_code) * FROM ({REP_SCORECARD})) s USING (employee_code)
"""

TEAM_MANAGERS = f"""
SELECT DISTINCT * FROM (
    SELECT division, unnest(['ZBM', 'NSM']) AS designation,
           unnest([zone_code, national_code]) AS node_code,
           unnest([zone_name, national_name]) AS manager_name
    FROM ({TEAM_HIERARCHY}))
"""

TEAM_ROLLUPS = f"""
SELECT level AS designation, node_code, count(*) AS reps,
       {ratio_sql("sum(visited)", "sum(assigned)", 100)} AS coverage_pct,
       {ratio_sql("sum(actual_calls)", "sum(call_days)")} AS call_average,
       {ratio_sql("sum(tier2_met)", "sum(tier2_assigned)", 100)} AS tier2_met_pct,
       {ratio_sql("sum(tier2_seen)", "sum(tier2_assigned)", 100)} AS tier2_seen_pct
FROM (SELECT *, unnest(['ZBM', 'NSM']) AS level, unnest([zone_code, national_code]) AS node_code
      FROM ({_MEMBERS}))
WHERE node_code IS NOT NULL
GROUP BY level, node_code
"""

LEADER_EFFORT = f"""
WITH managers AS (
    SELECT * FROM (
        SELECT DISTINCT ON (employee_code) * FROM ({MANAGER_SCORECARD})
        WHERE designation = 'ZBM' AND employee_code IS NOT NULL ORDER BY roster_id DESC)
    WHERE division IN (SELECT division FROM ({ACTIVE_ROSTER}) WHERE designation = 'TBM'))
SELECT designation, employee_code AS code, 1::BIGINT AS zone_managers, call_days, actual_calls
FROM managers
UNION ALL
SELECT 'NSM', parent_code, count(*), sum(call_days), sum(actual_calls)::BIGINT
FROM managers JOIN ({RESOLVE_PARENTS}) ON node_code = territory
WHERE parent_code IS NOT NULL
GROUP BY parent_code
"""

LEADERSHIP_SUMMARY = f"""
SELECT m.*, n.employee_code, unnest([1, 2, 3, 4, 5, 6]) AS metric_order,
       unnest(['% Coverage For TBMs', 'Call Average Team For TBMs', '2 PC % Frequency For TBMs',
               '2 PC % Cov For TBMs', 'FW days', 'No of Calls Made']) AS metric,
       unnest([coverage_pct, call_average, tier2_met_pct, tier2_seen_pct, call_days, actual_calls])
           AS value
FROM ({TEAM_MANAGERS}) m
LEFT JOIN ({RESOLVE_PARENTS}) n ON n.node_code = m.node_code
LEFT JOIN ({TEAM_ROLLUPS}) r ON r.designation = m.designation AND r.node_code = m.node_code
LEFT JOIN ({LEADER_EFFORT}) e
  ON e.designation = m.designation
  AND e.code = if(m.designation = 'ZBM', n.employee_code, m.node_code)
"""

ZONE_REP_RANKING = f"""
SELECT employee_code, zone_code, coverage_pct, call_average,
       rank() OVER (PARTITION BY zone_code ORDER BY coverage_pct DESC, call_average DESC)
           AS zone_rank,
       count(*) OVER (PARTITION BY zone_code) AS zone_size
FROM ({_MEMBERS})
WHERE zone_code IS NOT NULL
"""
