"""DuckDB SQL for the holiday and leave queries, using the default settings."""

from fieldtally.plans.extracts_sql import HOLIDAY_EXTRACT, IN_MONTH, LEAVE_EXTRACT

IS_GRANTED = "status IN ('Approved', 'HR Applied', 'Manager Applied')"

HOLIDAY_CALENDAR = f"""
SELECT division, state_name, list_sort(list(DISTINCT holiday_date)) AS holidays
FROM ({HOLIDAY_EXTRACT})
WHERE division IS NOT NULL AND state_name IS NOT NULL AND holiday_date IS NOT NULL
GROUP BY division, state_name
"""

# Whether d.day is a working day in d.division and d.state_name.
IS_WORKING_DAY = f"""
dayname(d.day) <> 'Sunday' AND NOT EXISTS (
    SELECT 1 FROM ({HOLIDAY_EXTRACT}) h
    WHERE h.division = d.division AND h.state_name = d.state_name AND h.holiday_date = d.day)
"""

_ELIGIBLE_BY_STATE = f"""
SELECT request_id, employee_code, division, state_name, leave_type, from_date, to_date
FROM ({LEAVE_EXTRACT})
WHERE {IS_GRANTED}
  AND coalesce(leave_type NOT IN ('Comp Off', 'Leave Without Pay', 'Unauthorized absence'), true)
"""

_ELIGIBLE = f"""
SELECT request_id, employee_code, division, min(state_name) AS state_name, leave_type, from_date,
       to_date
FROM ({_ELIGIBLE_BY_STATE})
GROUP BY ALL
"""

_WORKING_DATES = f"""
SELECT * FROM (
    SELECT *, from_date + unnest(range(to_date - from_date + 1))::INT AS day FROM ({_ELIGIBLE})) d
WHERE {IS_WORKING_DAY}
"""

LEAVE_DAYS = f"""
SELECT r.*, coalesce(counted, 0) AS days
FROM ({_ELIGIBLE}) r
LEFT JOIN (
    SELECT request_id, count(*) AS counted FROM ({_WORKING_DATES}) WHERE day {IN_MONTH} GROUP BY ALL
) USING (request_id)
"""

LEAVE_DAYS_COMPAT = f"""
WITH requests AS ({_ELIGIBLE_BY_STATE}),
counted AS (
    SELECT request_id, state_name, count(*) AS days
    FROM (SELECT *, from_date + unnest(range(abs(to_date - from_date) + 1))::INT AS day
          FROM requests
          WHERE NOT (month(from_date) < 11 AND month(to_date) < 11)
            AND NOT (month(from_date) > 11 AND month(to_date) > 11)) d
    WHERE (day {IN_MONTH} OR year(day) NOT BETWEEN 2018 AND 2025) AND {IS_WORKING_DAY}
    GROUP BY ALL)
SELECT r.request_id, r.state_name, employee_code, leave_type, coalesce(c.days, 0) AS days
FROM requests r
LEFT JOIN counted c
  ON c.request_id = r.request_id AND c.state_name IS NOT DISTINCT FROM r.state_name
"""

_ATTRIBUTABLE = "employee_code IS NOT NULL AND leave_type IS NOT NULL"

LEAVE_TOTALS = f"""
SELECT employee_code, sum(days)::BIGINT AS leaves
FROM ({LEAVE_DAYS})
WHERE {_ATTRIBUTABLE}
GROUP BY employee_code
"""

LEAVE_RULE_DIFFERENCES = f"""
SELECT employee_code, leaves, sum(days)::BIGINT AS legacy_leaves
FROM ({LEAVE_TOTALS}) JOIN ({LEAVE_DAYS_COMPAT}) USING (employee_code)
WHERE {_ATTRIBUTABLE}
GROUP BY employee_code, leaves
HAVING sum(days) <> leaves
"""

LEAVE_SUMMARY = f"""
WITH requests AS (SELECT * FROM ({LEAVE_DAYS}) WHERE {_ATTRIBUTABLE}),
spread AS (
    SELECT *, unnest((SELECT list(DISTINCT leave_type) FROM requests)) AS shown FROM requests)
SELECT employee_code, shown AS leave_type,
       sum(if(spread.leave_type = shown, days, 0))::BIGINT AS days,
       sum(days)::BIGINT AS leaves
FROM spread
GROUP BY employee_code, shown
"""

LEAVE_BY_MONTH = f"""
SELECT employee_code, date_trunc('month', day)::DATE AS month_start, count(*) AS days,
       count(DISTINCT day) AS distinct_days
FROM ({_WORKING_DATES})
WHERE {_ATTRIBUTABLE} AND year(day) = 2025
GROUP BY ALL
"""
