"""DuckDB SQL for the manager sheet and joint-work log queries."""


def normalize_text_sql(expr: str) -> str:
    """Build SQL that trims surrounding whitespace and lowercases a string expression."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"lower(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def mean(column: str) -> str:
    """Build SQL for a column's mean, rounded half-even to two decimals and aliased to its name."""
    return f"round_even(round(avg({column}) * 100, 6), 0) / 100 AS {column}"


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    is_number = f"regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr})"
    return f"if({is_number}, {cast_expr}, NULL) AS {column}"


TYPED_SHEET = f"""
SELECT row_id, abm_name, month_start AS month_cell, {_parse_number_sql("call_days")},
       {_parse_number_sql("actual_dr_calls")}, {_parse_number_sql("doctor_call_avg")}, {_parse_number_sql("tier2_freq_pct")},
       {_parse_number_sql("total_cov_pct")}
FROM manager_sheet
WHERE {normalize_text_sql("abm_name")} <> ''
"""

CLEAN_MANAGER_SHEET = f"""
SELECT row_id, {normalize_text_sql("abm_name")} AS manager,
       date_trunc('month', CASE
           WHEN month_cell ~ '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_cast(month_cell AS DATE)
           WHEN month_cell ~ '[0-9]{{5}}' THEN DATE '1899-12-30' + try_cast(month_cell AS INT)
       END)::DATE AS month_start,
       strftime(month_start, '%b''%y') AS month_label,
       call_days, actual_dr_calls, doctor_call_avg, tier2_freq_pct, total_cov_pct
FROM ({TYPED_SHEET})
"""

_LISTED_REPS = f"""
SELECT DISTINCT {normalize_text_sql("tbm_name")} AS rep_name FROM rep_names WHERE rep_name <> ''
"""

_JOINT_WORK_DAYS = f"""
SELECT manager, day, rep_name
FROM (
    SELECT {normalize_text_sql("user_full_name")} AS manager,
           try_strptime(log_date, '%d-%m-%y')::DATE AS day,
           unnest(string_split(coalesce(work_with, ''), ',')) AS item
    FROM joint_work
    WHERE log_date ~ '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}')
LEFT JOIN ({_LISTED_REPS}) ON rep_name = {normalize_text_sql("item")}
WHERE manager <> '' AND day IS NOT NULL
"""

JOINT_WORK_COUNTS = f"""
SELECT manager, date_trunc('month', day)::DATE AS month_start,
       count(DISTINCT rep_name) AS reps_worked
FROM ({_JOINT_WORK_DAYS})
GROUP BY ALL
"""

JOINT_WORK_COMPANIONS = f"""
SELECT manager, rep_name, count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
FROM ({_JOINT_WORK_DAYS})
WHERE rep_name IS NOT NULL
GROUP BY ALL
"""

MANAGER_JOINT_WORK = f"""
SELECT s.*, coalesce(c.reps_worked, 0) AS reps_worked
FROM ({CLEAN_MANAGER_SHEET}) s LEFT JOIN ({JOINT_WORK_COUNTS}) c USING (manager, month_start)
"""


def _build_cards_sql(source_sql: str, keys: str) -> str:
    return f"""
SELECT *, if(days = 0 AND calls = 0, NULL, (days + calls) / 2) AS call_average,
       round_even(calls / nullif(days, 0) * 100, 0) / 100 AS calls_per_day
FROM (
    SELECT {keys}, trunc(coalesce(fsum(call_days), 0))::BIGINT AS days,
           trunc(coalesce(fsum(actual_dr_calls), 0))::BIGINT AS calls,
           sum(reps_worked)::BIGINT AS reps_worked, sum(reps_worked)::BIGINT AS hqs_visited,
           {mean("total_cov_pct")}, {mean("tier2_freq_pct")}
    FROM ({source_sql})
    GROUP BY {keys})
"""


MANAGER_CARDS = _build_cards_sql(MANAGER_JOINT_WORK, "manager")

CARD_CELLS = f"""
SELECT manager, unnest([1, 2, 3, 4, 5, 8, 9, 10]) AS row_no,
       unnest([1, 3, 3, 3, 3, 3, 3, 3]) AS column_no,
       unnest(['Title', 'No. of Days', 'No. of Calls', 'No. of TBMs Worked', 'No. of HQs Visited',
               '%Total Coverage', '2 PC %Coverage', 'Call Average']) AS metric,
       unnest(['ABM: ' || manager]) AS title,
       unnest([NULL, days, calls, reps_worked, hqs_visited, total_cov_pct, tier2_freq_pct,
               call_average]) AS value
FROM ({MANAGER_CARDS})
"""

_ROWS_TO_DATE = f"""
SELECT * FROM ({MANAGER_JOINT_WORK}), range(1, 12) months(number)
WHERE month_start IS NULL OR month_start <= make_date(2025, number, 1)
"""

CARD_MONTHS = f"""
WITH cards AS ({_build_cards_sql(_ROWS_TO_DATE, "manager, number")})
SELECT manager, unnest([2, 3, 4, 5, 8, 9, 10]) AS row_no, (14 - number)::INTEGER AS column_no,
       make_date(2025, number, 1) AS month_start,
       unnest(['No. of Days', 'No. of Calls', 'No. of TBMs Worked', 'No. of HQs Visited',
               '%Total Coverage', '2 PC %Coverage', 'Call Average']) AS metric,
       NULL::VARCHAR AS title,
       unnest([days, calls, reps_worked, hqs_visited, total_cov_pct, tier2_freq_pct,
               call_average]) AS value
FROM cards
UNION ALL
SELECT DISTINCT manager, 1, 1, NULL, 'Title', 'ABM: ' || manager, NULL FROM cards
"""

JOINT_WORK_VERIFICATION = f"""
WITH codes AS (
    SELECT {normalize_text_sql("full_name")} AS name, min(employee_code) AS code
    FROM roster GROUP BY ALL HAVING count(DISTINCT employee_code) = 1
),
field AS (
    FROM daily_work
    WHERE status IS DISTINCT FROM 'Saved' AND 'Field Work' IN (activity1, activity2)
),
days AS (
    SELECT DISTINCT manager, rep_name, day, m.code AS manager_code, r.code AS rep_code
    FROM ({_JOINT_WORK_DAYS}) LEFT JOIN codes m ON m.name = manager LEFT JOIN codes r ON r.name = rep_name
    WHERE rep_name IS NOT NULL
),
evidence AS (
    SELECT *,
           EXISTS (FROM field WHERE employee_code = manager_code AND work_date = day) AS boss_out,
           EXISTS (FROM field WHERE employee_code = rep_code AND work_date = day) AS rep_out,
           (SELECT count(DISTINCT account_id)
            FROM visits a JOIN visits b USING (work_date, account_id, status)
            WHERE status = 'Submitted' AND work_date = day
              AND a.employee_code = manager_code AND b.employee_code = rep_code) AS shared_accounts
    FROM days
)
SELECT manager, rep_name, day AS work_date, manager_code, rep_code, shared_accounts,
       CASE WHEN manager_code IS NULL OR rep_code IS NULL THEN 'unidentified'
            WHEN NOT EXISTS (FROM daily_work d WHERE d.work_date = day) THEN 'no_records'
            WHEN NOT boss_out AND NOT rep_out THEN 'neither_in_field'
            WHEN NOT boss_out THEN 'manager_not_in_field'
            WHEN NOT rep_out THEN 'rep_not_in_field'
            WHEN shared_accounts > 0 THEN 'same_accounts'
            ELSE 'separate_accounts' END AS verdict
FROM evidence
"""
