"""DuckDB reference queries for the models' inputs and ground-truth outcomes."""

FORECAST_OUTCOMES = """
SELECT employee_code,
       coalesce(sum(doctor_calls) FILTER (month = '2025-11' AND day(work_date) <= 15), 0) AS so_far,
       coalesce(sum(doctor_calls) FILTER (month = '2025-11'), 0) AS actual_calls,
       coalesce(sum(doctor_calls) FILTER (month = '2025-10'), 0) AS last_month_calls
FROM (SELECT *, strftime(work_date, '%Y-%m') AS month FROM daily_work)
WHERE employee_code IS NOT NULL AND status IS DISTINCT FROM 'Saved'
GROUP BY employee_code
HAVING bool_or(month = '2025-11' AND day(work_date) <= 15)
"""

WORK_HABITS = """
SELECT employee_code, count(*) FILTER (activity1 = 'Field Work') / count(*) AS field_share,
       coalesce(sum(doctor_calls), 0) / count(*) AS calls_per_report,
       avg(filed_date - work_date) AS mean_delay
FROM daily_work
WHERE status = 'Submitted' AND employee_code IS NOT NULL AND filed_date - work_date IS NOT NULL
GROUP BY employee_code
"""

# Query template: format with the first day of the month.
MISS_OUTCOMES = """
WITH listed AS (
    SELECT employee_code, account_id, max(tier) AS due FROM assignments
    WHERE customer_type = 'Doctor' AND tier BETWEEN 1 AND 4
      AND employee_code IS NOT NULL AND account_id IS NOT NULL
      AND last_day(DATE '{0}') BETWEEN effective_on AND coalesce(deactivated_on, DATE '9999-12-31')
    GROUP BY ALL),
calls AS (
    SELECT * FROM visits
    WHERE status = 'Submitted' AND brand IS NOT NULL
      AND date_trunc('month', work_date) = DATE '{0}')
SELECT employee_code, account_id, due AS tier,
       count(DISTINCT work_date) FILTER (day(work_date) <= 15) AS days_so_far,
       count(DISTINCT work_date) < due AS missed
FROM listed LEFT JOIN calls USING (employee_code, account_id)
GROUP BY employee_code, account_id, due
"""
