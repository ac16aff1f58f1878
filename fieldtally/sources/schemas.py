"""Schema definitions for the CRM tables and landed files."""

TABLE_SCHEMAS = {
    "visits": """
        visit_id bigint, report_id bigint, company_code string, division string,
        employee_code string, work_date date, filed_date date, status string, call_days double,
        account_id bigint, tier int, specialty string, brand string
    """,
    "daily_work": """
        report_id bigint, company_code string, division string, territory string,
        employee_code string, full_name string, work_date date, filed_date date,
        modified_at timestamp, activity_selection string, plan_day string, day_duration double,
        activity1 string, activity2 string, doctors_planned bigint, doctor_calls bigint,
        status string
    """,
    "assignments": """
        assignment_id bigint, assignment_name string, company_code string, division string,
        territory string, employee_code string, account_id bigint, customer_type string,
        specialty string, brand string, tier int, effective_on date, deactivated_on date,
        status string, today_status string
    """,
    "tour_plan": """
        plan_id bigint, company_code string, employee_code string, designation string,
        plan_date date, status string, planned_calls bigint, account_id bigint,
        customer_type string
    """,
    "leave_requests": """
        request_id bigint, company_code string, division string, division_name string,
        employee_code string, full_name string, active boolean, joined_on date, balance_year int,
        applied_on date, leave_type string, from_date date, to_date date, status string,
        stated_days double
    """,
    "roster": """
        roster_id bigint, territory string, parent_territory string, company_code string,
        employee_code string, full_name string, designation string, job_title string,
        expense_designation string, headquarter string, division string, division_name string,
        joined_on date, active boolean, last_submitted_on date,
        states array<struct<state_name: string, city: string, other_states: string>>
    """,
    "org_nodes": """
        row_id bigint, source_sheet string, node_code string, parent_code string,
        parent_name string, hq string, employee_code string
    """,
    "masters": """
        entry_id bigint, kind string, entry_name string, entry_type string, company_code string,
        division string, state_name string, holiday_date date, holiday_year int,
        employee_code string, active string, starts_on date, expires_on date,
        standard_specialty string
    """,
    "landed_files": """
        file_id bigint, kind string, folder string, file_name string, landed_at timestamp,
        payload binary
    """,
    "crm_exports": """
        file_id bigint, object_name string, export_name string, page_no int, landed_at timestamp,
        payload binary
    """,
}

# Columns nested under lookup fields in each object's paginated export. All other columns of the
# table are top-level keys of the record.
EXPORT_LOOKUPS = {
    "daily_work": {
        "user": "employee_code full_name company_code division",
        "first": "activity1",
        "second": "activity2",
    },
    "visits": {
        "assignment": "tier specialty brand",
        "report": "report_id work_date filed_date status call_days",
        "report.user": "employee_code company_code division",
    },
    "assignments": {
        "target": "territory company_code",
        "target.user": "employee_code division",
    },
    "tour_plan": {
        "assignment": "customer_type",
        "cycle": "plan_date status planned_calls",
        "cycle.target": "company_code",
        "cycle.target.user": "employee_code designation",
    },
    "leave_requests": {
        "user": "employee_code full_name company_code division_name active joined_on",
        "balance": "balance_year",
    },
    "roster": {
        "user": """
            employee_code full_name designation job_title expense_designation headquarter division
            division_name joined_on active last_submitted_on
        """,
    },
    "masters": {
        "record_type": "entry_type",
        "state": "state_name",
        "user": "employee_code",
    },
}

# Manually maintained tables. Their schemas drift, so they are inferred on read and validated later.
MANUAL_TABLES = ("manager_sheet", "joint_work", "rep_names")

# Schema of a day report in a CRM result page. Undeclared keys, such as `attributes`, are ignored.
DAY_REPORT_SCHEMA = """struct<
    report_id: bigint, modified_at: timestamp, work_date: date, filed_date: date, status: string,
    day_duration: double, doctors_planned: bigint, doctor_calls: bigint,
    user: struct<
        alias: string, name: string, company: string, division: string,
        target: struct<territory: string>
    >,
    activity1: struct<name: string>,
    activity2: struct<name: string>
>"""
