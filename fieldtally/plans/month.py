"""Intermediate DataFrames used to build the outputs for one reporting period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.numbers import sum_columns
from fieldtally.operators import extracts, hierarchy, leave
from fieldtally.operators.breakdown import PivotColumns
from fieldtally.operators.coverage import coverage_scorecard
from fieldtally.operators.effort import (
    BY_EMPLOYEE,
    calls_with_plan,
    filter_eligible_reports,
    effort_totals,
    planned_calls,
)
from fieldtally.operators.relational import merge_metrics
from fieldtally.operators.scorecards import (
    attach_metrics,
    role_spine,
    scorecard_labels,
    with_call_average,
    with_total_days,
)
from fieldtally.settings import DEFAULTS, REP, Settings
from fieldtally.sources.tables import Tables, require_declared_columns
from fieldtally.workspace import materialize, run_concurrently

_CRM_TABLES = (
    "roster",
    "daily_work",
    "visits",
    "assignments",
    "leave_requests",
    "masters",
)


class Month:
    """Derives a period's DataFrames from the input tables and settings.

    Each DataFrame is built lazily, so a query loads only the tables it needs.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS
    ) -> None:
        self.tables = tables
        self.settings = settings
        self.period = settings.period
        self.companies = settings.companies

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Month:
        """Create a ``Month`` from the tables in ``data_dir``."""
        return cls(Tables(spark, data_dir), settings)

    @property
    def spark(self) -> SparkSession:
        return self.tables["roster"].sparkSession

    def check_inputs(self, *extra_tables: str) -> None:
        """Open the CRM tables and ``others`` side by side, and fail if one lacks a column."""

        def validate(name: str) -> None:
            require_declared_columns(self.tables[name], name)

        run_concurrently(
            self.spark,
            *(partial(validate, name) for name in (*_CRM_TABLES, *extra_tables)),
        )

    @cached_property
    def roster(self) -> DataFrame:
        """The active territories whose employees are included in scorecards."""
        return extracts.active_roster(
            self.tables["roster"], self.period.end, self.companies
        )

    @cached_property
    def daily_work(self) -> DataFrame:
        """The period's daily reports, including drafts."""
        return extracts.daily_work_extract(
            self.tables["daily_work"], self.period, self.companies
        )

    @cached_property
    def reports(self) -> DataFrame:
        """The daily reports eligible for scoring."""
        return filter_eligible_reports(self.daily_work)

    @cached_property
    def visits(self) -> DataFrame:
        return extracts.submitted_visits(
            self.tables["visits"], self.period, self.companies
        )

    @cached_property
    def assignments(self) -> DataFrame:
        """The doctor assignments as of the end of the period."""
        assignments_df = self.tables["assignments"]
        return extracts.assignments_as_of(
            assignments_df, self.period.end, self.companies
        )

    @cached_property
    def plan(self) -> DataFrame:
        tour_plan_df = self.tables["tour_plan"]
        return extracts.approved_plan(
            tour_plan_df, self.period, self.settings.plan_company
        )

    @cached_property
    def holidays(self) -> DataFrame:
        return extracts.holiday_extract(
            self.tables["masters"], self.period.year, self.companies
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return leave.holiday_calendar(self.holidays)

    @cached_property
    def home_states(self) -> DataFrame:
        return extracts.home_states(self.tables["roster"], self.companies)

    @cached_property
    def territory_states(self) -> DataFrame:
        return extracts.territory_states(self.tables["roster"], self.companies)

    @cached_property
    def leave_requests(self) -> DataFrame:
        """The year's leave requests, regardless of type or status."""
        year = self.settings.leave_year or self.period.year
        return extracts.leave_in_year(
            self.tables["leave_requests"], year, self.companies
        )

    @cached_property
    def eligible_leave(self) -> DataFrame:
        """The leave requests included in scorecards."""
        settings = self.settings
        return leave.eligible_leave(
            self.leave_requests,
            settings.granted_leave_statuses,
            settings.unscored_leave_types,
        ).select(
            "request_id",
            "employee_code",
            "division",
            "leave_type",
            "from_date",
            "to_date",
        )

    @cached_property
    def leave_days(self) -> DataFrame:
        """Eligible requests with day counts. Legacy rules produce one row per request and state."""
        if self.settings.legacy_leave:
            count_days = leave.legacy_leave_days
            states_df = self.territory_states
        else:
            count_days = leave.leave_days
            states_df = self.home_states
        requests_df = leave.with_state(self.eligible_leave, states_df)
        return count_days(
            requests_df, self.calendar, self.period, self.settings.weekly_off
        ).select(
            "request_id",
            "employee_code",
            "division",
            "state_name",
            "leave_type",
            "from_date",
            "to_date",
            "days",
        )

    @cached_property
    def activities(self) -> PivotColumns:
        """The scorecard pivot columns for the period's activity catalog."""
        catalog_df = extracts.activity_catalog(self.tables["masters"], self.period)
        return PivotColumns.of(catalog_df, "activity")

    @cached_property
    def leave_types(self) -> PivotColumns:
        """The scorecard pivot columns for the leave types taken during the year."""
        return PivotColumns.of(
            leave.attributable_leave(self.eligible_leave), "leave_type"
        )

    @cached_property
    def coverage(self) -> DataFrame:
        count_once = self.settings.count_doctors_once
        return coverage_scorecard(
            self.visits, self.assignments, count_doctors_once=count_once
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The organization nodes, materialized because they are read at each hierarchy level."""
        org_nodes_df = self.tables["org_nodes"]
        roster_df = self.tables["roster"]
        foreign_divisions = self.settings.foreign_division_names
        return materialize(
            hierarchy.resolve_parents(org_nodes_df, roster_df, foreign_divisions)
        )

    @cached_property
    def team(self) -> DataFrame:
        """Each representative with their management chain."""
        excluded_divisions = self.settings.unsummarized_divisions
        return hierarchy.team_hierarchy(self.roster, self.nodes, excluded_divisions)

    @cached_property
    def stored_team(self) -> DataFrame:
        """Materialized ``team``, so jobs that reuse it traverse the hierarchy only once."""
        return materialize(self.team)

    def effort(self, activities: PivotColumns | None = None) -> DataFrame:
        """Sum days and calls per employee, applying the tour plan if the plan company is scored."""
        totals_df = effort_totals(self.reports, activities=activities).drop("reports")
        if self.settings.uses_tour_plan:
            totals_df = calls_with_plan(totals_df, planned_calls(self.plan))
        return with_call_average(totals_df)

    def field_figures(self) -> DataFrame:
        """Return the per-employee effort and coverage metrics used in team rollups."""
        return merge_metrics(BY_EMPLOYEE, self.effort(), self.coverage)

    def figures(self, with_coverage: bool) -> DataFrame:
        """Compute effort, days by activity, leave by type and total days per employee."""
        # Run the builders concurrently: two first trigger a small job to collect pivot values.
        builders = [
            lambda: self.effort(self.activities),
            lambda: leave.leave_summary(self.leave_days, self.leave_types),
        ]
        if with_coverage:
            builders.append(lambda: self.coverage)
        merged_df = merge_metrics(BY_EMPLOYEE, *run_concurrently(self.spark, *builders))
        worked_days = sum_columns(*self.activities.labels).cast("double")
        return with_total_days(merged_df.withColumn("worked_days", worked_days))

    def scorecards(self, roles: Sequence[str]) -> DataFrame:
        """Build scorecard rows for ``roles``, with one column per activity and per leave type."""
        metrics_df = self.figures(with_coverage=REP in roles)
        return attach_metrics(role_spine(self.roster, roles), metrics_df)

    def scorecard_labels(self, role: str) -> dict[str, str]:
        """Return the ordered mapping of column names to output headers for a role's scorecard."""
        return scorecard_labels(role, self.activities, self.leave_types)
