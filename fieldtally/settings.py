"""The reporting period and the business rules that differ between deployments."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date

# Designations, from the territory representative up to the national manager.
REP = "TBM"
AREA_MANAGER = "ABM"
ZONE_MANAGER = "ZBM"
NATIONAL_MANAGER = "NSM"
MANAGER_ROLES = (AREA_MANAGER, ZONE_MANAGER)
SCORED_ROLES = (REP, *MANAGER_ROLES)

# CRM field values referenced by the business rules.
DRAFT = "Saved"
SUBMITTED = "Submitted"
APPROVED = "Approved"
DOCTOR = "Doctor"
FIELD_WORK = "Field Work"

# A doctor in tier n has a target of n visits per month.
TIERS = (1, 2, 3, 4)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end`` within a single calendar month."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end or self.month_start != self.end.replace(day=1):
            raise ValueError(
                f"{self.start} to {self.end} is not a span within one month"
            )

    @classmethod
    def of_month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def year(self) -> int:
        return self.start.year

    @property
    def month_start(self) -> date:
        return self.start.replace(day=1)

    @property
    def label(self) -> str:
        """The label used in published dataset names, such as ``Nov 2025``."""
        return f"{self.start:%b %Y}"

    def previous_month(self) -> Period:
        """Return the full calendar month before this period."""
        year, month = divmod(self.year * 12 + self.start.month - 2, 12)
        return Period.of_month(year, month + 1)


@dataclass(frozen=True)
class Settings:
    """The scope and business rules of a run.

    Attributes:
        period: The date range to score.
        companies: The company codes that are scored together.
        plan_company: The company whose planned calls come from its tour plans.
        leave_year: The year to read leave requests for; defaults to the period's year.
        weekly_off: The weekly day off, with Monday as 0.
        granted_leave_statuses: Statuses for which a leave request counts as granted.
        unscored_leave_types: Leave types excluded from scorecard day counts.
        unsummarized_divisions: Division codes that get scorecards but no leadership summary.
        foreign_division_names: Divisions whose CRM territories are never used as a fallback for
            the organisation sheets.
        focus_specialties: The (division, standard specialty) pairs that managers should call on.
        legacy_leave: Count leave using the legacy rules, to reproduce historical outputs.
        count_doctors_once: Deduplicate visited doctors who are recorded under multiple tiers.
        business_labels: Publish extracts and the leave detail with business-facing column labels
            and without internal IDs.
    """

    period: Period = Period.of_month(2025, 11)
    companies: tuple[str, ...] = ("1757",)
    plan_company: str = "1758"
    leave_year: int | None = None
    weekly_off: int = int(calendar.SUNDAY)
    granted_leave_statuses: tuple[str, ...] = (
        "Approved",
        "HR Applied",
        "Manager Applied",
    )
    unscored_leave_types: tuple[str, ...] = (
        "Comp Off",
        "Leave Without Pay",
        "Unauthorized absence",
    )
    unsummarized_divisions: tuple[str, ...] = ("NP",)
    foreign_division_names: tuple[str, ...] = ("Overseas",)
    focus_specialties: tuple[tuple[str, str], ...] = (
        ("27", "ORTHOPAEDICIAN"),
        ("33", "NEURO SURGEON"),
        ("33", "NEUROLOGIST"),
        ("33", "ENT"),
    )
    legacy_leave: bool = False
    count_doctors_once: bool = False
    business_labels: bool = False

    @property
    def uses_tour_plan(self) -> bool:
        return self.plan_company in self.companies

    def for_plan_company(self) -> Settings:
        """Return a copy of these settings restricted to the plan company."""
        return replace(self, companies=(self.plan_company,))


DEFAULTS = Settings()
