"""Map manager sheet headers, which vary between workbooks, to standard field names.

Matching is case-insensitive and treats spaces, underscores and hyphens as equivalent.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.operators.relational import MissingColumnsError

logger = logging.getLogger(__name__)

NAME, MONTH = "abm_name", "month_start"
MONTH_HEADER = "Month Start"

# Keywords required in the name column's header, and the known aliases of each metric.
NAME_WORDS = ("ABM", "NAME")
METRIC_ALIASES = {
    "call_days": ("Call Days", "CallDays", "Field Work"),
    "actual_dr_calls": ("Actual DR Calls", "Doctor Calls", "DR Calls"),
    "doctor_call_avg": ("Doctor Call Avg", "Call Avg", "Call Average"),
    "tier2_freq_pct": ("2PC Freq Cov %", "2PC Freq Cov", "2PC Cov"),
    "total_cov_pct": ("Total DR Cov %", "Total Cov", "Coverage"),
}
MATCHED_FIELDS = (NAME, *METRIC_ALIASES)
SHEET_FIELDS = (NAME, MONTH, *METRIC_ALIASES)


@dataclass(frozen=True)
class HeaderRules:
    """Overrides for the default header matching.

    Attributes:
        exact: The exact header for a field, without normalization. Has the highest precedence.
        aliases: Additional aliases for a field. The leftmost header that contains an alias, or is
            contained in one, takes precedence over the default match.
        loose: Use legacy matching, which does not prefer a header equal to an alias. This maps
            "Plan DR Calls" to actual calls if that column comes first.
    """

    exact: Mapping[str, str] = MappingProxyType({})
    aliases: Mapping[str, Sequence[str]] = MappingProxyType({})
    loose: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted({*self.exact, *self.aliases} - {*SHEET_FIELDS}):
            raise ValueError(
                f"A manager sheet has no field {unknown}, only {list(SHEET_FIELDS)}"
            )
        if any(
            isinstance(aliases, str) or not all(aliases)
            for aliases in self.aliases.values()
        ):
            raise ValueError(
                "A field's aliases must be a list of texts that are not empty"
            )


DEFAULT_HEADER_RULES = HeaderRules()


def locate_fields(
    sheets: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES, name: str = "place"
) -> DataFrame:
    """Add a map from each field to its 1-based position in ``header``, or null if not found.

    Unless overridden by ``rules``, a metric matches the leftmost header equal to one of its
    aliases, falling back to the leftmost header that contains an alias or is contained in one.
    """
    matchers = {
        NAME: [
            _first_match_sql(
                " AND ".join(f"contains(key, '{word}')" for word in NAME_WORDS)
            )
        ],
        MONTH: [_exact_match_sql(MONTH_HEADER)],
    }
    for field, aliases in METRIC_ALIASES.items():
        full_match = (
            []
            if rules.loose
            else [_first_match_sql(f"key IN ({_normalize_aliases_sql(aliases)})")]
        )
        matchers[field] = [*full_match, _fuzzy_match_sql(aliases)]
    for field, aliases in rules.aliases.items():
        matchers[field].insert(0, _fuzzy_match_sql(aliases))
    for field, header in rules.exact.items():
        matchers[field].insert(0, _exact_match_sql(header))
    positions = {
        field: f"int(coalesce({', '.join(exprs)}))" for field, exprs in matchers.items()
    }
    entries = ", ".join(f"'{field}', {pos}" for field, pos in positions.items())
    keys = F.expr(f"transform(header, name -> {_normalize_header_sql('name')})")
    with_keys = sheets.withColumn("keys", evaluate_once(keys))
    return with_keys.withColumn(name, evaluate_once(F.expr(f"map({entries})"))).drop(
        "keys"
    )


def conform_sheet(
    sheet: DataFrame, rules: HeaderRules = DEFAULT_HEADER_RULES
) -> DataFrame:
    """Rename a manager sheet's columns to the standard field names.

    Raises if the name column is missing and logs any missing metrics. Other columns, except
    ``row_id``, get positional names to avoid collisions with computed columns. The original header
    is preserved in the column metadata.
    """
    headers = sheet.columns
    standard_names = ("row_id", *SHEET_FIELDS)
    positions = {
        name: headers.index(name) + 1 for name in standard_names if name in headers
    }
    if rules.exact or rules.aliases or not positions.keys() >= set(SHEET_FIELDS):
        header_array = F.lit([header or None for header in headers]).cast(
            "array<string>"
        )
        header_df = sheet.sparkSession.range(1).select(header_array.alias("header"))
        found = locate_fields(header_df, rules).first()["place"]
        overrides = {
            name: found[name] for name in (*rules.exact, *rules.aliases) if found[name]
        }
        positions = found | positions | overrides
    numbered = sheet.toDF(*(f"column{pos}" for pos in range(1, len(headers) + 1)))
    columns = []
    for pos, header in enumerate(headers, 1):
        names = [field for field in positions if positions[field] == pos] or [
            f"column{pos}"
        ]
        columns += [
            numbered[pos - 1].alias(name, metadata={"header": header}) for name in names
        ]
    conformed = numbered.select(*columns)
    if NAME not in conformed.columns:
        raise MissingColumnsError(
            f"The manager sheet has no {NAME} column among {headers}"
        )
    if missing_metrics := [
        field for field in METRIC_ALIASES if field not in conformed.columns
    ]:
        logger.warning("The manager sheet has no column for %s", missing_metrics)
    return conformed


def _first_match_sql(predicate: str) -> str:
    return f"nullifzero(array_position(transform(keys, key -> {predicate}), true))"


def _fuzzy_match_sql(aliases: Sequence[str]) -> str:
    substring_match = "alias -> contains(key, alias) OR contains(alias, key)"
    return _first_match_sql(
        f"exists(array({_normalize_aliases_sql(aliases)}), {substring_match})"
    )


def _exact_match_sql(header: str) -> str:
    return f"nullifzero(array_position(header, {_to_sql_literal(header)}))"


def _normalize_aliases_sql(aliases: Sequence[str]) -> str:
    return ", ".join(_normalize_header_sql(_to_sql_literal(alias)) for alias in aliases)


def _normalize_header_sql(expr: str) -> str:
    return f"translate(upper({expr}), ' _', '--')"


def _to_sql_literal(text: str) -> str:
    """Encode text as a SQL string using hex, so quotes and backslashes need no escaping."""
    return f"string(X'{text.encode().hex()}')"
