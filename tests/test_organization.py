import random

import pytest

from fieldtally.operators import hierarchy, leadership, org_tree
from tests.compare import assert_rows


def make_node(code, parent, **extra_fields):
    return {"node_code": code, "parent_code": parent, **extra_fields}


def random_parents(seed):
    """Build a parent map with trees, long chains, varied cycles with tails and dangling parents."""
    rng = random.Random(seed)
    codes = [f"N{node_id}" for node_id in rng.sample(range(10_000), 260)]
    parents = {code: rng.choice([*codes[:120], None, "gone"]) for code in codes[:120]}
    for start, cycle_length, chain_length in [
        (120, 1, 3),
        (123, 2, 12),
        (135, 8, 8),
        (143, 37, 77),
    ]:
        chain = codes[start : start + chain_length]
        parents |= dict(zip(chain, [*chain[1:], chain[-cycle_length]]))
    return parents | dict(zip(codes[220:], [*codes[221:], None]))


def walk_ancestors(parents, code):
    path = [code]
    while parents.get(path[-1]) not in (None, *path):
        path.append(parents[path[-1]])
    return path


def find_root(parents, code):
    path = walk_ancestors(parents, code)
    if (cycle_entry := parents.get(path[-1])) is None:
        return "rooted" if path[-1] in parents else "dangling", path[-1], len(path) - 1
    return (
        "in_loop" if cycle_entry == code else "below_loop",
        min(path[path.index(cycle_entry) :]),
        None,
    )


def make_nodes_df(make, parents):
    return make.frame("node_code string, parent_code string", list(parents.items()))


@pytest.mark.parametrize("seed", [1, 2])
def test_ancestors_and_roots_match_reference_traversal(make, seed):
    parents = random_parents(seed)
    ancestors = [
        (c, ancestor, n)
        for c in parents
        for n, ancestor in enumerate(walk_ancestors(parents, c))
        if n
    ]
    assert_rows(org_tree.org_ancestors(make_nodes_df(make, parents)), ancestors)
    roots = [(code, *find_root(parents, code)) for code in parents]
    assert_rows(org_tree.org_roots(make_nodes_df(make, parents)), roots)


@pytest.mark.parametrize("seed", [1, 2])
def test_subtree_sums_match_reference_traversal(make, seed):
    parents = random_parents(seed)
    calls = {code: index**2 for index, code in enumerate(parents)}
    reports_df = make(
        "daily_work", *({"territory": c, "doctor_calls": n} for c, n in calls.items())
    )
    paths = [walk_ancestors(parents, code) for code in parents]
    team_calls = {
        code: [calls[path[0]] for path in paths if code in path] for code in parents
    }
    expected = [
        (c, len(team), calls[c], len(team), sum(team)) for c, team in team_calls.items()
    ]
    assert_rows(
        org_tree.subtree_effort(make_nodes_df(make, parents), reports_df), expected
    )


def test_deep_chain_is_aggregated_without_transitive_closure(spark, make):
    node_count = 50_000
    nodes_df = spark.range(node_count).selectExpr(
        "string(id) node_code", "string(id + 1) parent_code"
    )
    teams_df = org_tree.subtree_effort(nodes_df, make("daily_work")).select(
        "node_code", "team_nodes"
    )
    assert_rows(
        teams_df, [(str(node_id), node_id + 1) for node_id in range(node_count)]
    )


def test_cycle_root_ignores_smaller_codes_in_long_tail(make):
    tail = [f"A{index:02}" for index in range(40)]
    parents = dict(zip(tail, [*tail[1:], "Y"])) | {"Y": "Z", "Z": "Y"}
    roots = [(code, *find_root(parents, code)) for code in parents]
    assert_rows(org_tree.org_roots(make_nodes_df(make, parents)), roots)


def test_nodes_in_cycle_share_subtree_totals(make):
    nodes_df = make_nodes_df(make, {"A": "B", "B": "A", "C": "A", "D": "gone"})
    calls = {"A": 1, "C": 10, "D": None, "gone": 100, None: 1000}
    reports_df = make(
        "daily_work", *({"territory": t, "doctor_calls": n} for t, n in calls.items())
    )
    assert_rows(
        org_tree.subtree_effort(nodes_df, reports_df),
        [
            ("A", 3, 1, 2, 11),
            ("B", 3, 0, 2, 11),
            ("C", 1, 10, 1, 10),
            ("D", 1, 0, 1, 0),
        ],
    )


def test_hierarchy_falls_back_to_crm_for_missing_sheet_data(make):
    month = make.month(
        roster=[
            {"parent_territory": "A1"},
            {"territory": "Z1", "designation": "ZBM", "full_name": "Zed Head"},
            {"employee_code": "E2"},
            {"employee_code": "E2", "territory": "T9", "division": "NP"},
            {"parent_territory": "A1"},
        ],
        org_nodes=[
            make_node("A1", "old", parent_name="Former Head"),
            make_node("A1", "Z1"),
            make_node("Z1", "N1", parent_name="Nat Chief", hq="Port"),
        ],
    )
    reporting_line = ("A1", None, "Z1", "Zed Head", "Port", "N1", "Nat Chief")
    assert_rows(month.team, [("E1", "27", "Ana Rep", "T1", *reporting_line)])


def test_detects_each_hierarchy_conflict_type(make):
    org_nodes = [
        make_node("A", "P"),
        make_node("A", "Q"),
        make_node("B", "P"),
        make_node("B", "P"),
        make_node("P", None),
    ]
    roster = [
        {"territory": "A", "parent_territory": "P"},
        {"territory": "B", "parent_territory": "A"},
        {"territory": "P", "parent_territory": "X"},
        {"territory": "C"},
        {"territory": "D", "active": None},
    ]
    assert_rows(
        hierarchy.hierarchy_conflicts(
            make("org_nodes", *org_nodes), make("roster", *roster)
        ),
        [
            ("A", "several_parents"),
            ("A", "unknown_parent"),
            ("B", "parent_differs"),
            ("C", "not_in_sheets"),
        ],
    )


def test_team_rollups_use_ratio_of_sums(make):
    assigned = [("E1", range(2)), ("E2", range(10))]
    visited = [("E1", range(1)), ("E2", range(9))]
    month = make.month(
        roster=[{}, {"employee_code": "E2"}],
        org_nodes=[make_node("T1", "A1"), make_node("A1", "Z1")],
        assignments=[
            {"employee_code": e, "account_id": a}
            for e, accounts in assigned
            for a in accounts
        ],
        visits=[
            {"employee_code": e, "account_id": a}
            for e, accounts in visited
            for a in accounts
        ],
    )
    rollups_df = leadership.team_rollups(month.team, month.field_figures())
    assert_rows(rollups_df, [("ZBM", "Z1", 2, 83.33, None, None, None)])
