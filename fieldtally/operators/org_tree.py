"""Org hierarchy traversal to any depth, on data that may contain cycles.

Both traversals use pointer jumping: each iteration joins every node to the last node on its current
path, doubling the path length. A path of n edges therefore takes about log2(n) iterations. Each
iteration materializes only the nodes that were still unfinished to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import sum_columns
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.relational import union_tables
from fieldtally.workspace import materialize, materialize_with_metrics

_FINISHED = "outcome IS NOT NULL"
_UNFINISHED = "outcome IS NULL"


def reporting_lines(nodes: DataFrame) -> DataFrame:
    """Return each node's ``line``: its own code, then its distinct ancestors, nearest first."""
    paths = nodes.select(
        "node_code", F.array_compact(F.array("node_code", "parent_code"))
    )
    finished: list[DataFrame] = []
    max_depth = 1
    while True:
        # A path with fewer than max_depth edges has reached the top of the hierarchy or a cycle.
        paths, metrics = materialize_with_metrics(
            paths.toDF("node_code", "line").withColumn(
                "line", F.array_distinct("line")
            ),
            growing=F.count_if(F.size("line") > max_depth),
        )
        if not metrics["growing"]:
            return union_tables(paths, *finished)
        path_lookup = union_tables(paths, *finished).toDF("end", "onward")
        finished.append(paths.filter(F.size("line") <= max_depth))
        unfinished = paths.filter(F.size("line") > max_depth).withColumn(
            "end", F.element_at("line", -1)
        )
        paths = lookup_join(unfinished, path_lookup, ["end"]).select(
            "node_code", F.concat("line", F.coalesce("onward", F.array()))
        )
        max_depth *= 2


def org_ancestors(nodes: DataFrame) -> DataFrame:
    """Return one row per (node, ancestor) pair, with the ``distance`` in edges."""
    ancestors = F.posexplode("line").alias("distance", "ancestor_code")
    pairs = reporting_lines(nodes).select("node_code", ancestors)
    return pairs.filter("distance > 0").select("node_code", "ancestor_code", "distance")


def org_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node's root, returning ``outcome``, ``root_code`` and ``depth``.

    A path is ``rooted`` if it ends at a node with no parent, or ``dangling`` if it ends at an
    unknown code. Otherwise the node is on a cycle (``in_loop``) or descends from one
    (``below_loop``), and the cycle is identified by its smallest code.
    """
    iterations = _traverse_ancestors(nodes)
    finished = union_tables(*iterations).filter(_FINISHED)
    return union_tables(
        finished.selectExpr(
            "node_code", "outcome", "top AS root_code", "int(depth) AS depth"
        ),
        _label_cycles(iterations[-1].filter(_UNFINISHED)),
    )


def subtree_effort(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Roll up report and call counts over each node and all its descendants.

    This avoids building every (node, ancestor) pair. In the iteration where a node points n levels
    up, it holds the totals of the top n levels of its subtree and sends them to that one ancestor.
    """
    node_totals = reports.groupBy(F.col("territory").alias("node_code")).agg(
        F.count("*").alias("team_reports"), F.sum("doctor_calls").alias("team_calls")
    )
    sum_cols = ["team_nodes", "team_reports", "team_calls"]
    nodes_with_totals = nodes.join(node_totals, "node_code", "left").withColumn(
        "team_nodes", F.expr("1L")
    )
    iterations = _traverse_ancestors(nodes_with_totals.fillna(0, sum_cols), sum_cols)

    own_totals = iterations[0].selectExpr(
        "node_code", *sum_cols, "team_calls AS own_calls"
    )
    partial_sums = union_tables(
        own_totals, *(_propagate_sums(paths, sum_cols) for paths in iterations)
    )
    team_totals = _sum_by_key(
        partial_sums, "node_code", [*sum_cols, "own_calls"]
    ).filter("own_calls IS NOT NULL")

    # Propagation overcounts on a cycle, so its nodes get the total of their connected component.
    cyclic_components = materialize(
        _label_cycles(iterations[-1].filter(_UNFINISHED)).join(own_totals, "node_code")
    )
    cycle_nodes = cyclic_components.filter("outcome = 'in_loop'").select(
        "node_code", "root_code", "own_calls"
    )
    return union_tables(
        team_totals.join(cycle_nodes, "node_code", "left_anti"),
        lookup_join(
            cycle_nodes,
            _sum_by_key(cyclic_components, "root_code", sum_cols),
            ["root_code"],
        ),
    ).select("node_code", "team_nodes", "own_calls", "team_reports", "team_calls")


def _traverse_ancestors(
    nodes: DataFrame, sum_cols: Sequence[str] = ()
) -> list[DataFrame]:
    """Iterate until every path has ended or entered a cycle, and return each iteration's paths.

    In iteration p, an unfinished path's ``top`` is the ancestor 2**p levels up, and ``smallest`` is
    the minimum code visited. Each path is one fixed-size row, regardless of its length.
    """
    paths = nodes.selectExpr(
        "node_code",
        "if(parent_code IS NULL, 'rooted', NULL) AS outcome",
        "coalesce(parent_code, node_code) AS top",
        "if(parent_code IS NULL, 0L, 1L) AS depth",
        "parent_code AS smallest",
        "node_code AS previous_top",
        "true AS progressed",
        *sum_cols,
    )
    iterations: list[DataFrame] = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths,
            unfinished=F.count_if(F.expr(_UNFINISHED)),
            progressed=F.count_if("progressed"),
        )
        all_paths = union_tables(
            paths, *(previous.filter(_FINISHED) for previous in iterations)
        )
        iterations.append(paths)
        unfinished = paths.filter(_UNFINISHED)
        if not metrics["unfinished"] or (
            not metrics["progressed"] and _all_reached_cycles(unfinished)
        ):
            return iterations
        paths = _pointer_jump(unfinished, all_paths, sum_cols)


def _pointer_jump(
    paths: DataFrame, all_paths: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Extend each path with the path of its ``top`` node, and add the sums from descendants."""
    path_lookup = all_paths.select(
        "node_code", F.struct("outcome", "top", "depth", "smallest")
    )
    extended = lookup_join(
        paths, path_lookup.toDF("top", "onward"), ["top"]
    ).selectExpr(
        "node_code",
        "if(onward IS NULL, 'dangling', onward.outcome) AS outcome",
        "coalesce(onward.top, top) AS top",
        "depth + coalesce(onward.depth, 0) AS depth",
        "least(smallest, onward.smallest) AS smallest",
        "top AS previous_top",
        "onward IS NULL OR onward.outcome IS NOT NULL OR onward.smallest < smallest AS progressed",
        *sum_cols,
    )
    if not sum_cols:
        return extended
    descendant_sums = _sum_by_key(
        _propagate_sums(paths, sum_cols), "node_code", sum_cols
    )
    descendant_sums = descendant_sums.select(
        "node_code", F.struct(*sum_cols).alias("below")
    )
    updated_sums = {name: sum_columns(name, f"below.{name}") for name in sum_cols}
    return (
        extended.join(descendant_sums, "node_code", "left")
        .withColumns(updated_sums)
        .drop("below")
    )


def _propagate_sums(paths: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    return paths.filter(_UNFINISHED).selectExpr("top AS node_code", *sum_cols)


def _sum_by_key(df: DataFrame, key: str, sum_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(key).sum(*sum_cols).toDF(key, *sum_cols)


def _all_reached_cycles(paths: DataFrame) -> bool:
    """Return whether every non-terminating path has entered its cycle.

    The set of ``top`` nodes shrinks with each iteration until it is exactly the nodes on cycles.
    """
    current_count, previous_count = paths.agg(
        F.count_distinct("top"), F.count_distinct("previous_top")
    ).first()
    return current_count == previous_count


def _label_cycles(paths: DataFrame) -> DataFrame:
    cycle_codes = paths.selectExpr("top AS node_code").distinct()
    cycle_nodes = paths.join(cycle_codes, "node_code").selectExpr(
        "node_code", "smallest AS root_code"
    )
    descendants = paths.join(cycle_codes, "node_code", "left_anti").select(
        "node_code", "top"
    )
    descendants = lookup_join(
        descendants, cycle_nodes.toDF("top", "root_code"), ["top"]
    ).drop("top")
    return union_tables(
        cycle_nodes.withColumn("outcome", F.lit("in_loop")),
        descendants.withColumn("outcome", F.lit("below_loop")),
    )
