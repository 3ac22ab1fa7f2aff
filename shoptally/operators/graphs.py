"""Graph algorithms built on joins and aggregations. Lineage is truncated by writing to shared storage.

Incoming values of a high-degree node are partially aggregated before the shuffle. Its outgoing edges are
joined to the values in a join that adaptive execution broadcasts or splits based on runtime statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptally.operators.joins import adaptive_join
from shoptally.storage import Folder, materialize, scratch_folder

_STEPS_PER_CHECK = 9
_MAX_CONVERGENCE_CHECKS = 100


def walk(edges: DataFrame, gains: DataFrame, steps: int) -> DataFrame:
    """Return each node's value after `steps` iterations: its gain plus the weighted values of its sources.

    `edges` has columns source, target and weight; `gains` and the result have columns node and value.
    """
    with scratch_folder(edges.sparkSession, "walk") as scratch:
        transitions = materialize(_add_self_loops(edges, gains), scratch)
        return materialize(_propagate(transitions, gains, steps - 1))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank (node, value) of all `nodes`, each within a relative `tolerance`.

    `edges` must be materialized, and each node's outgoing weights must sum to 1. A dangling node
    distributes its score across all nodes.

    At convergence, the residual (a node's value minus its weighted incoming values) is the same for
    every node. If residuals vary by a fraction e, the relative error of any score is at most about 2e,
    which gives a stopping criterion that also holds for the smallest scores.
    """
    # A self-loop only scales its node's score. Factoring self-loops out greatly speeds up convergence.
    edges = edges.withColumn("weight", col("weight") * damping)
    self_loops = edges.filter("source = target").selectExpr(
        "source", "1 / (1 - weight) AS boost"
    )
    non_loop_edges = (
        edges.filter("source != target")
        .join(self_loops, "source", "left")
        .selectExpr("source", "target", "weight * coalesce(boost, 1) AS weight")
    )
    with scratch_folder(nodes.sparkSession, "page-rank") as scratch:
        transitions = materialize(
            _add_self_loops(non_loop_edges, nodes.withColumn("value", lit(1.0))),
            scratch,
        )
        converged = _propagate_until_converged(
            transitions, tolerance / (2 + tolerance), scratch
        )
        with_boost = converged.join(self_loops.toDF("node", "boost"), "node", "left")
        scores = materialize(
            with_boost.selectExpr("node", "value * coalesce(boost, 1) AS value")
        )
    return scores.withColumn(
        "value", col("value") / scores.agg(F.sum("value")).scalar()
    )


def _add_self_loops(edges: DataFrame, gains: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop carrying each node's `gain`, so an iteration needs only one join."""
    self_loops = gains.selectExpr("node", "node", "0", "value")
    return edges.selectExpr("source", "target", "weight", "0 AS gain").union(self_loops)


def _aggregate_by_target(
    transitions: DataFrame, values: DataFrame, contribution: Column
) -> DataFrame:
    """Join each edge to the `value` of its source and sum `contribution` per target."""
    # A shuffle hash join on the smaller values side avoids sorting the edges in every iteration.
    joined = adaptive_join(
        transitions, values.toDF("source", "value").hint("shuffle_hash"), ["source"]
    )
    return joined.groupBy(col("target").alias("node")).agg(
        F.sum(contribution).alias("value")
    )


def _propagate(
    transitions: DataFrame, values: DataFrame, steps: int, gain_factor: float = 1.0
) -> DataFrame:
    contribution = col("weight") * col("value") + col("gain") * gain_factor
    for _ in range(steps):
        values = _aggregate_by_target(transitions, values, contribution)
    return values


def _propagate_until_converged(
    transitions: DataFrame, allowed_deviation: float, scratch: Folder
) -> DataFrame:
    """Propagate until the residual (value minus weighted incoming values) is nearly equal for all nodes."""
    values = transitions.filter("gain > 0").selectExpr(
        "target AS node", "gain AS value"
    )
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        residuals = _aggregate_by_target(
            transitions, values, expr("(gain - weight) * value")
        )
        minimum, mean, maximum = residuals.agg(
            F.min("value"), avg("value"), F.max("value")
        ).first()
        if (
            mean is None
            or max(maximum - mean, mean - minimum) <= allowed_deviation * mean
        ):
            return values
        values = materialize(
            _propagate(transitions, values, _STEPS_PER_CHECK, gain_factor=mean), scratch
        )
    raise ArithmeticError("PageRank did not converge")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (node, component) row for each node of the materialized, undirected `edges` (a, b).

    Each iteration draws a new random ordering and merges every node into the lowest-ranked node within
    two hops, until no edges remain. This shrinks any graph by a constant factor, so even a long
    chain takes only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020), and a star graph of any size takes one.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch:
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize(_assign_components(edges, seed=len(mappings)), scratch)
            )
            edges = materialize(_contract_edges(edges, mappings[-1]), scratch)

        components = mappings.pop()
        for mapping in reversed(mappings):
            relabelled = adaptive_join(
                mapping, components.toDF("component", "final"), ["component"], "left"
            )
            components = relabelled.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(components)


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the node with the lowest seeded hash within two hops."""
    endpoints = explode(array("a", "b")).alias("node")
    min_endpoint = least(
        *(struct(xxhash64(side, lit(seed)), col(side).alias("node")) for side in "ab")
    )
    one_hop_min = (
        edges.select(endpoints, min_endpoint.alias("choice"))
        .groupBy("node")
        .agg(F.min("choice").alias("choice"))
    )
    candidates = adaptive_join(
        edges.select("*", endpoints), one_hop_min, ["node"]
    ).select(endpoints, "choice")
    return candidates.groupBy("node").agg(F.min("choice")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for side in "ab":
        edges = adaptive_join(edges, mapping.toDF(side, f"new_{side}"), [side])
    remaining = edges.filter("new_a != new_b")
    return remaining.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
