"""Iterative graph algorithms, checkpointed so that a lost executor costs at most one iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.frames import MAX_BROADCAST_IDS, prepare_for_skew_join
from threadmill.session import get_shuffle_partitions
from threadmill.sources.scratch import IterationCheckpointer, materialize

_STEPS_PER_PASS = 9
_MAX_FILTER_IDS = 200


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank per node ``id`` as ``value``, with mean 1, to a relative ``tolerance``.

    ``edges`` has ``src``, ``dst`` and ``weight``. Dangling nodes distribute their value to all
    nodes, which only scales the result. So this solves ``value = 1 + A value``, where A is the
    damped transition matrix, and normalizes once at the end. A residual of at most e at every node
    implies a relative error of at most e, so the convergence criterion is an error bound.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = edges.join(prepare_for_skew_join(out_weights), "src").select(
        "src", "dst", (F.expr("weight / total") * damping).alias("share")
    )
    initial_residuals = transitions.groupBy(F.col("dst").alias("id")).agg(
        F.sum("share").alias("residual")
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(initial_residuals.withColumn("value", F.lit(1.0)))

    # Nodes without in-edges stay at 1, so the initial residuals already cover their out-edges.
    active_edges = materialize(
        transitions.join(state.selectExpr("id AS src"), "src", "left_semi")
    )
    max_residual = float("inf")
    while max_residual > tolerance / (2 + tolerance):
        state, max_residual = _apply_best_correction(
            checkpointer.store(_propagate_residual(state, active_edges)), damping
        )

    ranks = nodes.join(state.select("id", "value"), "id", "left").fillna(1.0, ["value"])
    return ranks.withColumn(
        "value", F.col("value") / ranks.agg(F.avg("value")).scalar()
    )


def _propagate_residual(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Repeatedly propagate the residual ``r0`` along the edges, producing ``r1``, ``r2`` and so on.

    Each step shuffles only its own term and uses a hash join so the edges are never sorted. All
    steps reuse one shuffle of the edges, and terms are joined on their aggregates' partitioning.
    """
    # Joins would infer this filter for only some uses of a step, which would prevent shuffle reuse.
    edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    terms = current_term = state.selectExpr("id", "value", "residual AS r0")
    for step in range(_STEPS_PER_PASS):
        src_residuals = prepare_for_skew_join(
            current_term.selectExpr("id AS src", f"r{step} AS held")
        )
        contributions = edges.join(src_residuals.hint("shuffle_hash"), "src")
        next_residual = F.expr(f"sum(share * held) AS r{step + 1}")
        current_term = contributions.groupBy(F.col("dst").alias("id")).agg(
            next_residual
        )
        terms = terms.join(current_term.hint("merge"), "id", "left")
    return terms.fillna(0.0, terms.columns[3:])


def _apply_best_correction(terms: DataFrame, damping: float) -> tuple[DataFrame, float]:
    """Add a weighted sum of residual terms to the values. Return the state and its max residual.

    Plain iteration gives every term weight 1. Least-squares weights (restarted GMRES) need about
    half the iterations, and are used whenever they achieve plain iteration's guaranteed reduction.
    """
    index_pairs = list(combinations_with_replacement(range(_STEPS_PER_PASS + 1), 2))
    dot_products_sql = ", ".join(
        f"coalesce(sum(r{i} * r{j}), 0)" for i, j in index_pairs
    )
    dot_products, norm_before = terms.selectExpr(
        f"array({dot_products_sql})", "coalesce(sum(abs(r0)), 0)"
    ).first()
    gram = np.zeros((_STEPS_PER_PASS + 1,) * 2)
    for (i, j), dot_product in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product
    # Adding term j to the values reduces the residual by r(j) - r(j + 1).
    diff_matrix = -np.diff(np.eye(_STEPS_PER_PASS + 1))
    fitted_weights = np.linalg.lstsq(
        diff_matrix.T @ gram @ diff_matrix, diff_matrix.T @ gram[0], rcond=None
    )[0]

    for weights in (fitted_weights, np.ones(_STEPS_PER_PASS)):
        state = terms.selectExpr(
            "id",
            f"value + {_build_weighted_sum_sql(weights)} AS value",
            f"r0 - {_build_weighted_sum_sql(diff_matrix @ weights)} AS residual",
        )
        max_residual, norm_after = state.selectExpr(
            "max(abs(residual))", "sum(abs(residual))"
        ).first()
        if (norm_after or 0.0) <= norm_before * damping**_STEPS_PER_PASS:
            break
    return state, max_residual or 0.0


def _build_weighted_sum_sql(weights: Sequence[float]) -> str:
    return (
        "("
        + " + ".join(f"{weight:.17e} * r{j}" for j, weight in enumerate(weights))
        + ")"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``src`` and ``dst`` node with its component's lowest id, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic rather than linear in the length of the longest chain.
    """
    oriented_edges = edges.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    current_edges = oriented_edges.filter("high > low")
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(current_edges):
        large_star_df = _with_lowest_neighbour(current_edges, "low")
        current_edges = checkpointer.store(
            large_star_df.selectExpr("high", "nvl(lowest, low) AS low").distinct()
        )
        small_star_df = _with_lowest_neighbour(current_edges, "high")
        rewired_edges = small_star_df.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
        current_edges = checkpointer.store(rewired_edges)
    return current_edges.selectExpr(
        "explode(array(high, low)) AS id", "low AS component"
    ).distinct()


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the endpoint's ``lowest`` out-neighbour. The join is salted for high-degree nodes."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    salt = F.pmod(F.xxhash64("high", "low"), get_shuffle_partitions(edges.sparkSession))
    salted_edges = edges.withColumn("salt", salt)
    salted_neighbours = (
        salted_edges.select(endpoint_col, "salt")
        .distinct()
        .join(min_neighbours, endpoint_col)
    )
    return salted_edges.join(salted_neighbours, [endpoint_col, "salt"], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or linked to exactly one."""
    centres_by_node = edges.selectExpr(
        "explode(array(high, low)) AS id", "low"
    ).groupBy("id")
    return (
        centres_by_node.agg(F.expr("min(low) < max(low) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def bipartite_core(
    edges: DataFrame, sides: tuple[str, str], min_degree: int
) -> dict[str, DataFrame]:
    """Return the nodes of the k-core by side, where k is ``min_degree``.

    Each node has its ``total`` edge count and its ``degree`` within the core. Low-degree nodes are
    pruned from the two sides alternately, which lowers their neighbours' degrees. Each side keeps
    the edges sorted by its own nodes, and checkpoints them again whenever half have been removed.
    """
    node_checkpointers, edge_checkpointers = (
        {side: IterationCheckpointer() for side in sides} for _ in range(2)
    )
    degree_aggs = (F.count("*").alias("total"), F.count("*").alias("degree"))
    nodes = {
        side: node_checkpointers[side].store(edges.groupBy(side).agg(*degree_aggs))
        for side in sides
    }
    edges_by_side = dict.fromkeys(sides, edges)
    checkpoint_sizes = dict.fromkeys(sides, math.inf)
    is_low_degree = F.col("degree") < min_degree
    for iteration, (side, other_side) in enumerate(cycle([sides, sides[::-1]])):
        prune_count, edge_count = (
            nodes[side].agg(F.count_if(is_low_degree), F.sum("degree")).first()
        )
        if not prune_count and iteration:
            break
        if not prune_count:
            continue
        if 2 * edge_count <= checkpoint_sizes[side]:
            remaining_edges = (
                edges_by_side[side]
                .join(nodes[side], side, "semi")
                .join(nodes[other_side], other_side, "semi")
            )
            edges_by_side[side], checkpoint_sizes[side] = (
                edge_checkpointers[side].store(
                    remaining_edges.orderBy(side, other_side)
                ),
                edge_count,
            )
        pruned_nodes, nodes[side] = nodes[side].filter(is_low_degree).select(
            side
        ), nodes[side].filter(~is_low_degree)
        removed_edge_counts = (
            _edges_of(pruned_nodes, prune_count, edges_by_side[side])
            .groupBy(other_side)
            .count()
        )
        joined_df = nodes[other_side].join(removed_edge_counts, other_side, "left")
        nodes[other_side] = node_checkpointers[other_side].store(
            joined_df.selectExpr(
                other_side, "total", "degree - coalesce(count, 0) AS degree"
            )
        )
    return nodes


def _edges_of(nodes: DataFrame, size: int, edges: DataFrame) -> DataFrame:
    """Return the edges of ``size`` nodes. Small sets use an IN filter to skip sorted files."""
    (side,) = nodes.columns
    if size <= _MAX_FILTER_IDS:
        return edges.filter(F.col(side).isin([node for (node,) in nodes.collect()]))
    return edges.join(
        F.broadcast(nodes) if size <= MAX_BROADCAST_IDS else nodes, side, "semi"
    )
