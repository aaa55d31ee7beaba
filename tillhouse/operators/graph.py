"""Connected components and PageRank for undirected graphs, given as edge lists with endpoints ``a`` and ``b``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import materialize, materialize_pass

_CONVERGENCE_CHECK_INTERVAL = 3
_MAX_ITERATIONS = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node with the lowest
    hash among itself and its neighbours, which shrinks any graph, including long chains, by a constant factor per
    pass. The first pass orders by node ID instead, so a star centred on its smallest node contracts in one pass.
    """
    edges = materialize(_distinct_edges(edges))
    contractions = []
    while not edges.isEmpty():
        min_priority = F.min(
            F.least(
                _node_priority("node", len(contractions)),
                _node_priority("other", len(contractions)),
            )
        )
        representatives = materialize(
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(min_priority["id"].alias("component"))
        )
        contractions.append(representatives)
        relabelled = lookup_join_all(
            edges,
            {
                "a": representatives.toDF("a", "merged_a"),
                "b": representatives.toDF("b", "merged_b"),
            },
        )
        edges = materialize_pass(
            _distinct_edges(relabelled.select("merged_a", "merged_b").toDF("a", "b")),
            len(contractions),
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        joined = lookup_join(
            representatives, labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its number of ``neighbours`` and its PageRank ``score``; scores sum to 1.

    ``edges`` must contain each edge once, with a positive ``weight``. Each score has a relative error of at most
    ``tolerance``. Undirected edges allow Chebyshev acceleration, which needs about a third of the steps of power
    iteration. Scores are never broadcast, as that would collect them on the driver in every iteration.
    """
    edges = materialize(edges.select("a", "b", "weight").repartition("a", "b"))
    arcs = _symmetrize_edges(edges, "weight")
    dst_node = F.col("other").alias("node")
    nodes = materialize(
        arcs.groupBy(dst_node).agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )

    # Scores are scaled to a mean of 1 while iterating. The stationary distribution of an undamped random walk is
    # proportional to strength (weighted degree).
    initial_score = (1 - damping) + damping * F.col("strength") / nodes.agg(
        F.avg("strength")
    ).scalar()
    state = materialize(
        nodes.withColumn("score", initial_score).withColumn("former", F.col("score"))
    )
    contribution = (F.col("score") / F.col("strength")).alias("share")
    power_step = (1 - damping) + damping * F.sum(F.col("share") * F.col("weight"))
    with _cached_edge_joiner(arcs, edges.rdd.getNumPartitions()) as join_arcs:
        for iteration, omega in enumerate(
            islice(_iter_chebyshev_weights(damping), _MAX_ITERATIONS), start=1
        ):
            power_scores = (
                join_arcs(state.select("node", contribution))
                .groupBy(dst_node)
                .agg(power_step.alias("plain"))
            )
            joined = power_scores.join(state.drop("plain").hint("merge"), "node")
            chebyshev_update = {
                "score": omega * F.col("plain") + (1 - omega) * F.col("former"),
                "former": F.col("score"),
            }
            state = materialize_pass(joined.withColumns(chebyshev_update), iteration)
            if iteration % _CONVERGENCE_CHECK_INTERVAL == 0 and _has_converged(
                state, damping, tolerance
            ):
                return state.select(
                    "node",
                    "neighbours",
                    (F.col("plain") / nodes.count()).alias("score"),
                )
    raise ArithmeticError(
        f"PageRank has not come within {tolerance} at a damping of {damping}."
    )


@contextmanager
def _cached_edge_joiner(
    arcs: DataFrame, partitions: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins a DataFrame with one row per ``node`` to the directed edges in ``arcs``.

    The edges are shuffled, sorted and cached once, so each join shuffles only the node DataFrame. Edges of
    high-degree nodes are salted across tasks, and the matching node rows are replicated for each salt value.
    """
    hot_nodes = find_hot_keys(arcs, ["node"])
    num_salts = hot_nodes.pieces() if hot_nodes else F.lit(1)
    join_keys = ["node", "piece"]
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = arcs.withColumn(
        "piece", F.pmod(F.xxhash64("other"), num_salts).cast("int")
    )
    # A join reuses the cached partitioning and sort order only if the cache is populated and has several partitions.
    cached = (
        salted.repartition(max(partitions, 2), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        cached.count()
        yield lambda nodes: cached.join(
            nodes.withColumn("piece", all_salts).hint("merge"), join_keys
        )
    finally:
        cached.unpersist()


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Check whether the residual ``plain - former`` is small enough to bound every score's relative error.

    Residuals proportional to the teleport term cause the same relative error in the scores, and residuals
    proportional to strength cause errors proportional to strength. Each kind is allowed half of the tolerance.
    """
    min_score_per_strength = state.agg(
        F.min(F.col("plain") / F.col("strength"))
    ).scalar()
    max_residual = (
        (1 - damping) * tolerance / 2 * (1 + F.col("strength") * min_score_per_strength)
    )
    return state.where(F.abs(F.col("plain") - F.col("former")) > max_residual).isEmpty()


def _iter_chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def _node_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        (F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)).alias("lot"),
        F.col(node_col).alias("id"),
    )


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    forward = F.struct(F.col("a").alias("node"), F.col("b").alias("other"))
    reverse = F.struct(F.col("b").alias("node"), F.col("a").alias("other"))
    return edges.select(F.inline(F.array(forward, reverse)), *extra_cols)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
