"""Graph algorithms as iterative joins. Materializing truncates lineage and frees the prior result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.skew import build_lookup_table
from waybill.sources.scratch import staging, make_iterative_materializer

_PATH_STEPS_PER_STAGE = 3
_PAGERANK_STEPS_PER_STAGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``src``, ``dst``) with its component's minimum as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a path of n nodes takes about log n iterations. Neighbours are
    never collected into a list; a high-degree node is a hot key in an aggregation and a join.
    """
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS root"
    )
    materialize = make_iterative_materializer(edges.sparkSession)
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.unionByName(links.selectExpr("root AS node", "root").distinct())


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and its ``legs`` from each ``src`` to each other reachable ``dst``.

    Ties on cost are broken by fewest legs. ``edges`` must have one row per ``src`` and ``dst``
    with a positive cost, and should be materialized. Each iteration extends only the paths that
    improved in the previous one.
    """
    next_edges = edges.selectExpr("src AS via", "dst AS next_stop", "cost AS next_cost")
    paths = edges.selectExpr("src", "dst", "cost", "1 AS legs", "true AS improved")
    materialize = make_iterative_materializer(edges.sparkSession)
    while True:
        for _ in range(_PATH_STEPS_PER_STAGE):
            paths = _extend(paths, next_edges)
        paths = materialize(paths)
        if paths.filter("improved").isEmpty():
            return paths.drop("improved")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node`` in a graph (``src``, ``dst``, ``weight``).

    With probability ``damping`` the random walk follows an edge in proportion to its weight.
    Otherwise it teleports to a random node, as it always does from a dangling node. Teleport mass
    is computed once per stage rather than per iteration, so an iteration is one join and one
    aggregation. Stops when a stage changes at most ``tolerance`` of the total rank. ``edges``
    should be materialized.
    """
    spark = edges.sparkSession
    out_weights = build_lookup_table(edges, ["src"], F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
    # Add a zero-weight self-loop to every node to retain nodes with no incoming edges.
    self_loops = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    materialize = make_iterative_materializer(spark)
    with staging(spark) as stage:
        transitions = stage(
            transitions.unionByName(
                self_loops.selectExpr("src", "src AS dst", "0D AS share")
            )
        )
        nodes = transitions.groupBy(F.col("src").alias("node")).agg(
            (1 - F.sum("share")).alias("jumps")
        )
        ranks = materialize(
            nodes.withColumns({"mass": F.lit(1.0), "before": F.lit(0.0)})
        )
        while True:
            total_mass, delta, teleport_mass = ranks.selectExpr(
                "sum(mass)", "sum(abs(mass - before))", "avg(mass * jumps)"
            ).first()
            if total_mass is None or delta <= tolerance * total_mass:
                return ranks.select(
                    "node", (F.col("mass") / (total_mass or 1)).alias("rank")
                )
            ranks = ranks.withColumn("before", F.col("mass"))
            for _ in range(_PAGERANK_STEPS_PER_STAGE):
                ranks = _run_pagerank_step(ranks, transitions, teleport_mass)
            ranks = materialize(ranks)


def _find_min_neighbour(links: DataFrame) -> DataFrame:
    return build_lookup_table(links, ["node"], F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        links.selectExpr("node AS larger", "root AS node")
        .join(_find_min_neighbour(links), "node", "left")
        .selectExpr("larger AS node", "coalesce(least, node) AS root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    return (
        links.join(_find_min_neighbour(links), "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, is_leaf)"
    ).groupBy("node")
    endpoints = endpoints.agg(
        F.sum("is_leaf").alias("roots"), F.count("*").alias("degree")
    )
    return endpoints.filter("roots > 0 AND degree > 1").isEmpty()


def _extend(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
    # Emit each path alongside its extensions so that ``paths`` appears only once in the plan.
    candidates = paths.join(
        next_edges, F.expr("dst = via AND improved"), "left"
    ).selectExpr(
        "src",
        """inline(array(
            struct(dst, cost, legs, false AS improved),
            struct(next_stop AS dst, cost + next_cost AS cost, legs + 1 AS legs, true AS improved)
        ))""",
    )
    return (
        candidates.filter("dst != src")
        .groupBy("src", "dst")
        .agg(F.min(F.struct("cost", "legs", "improved")).alias("best"))
        .select("src", "dst", "best.*")
    )


def _run_pagerank_step(
    ranks: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    node_attrs = (
        F.max(F.when(F.expr("src = dst"), F.col(c))).alias(c)
        for c in ("jumps", "before")
    )
    return (
        transitions.join(ranks, F.col("src") == F.col("node"))
        .groupBy(F.col("dst").alias("node"))
        .agg(
            *node_attrs,
            (teleport_mass + F.sum(F.col("share") * F.col("mass"))).alias("mass"),
        )
    )
