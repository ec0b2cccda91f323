"""The trip flow network: station importance and communities.

The graph's nodes are station ids and its edges are routes weighted by trip
counts, so it grows with the number of stations, never with trips. The edge
table is built with one partially aggregated pass over the trips and written
once; iterations then run as DataFrame joins over edges and nodes, written to
the shared folder every few steps to keep plans short and survive executor
loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

DAMPING = 0.85


def route_edges(trips: DataFrame) -> DataFrame:
    """``(src, dst, w)``: trips per ordered station pair, loops included."""
    return trips.groupBy(F.col("start_station").alias("src"), F.col("end_station").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def flow_rank(
    trips: DataFrame,
    damping: float = DAMPING,
    max_iterations: int = 500,
    tolerance: float = 1e-10,
    steps_per_check: int = 4,
) -> DataFrame:
    """Weighted PageRank of stations; ranks sum to 1.

    r(v) = (1 - d) / N + d * (sum over u with out(u) > 0 of r(u) w(u, v) / out(u)
    + sum over u with out(u) = 0 of r(u) / N).

    With c(v) the mass that real links carry into v, the teleport and
    dangling mass together are 1 - d * sum(c), shared equally, so each step
    is r'(v) = d c(v) + (1 - d sum(c)) / N. The sum is a scalar subquery of
    the same plan. The iteration converges at the rate of d times the
    second eigenvalue of the link matrix, and stops when no rank moves more
    than ``tolerance`` over ``steps_per_check`` steps.
    """
    edges = materialize(route_edges(trips), "flow-rank-edges")
    out = edges.groupBy(F.col("src").alias("station")).agg(F.sum("w").alias("out"))
    nodes = materialize(
        edges.select(F.col("src").alias("station")).union(edges.select(F.col("dst").alias("station"))).distinct(),
        "flow-rank-nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("station", F.lit(None).cast("double").alias("flow_rank"))
    links = materialize(
        edges.join(out.withColumnRenamed("station", "src"), "src").select(
            "src", "dst", (F.col("w") / F.col("out")).alias("p")
        ),
        "flow-rank-links",
    )
    # Links are bounded by stations squared; broadcast them behind a row check.
    links = broadcast_if_small(links)
    # Start near the answer: the teleport share plus each station's share of
    # all arriving trips.
    arrivals = edges.groupBy(F.col("dst").alias("station")).agg(F.sum("w").alias("a"))
    total = edges.agg(F.sum("w")).scalar()
    ranks = materialize(
        nodes.join(arrivals, "station", "left").select(
            "station",
            ((1.0 - damping) / n + damping * F.coalesce(F.col("a"), F.lit(0)) / total).alias("rank"),
        ),
        "flow-rank-start",
    )
    checked = ranks
    for step in range(1, max_iterations + 1):
        inflow = links.join(ranks.select(F.col("station").alias("src"), "rank"), "src").select(
            F.col("dst").alias("station"), (F.col("rank") * F.col("p")).alias("c")
        )
        carried = inflow.agg(F.sum("c")).scalar()
        # Nodes without inflow get only the shared part: a union and one
        # aggregate, no join.
        ranks = nodes.select("station", F.lit(0.0).alias("c")).unionByName(inflow).groupBy("station").agg(
            (damping * F.sum("c") + (1.0 - damping * carried) / n).alias("rank")
        )
        # Written every step: a step's plan then holds one scalar subquery.
        ranks = materialize(ranks, "flow-rank-ranks")
        if step % steps_per_check == 0:
            change = ranks.join(checked.select("station", F.col("rank").alias("before")), "station").agg(
                F.max(F.abs(F.col("rank") - F.col("before"))).alias("d")
            ).first()["d"]
            checked = ranks
            if change is None or change < tolerance:
                break
    return ranks.select("station", F.col("rank").alias("flow_rank"))


def communities(trips: DataFrame) -> DataFrame:
    """Groups of stations that mostly exchange trips among themselves.

    Every station starts alone. In each round all groups that are each other's
    best partner merge, as long as that raises the modularity: the share of
    trips inside groups above what the stations' traffic alone predicts. It
    ends when no merge does. Loops are ignored, equal gains go to the lowest
    labels. Output: ``station``, ``community`` (its lowest station id) and
    ``community_size``.
    """
    edges = route_edges(trips).where(F.col("src") != F.col("dst"))
    pairs = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.sum("w").alias("w"))
    pairs = materialize(pairs, "community-pairs")
    total = float(pairs.agg(F.sum("w")).first()[0] or 1.0)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("station"), "w")
    stations = ends.groupBy("station").agg(F.sum("w").alias("t")).select("station", F.col("station").alias("label"), "t")
    stations = materialize(stations, "community-labels")
    gain = F.col("w") / total - F.col("t_low") * F.col("t_high") / (2 * total * total)
    rank = F.max(F.struct("gain", (-F.col("low")).alias("low"), (-F.col("high")).alias("high"))).alias("m")
    low, high = F.least("label_a", "label_b").alias("low"), F.greatest("label_a", "label_b").alias("high")
    # There are many rounds on little data, so a round is one query and writes one table.
    while True:
        groups = stations.groupBy("label").agg(F.sum("t").alias("t"))
        between = pairs.join(stations.selectExpr("station AS a", "label AS label_a"), "a").join(
            stations.selectExpr("station AS b", "label AS label_b"), "b"
        ).where("label_a != label_b").groupBy(low, high).agg(F.sum("w").alias("w"))
        partners = between.join(groups.selectExpr("label AS low", "t AS t_low"), "low").join(
            groups.selectExpr("label AS high", "t AS t_high"), "high"
        ).select("low", "high", gain.alias("gain")).where("gain > 0")
        best = partners.selectExpr("explode(array(low, high)) AS label", "*").groupBy("label").agg(rank)
        # Both partners chose the pair: it appears twice.
        merges = best.groupBy("m.low", "m.high").agg(F.count("*").alias("n")).where("n = 2")
        stations = materialize(
            stations.join(merges.selectExpr("-high AS label", "-low AS new"), "label", "left").selectExpr(
                "station", "coalesce(new, label) AS label", "t", "new IS NOT NULL AS merged"
            ),
            "community-labels",
        )
        if stations.where("merged").isEmpty():
            break
    sizes = stations.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return stations.join(sizes, "label").select("station", F.col("label").alias("community"), "community_size")
