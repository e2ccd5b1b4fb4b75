"""Connected components of an undirected graph with DataFrame operations.

The alternating large-star / small-star procedure of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), converges in a
logarithmic number of rounds.  Each round is two aggregates and two joins:

* large-star: every node ``u`` links each larger neighbour to ``m(u)``, the
  least of ``u`` and its neighbours;
* small-star: every node links itself and its smaller neighbours to the
  least of them.

Node degrees are never collected into a list: minima are partial aggregates
and hub nodes (one identifier shared by a third of the rows) are handled by
adaptive skew-join splitting.  Each round's edges are checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor costs at
most one round.  Nodes may be any orderable type; the component id is the
least node of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROUNDS = 64


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_directions(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        linked.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """``(node, component)`` for every node of ``nodes`` (column ``node``).

    ``edges`` has columns ``u`` and ``v`` (undirected; self loops and repeats
    are fine).  The component is the least node reachable from the node.
    """
    e = edges.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    e = e.distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        if nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty():
            e = nxt
            break
        e = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every edge joins a node to its component's least node.
    pointers = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    pointers = pointers.groupBy("node").agg(F.min("component").alias("component"))
    return nodes.select("node").distinct().join(pointers, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
