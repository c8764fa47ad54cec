"""Connected components by randomised contraction.

Each step merges every node into the lowest-ranked of itself and its neighbours under a
pseudo-random ordering. The graph shrinks by a constant factor per step regardless of topology, and
fully contracted components drop out, so even long chains take O(log n) steps and linear total work.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from benefold.operators import skew
from benefold.sources.scratch import materialize


def _bidirectional_edges(a: Column, b: Column) -> Column:
    return inline(
        array(
            struct(a.alias("node"), b.alias("other")),
            struct(b.alias("node"), a.alias("other")),
        )
    )


def _relabel(
    df: DataFrame, columns: Sequence[str], mapping: DataFrame, n_edges: int
) -> DataFrame:
    """Map each of `columns` from `node` to `target` using `mapping`, keeping unmatched values.

    `n_edges` is an upper bound on the row count of `mapping`. Values are replaced only after all
    joins, because the original values keep a hub node's rows spread across partitions.
    """
    joined = df
    for column in columns:
        targets = mapping.toDF(column, f"new_{column}")
        if n_edges > skew.MAX_BROADCAST_ROWS:
            joined = skew.salted_join(
                joined, targets, [column], census=df, by=df.columns
            )
        else:
            joined = joined.join(broadcast(targets), column, "left")
    relabelled = {column: coalesce(f"new_{column}", column) for column in columns}
    return joined.withColumns(relabelled).select(df.columns)


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's merge `target`: the lowest-ranked of itself and its neighbours.

    Each ordering is used for two steps, so a star collapses regardless of its hub's rank.
    """

    def rank_key(name: str) -> Column:
        return struct(
            xxhash64(lit(step // 2), name).alias("rank"), col(name).alias("id")
        )

    lowest_ranked = F.min(least(rank_key("node"), rank_key("other")))
    return edges.groupBy("node").agg(lowest_ranked["id"].alias("target"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that has an edge to another node.

    `edge_list` has two columns and is treated as undirected. Each component is identified by one of
    its nodes, chosen deterministically for a given set of edges.
    """
    edges = edge_list.select(_bidirectional_edges(*map(col, edge_list.columns)))
    steps = []
    while True:
        edges = materialize(
            edges.filter(col("node") != col("other")).distinct(), "edges"
        )
        n_edges = edges.count()
        if steps and not n_edges:
            break
        targets = _merge_targets(edges, len(steps))
        steps.append((targets, n_edges))
        edges = _relabel(edges, ["node", "other"], targets, n_edges)

    components, _ = steps.pop()
    for targets, n_edges in reversed(steps):
        components = _relabel(targets, ["target"], components, n_edges)
    return components.toDF("node", "component")


def summarize_components(
    nodes: DataFrame, edge_list: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Return each `node` with `aggregates` computed over its component's rows in `nodes`.

    An isolated node forms its own component.
    """
    members = materialize(
        nodes.join(connected_components(edge_list), "node", "left").withColumn(
            "component", coalesce("component", "node")
        ),
        "components",
    )
    summaries = members.groupBy("component").agg(*aggregates)
    labelled = skew.salted_join(
        members.select("node", "component"), summaries, ["component"]
    )
    return labelled.drop("component")
