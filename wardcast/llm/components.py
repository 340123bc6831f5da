"""Distributed connected components for graphs of any size and degree."""

import math
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.groups import with_group_aggregates
from wardcast.runtime import materialize, ship_package

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id in its component as ``root``.

    Root nodes have no row of their own. Each task first runs union-find on its local edges. Large-star and small-star
    steps (Kiveris et al., 2014) then alternate until the graph is a star forest, in a logarithmic number of steps.
    """
    ship_package(edges_df.sparkSession)
    edges_df = materialize(edges_df)

    def merge_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[1].to_pylist()) for batch in batches
        )
        return map(_find_local_roots, batched(pairs, edges_per_task))

    n_tasks = max(math.ceil(edges_df.count() / edges_per_task), 1)
    components_df = materialize(
        edges_df.coalesce(n_tasks).mapInArrow(
            merge_local_components, "node long, root long"
        )
    )
    while not _is_star_forest(components_df):
        components_df = _small_star(_large_star(components_df))
    return components_df


def _find_local_roots(pairs: tuple[tuple[int, int], ...]) -> pa.RecordBatch:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for pair in pairs:
        smaller_root, larger_root = sorted(map(find_root, pair))
        if smaller_root != larger_root:
            parents[larger_root] = smaller_root
    return pa.record_batch(
        [list(parents), [find_root(node) for node in parents]], schema=_EDGE_SCHEMA
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, is_upper)")
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("max(is_upper) = 1 AND count(*) > 1").alias("bent"))
        .filter("bent")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    neighbours_df = with_group_aggregates(
        bidirectional_df, "centre", "other", [F.min("other").alias("least")]
    )
    new_edges_df = neighbours_df.filter("other > centre").selectExpr(
        "other AS node", "least(least, centre) AS root"
    )
    return materialize(new_edges_df.distinct())


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_aggregates(
        edges_df, "node", "root", [F.min("root").alias("least")]
    )
    return materialize(
        neighbours_df.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()
    )
