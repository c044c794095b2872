"""Connected components and hierarchy depths.

Both algorithms typically need a number of iterations logarithmic in the longest path length. Each
iteration is written to the shared folder, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterlake.operators.joins import lookup_join
from rosterlake.session import register_module_by_value
from rosterlake.storage import (
    escape_glob,
    materialize,
    get_shared_folder,
    staging_folder,
)

register_module_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000
# Pointer doubling may grow the path table by this factor or to this many rows, whichever is larger.
SHORTCUT_GROWTH = 4
SHORTCUT_ALLOWANCE = 2_000_000


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per ``node`` in the edge list (``a``, ``b``), with its ``component``.

    Each component is identified by one of its nodes. In each iteration, tasks contract bounded
    chunks of edges into local roots. A node that occurs in multiple chunks connects their roots,
    and these edges form the next, smaller graph. A hub appears once per chunk regardless of degree.
    """
    levels = []
    while True:
        levels.append(materialize(_find_local_roots(edges_df, edges_per_chunk)))
        multi_root_df = levels[-1].filter(F.size("roots") > 1)
        if multi_root_df.isEmpty():
            break
        edges_df = multi_root_df.select(
            explode("roots").alias("a"), col("root").alias("b")
        )

    components_df = levels.pop().select("node", col("root").alias("component"))
    for level_df in reversed(levels):
        roots_df = components_df.withColumnRenamed("node", "root")
        components_df = lookup_join(
            level_df.select("node", "root"), roots_df, ["root"], "left"
        ).select("node", coalesce("component", "root").alias("component"))
    return components_df


def _find_local_roots(edges_df: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return each node's local ``roots`` across chunks, with the minimum-rank one as ``root``.

    Nodes are ranked by hash so that a path of ascending IDs does not contract one node at a time.
    Sorting the edges by their first node co-locates each star subgraph and splits large ones.
    """
    endpoints = sort_array(
        array(
            *(struct(xxhash64(end).alias("rank"), col(end).alias("id")) for end in "ab")
        )
    )
    sorted_edges_df = (
        edges_df.select(endpoints.alias("ends"))
        .selectExpr("ends[0].id AS a", "ends[1].id AS b")
        .distinct()
        .orderBy("a", "b")
        .selectExpr("a", "b", "xxhash64(a) AS a_rank", "xxhash64(b) AS b_rank")
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield _contract_chunk(chunk)

    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        sorted_edges_df.mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}"
        )
        .groupBy("node")
        .agg(
            collect_set("root").alias("roots"),
            min_by("root", struct(xxhash64("root"), "root")).alias("root"),
        )
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-rank node of its connected component within the chunk."""
    endpoints = pa.concat_tables(
        edges.select([f"{end}_rank", end]).rename_columns(["rank", "id"])
        for end in "ab"
    )
    distinct_nodes = endpoints.group_by(["rank", "id"]).aggregate([])
    nodes = distinct_nodes.sort_by([("rank", "ascending"), ("id", "ascending")])[
        "id"
    ].combine_chunks()
    a, b = (pc.index_in(edges[end], nodes).to_numpy() for end in "ab")
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def compute_descendant_depths(edges_df: DataFrame, root_id: str) -> DataFrame:
    """Return the minimum ``depth`` of each ``item`` that reaches ``root_id`` via ``parent`` edges.

    Direct children have depth 1. Items may have multiple parents, and edges may form cycles. Only
    internal nodes take part in the iterations; leaf nodes are joined in at the end.
    """
    spark = edges_df.sparkSession
    edges_df = edges_df.select("item", "parent").dropna()
    parents_df = edges_df.select(col("parent").alias("item")).distinct()
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        depths_df = materialize(
            _compute_inner_depths(
                edges_df.join(parents_df, "item", "semi"), root_id, folder
            )
        )
    joined_df = lookup_join(
        edges_df, depths_df.withColumnRenamed("item", "parent"), ["parent"], "left"
    )
    depth = when(col("parent") == root_id, 1).otherwise(col("depth") + 1)
    return (
        joined_df.filter(depth.isNotNull())
        .groupBy("item")
        .agg(F.min(depth).alias("depth"))
    )


def _compute_inner_depths(edges_df: DataFrame, root_id: str, folder: str) -> DataFrame:
    """Compute the depths of internal nodes by pointer doubling.

    Each row is a path of ``hops`` edges from ``item`` to ``ancestor``; a null ancestor is the root.
    Each iteration resolves items whose ancestors are resolved and extends the other paths to their
    ancestors' ancestors. If items with many parents would push the row count over the limit, the
    unresolved paths keep their length. An iteration that resolves nothing means no deeper items
    exist.

    Each iteration is written to ``folder`` as Parquet. A checkpoint would retain its plan's size
    estimate, which each self-join squares until the number is too large for the planner to handle.
    """
    ancestor = nullif("parent", lit(root_id)).alias("ancestor")
    paths_df = edges_df.select("item", ancestor, lit(1).alias("hops"))
    max_rows = prev_n_resolved = 0
    for iteration in itertools.count():
        location = f"{folder}/{iteration}"
        _keep_shortest_paths(paths_df).write.parquet(location)
        state_df = edges_df.sparkSession.read.schema(paths_df.schema).parquet(
            escape_glob(location)
        )
        n_resolved, n_unresolved, doubled_size = _measure_progress(state_df)
        if n_resolved == prev_n_resolved or not n_unresolved:
            return state_df.filter("ancestor IS NULL").select(
                "item", col("hops").alias("depth")
            )
        max_rows = max_rows or max(SHORTCUT_GROWTH * n_unresolved, SHORTCUT_ALLOWANCE)
        prev_n_resolved = n_resolved

        unresolved_df = state_df.filter("ancestor IS NOT NULL")
        resolved_df = state_df.filter("ancestor IS NULL")
        retained_df, lookup_df = (
            (resolved_df, state_df)
            if doubled_size <= max_rows
            else (state_df, resolved_df)
        )
        next_hops_df = lookup_df.toDF("ancestor", "next_ancestor", "next_hops").hint(
            "merge"
        )
        extended_df = unresolved_df.join(next_hops_df, "ancestor").selectExpr(
            "item", "next_ancestor AS ancestor", "hops + next_hops AS hops"
        )
        paths_df = retained_df.unionByName(extended_df)


def _keep_shortest_paths(paths_df: DataFrame) -> DataFrame:
    """Keep the shortest path to each ancestor, or only to the root once an item has reached it."""
    reached_root = bool_or(col("ancestor").isNull()).over(Window.partitionBy("item"))
    return (
        paths_df.groupBy("item", "ancestor")
        .agg(F.min("hops").alias("hops"))
        .withColumn("settled", reached_root)
        .filter("ancestor IS NULL OR NOT settled")
        .drop("settled")
    )


def _measure_progress(state: DataFrame) -> tuple[int, int, int]:
    """Count the resolved rows, the unresolved rows and the rows a doubling step would produce."""
    endpoint_structs = (
        "named_struct('node', item, 'settled', int(ancestor IS NULL), 'above', 1, 'below', 0), "
        "named_struct('node', ancestor, 'settled', 0, 'above', 0, 'below', 1)"
    )
    node_counts_df = (
        state.selectExpr(f"inline(array({endpoint_structs}))")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("settled", "above", "below")))
    )
    totals = node_counts_df.selectExpr(
        "sum(settled)", "sum(below)", "sum(above * below)"
    ).first()
    return tuple(total or 0 for total in totals)
