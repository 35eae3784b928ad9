"""Graph algorithms implemented as joins over an edge table with columns ``src`` and ``dst``.

Any additional columns, such as ``fill_id``, identify independent graphs, which are all processed
together. No algorithm has a depth limit, and all of them support cycles. Each iteration is materialized
to the shared scratch directory. This keeps query plans short, limits the cost of a lost executor to one
iteration, and makes both sides of the next join plain scans, which adaptive query execution needs to
split skewed partitions. Each iteration's output is deleted once the next one is written.

Computing components introduces its own skew, as all members end up pointing to one node. For large
graphs the joins on those pointers are salted, regardless of the session's adaptive execution settings.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.operators.keyed import union_by_name
from gapcube.operators.salting import salted_lookup
from gapcube.scratch import materialize, materialize_counting, release

# Hops between materializations. Higher values need fewer iterations; lower values waste less work in the last one.
HOPS_PER_PASS = 4

# Depth at which an unfinished breadth-first search starts increasing its stride.
DEEP_SEARCH_THRESHOLD_HOPS = 16

# Maximum number of remaining edges for which all reachable pairs are enumerated (at most this value squared).
MAX_SMALL_CORE_EDGES = 4096

# Maximum number of pointers that fit in one task, even if they all point to the same node.
MAX_UNSALTED_POINTERS = 1 << 21

JoinFunction = Callable[..., DataFrame]


def _select_join_strategy(
    pointer_count: int, max_unsalted_pointers: int
) -> JoinFunction:
    return (
        salted_lookup
        if pointer_count > max_unsalted_pointers
        else lambda df, *join_args: df.join(*join_args)
    )


def _scope_columns(edges: DataFrame) -> list[str]:
    return [column for column in edges.columns if column not in ("src", "dst")]


def _materialize_iteration(
    previous_df: DataFrame, df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df``, count its rows matching ``condition``, and release the previous iteration."""
    result = materialize_counting(df, condition)
    release(previous_df)
    return result


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes with a path from ``src`` to ``dst``, and the minimum ``hops``.

    The maximum path length doubles in each iteration. Any longer shortest path passes through a node at
    exactly that distance, so only pairs at that distance are extended and no path is found twice.
    """
    scope = _scope_columns(edges)
    max_hops = 1
    paths, frontier_size = materialize_counting(
        edges.filter("src != dst").distinct().withColumn("hops", F.lit(1))
    )
    while frontier_size:
        prefixes = paths.filter(f"hops = {max_hops}").selectExpr(
            *scope, "src", "dst AS via"
        )
        suffixes = paths.selectExpr(
            *scope, "src AS via", "dst", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            prefixes.join(suffixes, ["via", *scope]).filter("src != dst").drop("via")
        )
        max_hops *= 2
        merged_paths = (
            paths.unionByName(extended_paths)
            .groupBy("src", "dst", *scope)
            .agg(F.min("hops").alias("hops"))
        )
        paths, frontier_size = _materialize_iteration(
            paths, merged_paths, f"hops = {max_hops}"
        )
    return paths


def distances_from(edges: DataFrame, start_node: int) -> DataFrame:
    """Return each ``node`` reachable from ``start_node`` in a single graph, with its minimum ``hops``.

    Uses breadth-first search, where each step follows walks of exactly ``stride`` edges from the last
    ``stride`` levels. Past the depth threshold, the stride doubles in each iteration as long as the number
    of longer walks stays comparable to the number of edges, so a long chain takes O(log n) iterations.
    """
    walks, edge_count = materialize_counting(edges.distinct())
    visited = edges.sparkSession.range(1).selectExpr(
        f"{start_node:d}L AS node", "0 AS hops"
    )
    depth = 0
    stride = 1
    frontier_size = 1
    can_double_stride = True
    while frontier_size:
        if can_double_stride and depth >= DEEP_SEARCH_THRESHOLD_HOPS:
            can_double_stride = (
                _count_walk_join_rows(walks) <= HOPS_PER_PASS * edge_count
            )
            if can_double_stride:
                (walks, _), stride = (
                    _materialize_iteration(walks, _double_walk_length(walks)),
                    2 * stride,
                )
        frontiers = [visited.filter(f"hops > {depth - stride}")]
        for _ in range(HOPS_PER_PASS):
            outgoing_walks = walks.join(
                frontiers[-1].withColumnRenamed("node", "src"), "src"
            )
            frontiers.append(
                _nearest(
                    outgoing_walks.selectExpr("dst AS node", f"hops + {stride} AS hops")
                )
            )
        depth += HOPS_PER_PASS * stride
        visited, frontier_size = _materialize_iteration(
            visited,
            _nearest(union_by_name([visited, *frontiers[1:]])),
            f"hops = {depth}",
        )
    release(walks)
    return visited


def _nearest(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("hops").alias("hops"))


def _double_walk_length(walks: DataFrame) -> DataFrame:
    joined = walks.withColumnRenamed("dst", "via").join(
        walks.withColumnRenamed("src", "via"), "via"
    )
    return joined.select("src", "dst").distinct()


def _count_walk_join_rows(walks: DataFrame) -> float:
    """Compute the row count of the self-join in :func:`_double_walk_length` from node degrees alone."""
    endpoints = walks.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    walks_per_node = endpoints.groupBy("node").agg(
        F.expr("double(count_if(leaves)) * count_if(NOT leaves) AS walks")
    )
    return walks_per_node.agg(F.sum("walks")).first()[0] or 0


def connected_components(
    edges: DataFrame, max_unsalted_pointers: int = MAX_UNSALTED_POINTERS
) -> DataFrame:
    """Label each ``node`` with the lowest id in its ``component``, omitting that lowest node itself.

    Edges are treated as undirected. Each node is linked to its lowest neighbour, the resulting trees are
    contracted to their roots, and the process repeats on the graph of roots. Every node merges with another
    within two contractions, so the number of contractions is logarithmic in the component size.
    """
    scope = _scope_columns(edges)
    contractions = []
    edges = edges.filter("src != dst")
    edges_remaining = True
    while edges_remaining:
        oriented_edges = edges.selectExpr(
            *scope, "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
        forest, pointer_count = materialize_counting(
            oriented_edges.groupBy("src", *scope).agg(F.min("dst").alias("dst"))
        )
        join_fn = _select_join_strategy(pointer_count, max_unsalted_pointers)
        roots = _find_roots(forest, join_fn)
        contractions.append((roots, join_fn))
        src_contracted = _follow_pointers(oriented_edges, "src", roots, join_fn).filter(
            "src != dst"
        )
        if join_fn is salted_lookup:
            # Deduplicate and materialize: duplicate edges would share a salt, and a salted join reads its input twice.
            edges = src_contracted = _materialize_iteration(
                edges, src_contracted.distinct()
            )[0]
        edges, edges_remaining = _materialize_iteration(
            edges,
            _follow_pointers(src_contracted, "dst", roots, join_fn)
            .filter("src != dst")
            .distinct(),
        )
    release(edges)
    # Start from the last contraction, which is the smallest, to keep the total work linear.
    components, _ = contractions.pop()
    for roots, join_fn in reversed(contractions):
        components, _ = _materialize_iteration(
            components,
            _follow_pointers(roots, "dst", components, join_fn).unionByName(components),
        )
    return components.selectExpr(*scope, "src AS node", "dst AS component")


def _follow_pointers(
    df: DataFrame, column: str, pointers: DataFrame, join_fn: JoinFunction
) -> DataFrame:
    """Replace each node in ``column`` with its pointer's target, leaving nodes without a pointer unchanged."""
    scope = _scope_columns(pointers)
    targets = pointers.selectExpr(*scope, f"src AS {column}", "dst AS target")
    select_exprs = [
        f"coalesce(target, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return join_fn(df, targets, [column, *scope], "left").selectExpr(*select_exprs)


def _find_roots(forest: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Resolve each node of a forest to its root by pointer jumping. Converged pointers are skipped in later iterations."""
    # A salted join reads its input twice, so each additional hop would double the work per iteration.
    hops = 1 if join_fn is salted_lookup else HOPS_PER_PASS
    materialized = forest
    active = forest
    converged = []
    changed = True
    while changed:
        for _ in range(hops):
            active = _follow_pointers(
                active.withColumn("before", F.col("dst")), "dst", forest, join_fn
            )
        materialized, changed = _materialize_iteration(
            materialized, union_by_name([active, *converged]), "dst != before"
        )
        forest = materialized.drop("before")
        active = materialized.filter("dst != before").drop("before")
        converged = [materialized.filter("dst = before")]
    return forest


def strongly_connected_components(
    edges: DataFrame,
    max_small_core_edges: int = MAX_SMALL_CORE_EDGES,
    max_unsalted_pointers: int = MAX_UNSALTED_POINTERS,
) -> DataFrame:
    """Label each ``node`` on a cycle of two or more nodes with the lowest id in its strongly connected component.

    Trimming removes the tree-like bulk of a hierarchy. While the remaining core is large, it is split by
    :func:`_propagate_min_labels`, which uses linear space even if one component contains most of the graph.
    Once the core is small enough, its mutually reachable pairs are enumerated directly.
    """
    scope = _scope_columns(edges)
    component_dfs = []
    edges, edge_count = materialize_counting(
        _trim_acyclic_edges(edges.filter("src != dst")).distinct()
    )
    while edge_count > max_small_core_edges:
        previous_edge_count = edge_count
        edges, edge_count = _materialize_iteration(edges, _trim_acyclic_edges(edges))
        if edge_count > max(max_small_core_edges, 0.9 * previous_edge_count):
            join_fn = _select_join_strategy(edge_count, max_unsalted_pointers)
            labels = _propagate_min_labels(edges, join_fn)
            component_dfs.append(
                _assign_component_ids(
                    labels.filter("ahead = behind").select(*scope, "node", "ahead"),
                    scope,
                    join_fn,
                )
            )
            edges, edge_count = _materialize_iteration(
                edges, _filter_same_label_edges(edges, labels.filter("ahead != behind"))
            )
    paths = shortest_paths(edges).drop("hops")
    mutual_pairs = paths.join(
        paths.selectExpr(*scope, "dst AS src", "src AS dst"),
        ["src", "dst", *scope],
        "left_semi",
    )
    min_reachable = mutual_pairs.groupBy(*scope, "src").agg(F.min("dst").alias("dst"))
    return union_by_name(
        [
            *component_dfs,
            min_reachable.selectExpr(
                *scope, "src AS node", "least(src, dst) AS component"
            ),
        ]
    )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges with both an incoming and an outgoing multi-hop walk, which every edge on a cycle has."""
    scope = _scope_columns(edges)

    def filter_adjacent(
        df: DataFrame, walks: DataFrame, edge_column: str, walk_column: str
    ) -> DataFrame:
        return df.join(
            walks.selectExpr(*scope, f"{walk_column} AS {edge_column}").distinct(),
            [edge_column, *scope],
            "left_semi",
        )

    incoming = outgoing = edges
    for _ in range(HOPS_PER_PASS - 1):
        incoming = filter_adjacent(edges, incoming, "src", "dst")
        outgoing = filter_adjacent(edges, outgoing, "dst", "src")
    return filter_adjacent(
        filter_adjacent(edges, incoming, "src", "dst"), outgoing, "dst", "src"
    )


def _propagate_min_labels(edges: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Label each ``node`` with the lowest-hash node it can reach (``ahead``) and be reached from (``behind``).

    Nodes in the same strongly connected component share both labels, and the nodes whose two labels are
    the same node form exactly that node's component. Each node takes candidate labels from its neighbours
    and from the node that is its current label. With the pseudorandom hash order, this shortcut traverses
    long chains in a logarithmic number of iterations.
    """
    scope = _scope_columns(edges)
    key_columns = [*scope, "forward"]
    bidirectional_edges = edges.selectExpr(
        *scope,
        "inline(array(struct(true, src, dst), struct(false, dst AS src, src AS dst)))",
    )
    bidirectional_edges = bidirectional_edges.toDF(*key_columns, "node", "via")
    nodes = bidirectional_edges.select(*scope, "node").distinct()
    labels, changed_count = materialize_counting(
        nodes.selectExpr("*", "explode(array(true, false)) AS forward", "node AS label")
    )
    while changed_count:
        lookup_edges = bidirectional_edges.unionByName(
            labels.filter("label != node").selectExpr(
                *key_columns, "node", "label AS via"
            )
        )
        candidate_labels = join_fn(
            lookup_edges,
            labels.selectExpr(*key_columns, "node AS via", "label"),
            ["via", *key_columns],
        ).drop("via")
        min_labels = (
            union_by_name(
                [
                    candidate_labels,
                    labels.selectExpr(*key_columns, "node", "label", "label AS before"),
                ]
            )
            .groupBy("node", *key_columns)
            .agg(
                F.expr("min_by(label, xxhash64(label)) AS label"),
                F.max("before").alias("before"),
            )
        )
        labels, changed_count = _materialize_iteration(
            labels, min_labels, "label != before"
        )
    pivot_aggs = [
        F.expr("max(IF(forward, label, NULL)) AS ahead"),
        F.expr("max(IF(forward, NULL, label)) AS behind"),
    ]
    return _materialize_iteration(
        labels, labels.groupBy("node", *scope).agg(*pivot_aggs)
    )[0]


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints have the same pair of labels; no other edge can be on a cycle."""
    scope = _scope_columns(edges)
    return (
        edges.join(labels.withColumnRenamed("node", "src"), ["src", *scope])
        .join(
            labels.withColumnRenamed("node", "dst"),
            ["dst", *scope, "ahead", "behind"],
            "left_semi",
        )
        .select(*edges.columns)
    )


def _assign_component_ids(
    members: DataFrame, scope: list[str], join_fn: JoinFunction
) -> DataFrame:
    """Set ``component`` to the lowest node id with the same label, dropping single-node groups."""
    groups = members.groupBy("ahead", *scope).agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_fn(
        members, materialize(groups.filter("size > 1")), ["ahead", *scope]
    ).drop("ahead", "size")
