"""Operators on the occupation hierarchy, a child-to-parent graph stored separately for each fill.

Traversal uses only the edge table, and people are joined to the result once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.operators.graph import (
    connected_components,
    shortest_paths,
    strongly_connected_components,
)
from gapcube.operators.keyed import union_by_name
from gapcube.scratch import materialize

# ``superclass`` is a signed 32-bit mask with one bit per level; the lowest bit marks a direct occupation.
MAX_LEVELS = 30

_OCCUPATION_KEY = ["occupation", "fill_id"]


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("fill_id", "occupation AS src", "parent AS dst")


def with_superclasses(
    human_occupations: DataFrame, edges: DataFrame, levels: int = 1
) -> DataFrame:
    """Extend ``human_occupation`` rows with their ancestor occupations, up to ``levels`` levels above.

    Bit k of ``superclass`` is set if the person reaches the occupation in exactly k steps, so with one
    level, 1 means direct, 2 inherited and 3 both. Rows with a non-null ``superclass`` are not expanded
    again, which makes the operator idempotent.
    """
    if not 1 <= levels <= MAX_LEVELS:
        raise ValueError(f"levels must be from 1 to {MAX_LEVELS}")
    parent_edges = edges.selectExpr("fill_id", "occupation AS parent", "parent AS next")
    ancestors_by_level = [edges.select("fill_id", "occupation", "parent")]
    while len(ancestors_by_level) < levels:
        next_level = ancestors_by_level[-1].join(parent_edges, ["parent", "fill_id"])
        ancestors_by_level.append(
            next_level.selectExpr("fill_id", "occupation", "next AS parent").distinct()
        )
    ancestor_masks = union_by_name(
        pairs.withColumn("superclass", F.lit(2 << level))
        for level, pairs in enumerate(ancestors_by_level)
    )
    inherited = (
        human_occupations.filter("superclass IS NULL")
        .drop("superclass")
        .join(ancestor_masks, _OCCUPATION_KEY)
    )
    return (
        human_occupations.selectExpr(
            "fill_id", "human_id", "occupation", "coalesce(superclass, 1) AS superclass"
        )
        .unionByName(
            inherited.selectExpr(
                "fill_id", "human_id", "parent AS occupation", "superclass"
            )
        )
        .groupBy("fill_id", "human_id", "occupation")
        .agg(F.bit_or("superclass").alias("superclass"))
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each ``occupation`` with the minimum ``hops``, excluding the occupation itself."""
    return shortest_paths(_to_graph_edges(edges)).selectExpr(
        "fill_id", "src AS occupation", "dst AS ancestor", "hops"
    )


def count_under_ancestors(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Count profiles per gender and occupation, including descendants (``total``) and excluding them (``direct_total``).

    People with the same gender and occupations are pre-aggregated before the join with the hierarchy,
    so a very common occupation is expanded once per combination rather than once per person.
    """
    combinations = materialize(
        profiles.filter("gender IS NOT NULL AND size(occupations) > 0")
        .groupBy("fill_id", "gender", "occupations")
        .agg(F.min("qid").alias("combination"), F.count("*").alias("people"))
        .selectExpr(
            "fill_id",
            "gender",
            "combination",
            "people",
            "explode(occupations) AS occupation",
        )
    )
    inherited = combinations.join(find_ancestors(edges), _OCCUPATION_KEY).selectExpr(
        "fill_id",
        "gender",
        "combination",
        "people",
        "ancestor AS occupation",
        "0L AS direct",
    )
    return (
        inherited.unionByName(combinations.withColumn("direct", F.col("people")))
        .groupBy("combination", "fill_id", "gender", "occupation")
        .agg(F.max("people").alias("people"), F.max("direct").alias("direct"))
        .groupBy("fill_id", "occupation", "gender")
        .agg(F.sum("people").alias("total"), F.sum("direct").alias("direct_total"))
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the occupations that are part of a cycle, with ``cycle_id``, ``cycle_size`` and ``has_self_loop``."""
    graph = _to_graph_edges(edges)
    self_loops = graph.filter("src = dst").selectExpr(
        "fill_id", "src AS node", "src AS component", "true AS is_loop"
    )
    cycle_members = materialize(
        union_by_name([strongly_connected_components(graph), self_loops])
        .groupBy("fill_id", F.col("node").alias("occupation"))
        .agg(
            F.min("component").alias("cycle_id"),
            F.expr("count(is_loop) > 0 AS has_self_loop"),
        )
    )
    cycle_sizes = materialize(
        cycle_members.groupBy("cycle_id", "fill_id").agg(
            F.count("*").alias("cycle_size")
        )
    )
    return cycle_members.join(cycle_sizes, ["cycle_id", "fill_id"]).select(
        "fill_id", "occupation", "cycle_id", "cycle_size", "has_self_loop"
    )


def find_occupation_families(
    edges: DataFrame, human_occupations: DataFrame
) -> DataFrame:
    """Return the connected components of each fill's hierarchy, with counts of ``occupations``, ``roots`` and ``people``.

    ``family_id`` is the lowest occupation id in the component. An occupation that has people but no edges
    forms its own family.
    """
    components = connected_components(_to_graph_edges(edges)).withColumnRenamed(
        "node", "occupation"
    )

    def with_family_id(df: DataFrame) -> DataFrame:
        joined = df.join(components, _OCCUPATION_KEY, "left")
        return joined.withColumn("family_id", F.coalesce("component", "occupation"))

    node_sources = [
        edges.selectExpr("fill_id", "occupation", "occupation != parent AS has_parent"),
        edges.selectExpr("fill_id", "parent AS occupation", "false AS has_parent"),
        human_occupations.selectExpr("fill_id", "occupation", "false AS has_parent"),
    ]
    nodes = (
        union_by_name(node_sources)
        .groupBy(*_OCCUPATION_KEY)
        .agg(F.max("has_parent").alias("has_parent"))
    )
    family_occupations = with_family_id(nodes).select(
        "fill_id", "family_id", "has_parent"
    )
    family_people = (
        with_family_id(human_occupations)
        .select("fill_id", "family_id", "human_id")
        .distinct()
    )
    return (
        union_by_name([family_occupations, family_people])
        .groupBy("fill_id", "family_id")
        .agg(
            F.count("has_parent").alias("occupations"),
            F.expr("count_if(NOT has_parent) AS roots"),
            F.count("human_id").alias("people"),
        )
    )
