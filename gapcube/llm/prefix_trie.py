"""Build a trie of shared conversation prefixes and estimate the savings from prefix caching or tree-packed training.

Texts are replaced by digests at read time, and each node is keyed by a 128-bit hash chained over its turns. Identical
conversations are deduplicated into one weighted sequence before any prefix is counted. A sequence is a leaf unless it
is also a proper prefix, which an anti join checks. Every node metric is then a sum or minimum over the sequences that
pass through it, so even a prefix shared by a third of all conversations is aggregated map-side.

The hash chain restarts in each section of a few thousand turns and is then combined with the section's base node.
This lets the sections of a very long conversation be hashed, joined and aggregated in different tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapcube.llm.batches import rows_to_batches, batches_to_rows
from gapcube.llm.columns import sanitize_text
from gapcube.llm.digests import digest_adjacent_rows
from gapcube.llm.sections import (
    SECTION_TURNS,
    long_conversation_filter,
    with_turn_index_by_range,
)
from gapcube.llm.skew import join_salted, salt, collect_salt_mask
from gapcube.operators.keyed import union_by_name
from gapcube.scratch import materialize, materialize_from, release

NODE_BYTES = 16
ROOT_NODE = bytes(NODE_BYTES)

# The ids of conversations ending at a node are collected in chunks, each covering 2 ** END_HASH_BITS consecutive ids.
END_HASH_BITS = 12

_STEP_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "depth": pa.int64(),
        "node": pa.binary(),
        "parent": pa.binary(),
        "size": pa.int64(),
        "is_end": pa.bool_(),
    }
)

# Initial state of a run of turns: the preceding depth and node, and whether it is the conversation's last run.
_RUN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "start": pa.int64(),
        "base": pa.binary(),
        "is_last": pa.bool_(),
    }
)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Return one row per distinct conversation prefix, by ``role`` and ``text``, plus one for the root at depth 0.

    A node's members are the conversations that start with its prefix. The output columns are:

    - ``conv_id`` and ``depth``: the node's key, made of its smallest member id and its number of turns;
    - ``parent_conv_id``: the ``conv_id`` of its parent, null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children, and leaves in its subtree;
    - ``saved_tokens``: the sum over its subtree of ``n_convs - 1`` times the ``size`` of each node's last turn, where
      ``size`` defaults to the text length in code points;
    - ``ends_sha256``: the digest of the sorted, comma-separated ids of the members that end at this node.

    Rows are ordered by ``turn``, nulls first. Rows with the same turn, including duplicates, are all kept and ordered
    by digest. A null role or text is treated as empty, and rows with a null ``conv_id`` are ignored. The ids in
    ``conversations`` are members of the root even if they have no turns. The result is empty if there are no
    conversations. A conversation longer than ``section_turns`` is split across tasks, which does not affect the result.
    The ids ending at a node are hashed incrementally in sorted chunks, so a very long list is never fully in memory.
    """
    digests = materialize(
        _hash_turns(
            turns, conversations, F.length(sanitize_text()) if size is None else size
        )
    )
    steps = materialize_from(lambda: _steps(digests, section_turns))
    release(digests)
    sequences = materialize(_deduplicate_sequences(steps))
    nodes = materialize(_aggregate_nodes(steps, sequences))
    release(sequences)

    children = nodes.select("*", salt("node"))
    child_counts = children.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), collect_salt_mask()
    )
    # The root's null parent also has a row in child_counts, so the root survives the join with a null parent_conv_id.
    parents = child_counts.join(nodes, "node", "left").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "salts"
    )
    node_stats = children.join(child_counts.drop("salts"), "node", "left").join(
        _compute_subtree_savings(steps, nodes), "node", "left"
    )
    return join_salted(node_stats.drop("node"), parents, "parent").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "coalesce(n_children, 0) AS n_children",
        "n_leaves",
        "coalesce(saved_tokens, 0) AS saved_tokens",
        "coalesce(lower(hex(ends)), sha2('', 256)) AS ends_sha256",
    )


def _hash_turns(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Replace role and text with ``digest`` and ``size``. Both are null in rows added from ``conversations``."""
    role = sanitize_text("role")
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, sanitize_text()), 256).substr(
            1, 2 * NODE_BYTES
        )
    )
    conv_id = F.col("conv_id").cast("long")
    hashed = turns.select(
        conv_id,
        "turn",
        digest.alias("digest"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    if conversations is not None:
        hashed = hashed.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    return hashed.where("conv_id IS NOT NULL")


def _steps(digests: DataFrame, section_turns: int) -> DataFrame:
    """Return one row per conversation and depth, starting at 0, with the trie node at that depth and its ``section``."""
    root_columns = {"base": F.lit(ROOT_NODE), "is_last": F.lit(True)}
    is_long = long_conversation_filter(
        digests.where("digest IS NOT NULL"), section_turns
    )
    short_convs = digests if is_long is None else digests.where(~is_long)
    sorted_turns = short_convs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "digest"
    )
    steps = _build_prefix_steps(
        sorted_turns.withColumns({"start": F.lit(0), **root_columns}), section_turns
    )
    if is_long is not None:
        indexed = with_turn_index_by_range(
            digests.where(is_long & F.isnotnull("digest")), "turn", "digest"
        )
        indexed = indexed.withColumn(
            "start", F.col("place") - F.col("place") % section_turns
        )
        indexed = indexed.withColumn("run", F.struct("conv_id", "start"))

        def build_section_steps(df: DataFrame) -> DataFrame:
            return _build_prefix_steps(
                df.repartition("run").sortWithinPartitions("run", "place"),
                section_turns,
            )

        runs = _resolve_section_bases(
            build_section_steps(indexed.withColumns(root_columns)).where("is_end")
        )
        runs = runs.select(F.struct("conv_id", "start").alias("run"), "base", "is_last")
        steps = steps.unionByName(build_section_steps(indexed.join(runs, "run")))
    return steps.withColumn("section", F.expr(f"depth div {section_turns:d}"))


def _build_prefix_steps(sorted_turns: DataFrame, section_turns: int) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = groupby(batches_to_rows(batches), itemgetter(slice(len(_RUN_SCHEMA))))
        return rows_to_batches(
            (
                step
                for run, turns in runs
                for step in _iter_prefix_steps(run, turns, section_turns)
            ),
            _STEP_SCHEMA,
        )

    return sorted_turns.select(*_RUN_SCHEMA.names, "digest", "size").mapInArrow(
        hash_partition, from_arrow_schema(_STEP_SCHEMA)
    )


def _iter_prefix_steps(
    run: tuple, turns: Iterable[tuple], section_turns: int
) -> Iterator[tuple]:
    conv_id, depth, node, is_last = run
    step = None if depth else (conv_id, depth, node, None, 0)
    for *_, digest, size in turns:
        if digest is None:
            continue
        if step:
            yield *step, False
        if depth % section_turns == 0:
            base, section_hash = node, ROOT_NODE
        section_hash = hashlib.sha256(section_hash + digest).digest()[:NODE_BYTES]
        depth, node, parent = depth + 1, _combine_node_hashes(base, section_hash), node
        step = conv_id, depth, node, parent, size
    yield *step, is_last


def _combine_node_hashes(base: bytes, section_hash: bytes) -> bytes:
    """Return the node reached from ``base`` by the turns whose hash, chained from the root, is ``section_hash``."""
    return (
        section_hash
        if base == ROOT_NODE
        else hashlib.sha256(base + b"/" + section_hash).digest()[:NODE_BYTES]
    )


def _resolve_section_bases(section_ends: DataFrame) -> DataFrame:
    """Compute each section's actual base node from the sections' final hashes, each chained from the root."""

    def iter_runs(conv_id: int, sections: Iterable[tuple]) -> Iterator[tuple]:
        start, base = 0, ROOT_NODE
        for (_, depth, section_hash), next_section in pairwise(chain(sections, [None])):
            yield conv_id, start, base, next_section is None
            start = depth
            base = _combine_node_hashes(base, section_hash)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                run
                for group in groupby(batches_to_rows(batches), itemgetter(0))
                for run in iter_runs(*group)
            ),
            _RUN_SCHEMA,
        )

    sorted_ends = (
        section_ends.select("conv_id", "depth", "node")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "depth")
    )
    return sorted_ends.mapInArrow(resolve_partition, from_arrow_schema(_RUN_SCHEMA))


def _deduplicate_sequences(steps: DataFrame) -> DataFrame:
    """Return each distinct sequence's last ``node`` and ``section``, min ``conv_id``, ``weight`` and hashed ``ends``."""
    chunks = (
        steps.where("is_end")
        .groupBy("node", "section", F.shiftright("conv_id", END_HASH_BITS))
        .agg(
            F.min("conv_id").alias("first"),
            F.count("*").alias("weight"),
            F.array_join(
                F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ends"),
        )
        .selectExpr("node", "section", "first AS conv_id", "weight", "ends")
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "conv_id")
    return digest_adjacent_rows(
        sorted_chunks, "node", ["ends"], ["weight"], ","
    ).withColumn("ends", F.unhex("ends"))


def _aggregate_nodes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """Aggregate the weighted sequences by prefix node, using the steps of each sequence's smallest ``conv_id``."""
    proper_prefixes = steps.where("NOT is_end").select("node").distinct()
    leaves = sequences.join(proper_prefixes, "node", "left_anti").selectExpr(
        "conv_id", "true AS is_leaf"
    )
    weighted = sequences.drop("node").join(leaves, "conv_id", "left")
    # A single struct join key stops Spark from reusing the partitioning by conversation.
    join_key = F.struct("conv_id", "section")
    sections = weighted.withColumn(
        "section", F.explode(F.expr("sequence(0L, section)"))
    ).withColumn("part", join_key)
    return (
        steps.withColumn("part", join_key)
        .join(sections.drop("conv_id", "section"), "part")
        .groupBy("node", "parent", "section", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("size").alias("size"),
            F.sum("weight").alias("n_convs"),
            F.count("is_leaf").alias("n_leaves"),
            F.max(F.when(F.col("is_end"), F.col("ends"))).alias("ends"),
        )
    )


def _compute_subtree_savings(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum savings per subtree, propagating each along its node's smallest member so every ancestor counts it once."""
    node_savings = nodes.where("n_convs > 1").selectExpr(
        "conv_id", "section", "depth", "(n_convs - 1) * size AS saving"
    )
    # Savings from deeper sections are carried into each section as a single row with a null depth.
    section_totals = (
        node_savings.where("section > 0")
        .groupBy("conv_id", "section")
        .agg(F.sum("saving").alias("saving"))
    )
    section_window = Window.partitionBy("conv_id").orderBy(F.desc("section"))
    earlier_sections = F.sequence(
        F.lead("section", default=0).over(section_window), F.col("section") - 1
    )
    carryover = section_totals.select(
        "conv_id",
        earlier_sections.alias("section"),
        F.sum("saving").over(section_window).alias("saving"),
    )
    carryover = carryover.withColumn("section", F.explode("section"))
    depth_window = Window.partitionBy("conv_id", "section").orderBy(
        F.desc_nulls_first("depth")
    )
    savings = union_by_name(
        [steps.select("conv_id", "section", "depth", "node"), node_savings, carryover]
    )
    savings = savings.select("node", F.sum("saving").over(depth_window).alias("saving"))
    return savings.dropna().groupBy("node").agg(F.sum("saving").alias("saved_tokens"))
