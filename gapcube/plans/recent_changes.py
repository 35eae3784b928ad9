"""Build a snapshot between dumps by merging the recent-changes feed into the latest published fill."""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.fills import Fill, FillType
from gapcube.model import BRIDGED_PROPERTIES
from gapcube.operators.changes import (
    revisions_to_profiles,
    filter_edited_since,
    get_latest_revisions,
)
from gapcube.operators.keyed import union_by_name
from gapcube.operators.people import to_bridge_rows
from gapcube.plans.lifecycle import create_fill, run_stages
from gapcube.schemas import SCHEMAS
from gapcube.scratch import materialize
from gapcube.session import run_concurrently
from gapcube.sources.warehouse import Warehouse


class MergeResult(NamedTuple):
    """The merged fill, its base fill, and the revision applied for each edited person."""

    fill: Fill
    base: Fill
    revisions: DataFrame


def merge_recent_changes(warehouse: Warehouse, changes: DataFrame) -> MergeResult:
    """Write a new fill that applies the latest revision of each person edited since the base fill's dump date.

    The fill is dated by its latest edit and left in the building state for the caller to aggregate and publish.
    It is identified by its base fill and a digest of its revisions, so a rerun resumes or returns the same fill.
    """
    base = warehouse.fills().latest()
    revisions = materialize(
        revisions_to_profiles(
            get_latest_revisions(filter_edited_since(changes, base.dump_date))
        )
    )
    digest, last_edit = revisions.selectExpr(
        "bit_xor(xxhash64(revision_id))", "unix_seconds(max(edited_at))"
    ).first()
    lineage = {"base_fill_id": base.fill_id, "revisions_digest": digest}
    fill = next(
        (
            fill
            for fill in warehouse.fills()
            if fill.detail.get("merged_from") == lineage
        ),
        None,
    )
    if fill is None:
        fill_date = (
            base.dump_date
            if last_edit is None
            else datetime.fromtimestamp(last_edit, UTC).date()
        )
        fill = create_fill(
            warehouse,
            fill_date,
            "recent_changes",
            FillType.RECENT_CHANGES,
            merged_from=lineage,
        )
    if not fill.has_finished("load"):
        load = partial(
            _write_merged_tables, warehouse, base.fill_id, revisions, fill.fill_id
        )
        fill = run_stages(warehouse, fill.fill_id, {"load": load})
    return MergeResult(fill, base, revisions)


def _write_merged_tables(
    warehouse: Warehouse, base_id: int, revisions: DataFrame, fill_id: int
) -> None:
    """Merge each table into the new fill independently. The base is not shuffled as long as few ids were edited."""
    upserts_df = revisions.filter("NOT is_deleted").withColumn(
        "fill_id", F.lit(fill_id)
    )
    base = warehouse.at([base_id])

    def merge_table(name: str, base_df: DataFrame, updates_df: DataFrame) -> None:
        join_key = SCHEMAS[name].person
        # The feed has no inherited occupations, so drop them for everyone; they are recomputed for the whole fill.
        unchanged_df = base_df.drop("superclass").join(
            revisions.selectExpr(f"qid AS {join_key}"), join_key, "left_anti"
        )
        merged_df = union_by_name(
            [unchanged_df, SCHEMAS[name].conform(updates_df)]
        ).withColumn("fill_id", F.lit(fill_id))
        warehouse.table(name).insert_missing(merged_df, [fill_id])

    # The feed has no hierarchy data, so copy the base fill's edges for readers of the new fill.
    edges_df = base.read("occupation_parent").withColumn("fill_id", F.lit(fill_id))
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table("occupation_parent").insert_missing, edges_df, [fill_id]
        ),
        partial(merge_table, "human", base.read("human"), upserts_df),
        *(
            partial(
                merge_table,
                prop.bridge,
                base.held(prop),
                to_bridge_rows(upserts_df, prop),
            )
            for prop in BRIDGED_PROPERTIES
        ),
    )
