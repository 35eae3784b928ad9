"""Reconcile the recent-changes feed against the next dump. This job does not modify any fill."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import BIRTH_YEAR, BRIDGED_PROPERTIES, GENDER, INSTANCE_OF
from gapcube.operators.changes import (
    revisions_to_profiles,
    filter_edited_before,
    filter_edited_since,
    get_latest_revisions,
)
from gapcube.operators.history import PRESENCE_FACT
from gapcube.operators.keyed import union_by_name
from gapcube.operators.people import to_bridge_rows
from gapcube.scratch import materialize, write_table
from gapcube.session import create_small_df
from gapcube.sources.landing import Landing, parsed_folder
from gapcube.sources.snapshot_files import (
    LAYOUTS,
    PEOPLE,
    get_accepted_rows,
    parse_lines,
)
from gapcube.sources.tables import Tables

OUTCOMES = ("caught", "missed", "unconfirmed")

_DIFFERENCE_SCHEMA = "qid bigint, property_id int, fact_value string, change_type string, outcome string, revision_id bigint"


class ReconciliationResult(NamedTuple):
    """The persisted ``differences`` and a ``summary`` of outcome counts per property."""

    differences: DataFrame
    summary: DataFrame


def reconcile_feed(
    tables: Tables, changes: DataFrame, landing: Landing, folder: str
) -> ReconciliationResult:
    """Compare the latest published fill, that fill with the feed applied, and the next dump's parsed files.

    Writes ``differences`` and ``summary`` under ``folder``; both are empty if there is no new dump. A difference
    is a fact present in only some of the three states: 'removed' if the fill has it, otherwise 'added'. Its outcome
    is 'caught' if the feed and dump agree, 'missed' if only the dump changed, and 'unconfirmed' if only the feed
    changed. ``revision_id`` is the person's last edit before the dump date, including late-arriving edits.
    """
    base = tables.fills().latest()
    dump_date = landing.next_dump_date(tables.fills())
    if dump_date is None:
        differences = create_small_df(tables.spark, [], _DIFFERENCE_SCHEMA)
    else:
        landing.require_complete(parsed_folder(dump_date))
        edits = filter_edited_before(
            filter_edited_since(changes, base.dump_date), dump_date
        )
        revisions = materialize(
            revisions_to_profiles(get_latest_revisions(edits)).withColumn(
                "fill_id", F.lit(base.fill_id)
            )
        )
        differences = _compute_differences(
            tables.at([base.fill_id]), revisions, landing, parsed_folder(dump_date)
        )
    stored_df = write_table(differences, f"{folder}/differences")
    counts = (F.expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES)
    return ReconciliationResult(
        stored_df,
        write_table(stored_df.groupBy("property_id").agg(*counts), f"{folder}/summary"),
    )


def _compute_differences(
    base: Tables, revisions: DataFrame, landing: Landing, folder: str
) -> DataFrame:
    """Diff the three states in a single aggregation by person, which deduplicates rows before the shuffle."""
    upserts_df = revisions.filter("NOT is_deleted")
    dump_files = {
        layout.table: (landing.ordered_lines(f"{folder}/{layout.file_name}"), layout)
        for layout in LAYOUTS
    }
    states = {
        "base": _to_fact_rows(base.read("human"), *map(base.held, BRIDGED_PROPERTIES)),
        "edited": _to_fact_rows(
            upserts_df,
            *(to_bridge_rows(upserts_df, prop) for prop in BRIDGED_PROPERTIES),
        ),
        "dump": _to_fact_rows(
            get_accepted_rows(*dump_files[PEOPLE.table], scope=[]),
            *(
                parse_lines(*dump_files[prop.bridge]).filter("problem IS NULL")
                for prop in BRIDGED_PROPERTIES
            ),
        ),
    }
    union_df = union_by_name(
        [
            revisions.select("qid", "revision_id"),
            *(df.toDF("qid", name) for name, df in states.items()),
        ]
    )
    presence = F.expr(
        f"struct({INSTANCE_OF} AS property_id, '{PRESENCE_FACT}' AS fact_value)"
    )
    # Ignore orphan bridge rows, whose id has no person record in the same state.
    valid_facts = {
        name: F.when(F.array_contains(name, presence), F.col(name)).otherwise(F.array())
        for name in states
    }
    outcome = "CASE WHEN in_feed = in_dump THEN 'caught' WHEN in_feed = in_base THEN 'missed' ELSE 'unconfirmed' END"
    return (
        union_df.groupBy("qid")
        .agg(
            F.max("revision_id").alias("revision_id"),
            *(F.collect_set(name).alias(name) for name in states),
        )
        .withColumns(valid_facts)
        .withColumn("feed", F.expr("IF(revision_id IS NULL, base, edited)"))
        .withColumn(
            "agreed", F.array_intersect(F.array_intersect("base", "feed"), "dump")
        )
        .withColumn(
            "fact",
            F.explode(F.array_except(F.concat("base", "feed", "dump"), "agreed")),
        )
        .withColumns(
            {
                f"in_{name}": F.array_contains(name, F.col("fact"))
                for name in ("base", "feed", "dump")
            }
        )
        .selectExpr(
            "qid",
            "fact.*",
            "IF(in_base, 'removed', 'added') AS change_type",
            f"{outcome} AS outcome",
            "revision_id",
        )
    )


def _to_fact_rows(people: DataFrame, *bridges: DataFrame) -> DataFrame:
    """Unpivot to one row per ``qid`` and fact. Year of death is excluded because the parsed files do not have it."""
    stack_args = f"{INSTANCE_OF}, '{PRESENCE_FACT}', {GENDER.id}, string(gender), {BIRTH_YEAR.id}, string(year_of_birth)"
    fact_dfs = [
        people.selectExpr("qid", f"stack(3, {stack_args}) AS (property_id, fact_value)")
    ]
    fact_dfs += [
        bridge_df.selectExpr(
            "human_id AS qid",
            f"{prop.id} AS property_id",
            f"string({prop.column}) AS fact_value",
        )
        for prop, bridge_df in zip(BRIDGED_PROPERTIES, bridges, strict=True)
    ]
    return (
        union_by_name(fact_dfs)
        .filter("fact_value IS NOT NULL")
        .select("qid", F.struct("property_id", "fact_value"))
    )
