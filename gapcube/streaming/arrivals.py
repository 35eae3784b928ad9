"""Streaming jobs that process a snapshot incrementally as its data arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapcube.model import BRIDGED_PROPERTIES
from gapcube.operators.keyed import union_by_name
from gapcube.operators.people import PERSON_KEY, with_row_counts
from gapcube.operators.projects import with_project
from gapcube.schemas import SCHEMAS, table
from gapcube.scratch import materialize
from gapcube.session import run_concurrently
from gapcube.sizing import repartition_if_large, tasks_sized_for
from gapcube.sources import snapshot_files as files
from gapcube.sources.catalog import PartitionedTable
from gapcube.sources.tables import fill_id_filter
from gapcube.streaming.job import StreamJob
from gapcube.streaming.state import batch_timestamp, running_totals


class ProjectMetrics(StreamJob):
    """Maintain gender counts per fill and project from a sitelink stream and the stored people.

    A stream-static join would rescan the people of every fill in each batch, so they are loaded into state at startup
    instead. A restart loads any fills that are new or have grown, and their earlier sitelinks are then counted too.
    """

    COUNTS = table(
        "fill_id",
        "sitelink",
        "gender",
        fill_id="bigint",
        sitelink="string",
        gender="bigint",
        total="bigint",
        total_linked="bigint",
    )

    def _open_tables(self) -> None:
        self.counts = self._table("project_metrics", self.COUNTS)

    def start(self, sitelinks_df: DataFrame) -> StreamingQuery:
        human_df = self.warehouse.read("human").select(
            *PERSON_KEY, "gender", "sitelink_count"
        )
        fill_counts = human_df.groupBy("fill_id").count().collect()
        fill_filters = {
            f"fill-{fill_id}-of-{count}": fill_id_filter([fill_id])
            for fill_id, count in fill_counts
        }
        deltas_df = _build_changelog(
            self._initial_state(human_df, fill_filters), sitelinks_df, "sitelink"
        ).selectExpr(
            "*",
            "explode(held) AS sitelink",
            "sign AS total",
            "IF(sitelink_count > 0, sign, 0) AS total_linked",
        )
        return self._start(running_totals(deltas_df, self.COUNTS), self.counts.upsert)

    def result(self) -> DataFrame:
        counts_df = with_project(
            self.counts.read(), self.warehouse.read("wiki_project"), "project_id"
        )
        return counts_df.select(*self.COUNTS.key, "project_id", "total", "total_linked")


class CitizenshipCoverage(StreamJob):
    """Count the people with a citizenship per fill and gender, from two independent streams."""

    COUNTS = table(
        "fill_id",
        "gender",
        fill_id="bigint",
        gender="bigint",
        people="bigint",
        covered="bigint",
        multi_citizens="bigint",
        covered_with_count="bigint",
        covered_sitelinks="bigint",
    )

    def _open_tables(self) -> None:
        self.counts = self._table("citizenship_coverage", self.COUNTS)

    def start(self, human_df: DataFrame, citizenships_df: DataFrame) -> StreamingQuery:
        deltas_df = _build_changelog(human_df, citizenships_df, "country").selectExpr(
            *self.COUNTS.key,
            "sign AS people",
            "IF(size(held) > 0, sign, 0) AS covered",
            "IF(size(held) > 1, sign, 0) AS multi_citizens",
            "IF(size(held) > 0 AND sitelink_count IS NOT NULL, sign, 0) AS covered_with_count",
            "IF(size(held) > 0, sign * sitelink_count, 0) AS covered_sitelinks",
        )
        nullable_sum = F.expr("IF(covered_with_count > 0, covered_sitelinks, NULL)")
        totals_df = running_totals(deltas_df, self.COUNTS).withColumn(
            "covered_sitelinks", nullable_sum
        )
        return self._start(totals_df, self.counts.upsert)

    def result(self) -> DataFrame:
        return self.counts.read().drop("covered_with_count")


class DumpIngest(StreamJob):
    """Ingest an unordered stream of lines from all dated folders into typed, deduplicated tables.

    State keeps the lowest-numbered line per key, and each batch emits only keys that are new or have a lower line.
    Tables are partitioned by ``arrival``, the batch in which a key first appeared. New keys are therefore written
    once, and an older partition is rewritten only if an earlier line arrives for one of its people.
    """

    LAYOUTS = (files.PEOPLE, *files.PAIR_LAYOUTS)
    QUARANTINE = table(
        "file_path",
        "line_no",
        **SCHEMAS["file_line"].columns,
        problem="string",
        arrival="bigint",
    )

    def _open_tables(self) -> None:
        self.targets = {layout: self._target(layout) for layout in self.LAYOUTS}
        self.quarantine = self._table(
            "landed_rejected_line", self.QUARANTINE, "arrival"
        )

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        records_df = union_by_name(
            _keyed_lines(lines_df, layout) for layout in self.LAYOUTS
        ).withColumn("stamp", batch_timestamp())
        key_columns = ["owner", "member", "file_path", "problem"]
        updates_df = (
            # The aggregation sorts each task's input, so avoid giving one task a whole split of a large file.
            repartition_if_large(records_df, self.backlog, "file_path", "line_no")
            .groupBy(*key_columns)
            .agg(
                F.min(
                    F.struct(
                        "precedence", "stamp", *files.PEOPLE.fields[1:], "line_text"
                    )
                ).alias("winner"),
                F.min("stamp").alias("arrival"),
                F.max("stamp").alias("now"),
            )
            .filter("winner.stamp = now")
            .select(
                *key_columns,
                "winner.*",
                "arrival",
                F.substring_index("file_path", "/", -1).alias("file_name"),
            )
        )
        return self._start(updates_df, self._store, staged_by=["file_name"])

    def result(self) -> DataFrame:
        """Count the people loaded so far and their distinct bridge rows, per folder and gender."""
        table_dfs = {
            layout.table: target.read() for layout, target in self.targets.items()
        }
        people_df = table_dfs["human"].select(
            "folder", "qid", "gender", "year_of_birth"
        )
        totals_df = (
            with_row_counts(
                people_df,
                {prop: table_dfs[prop.bridge] for prop in BRIDGED_PROPERTIES},
                scope="folder",
            )
            .filter("is_person")
            .groupBy("folder", "gender")
            .agg(
                F.expr("count(*) AS people"),
                F.expr("count(year_of_birth) AS with_birth_year"),
                *(
                    F.expr(f"sum({prop.column}_rows) AS {prop.column}_rows")
                    for prop in BRIDGED_PROPERTIES
                ),
            )
        )
        with tasks_sized_for(
            self.warehouse.spark, union_by_name(table_dfs.values()).count()
        ):
            return materialize(totals_df)

    def _target(self, layout: files.FileLayout) -> PartitionedTable:
        column_types = {
            name: SCHEMAS[layout.table].columns[name] for name in layout.fields
        }
        schema = table(
            *layout.key, "folder", folder="string", **column_types, arrival="bigint"
        )
        return self._table(f"landed_{layout.name}", schema, "arrival")

    def _store(self, updates_df: DataFrame) -> None:
        valid_df = updates_df.filter("problem IS NULL").selectExpr(
            "*", "split_part(file_path, '/', 2) AS folder"
        )
        rejected_df = updates_df.filter("problem IS NOT NULL").withColumnRenamed(
            "owner", "line_no"
        )
        writes = [partial(self.quarantine.upsert, rejected_df)]
        for layout, target in self.targets.items():
            layout_df = valid_df.filter(F.col("file_name") == layout.file_name)
            keyed_df = layout_df.withColumnsRenamed(
                dict(zip(["owner", "member"], layout.key))
            )
            writes.append(partial(target.upsert, target.schema.conform(keyed_df)))
        run_concurrently(self.warehouse.spark, *writes)


def _keyed_lines(lines_df: DataFrame, layout: files.FileLayout) -> DataFrame:
    """Parse one layout's lines and map them to the key columns shared by all layouts, ``owner`` and ``member``.

    Rejected lines are keyed by line number. Pair layouts have only key columns, so all their lines have the same
    ``precedence``.
    """
    (owner_column, *member_columns), value_columns = (
        layout.key,
        layout.fields[layout.key_length :],
    )
    return files.parse_lines(files.filter_dated_lines(lines_df, layout), layout).select(
        "file_path",
        "line_no",
        "problem",
        F.expr(f"IF(problem IS NULL, {owner_column}, line_no) AS owner"),
        F.concat_ws(",", *member_columns).alias("member"),
        F.expr(f"{'line_no' if value_columns else '0L'} AS precedence"),
        *value_columns,
        F.expr("IF(problem IS NULL, NULL, line_text) AS line_text"),
    )


def _build_changelog(
    human_df: DataFrame, bridge_df: DataFrame, value_column: str
) -> DataFrame:
    """Emit before and after rows for each person with a gender who is updated in a batch.

    ``held`` contains the person's bridge values after the batch (``sign`` 1) or before it (``sign`` -1).

    A stream-stream join would buffer every row of both sides. Instead, both are aggregated into one small state row
    per person, which records the batch each value arrived in. A person is emitted only once their ``human`` row has
    arrived.
    """
    people_df = (
        union_by_name(
            [
                human_df.filter("gender IS NOT NULL"),
                bridge_df.withColumnRenamed("human_id", "qid"),
            ]
        )
        .withColumn("stamp", batch_timestamp())
        .groupBy(*PERSON_KEY)
        .agg(
            F.expr("max(gender) AS gender"),
            F.expr("max(sitelink_count) AS sitelink_count"),
            F.expr(f"collect_set(struct({value_column} AS value, stamp)) AS arrivals"),
        )
        .withColumn("now", batch_timestamp())
        .withColumn(
            "earlier",
            F.filter("arrivals", lambda arrival: arrival["stamp"] != F.col("now")),
        )
    )
    # An entry with a null value comes from the person's row in the human table.
    changelog_df = people_df.selectExpr(
        "*", "stack(2, 1L, arrivals.value, -1L, earlier.value) AS (sign, held)"
    )
    return changelog_df.filter(F.exists("held", F.isnull)).withColumn(
        "held", F.array_compact(F.array_distinct("held"))
    )
