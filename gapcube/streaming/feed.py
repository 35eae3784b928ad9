"""Streaming jobs that consume the recent-changes feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapcube.model import CITIZENSHIP, GENDER, PROJECT
from gapcube.operators.changes import (
    revisions_to_profiles,
    filter_edited_since,
    get_latest_revisions,
)
from gapcube.operators.keyed import union_by_name, upsert
from gapcube.operators.people import build_profiles
from gapcube.operators.projects import filter_unknown_codes
from gapcube.schemas import table
from gapcube.streaming.job import StreamJob
from gapcube.streaming.state import (
    batch_timestamp,
    deduplicate_stream,
    upsert_changelog,
    running_totals,
)


class CurrentPeople(StreamJob):
    """Maintain the latest revision of every edited person.

    Deleted people are kept as tombstones so that a late-arriving edit cannot restore them.

    The table is partitioned by ``arrival``, the batch in which a person first appeared. Each batch therefore writes
    its new people and rewrites only the partitions that contain updated people.
    """

    SCHEMA = table(
        "qid",
        qid="bigint",
        revision_id="bigint",
        edited_at="timestamp",
        is_deleted="boolean",
        gender="bigint",
        year_of_birth="int",
        year_of_death="int",
        sitelink_count="int",
        arrival="bigint",
    )

    def _open_tables(self) -> None:
        self.people = self._table("current_people", self.SCHEMA, "arrival")

    def start(self, changes_df: DataFrame) -> StreamingQuery:
        revisions_df = self.SCHEMA.conform(
            revisions_to_profiles(changes_df)
        ).withColumn("arrival", batch_timestamp())
        return self._start(
            get_latest_revisions(revisions_df, arrival=F.min("arrival")),
            self.people.upsert,
        )

    def result(self) -> DataFrame:
        return self.people.read().drop("arrival")


class HourlyEdits(StreamJob):
    """Count revisions, distinct people, deletions and late revisions by UTC edit hour and gender."""

    SCHEMA = table(
        "hour_start",
        "gender",
        hour_start="timestamp",
        gender="bigint",
        revisions="bigint",
        people="bigint",
        deletions="bigint",
        late_revisions="bigint",
    )

    def _open_tables(self) -> None:
        self.counts = self._table("hourly_edits", self.SCHEMA)

    def start(
        self, changes_df: DataFrame, late_threshold: timedelta = timedelta(hours=1)
    ) -> StreamingQuery:
        # Streaming queries do not support distinct counts. Expand each event into one row for its revision
        # and one for its person, then deduplicate those rows before summing.
        is_late = f"unix_micros(emitted_at) - unix_micros(edited_at) > {late_threshold // timedelta(microseconds=1)}"
        increments_df = changes_df.selectExpr(
            "timestamp_seconds(unix_seconds(edited_at) - pmod(unix_seconds(edited_at), 3600)) AS hour_start",
            "gender",
            f"""stack(2, revision_id, 1, 0, int(is_deleted), int({is_late}), qid, 0, 1, 0, 0)
                AS (id, revisions, people, deletions, late_revisions)""",
        )
        return self._start(
            running_totals(deduplicate_stream(increments_df), self.SCHEMA),
            self.counts.upsert,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class NewProjectAlerts(StreamJob):
    """Maintain one alert per project code in the feed that is missing from the project list.

    Each alert records the first revision with that code. The project list is the one stored when the stream starts.
    """

    SCHEMA = table(
        "sitelink",
        sitelink="string",
        first_seen_at="timestamp",
        first_revision_id="bigint",
        first_qid="bigint",
        revisions="bigint",
    )

    def _open_tables(self) -> None:
        self.alerts = self._table("new_project_alerts", self.SCHEMA)

    def start(self, changes_df: DataFrame) -> StreamingQuery:
        sitelinks_df = changes_df.filter("NOT is_deleted").selectExpr(
            "edited_at", "revision_id", "qid", "explode(sitelinks) AS sitelink"
        )
        first_seen = "min(struct(edited_at AS first_seen_at, revision_id AS first_revision_id, qid AS first_qid)) AS first"
        alerts_df = (
            filter_unknown_codes(sitelinks_df, self.warehouse.read("wiki_project"))
            .dropDuplicates(["sitelink", "revision_id"])
            .groupBy("sitelink")
            .agg(F.expr(first_seen), F.expr("count(*) AS revisions"))
            .select("sitelink", "first.*", "revisions")
        )
        return self._start(alerts_df, self.alerts.upsert)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveMetrics(StreamJob):
    """Incrementally update the latest published fill's counts (overall, by project and by country) from the feed.

    The fill's people are loaded into state once, as revisions older than any edit. Each newer revision retracts the
    previous one from its cells and is added to its own. A batch therefore never rereads the fill or earlier edits,
    regardless of which people it updates. The table and checkpoint are named after the fill, so a newly published
    dump starts with fresh state.
    """

    DIMENSIONS = (PROJECT, CITIZENSHIP)
    COUNTS = table(
        "property_id",
        "dim_value",
        "gender",
        property_id="int",
        dim_value="string",
        gender="bigint",
        base_total="bigint",
        live_total="bigint",
    )

    def _open_tables(self) -> None:
        self.fill = self.warehouse.fills().latest()
        self.base = self.warehouse.at([self.fill.fill_id])
        self.checkpoint = f"{self.checkpoint}/fill-{self.fill.fill_id}"
        self.counts = self._table(
            f"live_metrics_{self.fill.fill_id}".replace("-", "_"), self.COUNTS
        )

    def start(self, changes_df: DataFrame) -> StreamingQuery:
        list_columns = [prop.list_column for prop in self.DIMENSIONS]
        published_df = build_profiles(self.base, self.DIMENSIONS).select(
            "qid", "gender", *list_columns
        )
        # Null out the gender of deleted people to exclude them from all counts.
        edits_df = revisions_to_profiles(
            filter_edited_since(changes_df, self.fill.dump_date)
        ).selectExpr(
            "qid",
            "edited_at",
            "revision_id",
            "IF(is_deleted, NULL, gender) AS gender",
            *list_columns,
        )
        revisions_df = union_by_name(
            [
                edits_df,
                self._initial_state(published_df, {"people": "gender IS NOT NULL"}),
            ]
        )
        deltas_df = self._cells(
            upsert_changelog(revisions_df, "qid")
        ).withColumnRenamed("sign", "live_total")
        totals_df = running_totals(
            deltas_df.withColumn("base_total", F.lit(0)), self.COUNTS
        )
        return self._start(totals_df, self._store)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _store(self, totals_df: DataFrame) -> None:
        existing_df = self.counts.read()
        if existing_df.isEmpty():
            base_counts_df = (
                self._cells(build_profiles(self.base, self.DIMENSIONS))
                .groupBy(*self.COUNTS.key)
                .count()
            )
            existing_df = base_counts_df.selectExpr(
                *self.COUNTS.key, "count AS base_total", "0L AS live_total"
            )
        merged_df = upsert(existing_df, totals_df, self.COUNTS.key, ["live_total"])
        self.counts.replace(merged_df.filter("base_total > 0 OR live_total > 0"))

    def _cells(self, people_df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"{prop.id}, CAST({prop.list_column} AS array<string>)"
            for prop in self.DIMENSIONS
        )
        return (
            people_df.filter("gender IS NOT NULL")
            .selectExpr(
                "*",
                f"explode(map({GENDER.id}, array(''), {map_entries})) AS (property_id, dim_values)",
            )
            .selectExpr("*", "explode(dim_values) AS dim_value")
        )
