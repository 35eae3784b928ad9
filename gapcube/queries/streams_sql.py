"""The final results of :mod:`gapcube.queries.streams`, as batch queries in DuckDB SQL."""

from gapcube.queries.files_sql import LOAD_BRIDGE_CSVS, LOAD_PEOPLE_CSV
from gapcube.queries.jobs_sql import APPLY_RECENT_CHANGES
from gapcube.queries.shared_sql import BRIDGES, people_join_sql, bridge_values_sql
from gapcube.queries.snapshots_sql import READ_LATEST_SNAPSHOT

STREAM_DUMP_INGEST = f"""
SELECT person.folder, gender, count(DISTINCT qid) AS people,
       count(DISTINCT qid) FILTER (year_of_birth IS NOT NULL) AS with_birth_year,
       {", ".join(f"count(*) FILTER (target = 'human_{column}') AS {column}_rows" for column in BRIDGES)}
FROM ({LOAD_PEOPLE_CSV}) person LEFT JOIN ({LOAD_BRIDGE_CSVS}) pair ON pair.folder = person.folder AND owner_id = qid
GROUP BY ALL"""

STREAM_PROJECT_METRICS = f"""
SELECT fill_id, sitelink, gender, project_id, count(*) AS total, count(*) FILTER (sitelink_count > 0) AS total_linked
FROM {people_join_sql("sitelink")} LEFT JOIN wiki_project ON code = sitelink WHERE gender IS NOT NULL GROUP BY ALL"""

STREAM_CITIZENSHIP_COVERAGE = f"""
SELECT fill_id, gender, count(*) AS people, count(*) FILTER (countries > 0) AS covered,
       count(*) FILTER (countries > 1) AS multi_citizens,
       sum(sitelink_count) FILTER (countries > 0)::BIGINT AS covered_sitelinks
FROM (SELECT *, len({bridge_values_sql("country")}) AS countries FROM human) WHERE gender IS NOT NULL GROUP BY ALL"""

STREAM_CURRENT_PEOPLE = """
SELECT qid, revision_id, edited_at, is_deleted, gender, year_of_birth, year_of_death,
       coalesce(list_unique(sitelinks), 0)::INT AS sitelink_count
FROM human_change QUALIFY row_number() OVER (PARTITION BY qid ORDER BY edited_at DESC, revision_id DESC) = 1"""

STREAM_LIVE_METRICS = f"""
WITH person AS (
    SELECT false AS is_live, gender, sitelinks, countries FROM ({READ_LATEST_SNAPSHOT})
    UNION ALL SELECT true, gender, sitelinks, countries FROM ({APPLY_RECENT_CHANGES})),
member AS (
    SELECT 21 AS property_id, '' AS dim_value, gender, is_live FROM person
    UNION ALL SELECT 0, unnest(sitelinks), gender, is_live FROM person
    UNION ALL SELECT 27, unnest(countries)::VARCHAR, gender, is_live FROM person)
SELECT property_id, dim_value, gender, count(*) FILTER (NOT is_live) AS base_total,
       count(*) FILTER (is_live) AS live_total
FROM member WHERE gender IS NOT NULL GROUP BY ALL"""

STREAM_HOURLY_EDITS = """
SELECT to_timestamp(floor(epoch(edited_at) / 3600) * 3600) AS hour_start, gender, count(*) AS revisions,
       count(DISTINCT qid) AS people, count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (epoch_us(emitted_at) - epoch_us(edited_at) > 3600e6) AS late_revisions
FROM (SELECT DISTINCT * FROM human_change) GROUP BY ALL"""

STREAM_NEW_PROJECT_ALERTS = """
SELECT sitelink, min(edited_at) AS first_seen_at,
       first(revision_id ORDER BY edited_at, revision_id) AS first_revision_id,
       first(qid ORDER BY edited_at, revision_id) AS first_qid, count(DISTINCT revision_id) AS revisions
FROM (SELECT *, unnest(sitelinks) AS sitelink FROM human_change WHERE NOT is_deleted)
WHERE sitelink IS NOT NULL AND sitelink NOT IN (SELECT code FROM wiki_project) GROUP BY sitelink"""
