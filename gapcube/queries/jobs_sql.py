"""What the jobs of :mod:`gapcube.queries.jobs` should leave behind, in DuckDB SQL."""

from gapcube.queries.files_sql import (
    DISCOVER_DUMPS,
    LABEL_LINES,
    LOAD_BRIDGE_CSVS,
    LOAD_PEOPLE_CSV,
    PAIR_LINES,
    PEOPLE_LINES,
    REQUIRED_FILES,
)
from gapcube.queries.shared_sql import (
    CELL_ID,
    FILLS,
    LATEST,
    PROPERTIES_ID,
    PUBLISHED,
    STANDARD_COUNTS,
    STANDARD_DIMENSIONS,
    build_groupings,
    parse_integer_sql,
    tsv,
    bridge_values_sql,
)

_BRIDGES = ("country", "occupation", "sitelink")

FRONTFILL_NEXT_DUMP = f"""
WITH next AS (SELECT dump_date, strftime(dump_date, '%Y%m%d') AS folder FROM ({DISCOVER_DUMPS}) WHERE is_next),
human AS (SELECT dump_date AS fill_id, * FROM ({LOAD_PEOPLE_CSV}) JOIN next USING (folder)),
pair AS (SELECT dump_date AS fill_id, owner_id AS human_id, * FROM ({LOAD_BRIDGE_CSVS}) JOIN next USING (folder)),
human_sitelink AS (SELECT *, pair_value AS sitelink FROM pair WHERE target = 'human_sitelink'),
human_country AS (SELECT *, try_cast(pair_value AS BIGINT) AS country FROM pair WHERE target = 'human_country')
SELECT fill_id AS dump_date, * EXCLUDE (fill_id) FROM ({STANDARD_COUNTS})"""

INGEST_SNAPSHOT = f"""
WITH line AS (
    SELECT folder, target, is_sound, qid::VARCHAR AS key, false AS is_stored FROM {PEOPLE_LINES}
    UNION ALL SELECT folder, target, is_sound, owner_id || ',' || pair_value, false FROM {PAIR_LINES}
    UNION ALL SELECT folder, target, is_sound, qid::VARCHAR, qid IN (SELECT qid FROM entity_label WHERE lang = 'en')
    FROM {LABEL_LINES})
SELECT file_name, count(target) AS line_count, count(*) FILTER (NOT is_sound) AS rejected,
       count(*) FILTER (is_sound) - count(DISTINCT key) FILTER (is_sound) AS repeated,
       count(DISTINCT key) FILTER (is_sound AND is_stored) AS already_stored,
       count(DISTINCT key) FILTER (is_sound AND NOT is_stored) AS loaded
FROM unnest({REQUIRED_FILES}) f(file_name) LEFT JOIN line ON file_name = target || '.csv' AND folder = '20240429'
GROUP BY file_name"""


def _resumed_row_count_sql(column: str) -> str:
    return f"""(
        SELECT count(*) FROM (
            SELECT human_id, {column}::VARCHAR FROM human_{column} SEMI JOIN chosen USING (fill_id)
            UNION ALL (
                SELECT owner_id, pair_value FROM pair WHERE target = 'human_{column}'
                EXCEPT SELECT human_id, {column}::VARCHAR FROM human_{column} SEMI JOIN chosen USING (fill_id)))
        WHERE human_id = qid) AS {column}_rows"""


RESUME_INTERRUPTED_LOAD = f"""
WITH newest AS (
    SELECT max(try_strptime(file_path[8:15], '%Y%m%d'))::DATE AS dump_date FROM file_listing
    WHERE is_readable AND regexp_full_match(file_path, 'parsed/[0-9]{{8}}/[^/]+')),
folder AS (SELECT strftime(dump_date, '%Y%m%d') AS folder FROM newest),
chosen AS (
    SELECT fill_id FROM {FILLS} JOIN newest USING (dump_date)
    WHERE fill_state IN ('building', 'published') ORDER BY fill_state LIMIT 1),
pair AS (FROM ({LOAD_BRIDGE_CSVS}) SEMI JOIN folder USING (folder)),
kept AS (SELECT * EXCLUDE (fill_id), true AS was_stored FROM human SEMI JOIN chosen USING (fill_id)),
person AS (
    FROM kept
    UNION ALL SELECT qid, gender, year_of_birth, NULL, sitelink_count, false
    FROM ({LOAD_PEOPLE_CSV}) SEMI JOIN folder USING (folder) ANTI JOIN kept USING (qid))
SELECT *, {", ".join(map(_resumed_row_count_sql, _BRIDGES))} FROM person"""


def _row_count_sql(table: str, condition: str = "true") -> str:
    return (
        f"(SELECT count(*) FROM {table} t WHERE t.fill_id = f.fill_id AND {condition})"
    )


SUPERSEDE_SNAPSHOT = f"""
WITH pair AS (FROM ({LOAD_BRIDGE_CSVS}) WHERE folder = '20240422')
SELECT fill_id, dump_date,
       if(dump_date = '2024-04-22' AND fill_state != 'none', 'superseded', fill_state) AS fill_state,
       {_row_count_sql("human")} AS human_rows, {_row_count_sql("human", "gender IS NOT NULL")} AS with_gender,
       {", ".join(f"{_row_count_sql(f'human_{column}')} AS {column}_rows" for column in _BRIDGES)}
FROM {FILLS} f
UNION ALL
SELECT (SELECT max(fill_id) + 1 FROM fills), DATE '2024-04-22', 'published', count(*), count(gender),
       {", ".join(f"(SELECT count(*) FROM pair WHERE target = 'human_{column}')" for column in _BRIDGES)}
FROM ({LOAD_PEOPLE_CSV}) WHERE folder = '20240422'"""

GENERATE_METRICS = f"""
SELECT *, {PROPERTIES_ID} AS properties_id, {CELL_ID} AS aggregations_id
FROM ({STANDARD_COUNTS}) WHERE fill_id = {LATEST}"""

PUBLISH_METRICS_TO_DATABASE = f"""
SELECT fill_id, population_id, properties, gender AS bias_value,
       [v FOR v IN [sitelink, country::VARCHAR, year_of_birth::VARCHAR] IF v IS NOT NULL] AS aggregations, total
FROM ({STANDARD_COUNTS}) WHERE fill_id = {LATEST}"""

READ_METRICS = f"""
SELECT fill_id, strftime(dump_date, '%Y%m%d') AS snapshot_date,
       if(population_id = 1, 'ALL_WIKIDATA', 'GTE_ONE_SITELINK') AS population_name,
       gender AS bias_value, country, total
FROM ({STANDARD_COUNTS}) JOIN {PUBLISHED} USING (fill_id) WHERE properties = '27'"""

ROW_COUNT_AUDIT = f"""
WITH metric AS (
    SELECT *, fill_id = min(fill_id) OVER (PARTITION BY gender, sitelink, country, year_of_birth) AS is_first
    FROM ({STANDARD_COUNTS})),
wanted AS (
    SELECT DISTINCT fill_id, properties, len(('[' || properties || ']')::INT[]) AS dimensions
    FROM human, unnest({list(build_groupings(STANDARD_DIMENSIONS, 2))}) g(properties))
SELECT fill_id, properties, count(total) AS metric_rows,
       count(*) FILTER (is_first AND population_id = 1) AS cells_added,
       cells_added * (dimensions + 1) AS long_rows_added, true AS ratio_ok
FROM wanted LEFT JOIN metric USING (fill_id, properties) GROUP BY fill_id, properties, dimensions"""

APPLY_RETENTION = f"""
WITH due AS (
    SELECT fill_id FROM {FILLS} WHERE dump_date < '2024-02-12' AND deleted_date IS NULL
    ORDER BY dump_date, fill_id LIMIT 5)
SELECT fill_id, purged_now, if(purged_now, '2024-05-12', deleted_date) AS deleted_date,
       {_row_count_sql("human", "NOT purged_now")} AS human_rows,
       {", ".join(f"{_row_count_sql(f'human_{column}', 'NOT purged_now')} AS {column}_rows" for column in _BRIDGES)},
       {_row_count_sql("occupation_parent")} AS edge_rows
FROM (SELECT *, fill_id IN (FROM due) AS purged_now FROM {FILLS}) f"""

_PEOPLE_TABLES = ["human", *(f"human_{column}" for column in _BRIDGES)]

RECLAIM_PURGED_SPACE = f"""
WITH stored AS (
    SELECT fill_id, table_name, count(*) AS total
    FROM ({" UNION ALL ".join(f"SELECT fill_id, '{name}' AS table_name FROM {name}" for name in _PEOPLE_TABLES)})
    GROUP BY ALL)
SELECT fill_id, table_name, is_purged, if(is_purged, coalesce(total, 0), 0) AS rows_freed,
       if(is_purged, 0, coalesce(total, 0)) AS rows_on_disk
FROM (SELECT fill_id, deleted_date IS NOT NULL AS is_purged, unnest({_PEOPLE_TABLES}) AS table_name
      FROM ({APPLY_RETENTION}))
LEFT JOIN stored USING (fill_id, table_name)"""

OCCUPATION_SUPERCLASSES = """
SELECT fill_id, human_id, occupation, sum(level)::INT AS superclass FROM (
    SELECT fill_id, human_id, occupation, 1 AS level FROM human_occupation
    UNION SELECT fill_id, human_id, parent, 2 FROM human_occupation JOIN occupation_parent USING (fill_id, occupation))
GROUP BY ALL"""

APPLY_RECENT_CHANGES = f"""
WITH edit AS (
    FROM human_change WHERE epoch(edited_at) >= (SELECT epoch(dump_date) FROM fills WHERE fill_id = {LATEST})
    QUALIFY row_number() OVER (PARTITION BY qid ORDER BY edited_at DESC, revision_id DESC) = 1)
SELECT qid, gender, year_of_birth, year_of_death, sitelink_count, {bridge_values_sql("country")} AS countries,
       {bridge_values_sql("occupation")} AS occupations, {bridge_values_sql("sitelink")} AS sitelinks, 'kept' AS origin
FROM human WHERE fill_id = {LATEST} AND qid NOT IN (SELECT qid FROM edit)
UNION ALL
SELECT qid, gender, year_of_birth, year_of_death, len(list_distinct(coalesce(sitelinks, [])))::INT,
       list_sort(list_distinct(coalesce(countries, []))), list_sort(list_distinct(coalesce(occupations, []))),
       list_sort(list_distinct(coalesce(sitelinks, []))),
       if(qid IN (SELECT qid FROM human WHERE fill_id = {LATEST}), 'replaced', 'inserted')
FROM edit WHERE NOT is_deleted"""

LOAD_TSV_INTO_SNAPSHOTS = f"""
WITH person AS (
    SELECT {parse_integer_sql("a")} AS qid, {parse_integer_sql("b")} AS gender, {parse_integer_sql("c", "INT")} AS year_of_birth,
           {parse_integer_sql("d", "INT")} AS sitelink_count
    FROM {tsv("import/people.tsv", a="id", b="gender", c="birthyear", d="sitelinks")}
    WHERE qid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY qid ORDER BY line_no) = 1)
SELECT fill_id, person.* FROM {PUBLISHED}, person"""

EXTRACT_PEOPLE_FROM_CLAIMS = """
WITH claim AS (
    SELECT *, CASE WHEN regexp_full_match(claim_value, 'Q[0-9]{1,18}')
                   THEN try_cast(claim_value[2:] AS BIGINT) END AS entity,
           try_cast(regexp_extract(claim_value, '^([+-][0-9]{1,9})-', 1) AS INT) AS year
    FROM entity_claim
    WHERE subject IN (SELECT subject FROM entity_claim WHERE property_id = 31 AND claim_value = 'Q500'))
SELECT subject AS qid, min(entity) FILTER (property_id = 21) AS gender,
       min(year) FILTER (property_id = 569) AS year_of_birth, min(year) FILTER (property_id = 570) AS year_of_death,
       list_sort(list_distinct(list(if(property_id = 27, entity, NULL)))) AS countries,
       list_sort(list_distinct(list(if(property_id = 106, entity, NULL)))) AS occupations
FROM claim GROUP BY subject"""
