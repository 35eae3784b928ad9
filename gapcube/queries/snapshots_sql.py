"""The snapshot reads, checks and comparisons of :mod:`gapcube.queries.snapshots` in DuckDB SQL."""

from gapcube.queries.files_sql import DISCOVER_DUMPS, LOAD_BRIDGE_CSVS, LOAD_PEOPLE_CSV
from gapcube.queries.shared_sql import (
    FILLS,
    LATEST,
    PROPERTY_IDS,
    PUBLISHED,
    PUBLISHED_SERIES,
    people_join_sql,
    bridge_values_sql,
)

READ_LATEST_SNAPSHOT = f"""
SELECT fill_id, qid, gender, {bridge_values_sql("sitelink")} AS sitelinks, {bridge_values_sql("country")} AS countries,
       {bridge_values_sql("occupation")} AS occupations, year_of_birth, year_of_death, sitelink_count
FROM human WHERE fill_id = {LATEST}"""

READ_SNAPSHOT_AT = f"""
WITH request AS (
    SELECT strftime(dump_date, '%Y%m%d') AS requested, arg_max(fill_id, fill_state) AS fill_id FROM {FILLS}
    WHERE fill_state IN ('building', 'published') AND requested IN ('20231106', '20240506', '20231002', '20240101')
    GROUP BY ALL
    UNION ALL SELECT 'latest', {LATEST})
FROM request JOIN human USING (fill_id)"""

PRESENT_FILLS = f"""
SELECT fill_id, strftime(dump_date, '%Y%m%d') AS snapshot_date,
       CASE fill_type WHEN 1 THEN 'DUMP' WHEN 2 THEN 'RECENT_CHANGES' END AS type_name, fill_state,
       deleted_date IS NOT NULL AS is_purged,
       list_sort([name FOR name IN coalesce(json_keys(detail, 'stages'), [])
                  IF json_extract_string(detail, '/stages/' || name || '/exception') IS NOT NULL]) AS failed_stages,
       (SELECT count(*) FROM human WHERE human.fill_id = f.fill_id) AS people
FROM {FILLS} f"""

UNKNOWN_PROJECT_CODES = """
SELECT s.fill_id, sitelink, count(*) AS link_rows, count(DISTINCT qid) AS counted_people
FROM human_sitelink s LEFT JOIN human h ON h.fill_id = s.fill_id AND qid = human_id AND gender IS NOT NULL
WHERE sitelink NOT IN (SELECT code FROM wiki_project) GROUP BY ALL"""


def _fill_aggregate_sql(aggregate: str, table: str, condition: str = "true") -> str:
    return f"(SELECT {aggregate} FROM {table} t WHERE t.fill_id = fills.fill_id AND ({condition}))"


def _orphan_count_sql(table: str) -> str:
    return _fill_aggregate_sql(
        "count(*)",
        table,
        "NOT EXISTS (FROM human h WHERE h.fill_id = t.fill_id AND qid = human_id)",
    )


_SITELINK_ROW_COUNT = "(SELECT count(*) FROM human_sitelink s WHERE s.fill_id = t.fill_id AND human_id = qid)"
_INVALID_YEARS_CONDITION = "year_of_death < year_of_birth OR year_of_birth > year(dump_date) OR year_of_death > year(dump_date)"

SNAPSHOT_INTEGRITY_AUDIT = f"""
SELECT fill_id, {_fill_aggregate_sql("count(*)", "human")} AS people,
       {_fill_aggregate_sql("count(*)", "human", "gender IS NULL")} AS no_gender,
       {_fill_aggregate_sql("count(*)", "human", f"sitelink_count != {_SITELINK_ROW_COUNT}")} AS count_mismatch,
       {_fill_aggregate_sql("count(*)", "human", "sitelink_count IS NULL")} AS count_missing,
       {_fill_aggregate_sql("count(*)", "human", _INVALID_YEARS_CONDITION)} AS bad_years,
       {_orphan_count_sql("human_sitelink")} AS orphan_sitelinks, {_orphan_count_sql("human_country")} AS orphan_countries,
       {_orphan_count_sql("human_occupation")} AS orphan_occupations
FROM fills"""

DIMENSION_CARDINALITY = f"""
WITH pair AS (SELECT DISTINCT fill_id, sitelink, country FROM {people_join_sql("sitelink", "country")}
              WHERE gender IS NOT NULL),
sized AS (
    SELECT fill_id, {_fill_aggregate_sql("count(DISTINCT sitelink)", "human_sitelink")} AS projects,
           {_fill_aggregate_sql("count(DISTINCT country)", "human_country")} AS countries,
           {_fill_aggregate_sql("count(DISTINCT occupation)", "human_occupation")} AS occupations,
           {_fill_aggregate_sql("count(DISTINCT gender)", "human")} AS genders,
           {_fill_aggregate_sql("count(DISTINCT year_of_birth)", "human")} AS birth_years,
           {_fill_aggregate_sql("count(DISTINCT year_of_death)", "human")} AS death_years
    FROM fills)
SELECT *, projects * countries AS pair_bound, {_fill_aggregate_sql("count(*)", "pair")} AS pairs_used FROM sized fills"""

_FACTS = " UNION ALL ".join(
    [
        "SELECT fill_id, qid, 31 AS property_id, 'person' AS fact_value FROM human",
        *(
            f"SELECT fill_id, qid, {property_id}, {column}::VARCHAR FROM {people_join_sql(column)} WHERE {column} IS NOT NULL"
            for column, property_id in {"gender": 21, **PROPERTY_IDS}.items()
        ),
    ]
)

SNAPSHOT_DIFF = f"""
WITH series AS {PUBLISHED_SERIES},
fact AS (SELECT pos, qid, property_id, fact_value FROM ({_FACTS}) JOIN series USING (fill_id)),
earlier AS (SELECT * REPLACE (pos + 1 AS pos) FROM fact),
difference AS (
    SELECT *, 'added' AS side FROM (FROM fact EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM fact))
SELECT fill_id, qid, coalesce(min(side) FILTER (property_id = 31), 'changed') AS change_type,
       if(change_type = 'changed', list(DISTINCT property_id ORDER BY property_id), []) AS changed_properties
FROM difference JOIN series USING (pos) WHERE pos > 1 GROUP BY fill_id, qid"""

SITELINK_CHURN = f"""
WITH series AS {PUBLISHED_SERIES},
person AS (SELECT pos, qid, gender FROM human JOIN series USING (fill_id)),
link AS (SELECT pos, qid, gender, sitelink FROM {people_join_sql("sitelink")} JOIN series USING (fill_id)),
move AS (
    SELECT greatest(l.pos, l.pos - sign) AS pos, l.sitelink, l.gender, sign,
           CASE WHEN p.qid IS NULL THEN 'person' WHEN o.qid IS NULL THEN 'link' ELSE 'gender' END AS reason
    FROM (SELECT *, unnest([1, -1]) AS sign FROM link WHERE gender IS NOT NULL) l
    LEFT JOIN person p ON p.pos = l.pos - sign AND p.qid = l.qid
    LEFT JOIN link o ON o.pos = l.pos - sign AND o.qid = l.qid AND o.sitelink = l.sitelink
    WHERE o.gender IS DISTINCT FROM l.gender)
SELECT fill_id, sitelink, gender, count(*) FILTER (sign = 1 AND reason = 'person') AS new_people,
       count(*) FILTER (sign = 1 AND reason = 'link') AS new_links,
       count(*) FILTER (sign = 1 AND reason = 'gender') AS gender_in,
       count(*) FILTER (sign = -1 AND reason = 'person') AS lost_people,
       count(*) FILTER (sign = -1 AND reason = 'link') AS lost_links,
       count(*) FILTER (sign = -1 AND reason = 'gender') AS gender_out, sum(sign)::BIGINT AS net_change
FROM move JOIN series USING (pos) WHERE pos > 1 GROUP BY ALL"""

PERSON_HISTORY = f"""
WITH series AS {PUBLISHED_SERIES},
fact AS (
    SELECT *, pos - row_number() OVER (PARTITION BY qid, property_id, fact_value ORDER BY pos) AS run
    FROM ({_FACTS}) JOIN series USING (fill_id)),
run AS (
    SELECT qid, property_id, fact_value, arg_min(fill_id, pos) AS first_fill_id, min(dump_date) AS valid_from,
           max(pos) + 1 AS next_pos, count(*)::INT AS fill_count
    FROM fact GROUP BY qid, property_id, fact_value, run)
SELECT qid, property_id, fact_value, first_fill_id, valid_from, dump_date AS valid_to, fill_count
FROM run LEFT JOIN series ON pos = next_pos"""

RESTORE_EXPIRED_SNAPSHOTS = f"""
SELECT fill_id, qid, {bridge_values_sql("sitelink")} AS sitelinks, gender, {bridge_values_sql("country")} AS countries,
       {bridge_values_sql("occupation")} AS occupations, year_of_birth, year_of_death, sitelink_count
FROM human WHERE fill_id IN (SELECT fill_id FROM {PUBLISHED} WHERE dump_date < '2024-02-12' AND deleted_date IS NULL)"""

SNAPSHOT_RELEASE_CHECK = f"""
WITH mix AS (
    SELECT fill_id, gender, count(*) / sum(count(*)) OVER (PARTITION BY fill_id) AS share
    FROM human GROUP BY fill_id, gender),
paired AS (
    SELECT fill_id, (SELECT arg_max(s.fill_id, pos) FROM {PUBLISHED_SERIES} s WHERE s.dump_date < f.dump_date) AS baseline_fill_id
    FROM {FILLS} f WHERE deleted_date IS NULL),
compared AS (
    SELECT *, {_fill_aggregate_sql("count(*)", "human")} AS people,
           (SELECT count(*) FROM human h WHERE h.fill_id = baseline_fill_id) AS baseline_people,
           (SELECT 1 - coalesce(sum(least(a.share, b.share)), 0)
            FROM mix a JOIN mix b ON a.gender IS NOT DISTINCT FROM b.gender
            WHERE a.fill_id = fills.fill_id AND b.fill_id = baseline_fill_id) AS shift
    FROM paired fills)
SELECT * EXCLUDE (shift), if(people > 0 AND baseline_people > 0, shift, NULL) AS gender_shift,
       CASE WHEN people = 0 THEN 'empty' WHEN baseline_fill_id IS NULL THEN 'first'
            WHEN people < 0.95 * baseline_people THEN 'shrunk' WHEN shift > 0.02 THEN 'shifted' ELSE 'ok' END AS verdict
FROM compared"""


def _facts_sql(people_table: str, links_sql: str) -> str:
    return f"""
        SELECT qid, 31 AS property_id, 'person' AS fact_value FROM {people_table}
        UNION SELECT qid, 21, gender::VARCHAR FROM {people_table} WHERE gender IS NOT NULL
        UNION SELECT qid, 569, year_of_birth::VARCHAR FROM {people_table} WHERE year_of_birth IS NOT NULL
        UNION FROM ({links_sql}) link(qid, property_id, value) SEMI JOIN {people_table} USING (qid) WHERE value IS NOT NULL"""


def _union_bridges_sql(template: str) -> str:
    bridges = [
        (0, "sitelink", "sitelinks"),
        (27, "country", "countries"),
        (106, "occupation", "occupations"),
    ]
    return " UNION ALL ".join(
        template.format(id=id_, column=column, array=array)
        for id_, column, array in bridges
    )


_STORED_LINKS = _union_bridges_sql(
    "SELECT human_id, {id}, {column}::VARCHAR FROM human_{column} NATURAL JOIN latest"
)
_EDITED_LINKS = _union_bridges_sql(
    "SELECT qid, {id}, unnest({array})::VARCHAR FROM edit"
)
_DUMPED_LINKS = _union_bridges_sql(
    "SELECT owner_id, {id}, pair_value FROM pair WHERE target = 'human_{column}'"
)

FEED_DUMP_RECONCILIATION = f"""
WITH next AS (SELECT dump_date, strftime(dump_date, '%Y%m%d') AS folder FROM ({DISCOVER_DUMPS}) WHERE is_next),
latest AS (SELECT fill_id, dump_date FROM fills WHERE fill_id = {LATEST}),
edit AS (
    FROM human_change
    WHERE epoch(edited_at) >= (SELECT epoch(dump_date) FROM latest)
      AND epoch(edited_at) < (SELECT epoch(dump_date) FROM next)
    QUALIFY row_number() OVER (PARTITION BY qid ORDER BY edited_at DESC, revision_id DESC) = 1),
stored AS (FROM human SEMI JOIN latest USING (fill_id)),
revised AS (FROM edit WHERE NOT is_deleted),
dumped AS (FROM ({LOAD_PEOPLE_CSV}) SEMI JOIN next USING (folder)),
pair AS (FROM ({LOAD_BRIDGE_CSVS}) SEMI JOIN next USING (folder)),
base AS ({_facts_sql("stored", _STORED_LINKS)}),
feed AS (FROM base ANTI JOIN edit USING (qid) UNION ({_facts_sql("revised", _EDITED_LINKS)})),
dump AS ({_facts_sql("dumped", _DUMPED_LINKS)}),
held AS (
    SELECT qid, property_id, fact_value, string_agg(state, '' ORDER BY state) AS states
    FROM (SELECT *, 'b' AS state FROM base UNION ALL SELECT *, 'f' FROM feed UNION ALL SELECT *, 'd' FROM dump)
    GROUP BY ALL)
SELECT qid, property_id, fact_value, if(states LIKE 'b%', 'removed', 'added') AS change_type,
       CASE WHEN states IN ('b', 'df') THEN 'caught' WHEN states IN ('d', 'bf') THEN 'missed' ELSE 'unconfirmed' END
       AS outcome, revision_id
FROM held LEFT JOIN edit USING (qid) WHERE states != 'bdf' AND EXISTS (FROM next)"""
