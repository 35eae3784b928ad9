"""The graph queries of :mod:`gapcube.queries.hierarchy` in DuckDB SQL, one edge per recursion."""

from gapcube.queries.shared_sql import LATEST, people_join_sql

_LATEST_EDGES = (
    f"(SELECT occupation, parent FROM occupation_parent WHERE fill_id = {LATEST})"
)

OCCUPATION_ANCESTORS = f"""
WITH RECURSIVE edge AS {_LATEST_EDGES},
path (occupation, ancestor, hops) USING KEY (occupation, ancestor) AS (
    SELECT DISTINCT occupation, parent, 1 FROM edge
    UNION ALL
    SELECT DISTINCT p.occupation, parent, hops + 1 FROM path p JOIN edge ON edge.occupation = ancestor
    WHERE NOT EXISTS (FROM recurring.path seen WHERE seen.occupation = p.occupation AND seen.ancestor = parent))
FROM path WHERE occupation != ancestor"""

OCCUPATION_SUPERCLASS_LEVELS = f"""
WITH RECURSIVE edge AS {_LATEST_EDGES},
reached AS (
    SELECT DISTINCT human_id, occupation, 1 AS bit FROM human_occupation WHERE fill_id = {LATEST}
    UNION SELECT human_id, parent, bit * 2 FROM reached JOIN edge USING (occupation) WHERE bit < 8)
SELECT human_id, occupation, sum(bit)::INT AS superclass FROM reached GROUP BY ALL"""

METRIC_BY_OCCUPATION_ANCESTOR = f"""
WITH RECURSIVE edge AS {_LATEST_EDGES},
reached AS (
    SELECT qid, gender, occupation, true AS is_direct FROM {people_join_sql("occupation")}
    WHERE fill_id = {LATEST} AND gender IS NOT NULL
    UNION SELECT qid, gender, parent, false FROM reached JOIN edge USING (occupation))
SELECT occupation, gender, count(DISTINCT qid) AS total, count(*) FILTER (is_direct) AS direct_total
FROM reached GROUP BY ALL"""

OCCUPATION_CYCLES = """
WITH RECURSIVE path AS (
    SELECT fill_id, occupation AS origin, parent AS occupation FROM occupation_parent
    UNION SELECT fill_id, origin, parent FROM path JOIN occupation_parent USING (fill_id, occupation)),
mutual AS (FROM path INTERSECT SELECT fill_id, occupation, origin FROM path)
SELECT fill_id, origin AS occupation, min(m.occupation) AS cycle_id, count(*) AS cycle_size,
       EXISTS (FROM occupation_parent e WHERE e.fill_id = m.fill_id AND e.occupation = origin AND parent = origin)
       AS has_self_loop
FROM mutual m GROUP BY fill_id, origin"""

OCCUPATION_FAMILIES = """
WITH RECURSIVE edge AS (
    SELECT fill_id, occupation, parent AS other FROM occupation_parent
    UNION SELECT fill_id, parent, occupation FROM occupation_parent),
member (fill_id, occupation, family_id) USING KEY (fill_id, occupation) AS (
    SELECT *, occupation
    FROM (SELECT fill_id, occupation FROM edge UNION SELECT fill_id, occupation FROM human_occupation)
    UNION ALL
    SELECT m.fill_id, other, min(m.family_id) FROM member m JOIN edge USING (fill_id, occupation)
    JOIN recurring.member known ON known.fill_id = m.fill_id AND known.occupation = other
    WHERE m.family_id < known.family_id GROUP BY ALL),
child AS (SELECT DISTINCT fill_id, occupation, true AS has_parent FROM occupation_parent WHERE occupation != parent)
SELECT fill_id, family_id, count(DISTINCT occupation) AS occupations,
       count(DISTINCT occupation) FILTER (has_parent IS NULL) AS roots, count(DISTINCT human_id) AS people
FROM member LEFT JOIN child USING (fill_id, occupation) LEFT JOIN human_occupation USING (fill_id, occupation)
GROUP BY ALL"""

CLASS_MEMBERS_TRANSITIVE = """
WITH RECURSIVE link AS (
    SELECT subject, property_id, try_cast(claim_value[2:] AS BIGINT) AS class FROM entity_claim
    WHERE regexp_full_match(claim_value, 'Q[0-9]{1,18}')),
subclass (class, hops) USING KEY (class) AS (
    SELECT 12737077::BIGINT, 0
    UNION ALL
    SELECT DISTINCT subject, hops + 1 FROM subclass JOIN link USING (class)
    WHERE property_id = 279 AND subject NOT IN (SELECT class FROM recurring.subclass))
SELECT subject AS qid, hops, class AS via_class FROM link JOIN subclass USING (class) WHERE property_id = 31
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY hops, class) = 1"""
