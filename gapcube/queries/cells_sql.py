"""The dictionaries and lookups of :mod:`gapcube.queries.cells` in DuckDB SQL."""

from gapcube.queries.shared_sql import (
    BRIDGES,
    CELL_ID,
    PROPERTIES_ID,
    PROPERTY_IDS,
    PUBLISHED,
    STANDARD_COUNTS,
    build_groupings,
    tsv,
)

_CELL_COLUMNS = "gender, sitelink, country, year_of_birth"

_AVAILABLE_PROPERTIES = " UNION ".join(
    f"SELECT fill_id, {property_id} AS property_id "
    f"FROM {f'human_{column}' if column in BRIDGES else 'human'} WHERE {column} IS NOT NULL"
    for column, property_id in PROPERTY_IDS.items()
)

PROPERTY_SET_DICTIONARY = f"""
WITH offer AS (
    SELECT fill_id, list(property_id) AS offered
    FROM (SELECT DISTINCT fill_id FROM human) LEFT JOIN ({_AVAILABLE_PROPERTIES}) USING (fill_id) GROUP BY ALL),
property_set AS (
    SELECT properties, ('[' || properties || ']')::INT[] AS ids, min(fill_id) AS first_fill_id
    FROM unnest({list(build_groupings(list(PROPERTY_IDS), 5))}) g(properties), offer
    WHERE list_has_all(offered, ids) GROUP BY ALL)
SELECT properties, n::INT AS property_order, list_prepend(21, ids)[n + 1] AS property_id,
       len(ids)::INT AS properties_len, first_fill_id, {PROPERTIES_ID} AS properties_id
FROM property_set, range(6) r(n) WHERE n <= len(ids)"""

CELL_DICTIONARY = f"""
SELECT {_CELL_COLUMNS}, properties,
       [v FOR v IN [sitelink, country::VARCHAR, year_of_birth::VARCHAR] IF v IS NOT NULL] AS aggregations,
       len(aggregations)::INT AS aggregations_len, first_fill_id, {CELL_ID} AS aggregations_id
FROM (SELECT {_CELL_COLUMNS}, properties, min(fill_id) AS first_fill_id FROM ({STANDARD_COUNTS}) GROUP BY ALL)"""

CELLS_LONG = f"""
WITH cell AS ({CELL_DICTIONARY}),
part AS (
    SELECT cell.*, 21 AS property_id, gender AS cell_value FROM cell
    UNION ALL SELECT cell.*, 0, project_id FROM cell LEFT JOIN wiki_project ON code = sitelink
    WHERE sitelink IS NOT NULL
    UNION ALL SELECT cell.*, 27, country FROM cell WHERE country IS NOT NULL
    UNION ALL SELECT cell.*, 569, year_of_birth FROM cell WHERE year_of_birth IS NOT NULL)
SELECT {_CELL_COLUMNS},
       (row_number() OVER (PARTITION BY {_CELL_COLUMNS} ORDER BY property_id != 21, property_id) - 1)::INT AS aggregation_order,
       property_id, cell_value, aggregations_id
FROM part"""

CELLS_WIDE = f"""
SELECT '21,' || properties AS property_list, gender AS val_0, sitelink AS val_1, country AS val_2, aggregations_id
FROM ({CELL_DICTIONARY}) WHERE properties IN ('0', '0,27') AND sitelink IN (SELECT code FROM wiki_project)"""

ADOPT_NEW_PROJECTS = f"""
WITH project AS (
    SELECT code, min(project_id) AS project_id, 'kept' AS outcome FROM wiki_project GROUP BY code
    UNION ALL
    SELECT code, (SELECT coalesce(max(project_id), 0) FROM wiki_project) + row_number() OVER (ORDER BY min(line_no)),
           'repaired'
    FROM {tsv("catalog/project.tsv", code="code")} ANTI JOIN wiki_project USING (code)
    WHERE code IS NOT NULL GROUP BY code)
SELECT {_CELL_COLUMNS}, project_id, coalesce(outcome, 'unknown') AS outcome
FROM ({CELL_DICTIONARY}) LEFT JOIN project ON code = sitelink WHERE sitelink IS NOT NULL"""

LOOKUP_CELLS_POSITIONAL = f"""
WITH cell AS (SELECT {_CELL_COLUMNS}, aggregations FROM ({CELL_DICTIONARY}))
SELECT 'project' AS request_name, * FROM cell WHERE aggregations[1] = 'velanwiki'
UNION ALL SELECT 'second', * FROM cell WHERE gender = 702 AND aggregations[2] = '1950'
UNION ALL SELECT 'first', * FROM cell WHERE aggregations[1] = '1950'
UNION ALL SELECT 'miss', * FROM cell WHERE aggregations[1] = 'nowherewiki'"""

LOOKUP_CELLS_BY_PROPERTY = f"""
WITH long AS ({CELLS_LONG}),
hit AS (
    SELECT 'project' AS request_name, aggregations_id FROM long
    WHERE aggregation_order = 1 AND property_id = 0
      AND cell_value IN (SELECT project_id FROM wiki_project WHERE code = 'velanwiki')
    UNION ALL SELECT 'country', aggregations_id FROM long
    WHERE gender = 702 AND aggregation_order = 2 AND property_id = 27 AND cell_value = 1950
    UNION ALL SELECT 'year', aggregations_id FROM long
    WHERE aggregation_order = 1 AND property_id = 569 AND cell_value = 1950)
SELECT request_name, {_CELL_COLUMNS}, aggregation_order, property_id, cell_value FROM hit JOIN long USING (aggregations_id)"""

LOOKUP_CELLS_RANGE = f"""
SELECT * EXCLUDE (population_id) FROM ({STANDARD_COUNTS})
WHERE population_id = 2 AND year_of_birth BETWEEN 1900 AND 1999 AND fill_id IN (SELECT fill_id FROM {PUBLISHED})"""
