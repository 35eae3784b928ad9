"""In DuckDB SQL, the exact figures that :mod:`gapcube.queries.estimates` estimates."""

from gapcube.queries.shared_sql import (
    LATEST,
    PROPERTY_IDS,
    build_groupings,
    people_join_sql,
)

PROJECT_MEMBERS = f"FROM {people_join_sql('sitelink')} WHERE gender IS NOT NULL"

EXACT_PEOPLE_EVER_COVERED = f"""
SELECT sitelink, gender, count(DISTINCT qid) AS people, count(DISTINCT fill_id) AS fills
{PROJECT_MEMBERS} GROUP BY ALL"""

EXACT_PEOPLE_BY_PROJECT_TYPE = f"""
SELECT fill_id, project_type, gender, count(DISTINCT qid) AS people, count(*) AS links
FROM ({PROJECT_MEMBERS}) LEFT JOIN wiki_project ON code = sitelink GROUP BY ALL"""

EXACT_CUBE_SIZE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS properties, count(DISTINCT row({", ".join(("gender", *grouping))})) AS cells, count(*) AS members
    FROM {people_join_sql(*grouping)}
    WHERE fill_id = {LATEST} AND {" AND ".join(f"{column} IS NOT NULL" for column in ("gender", *grouping))}"""
    for name, grouping in build_groupings(list(PROPERTY_IDS), 5).items()
)

APPROX_HEAVY_CELLS = f"""
SELECT fill_id, gender, sitelink, country, count(*) AS total_estimate,
       sum(count(*)) OVER (PARTITION BY fill_id)::BIGINT AS fill_occurrences
FROM {people_join_sql("sitelink", "country")} WHERE gender IS NOT NULL GROUP BY fill_id, gender, sitelink, country
QUALIFY 1000 * total_estimate >= fill_occurrences"""
