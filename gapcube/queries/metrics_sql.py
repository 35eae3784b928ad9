"""The counts of :mod:`gapcube.queries.metrics` in DuckDB SQL."""

from gapcube.queries.shared_sql import (
    BRIDGES,
    LATEST,
    PROPERTY_IDS,
    counts_sql,
    coverage_sql,
    people_join_sql,
)

METRIC_OVERALL = f"SELECT * EXCLUDE (properties) FROM ({counts_sql([], 0, {})})"

METRIC_BY_YEAR = f"""
SELECT fill_id, population_id, properties::INT AS property_id, coalesce(year_of_birth, year_of_death) AS year_value,
       gender, total
FROM ({counts_sql(["year_of_birth", "year_of_death"], 1, {})}) WHERE properties != ''"""

METRIC_BY_BRIDGE = f"""
SELECT fill_id, population_id, properties::INT AS property_id,
       coalesce(sitelink, country::VARCHAR, occupation::VARCHAR) AS dim_value, gender, total
FROM ({counts_sql(BRIDGES, 1, {})}) WHERE properties != ''"""

METRIC_PROJECT_CITIZENSHIP = f"""
SELECT gender, sitelink, country, count(*) AS total FROM {people_join_sql("sitelink", "country")}
WHERE fill_id = {LATEST} AND gender IS NOT NULL AND sitelink_count > 0 GROUP BY ALL"""

METRIC_FIVE_DIMENSIONS = f"""
SELECT gender, sitelink, country, occupation, year_of_birth, year_of_death, count(*) AS total
FROM {people_join_sql(*BRIDGES)}
WHERE fill_id = {LATEST} AND gender IS NOT NULL AND year_of_birth IS NOT NULL AND year_of_death IS NOT NULL
GROUP BY ALL"""

METRIC_CUBE_ALL_DIMENSIONS = counts_sql(list(PROPERTY_IDS), 3, {2: 5, 3: 100})

METRIC_COVERAGE = coverage_sql(list(PROPERTY_IDS), 5)

METRIC_BY_PROJECT_TYPE = f"""
SELECT fill_id, sitelink, gender, count(*) AS total FROM {people_join_sql("sitelink")}
WHERE gender IS NOT NULL AND sitelink IN (SELECT code FROM wiki_project WHERE project_type = 'wikipedia')
GROUP BY ALL"""

METRIC_CUSTOM_BIAS = f"""
SELECT fill_id, properties, country AS bias_value, sitelink, occupation, total
FROM ({counts_sql(["sitelink", "occupation"], 2, {2: 5}, bias="country")}) WHERE population_id = 1"""
