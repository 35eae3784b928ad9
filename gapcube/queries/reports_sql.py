"""The reports of :mod:`gapcube.queries.reports` in DuckDB SQL."""

from gapcube.queries.shared_sql import (
    LATEST,
    PUBLISHED,
    PUBLISHED_SERIES,
    STANDARD_COUNTS,
    STANDARD_DIMENSIONS,
    build_groupings,
    label_lookup_sql,
    people_join_sql,
)


def _latest_people_sql(*bridges: str) -> str:
    return f"(FROM {people_join_sql(*bridges)} WHERE fill_id = {LATEST} AND gender IS NOT NULL)"


GENDER_GAP_BY_PROJECT = f"""
WITH cell AS (
    SELECT sitelink, gender, count(*) AS total, total / sum(total) OVER (PARTITION BY sitelink) AS share
    FROM {_latest_people_sql("sitelink")} WHERE sitelink_count > 0 GROUP BY sitelink, gender)
SELECT sitelink, gender, label_text AS project_label, project_type, {label_lookup_sql("gender", "en")} AS gender_label, total,
       share, (SELECT 1 + count(*) FROM cell o WHERE o.gender = cell.gender AND o.share > cell.share)::INT AS share_rank
FROM cell LEFT JOIN wiki_project ON code = sitelink"""

GENDER_GAP_BY_COUNTRY_DECADE = f"""
WITH cell AS (
    SELECT country, floor(year_of_birth / 10)::BIGINT * 10 AS birth_decade, gender, count(*) AS total
    FROM {_latest_people_sql("country")} WHERE year_of_birth IS NOT NULL GROUP BY ALL)
SELECT country, birth_decade, gender,
       coalesce({label_lookup_sql("country", "fr")}, {label_lookup_sql("country", "en")}) AS country_label, total,
       total / sum(total) OVER (PARTITION BY country, birth_decade) AS share,
       sum(total) OVER (PARTITION BY country, gender ORDER BY birth_decade)::BIGINT AS running_total
FROM cell"""

TOP_OCCUPATIONS_BY_COUNTRY = f"""
WITH cell AS (
    SELECT country, gender, occupation, count(*) AS total,
           row_number() OVER (PARTITION BY country, gender ORDER BY total DESC, occupation)::INT AS place
    FROM {_latest_people_sql("country", "occupation")} GROUP BY country, gender, occupation),
everyone AS (SELECT country, gender, count(*) AS people FROM {_latest_people_sql("country")} GROUP BY ALL)
SELECT country, gender, place, occupation, {label_lookup_sql("occupation", "en")} AS occupation_label, total,
       total / people AS share
FROM cell JOIN everyone USING (country, gender) WHERE place <= 10"""

SITELINK_WEIGHTED_METRIC = f"""
SELECT fill_id, country, gender, count(*) AS people, sum(sitelink_count)::BIGINT AS articles,
       people / sum(people) OVER (PARTITION BY fill_id, country) AS people_share,
       articles / sum(articles) OVER (PARTITION BY fill_id, country) AS article_share,
       median(sitelink_count::DOUBLE) AS median_articles
FROM {people_join_sql("country")} WHERE gender IS NOT NULL AND sitelink_count > 0 GROUP BY fill_id, country, gender"""

OCCUPATION_ADJUSTED_GAP = f"""
WITH person AS (
    SELECT qid, gender, concat(floor(year_of_birth / 100), '/',
        (SELECT min(occupation) FROM human_occupation o WHERE o.fill_id = h.fill_id AND human_id = qid)) AS stratum
    FROM {_latest_people_sql()} h),
rate AS (
    SELECT stratum, gender, count(*) / sum(count(*)) OVER (PARTITION BY stratum) AS rate
    FROM person GROUP BY stratum, gender)
SELECT sitelink, rate.gender, count(*) FILTER (person.gender = rate.gender) AS observed, sum(rate.rate) AS expected,
       observed / expected AS ratio
FROM {_latest_people_sql("sitelink")} JOIN person USING (qid) JOIN rate USING (stratum) GROUP BY sitelink, rate.gender"""

PROJECT_OVERLAP = f"""
WITH link AS (SELECT *, count(*) OVER (PARTITION BY gender, sitelink) AS size FROM {_latest_people_sql("sitelink")})
SELECT a.gender, a.sitelink AS sitelink_a, b.sitelink AS sitelink_b, count(*) AS shared_people,
       count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM link a JOIN link b ON a.qid = b.qid AND a.sitelink < b.sitelink GROUP BY ALL"""

MISSING_ARTICLE_WORKLIST = f"""
WITH candidate AS (
    SELECT qid, gender, count(*) AS links, list(sitelink) AS codes FROM {_latest_people_sql("sitelink")} GROUP BY ALL),
chosen AS (
    SELECT code, gender, row_number() OVER (PARTITION BY code, gender ORDER BY links DESC, qid)::INT AS place,
           qid, links
    FROM candidate, wiki_project WHERE project_type = 'wikipedia' AND NOT list_contains(codes, code)
    QUALIFY place <= 20)
SELECT *, {label_lookup_sql("chosen.qid", "en")} AS person_label FROM chosen"""

_CELL_MEMBERSHIPS = " UNION ALL ".join(
    f"""SELECT fill_id, '{name}' AS properties, gender, qid, {" || '|' || ".join(grouping)} AS cell
        FROM {people_join_sql(*grouping)}"""
    for name, grouping in build_groupings(STANDARD_DIMENSIONS, 2).items()
    if len(grouping) == 2
)

SUPPRESSION_LOSS = f"""
WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY fill_id, properties, gender, cell) < 5 AS is_hidden
    FROM ({_CELL_MEMBERSHIPS}) WHERE gender IS NOT NULL AND cell IS NOT NULL)
SELECT fill_id, properties, gender, count(DISTINCT cell) AS cells,
       count(DISTINCT cell) FILTER (is_hidden) AS hidden_cells,
       count(*) FILTER (is_hidden) AS hidden_total, count(DISTINCT qid) AS people,
       count(DISTINCT qid) - count(DISTINCT qid) FILTER (NOT is_hidden) AS hidden_people
FROM member GROUP BY ALL"""

GENDER_SHARE_TREND = f"""
WITH series AS {PUBLISHED_SERIES},
cell AS (
    SELECT fill_id, sitelink, gender, count(*) AS people FROM {people_join_sql("sitelink")} JOIN series USING (fill_id)
    WHERE gender IS NOT NULL GROUP BY ALL),
point AS (
    SELECT *, coalesce(people, 0) AS total, total / sum(people) OVER (PARTITION BY fill_id, sitelink) AS share
    FROM series CROSS JOIN (SELECT DISTINCT sitelink, gender FROM cell)
    LEFT JOIN cell USING (fill_id, sitelink, gender))
SELECT fill_id, dump_date, sitelink, gender, total, share, total - lag(total) OVER pair AS total_change,
       lag(share) OVER pair AS previous_share
FROM point WINDOW pair AS (PARTITION BY sitelink, gender ORDER BY pos)"""

METRIC_DELTA = f"""
WITH series AS (SELECT fill_id, max(pos) OVER () AS length, length - pos AS age FROM {PUBLISHED_SERIES})
SELECT gender, sitelink, country, year_of_birth, min(total) FILTER (age = 1) AS old_total,
       min(total) FILTER (age = 0) AS new_total,
       CASE WHEN old_total IS NULL THEN 'appeared' WHEN new_total IS NULL THEN 'vanished' ELSE 'changed' END
       AS change_type
FROM ({STANDARD_COUNTS}) JOIN series USING (fill_id) WHERE population_id = 1 AND length > 1
GROUP BY gender, sitelink, country, year_of_birth HAVING old_total IS DISTINCT FROM new_total"""

NEW_CELLS = f"""
SELECT gender, sitelink, country, year_of_birth, properties, total
FROM ({STANDARD_COUNTS}) JOIN {PUBLISHED} USING (fill_id) WHERE population_id = 1
QUALIFY count(*) OVER (PARTITION BY gender, sitelink, country, year_of_birth) = 1 AND fill_id = {LATEST}"""

GENDER_SHARE_INTERVALS = f"""
WITH link AS (FROM {_latest_people_sql("sitelink")} WHERE sitelink_count > 0),
overall AS (SELECT gender, count(*) / sum(count(*)) OVER () AS overall_share FROM link GROUP BY gender),
cell AS (
    SELECT sitelink, overall.gender, overall_share, count(*) FILTER (link.gender = overall.gender) AS total,
           count(*) AS n
    FROM link, overall GROUP BY ALL)
SELECT sitelink, gender, total, total / n AS share, (total + 1.9208 - spread) / (n + 3.8416) AS share_low,
       (total + 1.9208 + spread) / (n + 3.8416) AS share_high, overall_share,
       CASE WHEN pow(total - n * overall_share, 2) <= 3.8416 * n * overall_share * (1 - overall_share) THEN 'within'
            WHEN share > overall_share THEN 'above' ELSE 'below' END AS standing
FROM (SELECT *, 1.96 * sqrt(total * (n - total) / n + 0.9604) AS spread FROM cell)"""

OCCUPATION_SEGREGATION = f"""
WITH holding AS {_latest_people_sql("country", "occupation")},
cell AS (
    SELECT country, g.gender, count(*) FILTER (h.gender = g.gender) AS own, count(*) - own AS others,
           own / sum(own) OVER pair - others / nullif(sum(others) OVER pair, 0) AS difference
    FROM holding h JOIN (SELECT DISTINCT country, gender FROM holding) g USING (country)
    GROUP BY country, g.gender, occupation WINDOW pair AS (PARTITION BY country, g.gender))
SELECT country, gender, sum(own)::BIGINT AS holdings, sum(others)::BIGINT AS other_holdings,
       sum(abs(difference)) / 2 AS dissimilarity
FROM cell GROUP BY ALL"""

FIRST_ARTICLE_RATES = f"""
WITH person AS (SELECT *, sitelink_count > 0 AS has FROM human JOIN {PUBLISHED_SERIES} USING (fill_id) WHERE has IS NOT NULL)
SELECT b.fill_id, b.gender, count(*) FILTER (NOT a.has) AS without_article, count(*) FILTER (b.has > a.has) AS gained,
       count(*) FILTER (a.has) AS with_article, count(*) FILTER (b.has < a.has) AS lost,
       gained / nullif(without_article, 0) AS gain_rate, lost / nullif(with_article, 0) AS loss_rate
FROM person a JOIN person b ON a.qid = b.qid AND a.pos + 1 = b.pos WHERE b.gender IS NOT NULL
GROUP BY b.fill_id, b.gender"""
