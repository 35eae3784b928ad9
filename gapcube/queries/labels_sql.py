"""The lists and exports of :mod:`gapcube.queries.labels` in DuckDB SQL."""

from gapcube.queries.shared_sql import STORED_LABELS, hash_id_sql, label_lookup_sql, tsv

_PROJECTS = tsv(
    "catalog/project.tsv",
    code="code",
    project_type="type",
    label_text="label",
    url="url",
)

LOAD_PROJECT_TSV = f"""
SELECT code, {hash_id_sql("code")} AS project_id, project_type, label_text, url, 'en' AS lang FROM {_PROJECTS}
WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1"""

REFRESH_LABEL_CATALOG = f"""
SELECT label_type, src, lang, label_text FROM (
    SELECT 1 AS file_no, line_no, 'project' AS label_type, code AS src, 'en' AS lang, label_text FROM {_PROJECTS}
    UNION ALL SELECT 2, line_no, 'iso_3166', src, lang, text
    FROM {tsv("catalog/country_iso.tsv", src="id", lang="lang", text="label")}
    UNION ALL SELECT 3, line_no, kind, src, lang, text
    FROM {tsv("catalog/gender_labels.tsv", kind="type", src="id", lang="lang", text="label")})
WHERE label_type IS NOT NULL AND src IS NOT NULL AND lang IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label_type, src, lang ORDER BY file_no, line_no) = 1"""

NORMALIZE_COUNTRY_LABELS = f"""
WITH english AS {tsv("catalog/country_export_en.tsv", uri="country", label_text="countryLabel", code="iso_3166_1")}
SELECT try_cast(regexp_extract(uri, '/entity/Q([0-9]+)$', 1) AS BIGINT) AS qid, label_text, lang FROM (
    SELECT uri, label_text, 'en' AS lang FROM english
    UNION ALL SELECT uri, code, 'iso_3166_1' FROM english WHERE code IS NOT NULL
    UNION ALL SELECT uri, text, 'fr' FROM {tsv("catalog/country_export_fr.tsv", uri="country", text="countryLabel")})
WHERE qid IS NOT NULL"""

EXPORT_LABEL_MAPS = f"""
SELECT 'project' AS map_name, code AS map_key, label_text FROM wiki_project
UNION ALL SELECT 'country', qid::VARCHAR, label_text FROM {STORED_LABELS}
WHERE lang = 'en' AND qid IN (SELECT country FROM human_country)"""

CURRENT_COUNTRIES = f"""
SELECT DISTINCT subject AS qid, claim_value AS iso_code, {label_lookup_sql("subject", "fr")} AS label_text
FROM entity_claim WHERE property_id = 297 AND claim_value IS NOT NULL AND subject IN (
    SELECT subject FROM entity_claim WHERE property_id = 31 AND claim_value = 'Q3624078'
    EXCEPT SELECT subject FROM entity_claim WHERE property_id = 31 AND claim_value IN ('Q3024240', 'Q28171280'))"""

CLASS_MEMBERS = f"""
SELECT 'occupation' AS class_name, subject AS qid, 'fr' AS lang, {label_lookup_sql("subject", "fr")} AS label_text
FROM entity_claim WHERE property_id = 31 AND claim_value = 'Q12737077'
UNION SELECT 'gender', subject, 'en', {label_lookup_sql("subject", "en")}
FROM entity_claim WHERE property_id = 31 AND claim_value = 'Q48264'"""

MISSING_LABEL_AUDIT = f"""
WITH used AS (
    SELECT 21 AS property_id, gender AS value, count(DISTINCT qid) AS people FROM human
    WHERE gender IS NOT NULL GROUP BY 2
    UNION ALL SELECT 27, country, count(DISTINCT human_id) FROM human_country GROUP BY 2
    UNION ALL SELECT 106, occupation, count(DISTINCT human_id) FROM human_occupation GROUP BY 2)
SELECT property_id, qid, lang, if(load_seq IS NULL, 'absent', 'blank') AS problem, people
FROM (SELECT property_id, value AS qid, people, unnest(['en', 'fr']) AS lang FROM used)
LEFT JOIN {STORED_LABELS} USING (qid, lang)
WHERE label_text IS NULL OR regexp_full_match(label_text, ' *')"""
