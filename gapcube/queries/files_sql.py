"""The file readers and checks of :mod:`gapcube.queries.files` in DuckDB SQL."""

from gapcube.queries.shared_sql import PUBLISHED, parse_integer_sql

REQUIRED_FILES = """['human.csv', 'human_country.csv', 'human_occupation.csv', 'human_sitelink.csv', 'label.csv',
                     'occupation_parent.csv']"""


def _parse_date_sql(expr: str) -> str:
    iso_date = f"concat_ws('-', {expr}[:4], {expr}[5:6], {expr}[7:])"
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_cast({iso_date} AS DATE) END"


def _dated_lines_sql(target_pattern: str) -> str:
    return f"""(
        SELECT *, file_path[8:15] AS folder, file_path[17:-5] AS target, string_split(line_text, ',') AS f
        FROM file_line WHERE regexp_full_match(file_path, 'parsed/[0-9]{{8}}/({target_pattern})[.]csv'))"""


DISCOVER_DUMPS = f"""
WITH named AS (
    SELECT string_split(file_path, '/')[-1] AS name, string_split(name[:-9], '-') AS pieces, pieces[2] AS day
    FROM file_listing WHERE is_readable AND starts_with(file_path, 'dumps/')),
dated AS (
    SELECT {_parse_date_sql("day")} AS dump_date, count(*) AS file_count FROM named
    WHERE ends_with(name, '.json.gz') AND NOT contains(name[:-9], '.') AND pieces[-1] = 'all' GROUP BY ALL),
marked AS (
    SELECT *, dump_date > (SELECT coalesce(max(dump_date), DATE '2012-01-01') FROM {PUBLISHED}) AS is_new
    FROM dated WHERE dump_date IS NOT NULL)
SELECT *, is_new AND dump_date = min(dump_date) OVER (PARTITION BY is_new) AS is_next FROM marked"""

VALIDATE_DUMP_FOLDERS = f"""
WITH file AS (
    SELECT string_split(file_path, '/') AS p, p[2] AS day, list_contains({REQUIRED_FILES}, p[-1]) AS is_required,
           (SELECT count(*) FROM file_line l WHERE l.file_path = f.file_path) AS lines
    FROM file_listing f WHERE is_readable AND p[1] = 'parsed' AND len(p) IN (3, 4) AND NOT list_contains(p, '')),
folder AS (
    SELECT array_to_string(p[:-2], '/') AS folder, {_parse_date_sql("day")} AS dump_date, len(p) = 3 AS is_top,
           list(p[-1]) AS names, count(*) FILTER (NOT is_required) AS ignored_files,
           coalesce(sum(lines) FILTER (is_required), 0)::BIGINT AS line_count
    FROM file GROUP BY ALL)
SELECT folder, dump_date, [name FOR name IN {REQUIRED_FILES} IF NOT list_contains(names, name)] AS missing_files,
       len(missing_files) = 0 AS is_complete, ignored_files, line_count,
       coalesce(is_top AND dump_date = max(dump_date) OVER (PARTITION BY is_top), false) AS is_default
FROM folder"""

PEOPLE_LINES = f"""(
    SELECT *, {parse_integer_sql("f[1]")} AS qid, {parse_integer_sql("f[2]")} AS gender, {parse_integer_sql("f[3]", "INT")} AS year_of_birth,
           {parse_integer_sql("f[4]", "INT")} AS sitelink_count, qid IS NOT NULL AS is_sound
    FROM {_dated_lines_sql("human")})"""

PAIR_LINES = rf"""(
    SELECT *, {parse_integer_sql("f[1]")} AS owner_id,
           if(target = 'human_sitelink', nullif(nullif(f[2], ''), '\N'), ({parse_integer_sql("f[2]")})::VARCHAR) AS pair_value,
           owner_id IS NOT NULL AND pair_value IS NOT NULL AS is_sound
    FROM {_dated_lines_sql("human_sitelink|human_country|human_occupation|occupation_parent")})"""

# Labels are parsed token by token with a recursive CTE rather than with the library's regular expressions.
LABEL_LINES = rf"""(
    WITH RECURSIVE line AS (
        SELECT folder, target, line_no, {parse_integer_sql("f[1]")} AS qid,
               if(len(f) > 1, line_text[length(f[1]) + 2:], NULL) AS field, starts_with(field, '"') AS quoted
        FROM {_dated_lines_sql("label")}),
    scan AS (
        SELECT folder, line_no, quoted, if(quoted, field[2:], field) AS rest, '' AS raw, '' AS text FROM line
        UNION ALL
        SELECT folder, line_no, quoted, rest[width + 1:], raw || rest[:width],
               text || CASE WHEN rest[1] != '\' THEN rest[1]
                            ELSE translate(rest[2], 'tnrb0Z',
                                           chr(9) || chr(10) || chr(13) || chr(8) || chr(0) || chr(26)) END
        FROM (SELECT *, if(rest[1] = '\' OR (quoted AND rest[:2] = '""'), 2, 1) AS width FROM scan)
        WHERE rest NOT IN ('', '\') AND (width = 2 OR rest[1] != if(quoted, '"', ',')))
    SELECT folder, target, line_no, qid, if(field IS NULL OR raw = '\N', NULL, text) AS label_text,
           qid IS NOT NULL AND (field IS NULL OR if(line.quoted, rest[1] = '"', rest != '\')) AS is_sound
    FROM line JOIN scan USING (folder, line_no)
    QUALIFY row_number() OVER (PARTITION BY folder, line_no ORDER BY length(raw) DESC) = 1)"""

LOAD_PEOPLE_CSV = f"""
SELECT folder, qid, gender, year_of_birth, sitelink_count FROM {PEOPLE_LINES}
WHERE is_sound QUALIFY row_number() OVER (PARTITION BY folder, qid ORDER BY line_no) = 1"""

LOAD_BRIDGE_CSVS = f"SELECT DISTINCT folder, target, owner_id, pair_value FROM {PAIR_LINES} WHERE is_sound"

LOAD_LABEL_CSV = f"""
SELECT folder, qid, 'en' AS lang, label_text FROM {LABEL_LINES}
WHERE is_sound QUALIFY row_number() OVER (PARTITION BY folder, qid ORDER BY line_no) = 1"""

MALFORMED_LINE_REPORT = rf"""
WITH line AS (
    SELECT file_path, line_no, line_text, is_sound, qid AS owner_id, '' AS pair_value, len(f) = 4 AS fits,
           (gender IS NULL AND f[2] NOT IN ('', '\N')) OR (year_of_birth IS NULL AND f[3] NOT IN ('', '\N'))
           OR (sitelink_count IS NULL AND f[4] NOT IN ('', '\N')) AS has_bad_value
    FROM {PEOPLE_LINES}
    UNION ALL SELECT file_path, line_no, line_text, is_sound, owner_id, pair_value, len(f) = 2, false FROM {PAIR_LINES})
SELECT file_path, line_no, line_text,
       CASE WHEN NOT is_sound THEN 'bad_key'
            WHEN line_no > min(line_no) OVER (PARTITION BY file_path, owner_id, pair_value) THEN 'repeated_key'
            WHEN NOT fits THEN 'field_count' WHEN has_bad_value THEN 'bad_value' END AS problem
FROM line QUALIFY problem IS NOT NULL"""

VALIDATE_HAND_KEPT_LISTS = """
WITH expected(file_path, required) AS (VALUES
    ('catalog/project.tsv', ['code', 'label', 'type', 'url']),
    ('catalog/gender_labels.tsv', ['id', 'label', 'lang', 'type']),
    ('catalog/country_iso.tsv', ['id', 'label', 'lang']),
    ('import/people.tsv', ['birthyear', 'gender', 'id', 'sitelinks']),
    ('import/human_country.tsv', ['country', 'human']),
    ('import/human_occupation.tsv', ['human', 'occupation']),
    ('import/human_sitelink.tsv', ['human', 'sitelink'])),
found AS (
    SELECT file_path, string_split(arg_min(line_text, line_no), chr(9)) AS header, count(line_no) AS total
    FROM file_listing LEFT JOIN file_line USING (file_path) WHERE is_readable GROUP BY file_path),
checked AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(coalesce(header, []), name)] AS missing_columns
    FROM expected LEFT JOIN found USING (file_path))
SELECT file_path,
       CASE WHEN total IS NULL THEN 'absent' WHEN total = 0 THEN 'empty'
            WHEN len(missing_columns) > 0 THEN 'bad_header' ELSE 'ok' END AS list_state,
       missing_columns, greatest(total - 1, 0) AS data_lines
FROM checked"""
