"""DuckDB SQL fragments shared by several queries.

They use one join and ``count(DISTINCT ...)`` per grouping, which keeps their logic independent of the Spark plans.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

PROPERTY_IDS = {
    "sitelink": 0,
    "country": 27,
    "occupation": 106,
    "year_of_birth": 569,
    "year_of_death": 570,
}
BRIDGES = ("sitelink", "country", "occupation")
POPULATIONS = {1: "true", 2: "sitelink_count > 0"}

FILLS = """(
    SELECT *, detail ->> 'deleted_date' AS deleted_date,
           CASE (detail -> 'active')::VARCHAR WHEN 'true' THEN 'published' WHEN 'false' THEN 'superseded'
                WHEN 'null' THEN 'building' ELSE 'none' END AS fill_state
    FROM fills)"""
PUBLISHED = f"(SELECT * FROM {FILLS} WHERE fill_state = 'published')"
LATEST = f"(SELECT arg_max(fill_id, dump_date) FROM {PUBLISHED})"
PUBLISHED_SERIES = f"""(
    SELECT fill_id, dump_date, row_number() OVER (ORDER BY dump_date, fill_id) AS pos
    FROM {PUBLISHED} WHERE fill_id IN (SELECT fill_id FROM human))"""
STORED_LABELS = "(SELECT * FROM entity_label QUALIFY row_number() OVER (PARTITION BY qid, lang ORDER BY load_seq) = 1)"


def bridge(column: str) -> str:
    return f"(SELECT DISTINCT fill_id, human_id AS qid, {column} FROM human_{column})"


def people_join_sql(*columns: str) -> str:
    """Build a ``FROM`` item that joins ``human`` to the bridge table of each column that has one."""
    return " ".join(
        [
            "human",
            *(
                f"JOIN {bridge(c)} USING (fill_id, qid)"
                for c in columns
                if c in BRIDGES
            ),
        ]
    )


def label_lookup_sql(qid_column: str, lang: str) -> str:
    return f"(SELECT l.label_text FROM {STORED_LABELS} l WHERE l.qid = {qid_column} AND l.lang = '{lang}')"


def bridge_values_sql(column: str) -> str:
    """Build a correlated subquery that lists the sorted, distinct bridge values of the outer ``human`` row."""
    return f"""coalesce((SELECT list(DISTINCT {column} ORDER BY {column}) FROM human_{column} b
                         WHERE b.fill_id = human.fill_id AND b.human_id = human.qid), [])"""


def build_groupings(
    dimensions: Sequence[str], max_size: int
) -> dict[str, tuple[str, ...]]:
    groupings = (
        grouping
        for size in range(max_size + 1)
        for grouping in combinations(dimensions, size)
    )
    return {
        ",".join(str(PROPERTY_IDS[column]) for column in grouping): grouping
        for grouping in groupings
    }


def counts_sql(
    dimensions: Sequence[str],
    max_size: int,
    thresholds: Mapping[int, int],
    bias: str = "gender",
) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT fill_id, {population_id} AS population_id, '{name}' AS properties, {bias},
               {"".join(f"{c if c in grouping else 'NULL'} AS {c}, " for c in dimensions)} count(DISTINCT qid) AS total
        FROM {people_join_sql(bias, *grouping)}
        WHERE {condition} AND {" AND ".join(f"{column} IS NOT NULL" for column in (bias, *grouping))}
        GROUP BY {", ".join(("fill_id", bias, *grouping))} HAVING total >= {thresholds.get(len(grouping), 1)}"""
        for name, grouping in build_groupings(dimensions, max_size).items()
        for population_id, condition in POPULATIONS.items()
    )


def coverage_sql(dimensions: Sequence[str], max_size: int) -> str:
    def has_value_sql(column: str) -> str:
        exists_in_bridge = f"EXISTS (FROM human_{column} b WHERE b.fill_id = human.fill_id AND b.human_id = human.qid)"
        return exists_in_bridge if column in BRIDGES else f"{column} IS NOT NULL"

    return " UNION ALL ".join(
        f"""
        SELECT fill_id, {population_id} AS population_id, '{name}' AS properties, count(qid) AS total_with_properties,
               sum(sitelink_count)::BIGINT AS total_sitelinks_with_properties
        FROM fills LEFT JOIN (
            FROM human WHERE {condition} AND {" AND ".join(map(has_value_sql, ("gender", *grouping)))}) USING (fill_id)
        GROUP BY fill_id"""
        for name, grouping in build_groupings(dimensions, max_size).items()
        for population_id, condition in POPULATIONS.items()
    )


STANDARD_DIMENSIONS = ("sitelink", "country", "year_of_birth")
STANDARD_COUNTS = counts_sql(STANDARD_DIMENSIONS, 2, {2: 5})


def hash_id_sql(key: str) -> str:
    return f"('0x' || substr(md5({key}), 1, 15))::BIGINT"


PROPERTIES_ID = hash_id_sql("concat_ws(',', 21, nullif(properties, ''))")
CELL_ID = hash_id_sql(
    "concat_ws('|', concat_ws(',', 21, nullif(properties, '')), gender, sitelink, country, year_of_birth)"
)


def parse_integer_sql(text: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def tsv(path: str, **columns: str) -> str:
    """Build a ``FROM`` item that parses a TSV file. ``columns`` maps output column names to header names."""
    fields = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {c}"
        for c, name in columns.items()
    )
    return f"""(
        SELECT line_no, {fields} FROM (
            SELECT line_no, string_split(line_text, chr(9)) AS fields, first(fields) OVER (ORDER BY line_no) AS header
            FROM file_line WHERE file_path = '{path}' QUALIFY row_number() OVER (ORDER BY line_no) > 1))"""
