"""Parser for the knowledge base's JSON dump: a ``[`` line, one entity per line, and a closing ``]`` line.

An entity has an ``id``, ``labels`` by language, ``sitelinks`` by project code and ``claims`` by property,
where a statement's value is ``mainsnak.datavalue.value`` with an entity ``id`` or a ``time``. Only the
fields declared in the schema are decoded; the JSON parser skips the rest, which is most of each line.

Only best-rank statements are used: a property's preferred statements if it has any, otherwise its normal
ones. Duplicate items are resolved by keeping the first occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.functions.collections import sorted_distinct
from gapcube.functions.text import entity_number, signed_year
from gapcube.model import (
    BIRTH_YEAR,
    CITIZENSHIP,
    GENDER,
    INSTANCE_OF,
    OCCUPATION,
    PERSON_CLASS,
    SUBCLASS_OF,
)
from gapcube.operators.keyed import first_per_key
from gapcube.sources import snapshot_files as files

_VALUE_SCHEMA = "struct<id: string, time: string>"
_STATEMENTS_SCHEMA = f"array<struct<rank: string, mainsnak: struct<snaktype: string, datavalue: struct<value: {_VALUE_SCHEMA}>>>>"
_PARSED_PROPERTY_IDS = (
    GENDER.id,
    CITIZENSHIP.id,
    INSTANCE_OF,
    OCCUPATION.id,
    SUBCLASS_OF,
    BIRTH_YEAR.id,
)
_ENTITY_SCHEMA = f"""struct<
    id: string,
    labels: struct<{files.LABEL_LANG}: struct<value: string>>,
    sitelinks: map<string, struct<site: string>>,
    claims: struct<{", ".join(f"P{property_id}: {_STATEMENTS_SCHEMA}" for property_id in _PARSED_PROPERTY_IDS)}>>"""

# Covers all properties. Values are omitted because their types vary.
_ALL_CLAIMS_SCHEMA = "claims map<string, array<struct<rank: string, mainsnak: struct<snaktype: string>>>>"


def parse_entities(lines: DataFrame, person_class: int = PERSON_CLASS) -> DataFrame:
    """Parse each line into one narrow row, keeping its ``file_path`` and ``line_no``.

    A row holds an item's attributes, a ``bracket``, or, in ``unreadable``, the raw text of a non-blank line that is
    neither an entity nor a bracket. Malformed values are ignored. If there are several genders or birth dates, the
    lowest ID and earliest year are used. A person's ``property_ids`` need a second parse, unless the column is dropped.
    """
    # The JSON parser would ignore text after the entity. The sentinel field is reached only if there is none.
    without_comma = F.when(
        F.endswith("line_text", F.lit(",")),
        F.left("line_text", F.length("line_text") - 1),
    )
    wrapped_json = F.concat(
        F.lit('{"entity":'),
        F.coalesce(without_comma, "line_text"),
        F.lit(',"end":true}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"entity {_ENTITY_SCHEMA}, end boolean, misfit string",
        {"columnNameOfCorruptRecord": "misfit"},
    )
    bracket = F.when(F.col("line_text").isin("[", "]"), F.col("line_text"))
    entities = lines.select("*", F.inline(F.array(parsed)), bracket.alias("bracket"))
    # The parser returns partial results on a schema mismatch. That is fine for an empty map serialized as
    # a list, but not for a truncated entity, so such a line is accepted only if it is valid JSON.
    is_valid = F.isnull("misfit") | F.json_object_keys(wrapped_json).isNotNull()
    is_readable = F.isnotnull("entity.id") & F.isnotnull("end") & is_valid
    is_corrupt = ~is_readable & F.isnull("bracket") & (F.trim("line_text") != "")
    is_person = F.array_contains(_claim_entity_ids(INSTANCE_OF), person_class)
    return entities.select(
        "file_path",
        "line_no",
        F.when(is_readable, entity_number("entity.id")).alias("qid"),
        is_person.alias("is_person"),
        F.array_min(_claim_entity_ids(GENDER.id)).alias("gender"),
        F.array_min(
            F.transform(_claim_values(BIRTH_YEAR.id)["time"], signed_year)
        ).alias("year_of_birth"),
        _claim_entity_ids(CITIZENSHIP.id).alias("countries"),
        _claim_entity_ids(OCCUPATION.id).alias("occupations"),
        _claim_entity_ids(SUBCLASS_OF).alias("parents"),
        sorted_distinct(F.map_keys("entity.sitelinks")).alias("sitelinks"),
        F.col(f"entity.labels.{files.LABEL_LANG}.value").alias("label_text"),
        F.when(is_person, _property_ids()).alias("property_ids"),
        "bracket",
        F.when(is_corrupt, F.col("line_text")).alias("unreadable"),
    )


def get_dump_status(entities: DataFrame) -> DataFrame:
    """Return ``is_whole`` (starts with ``[`` and ends with ``]``) and the ``unreadable_lines`` count per file."""
    is_complete_sql = (
        "min_by(bracket, line_no) <=> '[' AND max_by(bracket, line_no) <=> ']'"
    )
    return entities.groupBy("file_path").agg(
        F.expr(f"{is_complete_sql} AS is_whole"),
        F.count("unreadable").alias("unreadable_lines"),
    )


def items(entities: DataFrame) -> DataFrame:
    """Return the items of each dump, deduplicated by ``qid`` with the first occurrence kept."""
    item_rows = entities.filter("qid IS NOT NULL").drop("bracket", "unreadable")
    return first_per_key(item_rows, ["qid", "file_path"], ["line_no"]).drop("line_no")


def extract_snapshot_rows(dump_items: DataFrame) -> dict[files.FileLayout, DataFrame]:
    """Return the rows for each of the six snapshot files. Item rows are self-contained, so no shuffle is needed."""
    people = dump_items.filter("is_person")
    return {
        files.PEOPLE: people.withColumn("sitelink_count", F.size("sitelinks")),
        files.COUNTRIES: people.selectExpr(
            "qid AS human_id", "explode(countries) AS country"
        ),
        files.OCCUPATIONS: people.selectExpr(
            "qid AS human_id", "explode(occupations) AS occupation"
        ),
        files.SITELINKS: people.selectExpr(
            "qid AS human_id", "explode(sitelinks) AS sitelink"
        ),
        files.LABELS: dump_items.filter("label_text IS NOT NULL"),
        files.PARENTS: dump_items.selectExpr(
            "qid AS occupation", "explode(parents) AS parent"
        ),
    }


def _best_rank_statements(statements: Column) -> Column:
    has_preferred = F.array_contains(statements["rank"], "preferred")
    return F.when(
        has_preferred,
        F.filter(statements, lambda statement: statement["rank"] == "preferred"),
    ).otherwise(F.filter(statements, lambda statement: statement["rank"] == "normal"))


def _claim_values(property_id: int) -> Column:
    snaks = _best_rank_statements(F.col(f"entity.claims.P{property_id}"))["mainsnak"]
    return F.filter(snaks, lambda snak: snak["snaktype"] == "value")["datavalue"][
        "value"
    ]


def _claim_entity_ids(property_id: int) -> Column:
    return sorted_distinct(F.transform(_claim_values(property_id)["id"], entity_number))


def _property_ids() -> Column:
    """Return the IDs of the properties that have a best-rank statement with a value of any type."""

    def is_populated_property(name: Column, statements: Column) -> Column:
        has_value = F.array_contains(
            _best_rank_statements(statements)["mainsnak"]["snaktype"], "value"
        )
        return name.rlike(r"\AP[0-9]{1,9}\z") & has_value

    property_keys = F.map_keys(
        F.map_filter(
            F.from_json("line_text", _ALL_CLAIMS_SCHEMA)["claims"],
            is_populated_property,
        )
    )
    return sorted_distinct(
        F.transform(property_keys, lambda name: F.substring(name, 2, 9).cast("int"))
    )
