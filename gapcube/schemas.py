"""Explicit schemas and primary keys for every table. The library never infers a schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gapcube.model import PROPERTIES


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered mapping of column names to data types, and its primary key columns."""

    columns: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def per_fill(self) -> bool:
        """Whether every row belongs to one fill, in which case the table is partitioned by ``fill_id``."""
        return len(self.key) > 1 and self.key[0] == "fill_id"

    @property
    def person(self) -> str | None:
        """The person ID column of ``human`` and its bridge tables, or ``None`` for other tables."""
        return (
            self.key[1]
            if self.per_fill and self.key[1] in ("qid", "human_id")
            else None
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast exactly this schema's columns, filling missing columns with null."""
        existing_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


def table(*key: str, **columns: str) -> TableSchema:
    """Create a table schema from its key column names, followed by all columns as ``name=type`` arguments."""
    return TableSchema(columns, key)


# A cell has one typed column per property. Null means that the cell is not grouped by that property.
_CELL_COLUMNS = {
    "bias_property": "int",
    "properties": "string",
    **{prop.column: prop.data_type for prop in PROPERTIES},
}

INPUT_TABLES = {
    "fills": table(
        "fill_id", fill_id="bigint", dump_date="date", fill_type="int", detail="string"
    ),
    "human": table(
        "fill_id",
        "qid",
        fill_id="bigint",
        qid="bigint",
        gender="bigint",
        year_of_birth="int",
        year_of_death="int",
        sitelink_count="int",
    ),
    "human_sitelink": table(
        "fill_id",
        "human_id",
        "sitelink",
        fill_id="bigint",
        human_id="bigint",
        sitelink="string",
    ),
    "human_country": table(
        "fill_id",
        "human_id",
        "country",
        fill_id="bigint",
        human_id="bigint",
        country="bigint",
    ),
    "human_occupation": table(
        "fill_id",
        "human_id",
        "occupation",
        fill_id="bigint",
        human_id="bigint",
        occupation="bigint",
        superclass="int",
    ),
    "occupation_parent": table(
        "fill_id",
        "occupation",
        "parent",
        fill_id="bigint",
        occupation="bigint",
        parent="bigint",
    ),
    "wiki_project": table(
        "code",
        project_id="bigint",
        code="string",
        project_type="string",
        label_text="string",
        url="string",
    ),
    "entity_label": table(
        "qid",
        "lang",
        load_seq="bigint",
        fill_id="bigint",
        qid="bigint",
        lang="string",
        label_text="string",
    ),
    "entity_claim": table(subject="bigint", property_id="int", claim_value="string"),
    "file_listing": table(
        "file_path", file_path="string", is_readable="boolean", modified_at="timestamp"
    ),
    "file_line": table(
        "file_path", "line_no", file_path="string", line_no="bigint", line_text="string"
    ),
    "dump_line": table(
        "file_path", "line_no", file_path="string", line_no="bigint", line_text="string"
    ),
    "human_change": table(
        "revision_id",
        revision_id="bigint",
        qid="bigint",
        edited_at="timestamp",
        emitted_at="timestamp",
        is_deleted="boolean",
        gender="bigint",
        year_of_birth="int",
        year_of_death="int",
        countries="array<bigint>",
        occupations="array<bigint>",
        sitelinks="array<string>",
    ),
}

DERIVED_TABLES = {
    "rejected_line": table(
        "fill_id",
        "file_path",
        "line_no",
        fill_id="bigint",
        file_path="string",
        line_no="bigint",
        line_text="string",
        problem="string",
    ),
    "load_report": table(
        "fill_id",
        "folder",
        "file_name",
        fill_id="bigint",
        folder="string",
        file_name="string",
        line_count="bigint",
        rejected="bigint",
        repeated="bigint",
        already_stored="bigint",
        loaded="bigint",
    ),
    "label_catalog": table(
        "label_type",
        "src",
        "lang",
        label_type="string",
        src="string",
        lang="string",
        label_text="string",
    ),
    "property_set": table(
        "properties_id",
        properties_id="bigint",
        bias_property="int",
        properties="string",
        property_ids="array<int>",
        properties_len="int",
        first_fill_id="bigint",
    ),
    "property_set_long": table(
        "properties_id",
        "property_order",
        properties_id="bigint",
        property_order="int",
        property_id="int",
    ),
    "cell": table(
        "aggregations_id",
        aggregations_id="bigint",
        **_CELL_COLUMNS,
        aggregations="array<string>",
        aggregations_len="int",
        first_fill_id="bigint",
    ),
    "cell_long": table(
        "aggregations_id",
        "aggregation_order",
        aggregations_id="bigint",
        aggregation_order="int",
        property_id="int",
        cell_value="bigint",
    ),
    "metric": table(
        "fill_id",
        "population_id",
        "aggregations_id",
        fill_id="bigint",
        population_id="int",
        properties_id="bigint",
        aggregations_id="bigint",
        **_CELL_COLUMNS,
        total="bigint",
    ),
    "metric_coverage": table(
        "fill_id",
        "population_id",
        "properties_id",
        fill_id="bigint",
        population_id="int",
        properties_id="bigint",
        bias_property="int",
        properties="string",
        total_with_properties="bigint",
        total_sitelinks_with_properties="bigint",
    ),
}

SCHEMAS = INPUT_TABLES | DERIVED_TABLES

# Person-level tables that store a full snapshot per fill and are purged by the retention policy.
PEOPLE_TABLES = ("human", "human_country", "human_occupation", "human_sitelink")
