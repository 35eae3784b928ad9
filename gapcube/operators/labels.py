"""Entity label lookups. The first label loaded for an entity and language takes precedence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapcube.model import Property
from gapcube.operators.keyed import first_per_key
from gapcube.sources.tables import Tables

LABEL_KEY = ["qid", "lang"]


def deduplicate_labels(raw_labels: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``load_seq`` for each entity and language, even if its text is null."""
    return first_per_key(raw_labels, LABEL_KEY, ["load_seq"])


def lookup_labels(
    entity_ids: DataFrame, raw_labels: DataFrame, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Return ``qid`` and ``label_text`` for each entity in the single-column ``entity_ids`` that has a label row.

    The text comes from the first language whose stored label is not null. Reports reference only a small
    fraction of labelled entities, so the labels are filtered to those entities before deduplication.
    """
    label_aggs = [
        F.min_by("label_text", F.when(F.col("lang") == lang, F.col("load_seq")))
        for lang in languages
    ]
    return (
        raw_labels.filter(F.col("lang").isin(list(languages)))
        .join(entity_ids.toDF("qid").distinct(), "qid", "left_semi")
        .groupBy("qid")
        .agg(F.coalesce(*label_aggs).alias("label_text"))
    )


def get_value_labels(
    tables: Tables, prop: Property, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Return the property's labelled values that occur in the tables, e.g. ``country`` with ``country_label``."""
    property_values = tables.read(prop.bridge or "human").select(prop.column)
    return lookup_labels(property_values, tables.read("entity_label"), languages).toDF(
        prop.column, f"{prop.column}_label"
    )


def with_label(df: DataFrame, raw_labels: DataFrame, lang: str = "en") -> DataFrame:
    """Add ``label_text`` for each ``qid``, or null if it has none. ``df`` is read twice, so it should be cheap to compute."""
    return df.join(lookup_labels(df.select("qid"), raw_labels, [lang]), "qid", "left")
