"""Operators on raw claims: rows of ``subject``, ``property_id`` and ``claim_value``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcube.functions.text import entity_number, signed_year
from gapcube.model import (
    ANCIENT_CIVILISATION_CLASS,
    BIRTH_YEAR,
    CITIZENSHIP,
    COUNTRY_CODE,
    DEATH_YEAR,
    FORMER_COUNTRY_CLASS,
    GENDER,
    INSTANCE_OF,
    OCCUPATION,
    PERSON_CLASS,
    STATE_CLASS,
    SUBCLASS_OF,
)
from gapcube.operators.graph import distances_from
from gapcube.operators.labels import with_label

_YEAR_PROPERTIES = (BIRTH_YEAR, DEATH_YEAR)
_ENTITY_PROPERTIES = (GENDER, CITIZENSHIP, OCCUPATION)


def people_from_claims(
    claims: DataFrame, person_class: int = PERSON_CLASS
) -> DataFrame:
    """Return one row per person, with the lowest gender id, the earliest years and all countries and occupations.

    Malformed values are ignored. Class membership and attributes are computed in the same aggregation, so
    the claims are shuffled only once.
    """
    property_id = F.col("property_id")
    is_person = _is_instance_of([person_class])
    value = F.when(
        property_id.isin([prop.id for prop in _YEAR_PROPERTIES]),
        signed_year("claim_value"),
    ).otherwise(entity_number("claim_value"))
    value_exprs = {
        prop: f"IF(property_id = {prop.id}, value, NULL)"
        for prop in (*_ENTITY_PROPERTIES, *_YEAR_PROPERTIES)
    }
    return (
        claims.filter(is_person | property_id.isin([prop.id for prop in value_exprs]))
        .select(F.col("subject").alias("qid"), "property_id", value.alias("value"))
        .groupBy("qid")
        .agg(
            F.expr(f"max(property_id = {INSTANCE_OF}) AS is_person"),
            *(
                F.expr(f"CAST(min({value_exprs[p]}) AS {p.data_type}) AS {p.column}")
                for p in (GENDER, *_YEAR_PROPERTIES)
            ),
            *(
                F.expr(f"sort_array(collect_set({value_exprs[p]})) AS {p.list_column}")
                for p in (CITIZENSHIP, OCCUPATION)
            ),
        )
        .filter("is_person")
        .drop("is_person")
    )


def get_direct_instances(
    claims: DataFrame, class_id: int, excluding: Sequence[int] = ()
) -> DataFrame:
    """Return the ``qid`` of each direct instance of the class, omitting instances of any class in ``excluding``."""
    return (
        claims.filter(_is_instance_of([class_id, *excluding]))
        .groupBy(F.col("subject").alias("qid"))
        .agg(F.max(_is_instance_of(excluding)).alias("is_excluded"))
        .filter("NOT is_excluded")
        .select("qid")
    )


def get_labelled_members(
    claims: DataFrame,
    labels: DataFrame,
    class_id: int,
    lang: str,
    order_by_label: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return the class's direct instances as ``qid``, ``lang`` and ``label_text``. A limit orders by id by default."""
    members = with_label(get_direct_instances(claims, class_id), labels, lang)
    members = members.select("qid", F.lit(lang).alias("lang"), "label_text")
    if order_by_label:
        members = members.orderBy(F.asc_nulls_last("label_text"), "qid")
    elif limit is not None:
        members = members.orderBy("qid")
    return members if limit is None else members.limit(limit)


def get_current_countries(claims: DataFrame, labels: DataFrame, lang: str) -> DataFrame:
    """Return states that are neither former nor ancient, one row per state and two-letter code, ordered by label."""
    states = get_direct_instances(
        claims,
        STATE_CLASS,
        excluding=[FORMER_COUNTRY_CLASS, ANCIENT_CIVILISATION_CLASS],
    )
    codes = claims.filter(f"property_id = {COUNTRY_CODE} AND claim_value IS NOT NULL")
    codes = codes.selectExpr("subject AS qid", "claim_value AS iso_code").distinct()
    return (
        with_label(states, labels, lang)
        .join(codes, "qid")
        .select("qid", "iso_code", "label_text")
        .orderBy(F.asc_nulls_last("label_text"), "qid", "iso_code")
    )


def get_transitive_members(claims: DataFrame, class_id: int) -> DataFrame:
    """Return instances of the class or any subclass, with the nearest such class: ``qid``, ``hops``, ``via_class``."""
    subclass_edges = _links(claims, SUBCLASS_OF).selectExpr(
        "target AS src", "subject AS dst"
    )
    classes = distances_from(subclass_edges, class_id).withColumnRenamed(
        "node", "target"
    )
    return (
        _links(claims, INSTANCE_OF)
        .join(classes, "target")
        .groupBy(F.col("subject").alias("qid"))
        .agg(F.min(F.struct("hops", "target")).alias("nearest"))
        .selectExpr("qid", "nearest.hops AS hops", "nearest.target AS via_class")
    )


def _links(claims: DataFrame, property_id: int) -> DataFrame:
    links = claims.filter(f"property_id = {property_id}").select(
        "subject", entity_number("claim_value").alias("target")
    )
    return links.filter("target IS NOT NULL")


def _is_instance_of(class_ids: Sequence[int]) -> Column:
    return (F.col("property_id") == INSTANCE_OF) & F.col("claim_value").isin(
        [f"Q{qid}" for qid in class_ids]
    )
