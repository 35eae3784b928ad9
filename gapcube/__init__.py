"""Representation-gap analytics over dated snapshots of a knowledge base, built on Spark."""

from gapcube.model import (
    BIRTH_YEAR,
    CITIZENSHIP,
    DEATH_YEAR,
    EVERYONE,
    GENDER,
    OCCUPATION,
    PROJECT,
    WITH_ARTICLE,
    CubeSpec,
    Population,
    Property,
)
from gapcube.sources.tables import TableFolder, Tables
from gapcube.sources.warehouse import Warehouse

__all__ = [
    "BIRTH_YEAR",
    "CITIZENSHIP",
    "DEATH_YEAR",
    "EVERYONE",
    "GENDER",
    "OCCUPATION",
    "PROJECT",
    "WITH_ARTICLE",
    "CubeSpec",
    "Population",
    "Property",
    "TableFolder",
    "Tables",
    "Warehouse",
]
