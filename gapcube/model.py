"""Core domain model: properties, populations, groupings and cube configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations


@dataclass(frozen=True, order=True)
class Property:
    """An attribute by which people are grouped and counted.

    A single-valued property is stored in ``column`` of the ``human`` table. A multi-valued property is stored in
    ``column`` of its ``bridge`` table, and appears in a person's profile as the array ``list_column``.
    """

    id: int
    name: str
    column: str
    data_type: str
    bridge: str | None = None
    list_column: str | None = None

    @property
    def bit(self) -> int:
        """The flag that represents this property in a bitmask."""
        return 1 << PROPERTIES.index(self)


# Knowledge base property ids and the names used in configuration. Projects have no property id in the
# knowledge base, so they use 0.
PROJECT = Property(0, "project", "sitelink", "string", "human_sitelink", "sitelinks")
GENDER = Property(21, "gender", "gender", "bigint")
CITIZENSHIP = Property(
    27, "citizenship", "country", "bigint", "human_country", "countries"
)
OCCUPATION = Property(
    106, "occupation", "occupation", "bigint", "human_occupation", "occupations"
)
BIRTH_YEAR = Property(569, "date_of_birth", "year_of_birth", "int")
DEATH_YEAR = Property(570, "date_of_death", "year_of_death", "int")

PROPERTIES = (PROJECT, GENDER, CITIZENSHIP, OCCUPATION, BIRTH_YEAR, DEATH_YEAR)
DIMENSIONS = (PROJECT, CITIZENSHIP, OCCUPATION, BIRTH_YEAR, DEATH_YEAR)
BRIDGED_PROPERTIES = (PROJECT, CITIZENSHIP, OCCUPATION)

# Ids of the knowledge base's structural properties.
INSTANCE_OF = 31
SUBCLASS_OF = 279
COUNTRY_CODE = 297

# Entity ids of the classes that the jobs filter on.
PERSON_CLASS = 500
GENDER_IDENTITY_CLASS = 48264
FORMER_COUNTRY_CLASS = 3024240
STATE_CLASS = 3624078
OCCUPATION_CLASS = 12737077
ANCIENT_CIVILISATION_CLASS = 28171280


@dataclass(frozen=True)
class Population:
    """The subset of people matching ``condition``, a SQL predicate on the columns of ``human``."""

    id: int
    name: str
    condition: str


# The two standard populations. Downstream consumers rely on these ids and names.
EVERYONE = Population(1, "ALL_WIKIDATA", "true")
WITH_ARTICLE = Population(2, "GTE_ONE_SITELINK", "sitelink_count > 0")
POPULATIONS = (EVERYONE, WITH_ARTICLE)

Grouping = tuple[Property, ...]


def grouping_name(grouping: Iterable[Property]) -> str:
    """Return the sorted, comma-separated property ids, as stored in the ``properties`` column of results."""
    return ",".join(str(prop.id) for prop in sorted(grouping))


def properties_to_mask(properties: Iterable[Property]) -> int:
    """Encode a set of properties as a bitmask."""
    return sum({prop.bit for prop in properties})


def grouping_dimensions(groupings: Iterable[Grouping]) -> list[Property]:
    """Return the distinct properties used by the groupings, sorted by id."""
    return sorted({prop for grouping in groupings for prop in grouping})


def enumerate_groupings(
    dimensions: Iterable[Property], max_size: int | None = None
) -> list[Grouping]:
    """Return all groupings of at most ``max_size`` dimensions, starting with the empty grouping."""
    sorted_dimensions = sorted(set(dimensions))
    size_limit = len(sorted_dimensions) if max_size is None else max_size
    return [
        grouping
        for size in range(size_limit + 1)
        for grouping in combinations(sorted_dimensions, size)
    ]


@dataclass(frozen=True)
class CubeSpec:
    """Specifies which aggregations to compute. The defaults are the 14 published for every snapshot.

    ``bias`` is the property whose gap is measured; it is included in every grouping. ``thresholds``
    maps a grouping's exact number of dimensions to the minimum count below which cells are suppressed.
    """

    dimensions: Sequence[Property] = (PROJECT, CITIZENSHIP, BIRTH_YEAR)
    populations: Sequence[Population] = POPULATIONS
    max_size: int = 2
    thresholds: Mapping[int, int] = field(default_factory=lambda: {2: 5, 3: 100})
    bias: Property = GENDER

    def __post_init__(self) -> None:
        if self.bias in self.dimensions:
            raise ValueError(
                f"{self.bias.name} cannot be both the bias and a dimension"
            )
        if self.max_size < 0:
            raise ValueError("max_size must not be negative")
        ids = [population.id for population in self.populations]
        if not ids or len(ids) != len(set(ids)):
            raise ValueError(
                "a cube needs at least one population, each with an id of its own"
            )

    @property
    def groupings(self) -> list[Grouping]:
        return enumerate_groupings(self.dimensions, self.max_size)

    def threshold(self, grouping: Grouping) -> int:
        """Return the minimum cell count reported for the grouping. Empty cells are always suppressed."""
        return max(self.thresholds.get(len(grouping), 1), 1)


STANDARD_CUBE = CubeSpec()
