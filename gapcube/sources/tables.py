"""Read access to a set of named tables, independent of the storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.fills import Fill, Fills, ids_of
from gapcube.model import OCCUPATION, Property
from gapcube.schemas import SCHEMAS


def fill_id_filter(fill_ids: Iterable[int]) -> str:
    """Build a literal SQL predicate on ``fill_id`` that can be pushed down to the scan."""
    id_list = ", ".join(f"{fill_id:d}L" for fill_id in fill_ids)
    return f"fill_id IN ({id_list})" if id_list else "false"


class Tables(ABC):
    """Base class for reading the tables defined in :mod:`gapcube.schemas` by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._fills: Fills | None = None

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""

    def held(self, prop: Property) -> DataFrame:
        """Read the table of people's direct values for a property, excluding occupations that are only inherited."""
        df = self.read(prop.bridge or "human")
        return (
            df.filter("superclass IS NULL OR superclass & 1 = 1")
            if prop == OCCUPATION
            else df
        )

    def with_inherited_occupations(self) -> Tables:
        """Return a view that treats every stored occupation, including inherited ones, as direct."""
        return self.changed(
            {OCCUPATION.bridge: lambda df: df.withColumn("superclass", F.lit(1))}
        )

    def changed(
        self, transforms: Mapping[str, Callable[[DataFrame], DataFrame]]
    ) -> Tables:
        """Return a view that applies the given per-table transformations, such as filters, on read."""
        return _TransformedTables(self, transforms)

    def fills(self) -> Fills:
        """Return the registry of snapshot versions, cached after the first read."""
        if self._fills is None:
            self._fills = Fills(Fill(*row) for row in self.read("fills").collect())
        return self._fills

    def at(self, fill_ids: Iterable[int]) -> Tables:
        """Return a view with the per-fill tables filtered to the given fills."""
        return _FillFilteredTables(self, list(fill_ids))

    def latest(self) -> Tables:
        """Return a view filtered to the latest published fill."""
        return self.at([self.fills().latest().fill_id])

    def published(self) -> Tables:
        """Return a view filtered to all published fills."""
        return self.at(ids_of(self.fills().published()))

    def fill_ids(self) -> list[int]:
        """Return the ids of all fills that contain people, and possibly of others."""
        return self.populated_fill_ids()

    def populated_fill_ids(self) -> list[int]:
        """Return the distinct fill ids in ``human``, in ascending order."""
        return sorted(
            row.fill_id
            for row in self.read("human").select("fill_id").distinct().collect()
        )

    def series(self) -> list[Fill]:
        """Return the published fills that contain people, sorted by date so that backfills appear in order."""
        populated_ids = set(self.published().populated_fill_ids())
        return [
            fill for fill in self.fills().published() if fill.fill_id in populated_ids
        ]


class TableFolder(Tables):
    """A read-only folder with one Parquet file or directory ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name].ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up both existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


class _FillFilteredTables(Tables):
    def __init__(self, source: Tables, fill_ids: list[int]):
        super().__init__(source.spark)
        self._source = source
        self._fill_ids = fill_ids

    def fill_ids(self) -> list[int]:
        return self._fill_ids

    def read(self, name: str) -> DataFrame:
        df = self._source.read(name)
        return (
            df.filter(fill_id_filter(self._fill_ids))
            if SCHEMAS[name].per_fill or name == "fills"
            else df
        )


class _TransformedTables(Tables):
    def __init__(
        self, source: Tables, transforms: Mapping[str, Callable[[DataFrame], DataFrame]]
    ):
        super().__init__(source.spark)
        self._source = source
        self._changes = transforms

    def fill_ids(self) -> list[int]:
        return self._source.fill_ids()

    def read(self, name: str) -> DataFrame:
        df = self._source.read(name)
        return self._changes[name](df) if name in self._changes else df
