"""Access to the landing area: upstream dumps, parser output folders and manually maintained lists.

Loaders see it as two tables, a file listing and the lines of the text files, whether it is backed by
a file system folder or by existing tables.
"""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.errors import InputError
from gapcube.fills import COMPACT_DATE, Fills, FillState
from gapcube.functions.text import parse_compact_date
from gapcube.operators.keyed import union_by_name
from gapcube.schemas import SCHEMAS
from gapcube.scratch import hadoop_path, materialize
from gapcube.session import create_small_df
from gapcube.sources.snapshot_files import FILE_NAMES
from gapcube.sources.tables import Tables

# No dump predates the knowledge base, so the first run treats everything after this date as new.
MIN_DUMP_DATE = date(2012, 1, 1)

# Matches the file name of a full dump, such as kb-20240429-all.json.gz.
_DUMP_NAME_PATTERN = r"/[^./-]*-([0-9]{8})(?:-[^./]*)?-all\.json\.gz\z"
_PARSED_FILE_PATTERN = r"\A(parsed/([^/]+)(?:/[^/]+)?)/([^/]+)\z"


class Landing(ABC):
    """A landing area with files under ``dumps/``, ``parsed/<yyyyMMdd>[/<subset>]/``, ``catalog/`` and ``import/``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def listing(self, folder: str = "") -> DataFrame:
        """Recursively list the readable files in a folder, with ``file_path`` relative to the landing root."""

    @abstractmethod
    def lines(self, path: str) -> DataFrame:
        """Read a file as ``file_path``, ``line_no`` (unique and ascending) and ``line_text``."""

    def ordered_lines(self, path: str) -> DataFrame:
        """Like :meth:`lines`, but ``line_no`` is only a sort key and may not be numeric."""
        return self.lines(path)

    def lines_of(self, paths: Collection[str]) -> DataFrame:
        """Return the union of :meth:`ordered_lines` over ``paths``, which may be empty."""
        return (
            union_by_name(map(self.ordered_lines, paths))
            if paths
            else create_small_df(self.spark, [], SCHEMAS["file_line"].ddl)
        )

    def readable(self, paths: Collection[str]) -> set[str]:
        """Return the paths that are readable files, listing only their parent folders."""
        listings = [
            self.listing(folder) for folder in set(map(posixpath.dirname, paths))
        ]
        matches = (
            union_by_name(listings)
            .filter(F.col("file_path").isin(list(paths)))
            .collect()
            if paths
            else []
        )
        return {row.file_path for row in matches}

    def missing_files(self, folder: str) -> list[str]:
        """Return which of the six snapshot files are missing from the folder. An empty file counts as present."""
        names_by_path = {f"{folder}/{name}": name for name in FILE_NAMES}
        return sorted(
            names_by_path[path]
            for path in names_by_path.keys() - self.readable(names_by_path)
        )

    def require_complete(self, folder: str) -> None:
        if missing := self.missing_files(folder):
            raise InputError(f"{folder} lacks {', '.join(missing)}")

    def newest_parsed_date(self) -> date:
        """Return the latest date that has a parser output folder, even an incomplete one."""
        latest_date = (
            _find_parsed_files(self.listing("parsed"))
            .filter("NOT is_subset")
            .agg(F.max("dump_date"))
            .first()[0]
        )
        if latest_date is None:
            raise InputError("there is no dated folder under parsed/")
        return latest_date

    def next_dump_date(self, fills: Fills) -> date | None:
        """Return the earliest dump date after the last published one, so that no dump is skipped."""
        new_dumps = find_dump_files(self.listing("dumps")).filter(
            F.col("dump_date") > _latest_published_date(fills)
        )
        return new_dumps.agg(F.min("dump_date")).first()[0]


class TableLanding(Landing):
    """A landing area backed by the ``file_listing`` and ``file_line`` tables."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark)
        self._tables = tables

    def listing(self, folder: str = "") -> DataFrame:
        readable_files = (
            self._tables.read("file_listing").filter("is_readable").select("file_path")
        )
        return (
            readable_files.filter(F.col("file_path").startswith(f"{folder}/"))
            if folder
            else readable_files
        )

    def lines(self, path: str) -> DataFrame:
        return self._tables.read("file_line").filter(F.col("file_path") == path)

    def lines_of(self, paths: Collection[str]) -> DataFrame:
        return self._tables.read("file_line").filter(
            F.col("file_path").isin(list(paths))
        )


class LineLanding(TableLanding):
    """A landing area backed only by the ``file_line`` table, where a file exists if it has at least one line."""

    def listing(self, folder: str = "") -> DataFrame:
        paths = self._tables.read("file_line").select("file_path").distinct()
        return (
            paths.filter(F.col("file_path").startswith(f"{folder}/"))
            if folder
            else paths
        )


class FolderLanding(Landing):
    """A landing area backed by a folder on any Hadoop file system.

    A Spark output directory, such as ``human.csv/``, is treated as a single file once it has a ``_SUCCESS`` marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = str(root).rstrip("/")

    def listing(self, folder: str = "") -> DataFrame:
        # Use the Hadoop API because Spark's file sources skip empty files, which are valid here.
        file_system, base_path = hadoop_path(self.spark, f"{self.root}/{folder}")

        def walk(directory, prefix: str) -> Iterator[str]:
            # Checking for the _SUCCESS marker directly avoids listing every part file of a Spark output.
            if "." in directory.getName() and file_system.exists(
                directory.suffix("/_SUCCESS")
            ):
                yield prefix.rstrip("/")
                return
            for status in file_system.listStatus(directory):
                name = status.getPath().getName()
                yield from (
                    walk(status.getPath(), f"{prefix}{name}/")
                    if status.isDirectory()
                    else [prefix + name]
                )

        paths = (
            walk(base_path, f"{folder}/" if folder else "")
            if file_system.exists(base_path)
            else []
        )
        return create_small_df(
            self.spark, [(path,) for path in paths], "file_path string"
        )

    def ordered_lines(self, path: str) -> DataFrame:
        """Read lines with a (part file, split, position) sort key as ``line_no``, which avoids a counting pass.

        Gzip is not splittable, so input with few part files is repartitioned before any expensive parsing.
        """
        sort_key_sql = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id() AS id)"
        lines = self.text(path).selectExpr(
            f"{sort_key_sql} AS line_no", "value AS line_text"
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        balanced_df = (
            lines
            if 2 * len(lines.inputFiles()) >= parallelism
            else lines.repartition(parallelism)
        )
        return balanced_df.withColumn("file_path", F.lit(path))

    def text(self, path: str) -> DataFrame:
        """Read a file into a single ``value`` column, for callers that do not need line order."""
        return self.spark.read.text(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.root}/{path}")
        )

    def lines(self, path: str) -> DataFrame:
        """Read a file with its actual line numbers, regardless of how Spark splits it.

        Lines are numbered within each split during staging, then offset by the cumulative line count of
        the preceding splits. Only the list of splits is sorted, never the lines.
        """
        staged_df = materialize(
            self.text(path).selectExpr(
                "_metadata.file_path AS part",
                "_metadata.file_block_start AS start",
                "monotonically_increasing_id() AS id",
                "value AS line_text",
            )
        )
        splits = sorted(
            staged_df.groupBy("part", "start").agg(F.min("id"), F.count("*")).collect()
        )
        first_line_numbers = accumulate(
            (line_count for *_, line_count in splits), initial=1
        )
        offsets = [
            (part, start, line_no - first_id)
            for (part, start, first_id, _), line_no in zip(splits, first_line_numbers)
        ]
        return staged_df.join(
            create_small_df(
                self.spark, offsets, "part string, start bigint, offset bigint"
            ),
            ["part", "start"],
        ).select(
            F.lit(path).alias("file_path"),
            F.expr("id + offset AS line_no"),
            "line_text",
        )


def parsed_folder(dump_date: date, subset: str | None = None) -> str:
    """Return the parser output folder for a dump date, or for a named trial subset of it."""
    return f"parsed/{dump_date:{COMPACT_DATE}}" + (f"/{subset}" if subset else "")


def find_dump_files(listing: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``dump_date`` of each full JSON dump in a listing, ignoring other files."""
    dump_date = parse_compact_date(F.regexp_extract("file_path", _DUMP_NAME_PATTERN, 1))
    dumps = listing.filter(F.col("file_path").startswith("dumps/")).withColumn(
        "dump_date", dump_date
    )
    return dumps.filter("dump_date IS NOT NULL")


def summarize_dump_dates(listing: DataFrame, fills: Fills) -> DataFrame:
    """Return one row per dump date with ``file_count``, ``is_new`` and ``is_next`` (the next date to load)."""
    dates = (
        find_dump_files(listing)
        .groupBy("dump_date")
        .agg(F.count("*").alias("file_count"))
        .withColumn("is_new", F.col("dump_date") > _latest_published_date(fills))
    )
    earliest_new_date = dates.filter("is_new").agg(F.min("dump_date")).scalar()
    return dates.withColumn("is_next", F.col("dump_date").eqNullSafe(earliest_new_date))


def get_folder_status(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize each parser output folder: missing files, counts, and whether a load without a date defaults to it."""
    required_files = F.lit(sorted(FILE_NAMES))
    is_required = F.col("file_name").isin(FILE_NAMES)
    files = _find_parsed_files(listing)
    latest_date = files.filter("NOT is_subset").agg(F.max("dump_date")).scalar()
    return (
        files.join(lines.groupBy("file_path").count(), "file_path", "left")
        .groupBy("folder", "dump_date", "is_subset")
        .agg(
            F.array_except(
                required_files, F.collect_set(F.when(is_required, F.col("file_name")))
            ).alias("missing_files"),
            F.count_if(~is_required).alias("ignored_files"),
            F.coalesce(F.sum(F.when(is_required, F.col("count"))), F.lit(0)).alias(
                "line_count"
            ),
        )
        .select(
            "folder",
            "dump_date",
            "missing_files",
            F.expr("size(missing_files) = 0 AS is_complete"),
            "ignored_files",
            "line_count",
            F.coalesce(
                ~F.col("is_subset") & (F.col("dump_date") == latest_date), F.lit(False)
            ).alias("is_default"),
        )
    )


def get_folder_expiry(
    folder_status: DataFrame, fills: Fills, as_of: date, keep_days: int
) -> DataFrame:
    """Return each dated folder's retention end date and whether it can be deleted, given :func:`get_folder_status`.

    A folder can be deleted once its retention period has passed and no fill for its date is still building.
    The library never deletes landing files itself; this report is for external cleanup.
    """
    building_dates = [
        fill.dump_date for fill in fills if fill.state is FillState.BUILDING
    ]
    keep_until = F.date_add("dump_date", keep_days)
    is_in_use = F.col("dump_date").isin(building_dates)
    return folder_status.filter("dump_date IS NOT NULL").select(
        "folder",
        "dump_date",
        "line_count",
        keep_until.alias("keep_until"),
        is_in_use.alias("is_in_use"),
        ((keep_until < as_of) & ~is_in_use).alias("can_clear"),
    )


def _find_parsed_files(listing: DataFrame) -> DataFrame:
    folder, date_str, file_name = (
        F.regexp_extract("file_path", _PARSED_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return listing.filter(F.col("file_path").rlike(_PARSED_FILE_PATTERN)).select(
        "file_path",
        folder.alias("folder"),
        file_name.alias("file_name"),
        parse_compact_date(date_str).alias("dump_date"),
        folder.like("parsed/%/%").alias("is_subset"),
    )


def _latest_published_date(fills: Fills) -> date:
    return max((fill.dump_date for fill in fills.published()), default=MIN_DUMP_DATE)
