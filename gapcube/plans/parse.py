"""Parsing an upstream JSON dump into the six snapshot files, and extracting each person's properties."""

import hashlib
import logging
import posixpath
import re
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapcube.errors import InputError
from gapcube.model import PERSON_CLASS
from gapcube.scratch import materialize, release
from gapcube.session import run_concurrently
from gapcube.sources.entity_dump import (
    get_dump_status,
    items,
    parse_entities,
    extract_snapshot_rows,
)
from gapcube.sources.landing import FolderLanding, find_dump_files, parsed_folder
from gapcube.sources.snapshot_files import format_lines

log = logging.getLogger(__name__)

# Holds dump lines that cannot be parsed as entities. Written alongside the six snapshot files.
QUARANTINE_FILE = "unreadable.txt"


class ParsedDump(NamedTuple):
    """The result of parsing a dump. ``folder`` is ``None`` if the dump is truncated."""

    file_path: str
    folder: str | None
    unreadable_lines: int


def parse_dump(
    landing: FolderLanding,
    dump_date: date,
    person_class: int = PERSON_CLASS,
    max_unreadable: int = 0,
) -> str:
    """Run :func:`parse_dump_file` on a date's dump if any output files are missing, and return the output folder."""
    folder = parsed_folder(dump_date)
    if landing.missing_files(folder):
        dump_files = find_dump_files(landing.listing("dumps")).filter(
            F.col("dump_date") == dump_date
        )
        dump_path = dump_files.agg(F.min("file_path")).first()[0]
        if dump_path is None:
            raise InputError(f"there is no dump of {dump_date}")
        paths = f"{landing.root}/{dump_path}", f"{landing.root}/{folder}"
        parse_dump_file(landing.spark, *paths, person_class, max_unreadable)
    return folder


def parse_dump_file(
    spark: SparkSession,
    dump_path: str,
    folder: str,
    person_class: int = PERSON_CLASS,
    max_unreadable: int = 0,
) -> None:
    """Parse a compressed dump into the six snapshot files, skipping those already complete in ``folder``.

    The JSON is parsed once into a narrow staging table from which all files are written. If the dump lacks its
    opening or closing bracket, or has more than ``max_unreadable`` unparseable lines, the job fails before
    writing any file, because the dump would otherwise be published as a drop in every count.
    """
    landing, file_name = _split_landing_path(spark, dump_path)
    entities = _materialize_entities(landing.ordered_lines(file_name), person_class)
    status = get_dump_status(entities).first()
    if status is None or not status.is_whole:
        raise InputError(
            f"{dump_path} is cut off: it does not run from a line [ to a line ]"
        )
    if status.unreadable_lines > max_unreadable:
        raise InputError(f"{dump_path} has {status.unreadable_lines} unreadable lines")
    _write_files(entities, *_split_landing_path(spark, folder))
    release(entities)


def parse_complete_dumps(
    lines: DataFrame, output: FolderLanding, person_class: int = PERSON_CLASS
) -> list[ParsedDump]:
    """Write the six snapshot files for each complete dump in ``lines`` to a folder named after the dump.

    Truncated dumps are reported but produce no files.
    """
    entities = _materialize_entities(lines, person_class)
    results = []
    for dump_path, is_complete, unreadable_lines in sorted(
        get_dump_status(entities).collect()
    ):
        results.append(
            ParsedDump(
                dump_path,
                _dump_folder_name(dump_path) if is_complete else None,
                unreadable_lines,
            )
        )
        if is_complete:
            _write_files(
                entities.filter(F.col("file_path") == dump_path),
                output,
                results[-1].folder,
            )
        else:
            log.warning("%s is cut off and was not parsed", dump_path)
    release(entities)
    return results


def extract_person_properties(
    lines: DataFrame, person_class: int = PERSON_CLASS
) -> DataFrame:
    """Return ``file_path``, ``qid``, ``gender`` and ``property_ids`` for each person in the complete dumps."""
    columns = ["file_path", "qid", "gender", "property_ids"]
    entities = materialize(
        parse_entities(lines, person_class).select(
            *columns, "line_no", "is_person", "bracket", "unreadable"
        )
    )
    complete_paths = [
        row.file_path for row in get_dump_status(entities).filter("is_whole").collect()
    ]
    people = materialize(
        items(entities.filter(F.col("file_path").isin(complete_paths)))
        .filter("is_person")
        .select(*columns)
    )
    release(entities)
    return people


def _split_landing_path(spark: SparkSession, path: str) -> tuple[FolderLanding, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return FolderLanding(spark, parent or "."), name


def _dump_folder_name(dump_path: str) -> str:
    """Return a sanitized folder name that is deterministic and unique to the dump."""
    slug = re.sub("[^0-9A-Za-z]+", "-", posixpath.basename(dump_path))
    return f"{slug}-{hashlib.sha256(dump_path.encode()).hexdigest()[:12]}"


def _materialize_entities(lines: DataFrame, person_class: int) -> DataFrame:
    return materialize(parse_entities(lines, person_class).drop("property_ids"))


def _write_files(entities: DataFrame, landing: FolderLanding, folder: str) -> None:
    unique_items = materialize(items(entities))
    files = {
        f"{folder}/{layout.file_name}": format_lines(df, layout)
        for layout, df in extract_snapshot_rows(unique_items).items()
    }
    files[f"{folder}/{QUARANTINE_FILE}"] = entities.select("unreadable").dropna()
    # Appending to an interrupted run's output can only create duplicate lines, and the loader deduplicates by key.
    pending_paths = files.keys() - landing.readable(files)
    writes = (
        partial(files[path].write.mode("append").text, f"{landing.root}/{path}")
        for path in pending_paths
    )
    run_concurrently(landing.spark, *writes)
    release(unique_items)
