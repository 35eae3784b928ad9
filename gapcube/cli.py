"""The command line: ``python -m gapcube [--config FILE] COMMAND``."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from gapcube.errors import FillError, GapcubeError, InputError
from gapcube.fills import ids_of
from gapcube.operators.snapshots import describe_fills
from gapcube.plans import ingest, lifecycle, metrics, scheduled
from gapcube.plans.archive import write_archive
from gapcube.plans.delivery import deliver_fill
from gapcube.plans.labels import export_maps, load_label_list, refresh_catalog
from gapcube.plans.occupations import add_superclasses
from gapcube.plans.parse import parse_dump_file
from gapcube.plans.projects import register_new_projects
from gapcube.plans.recent_changes import merge_recent_changes
from gapcube.plans.reconciliation import reconcile_feed
from gapcube.plans.retention import purge_old_fills, reclaim_space
from gapcube.plans.seed import SeedList, seed_from_lists
from gapcube.reports.audits import audit_integrity
from gapcube.scratch import discard_scratch
from gapcube.session import build_session
from gapcube.settings import Settings
from gapcube.sources.jdbc import Database
from gapcube.sources.landing import FolderLanding
from gapcube.sources.list_checks import get_list_status, validate_lists
from gapcube.sources.lists import (
    BRIDGE_COLUMNS,
    CATALOG_HEADERS,
    LABEL_COLUMNS,
    PEOPLE_COLUMNS,
    PEOPLE_LIST,
    SEED_HEADERS,
)
from gapcube.sources.tables import TableFolder
from gapcube.sources.warehouse import Warehouse

log = logging.getLogger("gapcube")


@dataclass
class Commands:
    """One method per command. The first line of its docstring is its help text."""

    spark: SparkSession
    settings: Settings

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.settings.database,
            self.settings.location,
            self.settings.buckets,
        )

    @cached_property
    def landing(self) -> FolderLanding:
        if not self.settings.landing:
            raise InputError("this command needs the landing setting")
        return FolderLanding(self.spark, self.settings.landing)

    def run(self, date: date | None, steps: list[str] | None, backfill: bool) -> None:
        """Parse, load, count and publish the next dump, then purge old snapshots."""
        fill = scheduled.run(
            self.warehouse, self.landing, self.settings, date, steps, backfill
        )
        print(
            f"fill {fill.fill_id} of {fill.dump_date} is {fill.state}"
            if fill
            else "there is no new dump"
        )

    def parse(self, dump: str, folder: str) -> None:
        """Turn a compressed JSON dump into the six files of a snapshot."""
        parse_dump_file(
            self.spark,
            dump,
            folder,
            self.settings.person_class,
            self.settings.max_unreadable_lines,
        )

    def ingest(self, date: date | None, subset: str | None) -> None:
        """Load a parsed folder, by default the newest, as a building fill."""
        fill = ingest.ingest(
            self.warehouse, self.landing, date, subset or self.settings.subset
        )
        print(f"loaded fill {fill.fill_id}")

    def resume(self, date: date | None) -> None:
        """Add to a date's fill what it still lacks from its parsed folder."""
        print(
            f"loaded fill {ingest.resume(self.warehouse, self.landing, date).fill_id}"
        )

    def reload(self, date: date, overwrite: bool) -> None:
        """Load a corrected parse as a new version of its date and switch readers over."""
        settings = replace(
            self.settings, overwrite=overwrite or self.settings.overwrite
        )
        print(
            f"published fill {scheduled.reload_date(self.warehouse, self.landing, settings, date).fill_id}"
        )

    def metrics(self, date: date | None) -> None:
        """Store the configured counts of a date's fill, by default the latest."""
        fill = metrics.generate(
            self.warehouse, self.settings.cube, date, self.settings.unknown_projects
        )
        print(f"fill {fill.fill_id} has all its metrics")

    def backfill(self) -> None:
        """Store the configured counts that published fills still lack."""
        added = metrics.backfill(
            self.warehouse, self.settings.cube, self.settings.unknown_projects
        )
        print(f"added {len(added)} results")

    def publish(self, fill_id: int) -> None:
        """Count a fill that was loaded by hand or merged from the feed, and switch readers over to it."""
        metrics.require_people(self.warehouse.fills()[fill_id])
        metrics.store_metrics(
            self.warehouse,
            [fill_id],
            self.settings.cube,
            self.settings.unknown_projects,
        )
        if self.settings.release_check:
            lifecycle.validate_fill(self.warehouse, fill_id)
        print(f"published fill {lifecycle.publish(self.warehouse, fill_id).fill_id}")

    def retention(self, as_of: date | None, dry_run: bool) -> None:
        """Purge the raw people of the oldest expired fills."""
        limits = self.settings.keep_days, self.settings.max_purged_fills
        fills = purge_old_fills(
            self.warehouse, as_of or datetime.now(UTC).date(), *limits, dry_run=dry_run
        )
        print(f"{'would purge' if dry_run else 'purged'} fills {ids_of(fills)}")

    def reclaim(self) -> None:
        """Take out the rows that earlier purges missed, and list the folders of purged fills that are still on disk."""
        print(*reclaim_space(self.warehouse), sep="\n")

    def unused(self) -> None:
        """List the warehouse folders that no table refers to any more, with their size in bytes."""
        for folder, size in (
            self.warehouse.unused_folders().orderBy("folder").toLocalIterator()
        ):
            print(f"{size}\t{folder}")

    def superclasses(self, levels: int) -> None:
        """Add parent occupations to every fill that does not have them yet."""
        print(f"extended fills {add_superclasses(self.warehouse, levels=levels)}")

    def changes(self, folder: str) -> None:
        """Merge the table human_change of a folder into the latest snapshot, as a new building fill."""
        merge = merge_recent_changes(
            self.warehouse, TableFolder(self.spark, folder).read("human_change")
        )
        print(f"loaded fill {merge.fill.fill_id} of {merge.fill.dump_date}")

    def reconcile(self, folder: str, output: str) -> None:
        """Hold the table human_change of a folder against the next parsed dump, and write what the feed missed."""
        changes = TableFolder(self.spark, folder).read("human_change")
        reconcile_feed(self.warehouse, changes, self.landing, output).summary.orderBy(
            "property_id"
        ).show()

    def archive(self, folder: str) -> None:
        """Write the published snapshots to a new folder, compactly, so that they can be restored after a purge."""
        write_archive(self.warehouse, folder)

    def catalog(self) -> None:
        """Replace the project list and the label catalog from the hand-kept lists."""
        refresh_catalog(self.warehouse, self.landing)

    def adopt(self) -> None:
        """Add the newly listed projects, and repair the stored cells whose project was unknown."""
        print(
            "added {} projects and repaired {} cells".format(
                *register_new_projects(self.warehouse, self.landing)
            )
        )

    def validate(self) -> None:
        """Show the state of every hand-kept list."""
        get_list_status(self.landing, CATALOG_HEADERS | SEED_HEADERS).orderBy(
            "file_path"
        ).show(truncate=False)

    def labels(self, path: str, correct: bool) -> None:
        """Load a list of id, label and lang from the landing area."""
        validate_lists(self.landing, {path: LABEL_COLUMNS.values()})
        load_label_list(self.warehouse, self.landing.lines(path), correct)

    def export(self, folder: str) -> None:
        """Write the front end's project and country maps to a new folder."""
        print(*export_maps(self.warehouse, folder).values(), sep="\n")

    def deliver(self, connection: Path, date: date | None) -> None:
        """Deliver a fill's results, by default the latest's, to the readers' database."""
        fill = self.warehouse.fills().resolve(date)
        if fill is None:
            raise FillError(f"there is no published or building fill of {date}")
        database = Database(**tomllib.loads(connection.read_text(encoding="utf-8")))
        deliver_fill(self.warehouse, database, fill.fill_id, self.settings.cube)

    def seed(self, folder: str) -> None:
        """Fill a new warehouse from a folder of Parquet tables."""
        self.warehouse.import_tables(TableFolder(self.spark, folder))

    def lists(self, first_date: date, weeks: int, **paths: str | None) -> None:
        """Fill a new warehouse with weekly snapshots from hand-made lists in the landing area."""
        columns = {"human": PEOPLE_COLUMNS} | BRIDGE_COLUMNS
        validate_lists(
            self.landing,
            {path: columns[name].values() for name, path in paths.items() if path},
        )
        lists = {
            name: SeedList(self.landing.lines(path), columns[name])
            for name, path in paths.items()
            if path
        }
        print(
            f"published fills {ids_of(seed_from_lists(self.warehouse, lists, first_date, weeks))}"
        )

    def fills(self, audit: bool) -> None:
        """List the snapshot versions."""
        listed = (
            audit_integrity(self.warehouse)
            if audit
            else describe_fills(self.warehouse.read("fills"))
        )
        listed.orderBy("fill_id").show(
            len(ids_of(self.warehouse.fills())), truncate=False
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gapcube",
        description="Maintain a warehouse of snapshots and their counts.",
    )
    parser.add_argument("--config", type=Path, help="a TOML file of settings")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method, dated: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        added.set_defaults(method=method)
        if dated:
            added.add_argument(
                "--date",
                type=date.fromisoformat,
                help="the dump date, as yyyyMMdd or yyyy-MM-dd",
            )
        return added

    run = command(Commands.run, dated=True)
    run.add_argument(
        "--steps", nargs="+", choices=scheduled.STEPS, help="run only these steps"
    )
    run.add_argument(
        "--backfill",
        action="store_true",
        help="reuse the date's fill and purge nothing",
    )
    parse = command(Commands.parse)
    parse.add_argument("dump")
    parse.add_argument("folder")
    command(Commands.ingest, dated=True).add_argument(
        "--subset", help="a trial folder inside the date's folder"
    )
    command(Commands.resume, dated=True)
    reload = command(Commands.reload)
    reload.add_argument("date", type=date.fromisoformat)
    reload.add_argument(
        "--overwrite", action="store_true", help="allow a date that already has a fill"
    )
    command(Commands.metrics, dated=True)
    command(Commands.backfill)
    command(Commands.publish).add_argument("fill_id", type=int)
    retention = command(Commands.retention)
    retention.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to count ages from, by default today",
    )
    retention.add_argument(
        "--dry-run", action="store_true", help="only say which fills are due"
    )
    command(Commands.reclaim)
    command(Commands.unused)
    command(Commands.superclasses).add_argument("--levels", type=int, default=1)
    command(Commands.changes).add_argument("folder")
    reconcile = command(Commands.reconcile)
    reconcile.add_argument("folder")
    reconcile.add_argument("output")
    command(Commands.archive).add_argument("folder")
    command(Commands.catalog)
    command(Commands.adopt)
    command(Commands.validate)
    labels = command(Commands.labels)
    labels.add_argument("path")
    labels.add_argument(
        "--correct",
        action="store_true",
        help="replace stored labels instead of keeping them",
    )
    command(Commands.export).add_argument("folder")
    command(Commands.deliver, dated=True).add_argument(
        "connection", type=Path, help="a file like config/readers.toml"
    )
    command(Commands.seed).add_argument("folder")
    lists = command(Commands.lists)
    lists.add_argument("first_date", type=date.fromisoformat)
    lists.add_argument("--weeks", type=int, default=1)
    lists.add_argument("--people", dest="human", default=PEOPLE_LIST, metavar="PATH")
    for bridge, columns in BRIDGE_COLUMNS.items():
        person, value = columns.values()
        lists.add_argument(
            f"--{value}",
            dest=bridge,
            metavar="PATH",
            help=f"a list of {person} and {value}",
        )
    command(Commands.fills).add_argument(
        "--audit", action="store_true", help="show each fill's faults instead"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status. Without a session, one with a lasting catalog is started."""
    options = vars(_parser().parse_args(argv))
    method = options.pop("method")
    config = options.pop("config")
    settings = Settings.from_file(config) if config else Settings()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    session = spark or build_session(
        settings={"spark.sql.catalogImplementation": "hive"}
    )
    try:
        method(Commands(session, settings), **options)
    except GapcubeError as error:
        log.error("%s", error)
        return 1
    finally:
        if spark is None:
            discard_scratch(session)
            session.stop()
    return 0
