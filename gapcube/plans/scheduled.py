"""Scheduled pipeline that ingests the next dump from the landing area and publishes it as a snapshot."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from gapcube.errors import FillError
from gapcube.fills import Fill, FillState, ids_of
from gapcube.plans.ingest import load_folder
from gapcube.plans.lifecycle import create_fill, publish, validate_fill, run_stages
from gapcube.plans.metrics import missing_results, require_people, store_metrics
from gapcube.plans.occupations import add_superclasses
from gapcube.plans.parse import parse_dump
from gapcube.plans.retention import purge_old_fills
from gapcube.settings import Settings
from gapcube.sources.landing import FolderLanding, Landing, parsed_folder
from gapcube.sources.snapshot_files import FILE_NAMES
from gapcube.sources.warehouse import Warehouse

JOB, RELOAD_JOB = "scheduled", "reload"
STEPS = ("parse", "load", "metrics", "publish", "retention")
RELOAD_STEPS = ("load", "metrics", "publish")


def run(
    warehouse: Warehouse,
    landing: Landing,
    settings: Settings,
    dump_date: date | None = None,
    steps: Sequence[str] | None = None,
    backfill: bool = False,
    as_of: date | None = None,
) -> Fill | None:
    """Build and publish one snapshot, then purge expired ones. Return its fill, or None if there is no new dump.

    Without an explicit ``dump_date``, an interrupted run is resumed first; otherwise the earliest dump
    after the last published one is processed. A date that already has a published fill is rejected unless
    ``settings.overwrite`` is set, in which case the old version stays published until the new one replaces it.
    A date that another job is building is always rejected.

    ``steps`` runs only the named steps, even if they have already run. A ``backfill`` never purges, and
    if the date already has a fill it computes that fill's missing metrics. ``as_of`` is the reference date
    for retention and defaults to today.
    """
    if unknown := set(steps or ()) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEPS}")
    skipped_steps = {"retention"} if backfill else set()
    if settings.subset or not isinstance(landing, FolderLanding):
        skipped_steps.add("parse")
    planned_steps = [step for step in STEPS if step not in skipped_steps]
    fill = _choose_fill(
        warehouse, landing, settings, dump_date, planned_steps, backfill
    )
    if fill is None:
        return None
    requested_steps = steps or _pending_steps(fill, JOB) or ["metrics"]
    return _run_steps(
        warehouse,
        landing,
        settings,
        fill,
        [step for step in planned_steps if step in requested_steps],
        as_of,
    )


def reload_date(
    warehouse: Warehouse, landing: Landing, settings: Settings, dump_date: date
) -> Fill:
    """Load corrected parser output as a new version of its date and publish it. Nothing is purged.

    Only a version left in the building state by an earlier reload is resumed. Any other fill for the date
    may contain rows from before the correction, and is superseded.
    """
    building_fills = (
        fill
        for fill in warehouse.fills().live_on(dump_date)
        if fill.state is FillState.BUILDING
    )
    fill = next((fill for fill in building_fills if fill.opened_by == RELOAD_JOB), None)
    fill = fill or _create_fill_version(
        warehouse, landing, settings, dump_date, RELOAD_JOB, RELOAD_STEPS, "explicit"
    )
    return _run_steps(
        warehouse, landing, settings, fill, _pending_steps(fill, RELOAD_JOB)
    )


def _choose_fill(
    warehouse: Warehouse,
    landing: Landing,
    settings: Settings,
    requested_date: date | None,
    planned_steps: Sequence[str],
    backfill: bool,
) -> Fill | None:
    """Return the fill to process: one that this job left unfinished, the backfill target, or a new one."""
    fills = warehouse.fills().dumps()
    for fill in fills:
        if _pending_steps(fill, JOB) and requested_date in (None, fill.dump_date):
            return fill
    dump_date = requested_date or landing.next_dump_date(fills)
    if dump_date is None:
        return None
    if backfill and fills.live_on(dump_date):
        return fills.resolve(dump_date)
    if building_fill := fills.on_date(dump_date, FillState.BUILDING):
        raise FillError(
            f"another job is building fill {building_fill.fill_id} of {dump_date}"
        )
    detection_type = "explicit" if requested_date else "dumpfiles_poll"
    return _create_fill_version(
        warehouse, landing, settings, dump_date, JOB, planned_steps, detection_type
    )


def _create_fill_version(
    warehouse: Warehouse,
    landing: Landing,
    settings: Settings,
    dump_date: date,
    job: str,
    planned_steps: Sequence[str],
    detection_type: str,
) -> Fill:
    live_fills = warehouse.fills().dumps().live_on(dump_date)
    if live_fills and not settings.overwrite:
        raise FillError(
            f"{dump_date} already has the fills {ids_of(live_fills)}; set overwrite to load a new version"
        )
    if "parse" not in planned_steps:
        landing.require_complete(parsed_folder(dump_date, settings.subset))
    return create_fill(
        warehouse,
        dump_date,
        job,
        detection_type=detection_type,
        steps=planned_steps,
        extant_csvs=FILE_NAMES,
    )


def _pending_steps(fill: Fill, job: str) -> list[str]:
    """Return the steps that the job planned for the fill but has not finished."""
    if fill.opened_by != job or fill.state is FillState.SUPERSEDED:
        return []
    return [step for step in fill.detail["steps"] if not fill.has_finished(step)]


def _run_steps(
    warehouse: Warehouse,
    landing: Landing,
    settings: Settings,
    fill: Fill,
    steps: Sequence[str],
    as_of: date | None = None,
) -> Fill:
    fill_id = fill.fill_id
    folder = parsed_folder(fill.dump_date, settings.subset)

    def parse() -> None:
        parse_dump(
            landing,
            fill.dump_date,
            settings.person_class,
            settings.max_unreadable_lines,
        )

    def load() -> None:
        landing.require_complete(folder)
        load_folder(warehouse, landing, folder, fill_id)
        if settings.superclass_levels:
            add_superclasses(warehouse, [fill_id], settings.superclass_levels)

    def compute_metrics() -> None:
        require_people(warehouse.fills()[fill_id])
        store_metrics(warehouse, [fill_id], settings.cube, settings.unknown_projects)

    def publish_if_complete() -> None:
        if missing_results(warehouse, [fill_id], settings.cube):
            raise FillError(
                f"fill {fill_id} cannot be published before all its metrics are stored"
            )
        if settings.release_check:
            validate_fill(warehouse, fill_id)
        publish(warehouse, fill_id)

    def purge() -> None:
        purge_old_fills(
            warehouse,
            as_of or datetime.now(UTC).date(),
            settings.keep_days,
            settings.max_purged_fills,
        )

    actions = {
        "parse": parse,
        "load": load,
        "metrics": compute_metrics,
        "publish": publish_if_complete,
        "retention": purge,
    }
    return run_stages(warehouse, fill_id, {step: actions[step] for step in steps})
