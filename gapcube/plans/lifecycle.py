"""Fill lifecycle: a fill is created in the building state, runs through tracked stages and is then published."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from typing import Any

from gapcube.errors import FillError, IntegrityError
from gapcube.fills import COMPACT_DATE, Fill, FillState, FillType
from gapcube.reports.audits import release_check
from gapcube.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Timestamp format used in a fill's stage records.
STAGE_TIME_FORMAT = "%Y%m%d-%H:%M:%S"


def create_fill(
    warehouse: Warehouse,
    dump_date: date,
    opened_by: str,
    fill_type: FillType = FillType.DUMP,
    **provenance: Any,
) -> Fill:
    """Register a building fill with the next id. It is not visible to readers of the latest snapshot."""
    detail = {
        "active": None,
        "opened_by": opened_by,
        "fill_process_dt": f"{datetime.now(UTC):{COMPACT_DATE}}",
    }
    fill = Fill(warehouse.fills().next_id, dump_date, fill_type).with_detail(
        **detail, **provenance
    )
    warehouse.save_fills(fill)
    log.info("opened fill %d for %s", fill.fill_id, dump_date)
    return fill


def run_stages(
    warehouse: Warehouse,
    fill_id: int,
    stages: Mapping[str, Callable[[], object]],
    **provenance: Any,
) -> Fill:
    """Run the stages in order, recording each one's start, end, duration and error on the fill.

    Errors are re-raised, so later stages do not run. Returns the updated fill.
    """
    records: dict[str, dict[str, Any]] = {}

    def save_progress() -> None:
        fill = warehouse.fills()[fill_id]
        warehouse.save_fills(
            fill.with_detail(stages=fill.stages | records, **provenance)
        )

    try:
        for name, action in stages.items():
            start_time = datetime.now(UTC)
            records[name] = {
                "start": f"{start_time:{STAGE_TIME_FORMAT}}",
                "end": None,
                "exception": None,
            }
            # This write also records the end of the previous stage.
            save_progress()
            try:
                action()
            except BaseException as error:
                records[name]["exception"] = format_error(error)
                raise
            finally:
                end_time = datetime.now(UTC)
                records[name] |= {
                    "end": f"{end_time:{STAGE_TIME_FORMAT}}",
                    "total": (end_time - start_time).total_seconds(),
                }
                log.info("stage %s of fill %d: %s", name, fill_id, records[name])
    finally:
        if records:
            save_progress()
    return warehouse.fills()[fill_id]


def format_error(error: BaseException) -> str:
    """Return the error's type and first message line. The stack trace belongs in the log, not the registry."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


def validate_fill(warehouse: Warehouse, fill_id: int) -> None:
    """Raise :class:`IntegrityError` if the fill is empty, or has shrunk or drifted since the previous snapshot."""
    dump_date = warehouse.fills()[fill_id].dump_date
    baseline = [
        fill.fill_id for fill in warehouse.series() if fill.dump_date < dump_date
    ][-1:]
    result = (
        release_check(warehouse.at([*baseline, fill_id]))
        .filter(f"fill_id = {fill_id:d}")
        .first()
    )
    if result.verdict not in ("ok", "first"):
        size_summary = f"{result.people} people after {result.baseline_people}"
        raise IntegrityError(
            f"fill {fill_id} fails the release check as {result.verdict}, with {size_summary}"
        )


def publish(warehouse: Warehouse, fill_id: int) -> Fill:
    """Publish the fill and supersede the other live fills for its date in a single write."""
    fill = warehouse.fills()[fill_id]
    if fill.state not in (FillState.BUILDING, FillState.PUBLISHED):
        raise FillError(f"fill {fill_id} is neither building nor published")
    versions = warehouse.fills().live_on(fill.dump_date)
    warehouse.save_fills(
        *(
            version.with_detail(active=version.fill_id == fill_id)
            for version in versions
        )
    )
    return warehouse.fills()[fill_id]
