"""Fills (dated snapshot versions) and the rules for selecting them.

The registry has one row per version, a few dozen a year, so it is held in memory. Every snapshot
selection then becomes a literal ``fill_id`` filter, which Spark uses to prune partitions and row groups.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import IntEnum, StrEnum
from functools import cached_property
from typing import Any

from gapcube.errors import FillError

# Date format used in folder names, file names and requests.
COMPACT_DATE = "%Y%m%d"


class FillType(IntEnum):
    DUMP = 1
    RECENT_CHANGES = 2


class FillState(StrEnum):
    """Lifecycle state from ``detail.active``: true (published), false (superseded), JSON null (building), else none."""

    PUBLISHED = "published"
    SUPERSEDED = "superseded"
    BUILDING = "building"
    NONE = "none"


@dataclass(frozen=True)
class Fill:
    """One version of a snapshot: a row of the ``fills`` table."""

    fill_id: int
    dump_date: date
    fill_type: int = FillType.DUMP
    detail_text: str | None = None

    @cached_property
    def detail(self) -> dict[str, Any]:
        """The fill's state and provenance metadata. Empty if ``detail_text`` is not a valid JSON object."""
        try:
            parsed = json.loads(self.detail_text or "{}")
        except ValueError:
            return {}
        return parsed if isinstance(parsed, dict) else {}

    def with_detail(self, **changes: Any) -> Fill:
        return replace(self, detail_text=json.dumps(self.detail | changes))

    @property
    def state(self) -> FillState:
        match self.detail:
            case {"active": True}:
                return FillState.PUBLISHED
            case {"active": False}:
                return FillState.SUPERSEDED
            case {"active": None}:
                return FillState.BUILDING
        return FillState.NONE

    @property
    def is_purged(self) -> bool:
        return self.detail.get("deleted_date") is not None

    @property
    def opened_by(self) -> str | None:
        """The job that registered the fill, recorded so that the job can find it again after a restart."""
        return self.detail.get("opened_by")

    @property
    def stages(self) -> dict[str, dict[str, Any]]:
        return self.detail.get("stages") or {}

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage completed without an error."""
        record = self.stages.get(stage) or {}
        return record.get("end") is not None and record.get("exception") is None


class Fills:
    """A registry of fills, ordered by date and then by id."""

    def __init__(self, fills: Iterable[Fill]):
        self._fills = {
            fill.fill_id: fill
            for fill in sorted(fills, key=lambda f: (f.dump_date, f.fill_id))
        }

    def __iter__(self) -> Iterator[Fill]:
        return iter(self._fills.values())

    def __getitem__(self, fill_id: int) -> Fill:
        if fill_id not in self._fills:
            raise FillError(f"there is no fill {fill_id}")
        return self._fills[fill_id]

    def updated(self, changed_fills: Iterable[Fill]) -> Fills:
        """Return a new registry with the given fills upserted by id."""
        return Fills(
            (self._fills | {fill.fill_id: fill for fill in changed_fills}).values()
        )

    @property
    def next_id(self) -> int:
        return max(self._fills, default=0) + 1

    def dumps(self) -> Fills:
        """Return all fills except those merged from the change feed, which file loads must not modify."""
        return Fills(fill for fill in self if "merged_from" not in fill.detail)

    def published(self) -> list[Fill]:
        return [fill for fill in self if fill.state is FillState.PUBLISHED]

    def latest(self) -> Fill:
        """Return the latest published fill. Raise ``FillError`` if there is none, or more than one on that date."""
        published = self.published()
        if not published:
            raise FillError("no fill is published")
        return self.on_date(published[-1].dump_date, FillState.PUBLISHED)

    def live_on(self, dump_date: date) -> list[Fill]:
        """Return the published and building fills for a date."""
        live_states = (FillState.PUBLISHED, FillState.BUILDING)
        return [
            fill
            for fill in self
            if fill.dump_date == dump_date and fill.state in live_states
        ]

    def on_date(self, dump_date: date, *states: FillState) -> Fill | None:
        """Return the date's fill in the first matching state. Raise ``FillError`` if several are in that state."""
        for state in states:
            matches = [
                fill
                for fill in self
                if fill.dump_date == dump_date and fill.state is state
            ]
            if len(matches) > 1:
                raise FillError(
                    f"fills {ids_of(matches)} of {dump_date} are all {state}"
                )
            if matches:
                return matches[0]
        return None

    def resolve(self, dump_date: date | None) -> Fill | None:
        """Resolve a date to its published fill, else its building fill. ``None`` selects the latest published fill."""
        if dump_date is None:
            return self.latest()
        return self.on_date(dump_date, FillState.PUBLISHED, FillState.BUILDING)

    def expired(self, as_of: date, retention_days: int) -> list[Fill]:
        """Return the unpurged fills in any state that are more than ``retention_days`` old, oldest first."""
        cutoff = as_of - timedelta(days=retention_days)
        return [fill for fill in self if fill.dump_date < cutoff and not fill.is_purged]


def ids_of(fills: Iterable[Fill]) -> list[int]:
    return [fill.fill_id for fill in fills]
