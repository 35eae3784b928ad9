"""The settings of a deployment, read from a TOML file such as ``config/example.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from gapcube.model import (
    PERSON_CLASS,
    POPULATIONS,
    PROPERTIES,
    STANDARD_CUBE,
    CubeSpec,
    Population,
    Property,
)
from gapcube.operators.projects import UnknownProjectPolicy
from gapcube.plans.retention import RETENTION_DAYS, MAX_FILLS_PER_RUN


@dataclass(frozen=True)
class Settings:
    """Configuration for storage locations, ingestion, the cube and raw data retention."""

    database: str = "gapcube"
    location: str | None = None
    buckets: int = 0
    landing: str | None = None
    subset: str | None = None
    overwrite: bool = False
    person_class: int = PERSON_CLASS
    max_unreadable_lines: int = 0
    superclass_levels: int = 0
    unknown_projects: UnknownProjectPolicy = UnknownProjectPolicy.KEEP
    release_check: bool = False
    keep_days: int = RETENTION_DAYS
    max_purged_fills: int = MAX_FILLS_PER_RUN
    cube: CubeSpec = STANDARD_CUBE

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        return cls.from_mapping(tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping. Unknown keys raise an error, so a typo cannot silently leave a default."""
        parsers = {"cube": _parse_cube_spec, "unknown_projects": UnknownProjectPolicy}
        return cls(
            **{
                key: parsers[key](value) if key in parsers else value
                for key, value in values.items()
            }
        )


def _parse_cube_spec(values: Mapping[str, Any]) -> CubeSpec:
    parsers = {
        "bias": _parse_property,
        "dimensions": lambda names: tuple(map(_parse_property, names)),
        "populations": lambda entries: tuple(map(_parse_population, entries)),
        "thresholds": lambda thresholds: {
            int(size): min_count for size, min_count in thresholds.items()
        },
    }
    return CubeSpec(
        **{
            key: parsers[key](value) if key in parsers else value
            for key, value in values.items()
        }
    )


def _parse_property(name: str) -> Property:
    return _named(name, PROPERTIES)


def _parse_population(entry: str | Mapping[str, Any]) -> Population:
    """Look up a standard population by name, or build a custom one from ``id``, ``name`` and ``condition`` keys."""
    return _named(entry, POPULATIONS) if isinstance(entry, str) else Population(**entry)


def _named(name: str, choices):
    for choice in choices:
        if choice.name.lower() == name.lower():
            return choice
    raise ValueError(
        f"{name!r} is none of {[choice.name.lower() for choice in choices]}"
    )
