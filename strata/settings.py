"""Deployment settings, loaded from TOML.

Any string may contain `${VARIABLE}`, which is substituted from the environment to keep secrets
out of config files. An unresolved placeholder only fails the job that needs its value.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources import files
from pathlib import Path
from typing import Any

from strata.operators.checks import Check
from strata.plans.health import FreshnessLimit
from strata.sources.broker import Broker, Topic
from strata.sources.endpoints import Endpoint
from strata.sources.naming import Naming
from strata.sources.secrets import substitute_variables
from strata.sources.streams import FileSource


@dataclass(frozen=True)
class Settings:
    """Configuration for the warehouse location, data sources, and quality and freshness checks."""

    checks: tuple[Check, ...]
    freshness_limits: tuple[FreshnessLimit, ...]
    max_lag_minutes: float
    warehouse: str = ""
    broker: Broker | None = None
    recorded_topic: str | None = None
    topics: tuple[Topic, ...] = ()
    endpoints: tuple[Endpoint, ...] = ()
    file_sources: tuple[FileSource, ...] = ()
    silver_feeds: tuple[str, ...] = ("bronze_kafka",)
    naming: Naming = Naming()
    alert_webhook: str | None = field(default=None, repr=False)


_BUILDERS = {
    "broker": lambda entry: Broker(**entry),
    "naming": lambda entry: Naming(**entry),
    "topics": lambda entries: tuple(Topic(**entry) for entry in entries),
    "endpoints": lambda entries: tuple(Endpoint(**entry) for entry in entries),
    "file_sources": lambda entries: tuple(FileSource(**entry) for entry in entries),
    "silver_feeds": tuple,
    "checks": lambda entries: tuple(
        Check(n, **entry) for n, entry in enumerate(entries, 1)
    ),
    "freshness_limits": lambda entries: tuple(
        FreshnessLimit(n, **entry) for n, entry in enumerate(entries, 1)
    ),
}


def _resolve_variables(entry: Any, variables: Mapping[str, str]) -> Any:
    match entry:
        case dict():
            return {
                key: _resolve_variables(value, variables)
                for key, value in entry.items()
            }
        case list():
            return [_resolve_variables(item, variables) for item in entry]
        case str():
            return substitute_variables(entry, variables)
    return entry


def load_settings(
    path: str | Path | None = None, variables: Mapping[str, str] = os.environ
) -> Settings:
    """Load the default settings and apply overrides from `path`. Unknown keys raise an error."""
    config = tomllib.loads(files("strata").joinpath("defaults.toml").read_text("utf-8"))
    if path is not None:
        config |= tomllib.loads(Path(path).read_text("utf-8"))
    config = _resolve_variables(config, variables)
    parsed_sections = {
        key: build(config[key]) for key, build in _BUILDERS.items() if key in config
    }
    return Settings(**config | parsed_sections)
