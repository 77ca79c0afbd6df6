"""Deployment-wide job settings, such as the home server.

A top-level value applies to every job with a parameter of that name. A TOML table named after a job
applies only to that job. Explicit arguments override both.

    home_id = "123"
    excluded_ids = ["456"]

    [member_search]
    languages = ["de", "en-GB"]
"""

import inspect
import tomllib
from collections.abc import Callable, Mapping
from functools import wraps
from pathlib import Path
from typing import Any, TypeVar

Job = TypeVar("Job", bound=Callable[..., Any])

_in_force: dict[str, Any] = {}


def read_settings(path: str) -> dict[str, Any]:
    """Read settings from a TOML file."""
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def use_settings(settings: Mapping[str, Any]) -> None:
    """Replace the active settings for this process with `settings`."""
    _in_force.clear()
    _in_force.update(settings)


def get_job_settings(job: Callable[..., Any]) -> dict[str, Any]:
    """Return the active settings that match the parameters of `job`."""
    merged = _in_force | _in_force.get(job.__name__.removeprefix("run_"), {})
    return {
        name: merged[name]
        for name in inspect.signature(job).parameters
        if name in merged
    }


def configurable(job: Job) -> Job:
    """Decorate `job` so that omitted arguments are taken from the active settings."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        explicit_args = inspect.signature(job).bind_partial(*args, **kwargs).arguments
        return job(**get_job_settings(job) | explicit_args)

    return wrapper
