"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = ("playback", "downloads", "conversion", "logs", "files", "photos", "network")


def get_subject_queries(subject: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a subject's ``queries`` module in definition order."""
    module = import_module(f"{__package__}.{subject}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries for all subjects, keyed by name."""
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }
