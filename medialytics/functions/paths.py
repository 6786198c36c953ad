"""String operations on file paths, with no filesystem access."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from medialytics.functions.logic import any_of


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def strip_prefix(path: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` from a path that is known to start with it."""
    return F.substr(path, F.lit(len(prefix) + 1))


def resolve_link_target(link: Column, target: Column) -> Column:
    """Make a symlink target absolute against the link's folder, normalizing empty, ``.`` and ``..`` components."""
    joined = F.when(target.startswith("/"), target).otherwise(
        F.concat(parent_folder(link), F.lit("/"), target)
    )

    def apply_component(acc: Column, part: Column) -> Column:
        return (
            F.when(part.isin("", "."), acc)
            .when(part == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .otherwise(F.array_append(acc, part))
        )

    parts = F.aggregate(
        F.split(joined, "/"), F.array().cast("array<string>"), apply_component
    )
    is_normalized = target.startswith("/") & ~target.rlike(r"/\.{0,2}(/|\z)")
    return F.when(is_normalized, target).otherwise(
        F.concat(F.lit("/"), F.array_join(parts, "/"))
    )


def matches_components(path: Column, patterns: Iterable[str]) -> Column:
    """Check whether any contiguous sequence of whole path components matches one of the glob patterns.

    A standalone ``*`` matches one or more components. Within a longer component, as in
    ``*.log``, it matches any text without a slash.
    """

    def component_to_regex(part: str) -> str:
        return ".+" if part == "*" else "[^/]*".join(map(re.escape, part.split("*")))

    regexes = (
        "/".join(map(component_to_regex, pattern.split("/"))) for pattern in patterns
    )
    return any_of(path.rlike(rf"(?s)(\A|/){regex}(/|\z)") for regex in regexes)
