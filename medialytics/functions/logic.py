"""Boolean helpers for rule evaluation, where a null condition does not match."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column | str) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def contains_any(array_col: Column | str, values: Iterable[str]) -> Column:
    """Check whether an array contains any of the given strings. The result is never null."""
    return holds(any_of(F.array_contains(array_col, value) for value in values))


def first_match(rules: Mapping[object, Column], default: object = None) -> Column:
    """Return the label of the first rule whose condition is true, or ``default`` if none match."""
    (label, condition), *rest = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown past an expensive expression so that downstream filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse or score each row again for every predicate. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))
