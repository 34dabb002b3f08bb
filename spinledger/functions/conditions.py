"""Helpers for combining boolean conditions into a single column."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(*_label_conditions(conditions))


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in input order."""
    return F.array_compact(F.array(*_label_conditions(conditions)))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return F.concat_ws(",", *_label_conditions(conditions))


def _label_conditions(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, name) for name, condition in conditions.items()]
