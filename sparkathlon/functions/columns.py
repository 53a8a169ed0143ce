"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of any size, sent as one JSON string and constant-folded during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not reuse subexpressions in lambdas or branches."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
