"""Helpers for building large Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, lit


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def constant(value: list | dict, data_type: str) -> Column:
    """Build a large literal that Spark constant-folds to one value; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
