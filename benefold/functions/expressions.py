"""General-purpose helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, struct, transform


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an outer expression for every element passed to a lambda, which would make
    processing a large array quadratic.
    """
    return transform(array(value), lambda x: func(x))[0]


def non_null_array(*values: Column) -> Column:
    """Build an array of the non-null values."""
    return array_compact(array(*values))


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last."""
    fields = []
    for name in column_names:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)
