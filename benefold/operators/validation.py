"""Row-level validation that splits a table into accepted rows, rejected rows and an error log."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, inline, lit, struct, when

from benefold.functions.expressions import non_null_array

REJECT = "reject"
WARN = "warn"


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that a row violates when `broken` is true; null counts as passing.

    `REJECT` excludes a violating row from the accepted rows, while `WARN` only logs it.
    """

    field: str
    reason: Column | str
    broken: Column
    action: str = REJECT


def _violates_any(rules: Sequence[Rule]) -> Column:
    return coalesce(
        reduce(or_, (rule.broken for rule in rules), lit(False)), lit(False)
    )


class ValidationResult:
    """The result of evaluating every rule against every row."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self._rows = df
        self._rules = rules
        self._is_rejected = _violates_any(
            [rule for rule in rules if rule.action == REJECT]
        )

    def _errors(self) -> Column:
        def build_error(rule: Rule) -> Column:
            return struct(
                lit(rule.field).alias("field"),
                lit(rule.reason).alias("error_reason"),
                lit(rule.action).alias("action"),
            )

        return non_null_array(
            *(when(rule.broken, build_error(rule)) for rule in self._rules)
        )

    def accepted(self) -> DataFrame:
        """Return the rows that violate no `REJECT` rule."""
        return self._rows.filter(~self._is_rejected)

    def rejected(self) -> DataFrame:
        """Return each rejected row once, with all its violations in an `errors` array."""
        return self._rows.filter(self._is_rejected).withColumn("errors", self._errors())

    def errors(self) -> DataFrame:
        """Return each row once per violated rule, with `field`, `error_reason` and `action`."""
        return self._rows.filter(_violates_any(self._rules)).select(
            "*", inline(self._errors())
        )
