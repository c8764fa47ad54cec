"""Helpers for employer identification numbers (EINs) in NN-NNNNNNN format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

UNKNOWN_COMPANY_KEY = 0

_EIN_PATTERN = r"\A[0-9]{2}-[0-9]{7}\z"
_SIGN_BIT = -(2**63)


def reformat_ein(ein: Column) -> Column:
    """Format `ein` as NN-NNNNNNN; return null unless it contains exactly nine digits."""
    digits = regexp_replace(ein, "[^0-9]", "")
    return when(
        length(digits) == 9, concat_ws("-", digits.substr(1, 2), digits.substr(3, 7))
    )


def company_key(ein: Column) -> Column:
    """Derive a 64-bit surrogate key from the EIN alone, so it is stable across loads.

    Well-formed EINs map to positive, collision-free keys. Any other value maps to a negative hash.
    Zero is never produced and is reserved for the unknown company.
    """
    numeric_key = replace(ein, lit("-")).try_cast("bigint") + 1
    return when(ein.rlike(_EIN_PATTERN), numeric_key).otherwise(
        xxhash64(ein).bitwiseOR(_SIGN_BIT)
    )
