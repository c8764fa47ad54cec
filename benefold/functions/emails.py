"""Email address validation, parsing and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index, when

from benefold.functions.text import strip

# Matched as a prefix. Deliberately permissive: only clearly malformed addresses are rejected.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"


def is_valid_email(email: Column) -> Column:
    """Check whether the trimmed address has a prefix of the form x@y.z. Null input gives false."""
    return email.isNotNull() & strip(email).rlike(f"^{EMAIL_PATTERN}")


def email_domain(email: Column) -> Column:
    """Extract the trimmed, lowercase domain after the last @; return null if there is no @."""
    return when(email.contains("@"), lower(strip(substring_index(email, "@", -1))))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an address for comparison; return null if it is invalid."""
    return when(is_valid_email(email), lower(strip(email)))
