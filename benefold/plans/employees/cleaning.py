"""Clean and enrich staged employee records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from benefold.functions.expressions import quoted
from benefold.functions.notes import parse_key_values
from benefold.functions.text import is_empty
from benefold.operators.scan import Span, forward_fill
from benefold.operators.skew import lookup_join
from benefold.plans.companies.enrichment import ENRICHMENT_COLUMNS
from benefold.sources.scratch import materialize


def get_domain_owners(lookup: DataFrame) -> DataFrame:
    """Return the `owner` of each non-empty domain.

    The EIN is wrapped in a struct to distinguish a null EIN in the lookup from an unmatched domain.
    """
    return lookup.filter(col("domain") != "").select(
        "domain", struct("company_ein").alias("owner")
    )


def repaired_ein() -> Column:
    """Fill a null or empty EIN with the domain owner's EIN. Existing EINs are never overwritten."""
    can_repair = is_empty(col("company_ein")) & col("owner").isNotNull()
    return when(can_repair, col("owner.company_ein")).otherwise(col("company_ein"))


def clean_records(
    staged: DataFrame, lookup: DataFrame, responses: DataFrame, span: Span | None = None
) -> DataFrame:
    """Keep staged records with a valid email, impute missing values and add enrichment columns.

    Missing titles are forward-filled in row order, even across employees; `titles` audits the
    effect. Notes are parsed into a map, and `responses` is joined on email domain. Only the domains
    and the records with missing titles are materialized; the rest is a scan and a join.
    """
    valid_records = staged.filter("email_valid").drop("email_valid", "copies")
    domains = materialize(
        responses.join(get_domain_owners(lookup), "domain", "full"), "domains"
    )
    filled_records = forward_fill(valid_records, "title", "row_pos", span=span)
    return (
        lookup_join(
            filled_records, domains, ["domain"], census=valid_records, by=["row_pos"]
        )
        .withColumn("company_ein", repaired_ein())
        .select(
            *map(quoted, valid_records.columns),
            parse_key_values(col("notes")).alias("notes_parsed"),
            *(f"response.{name}" for name in ENRICHMENT_COLUMNS),
        )
        .withColumnRenamed("person_id", "employee_id")
    )
