"""Identity resolution for people with multiple person IDs, such as rehires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from benefold.functions.emails import normalize_email
from benefold.operators.components import summarize_components
from benefold.operators.skew import salted_join
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize


def link_identities(employees: DataFrame) -> DataFrame:
    """Group person IDs into connected components by shared email address.

    Returns each person ID with its component's minimum ID, ID count and address count.

    Each ID is linked only to the minimum ID using the same address. This yields the same components
    as linking all pairs, with one edge per ID even for a shared mailbox.
    """
    person_emails = materialize(
        employees.filter(col("person_id").isNotNull())
        .select("person_id", normalize_email(col("email")).alias("address"))
        .distinct(),
        "addresses",
    )
    min_ids = (
        person_emails.dropna()
        .groupBy("address")
        .agg(F.min("person_id").alias("first_holder"))
    )
    edges = salted_join(person_emails, min_ids, ["address"])
    nodes = edges.groupBy(col("person_id").alias("node")).agg(
        count_if(col("person_id") == col("first_holder")).alias("n_first_held")
    )
    aggregates = [
        F.min("node").alias("identity_id"),
        count("*").alias("n_ids"),
        F.sum("n_first_held").alias("n_addresses"),
    ]
    identities = summarize_components(
        nodes, edges.select("person_id", "first_holder"), aggregates
    )
    return identities.withColumnRenamed("node", "person_id")


def employee_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve person IDs to identities to avoid double-counting rehires."""
    return link_identities(Inputs(spark, data_dir).employees())
