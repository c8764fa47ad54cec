"""Ad hoc SQL queries over the three feeds."""

from pyspark.sql import DataFrame, SparkSession

from benefold.feeds import FEEDS
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs

EMPLOYER_ACTIVITY_SQL = """
WITH per_feed (company_ein, people, plans, claims, cost, first_start, last_service) AS (
    SELECT company_ein, count(DISTINCT person_id), 0, 0, NULL, NULL, NULL
    FROM employees GROUP BY company_ein
    UNION ALL
    SELECT company_ein, 0, count(*), 0, NULL, min(start_date), NULL
    FROM plans GROUP BY company_ein
    UNION ALL
    SELECT company_ein, 0, 0, count(*), sum(amount), NULL, max(service_date)
    FROM claims GROUP BY company_ein
)
SELECT company_ein,
       sum(people) AS n_people,
       sum(plans) AS n_plans,
       sum(claims) AS n_claims,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 2)) AS claim_cost,
       min(first_start) AS first_plan_start,
       max(last_service) AS last_service_date
FROM per_feed
GROUP BY company_ein
"""


def register_feeds(spark: SparkSession, data_dir: str) -> None:
    """Register the raw feeds, with parsed dates, as temp views `employees`, `plans`, `claims`."""
    inputs = Inputs(spark, data_dir)
    for feed in FEEDS:
        cast_feed(inputs.feed(feed), feed).createOrReplaceTempView(feed.name)


def sql_over_feeds(
    spark: SparkSession, data_dir: str, *, sql: str = EMPLOYER_ACTIVITY_SQL
) -> DataFrame:
    """Run a Spark SQL query on `employees`, `plans` and `claims` (default: employer activity)."""
    register_feeds(spark, data_dir)
    return spark.sql(sql)
