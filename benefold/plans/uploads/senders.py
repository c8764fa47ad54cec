"""Load feeds from senders whose CSV dialect is unspecified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from benefold.feeds import FEEDS, Feed
from benefold.functions.dates import month_start
from benefold.operators.concurrency import run_concurrently
from benefold.operators.joins import stack
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.splitting import DELIMITERS


def load_sender_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delimiter: str = "",
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Publish a typed table per CSV feed, detecting each delivery's delimiter and date format.

    Pass `delimiter` or `date_layouts` to override detection. Returns record and employer counts
    per delivery and month of the feed's first date column, which helps reveal swapped days and
    months. Feeds load concurrently; if one fails, its error is raised after the rest are published.
    """
    options = InputOptions(
        delimiter=delimiter, date_layouts=date_layouts, detect_dialect=True
    )
    inputs = Inputs(spark, data_dir, options)
    outputs = Outputs(spark, output_dir)

    def load_feed(feed: Feed) -> DataFrame:
        table = outputs.parquet(feed.name, inputs.deliveries(feed, missing_tokens=[""]))
        month = month_start(col(feed.date_columns[0])).alias("date_month")
        n_companies = count_distinct("company_ein").alias("n_companies")
        return (
            table.groupBy("delivery", month, "delimiter", "date_layout")
            .agg(count("*").alias("n_records"), n_companies)
            .select(lit(feed.name).alias("feed"), "*")
        )

    delimiter_names = {char: name for name, char in DELIMITERS.items()}
    return stack(run_concurrently(spark, load_feed, FEEDS)).replace(
        delimiter_names, subset=["delimiter"]
    )
