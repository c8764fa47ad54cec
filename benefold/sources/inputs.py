"""Read feeds and auxiliary tables from a job's input folder."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from benefold.feeds import CLAIMS, DELIVERY_TYPES, EMPLOYEES, FEEDS, PLANS, Feed
from benefold.functions.dates import parse_day
from benefold.operators.staging import trim_headers
from benefold.sources.csv_files import read_csv
from benefold.sources.dialects import DATE_FORMATS, DIALECT_COLUMNS, read_deliveries
from benefold.sources.filesystem import FileSystem, escape_glob
from benefold.sources.json_files import read_json_document, read_json_lookup
from benefold.sources.parquet_files import literal_table, read_parquet
from benefold.sources.splitting import DELIMITERS
from benefold.sources.uploads import read_uploads

_ENRICHMENT_FIELDS = "industry: string, revenue: string, headcount: string"
RESPONSE_TYPE = f"struct<{_ENRICHMENT_FIELDS}, domain: string>"
AUXILIARY_SCHEMAS = {
    "carrier_aliases": "spelling string, carrier string",
    "claim_reviews": "review_id bigint, claim_id bigint, verdict string, reviewed_at timestamp_ntz",
    "company_lookup": "domain string, company_ein string",
    "enrichment_cache": f"domain string, response {RESPONSE_TYPE}",
    "enrichment_template": f"endpoint string, sample_response struct<{_ENRICHMENT_FIELDS}>",
    "expected_headcounts": "company_name string, expected bigint",
    "feed_files": "file_id bigint, feed string, landed_at timestamp_ntz, content string",
    "load_marks": "source string, last_ts string",
    "provider_replies": "domain string, replies array<struct<status: int, body: string>>",
}


@dataclass(frozen=True)
class InputOptions:
    """Overrides for the default input settings.

    `delimiter` is the CSV feed delimiter, given as a character or by name. `date_layouts` lists
    date formats, such as M/d/yyyy, to accept in addition to yyyy-MM-dd. `detect_dialect` detects
    each CSV delivery's delimiter (unless given) and its single date format (from `date_layouts`,
    if set). `lookup_path` and `template_path` are read as Parquet if they end in `.parquet`, and
    as JSON otherwise.
    """

    delimiter: str = ""
    date_layouts: Sequence[str] = ()
    detect_dialect: bool = False
    lookup_path: str | None = None
    template_path: str | None = None


class FeedLoadError(RuntimeError):
    """Raised when a feed is missing or cannot be read in full."""


class Inputs:
    """Reads tables from a folder, preferring NAME.parquet and falling back to a text format.

    Feeds and small reference tables may be NAME.csv; the company lookup and enrichment template
    may be NAME.json. Each may be a single file or a folder of files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: InputOptions = InputOptions()
    ):
        self._spark = spark
        self._options = options
        self._delimiter = DELIMITERS.get(options.delimiter, options.delimiter)
        self._folder = folder
        self._files = FileSystem(spark)

    def _path(self, name: str) -> str:
        return posixpath.join(self._folder, name)

    def _has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def _only_as(self, table: str, suffix: str) -> bool:
        return not self._has(f"{table}.parquet") and self._has(table + suffix)

    def _parquet(self, table: str) -> DataFrame:
        """Read a Parquet table. Only auxiliary tables have fixed schemas; feed columns may vary."""
        path = self._path(f"{table}.parquet")
        if table in AUXILIARY_SCHEMAS:
            return read_parquet(self._spark, [path], AUXILIARY_SCHEMAS[table])
        return trim_headers(self._spark.read.parquet(escape_glob(path)))

    def _parquet_or_csv(
        self, table: str, types: dict[str, str], **csv_options
    ) -> DataFrame:
        if self._only_as(table, ".csv"):
            return read_csv(
                self._spark, self._path(f"{table}.csv"), types, **csv_options
            )
        return self._parquet(table)

    def _parquet_or_empty(self, table: str) -> DataFrame:
        if self._has(f"{table}.parquet"):
            return self._parquet(table)
        return literal_table(self._spark, [], AUXILIARY_SCHEMAS[table])

    def _side_input(self, table: str, path: str | None) -> str:
        return path or self._path(
            table + (".json" if self._only_as(table, ".json") else ".parquet")
        )

    def deliveries(self, feed: Feed, **csv_options) -> DataFrame:
        """Read a CSV feed with parsed dates, adding each record's delivery and dialect."""
        path = self._path(f"{feed.table}.csv")
        date_formats = self._options.date_layouts or DATE_FORMATS
        delimiter = self._delimiter or None
        return read_deliveries(
            self._spark, path, feed, date_formats, delimiter=delimiter, **csv_options
        )

    def feed(
        self, feed: Feed, *, ordered: bool = False, missing_tokens: Sequence[str] = ()
    ) -> DataFrame:
        """Read a raw feed. For CSV, `ordered` adds `row_pos` and `missing_tokens` become null.

        Dates in any of the accepted formats are normalized to yyyy-MM-dd.
        """
        csv_options = {
            "missing_tokens": missing_tokens,
            "position": "row_pos" if ordered else None,
        }
        if self._options.detect_dialect and self._only_as(feed.table, ".csv"):
            return self.deliveries(feed, **csv_options).drop(*DIALECT_COLUMNS)
        types = {**feed.types, **DELIVERY_TYPES}
        date_formats = self._options.date_layouts
        raw_df = self._parquet_or_csv(
            feed.table, types, delimiter=self._delimiter or ",", **csv_options
        )
        for name in feed.date_columns:
            if date_formats and (name, "string") in raw_df.dtypes:
                parsed_date = parse_day(col(name), date_formats)
                raw_df = raw_df.withColumn(
                    name, coalesce(parsed_date.cast("string"), name)
                )
        return raw_df

    def check_feeds(self) -> None:
        """Read every feed in full and raise `FeedLoadError` on the first failure."""
        for feed in FEEDS:
            try:
                self.feed(feed).write.format("noop").mode("overwrite").save()
            except Exception as error:
                raise FeedLoadError(f"cannot load {feed.table}: {error}") from error

    def feeds(self) -> dict[str, DataFrame]:
        """Return all three raw feeds, keyed by name."""
        return {feed.name: self.feed(feed) for feed in FEEDS}

    def employees(self, *, ordered: bool = False) -> DataFrame:
        return self.feed(EMPLOYEES, ordered=ordered)

    def plans(self) -> DataFrame:
        return self.feed(PLANS)

    def claims(self) -> DataFrame:
        return self.feed(CLAIMS)

    def claim_delivery(self, table: str) -> DataFrame:
        """Read the named table of timestamped claims."""
        return self._parquet_or_csv(table, {**CLAIMS.types, **DELIVERY_TYPES})

    def claim_updates(self) -> DataFrame:
        """Read the next delivery of new and corrected claims."""
        return self.claim_delivery("claim_updates")

    def claim_reviews(self) -> DataFrame:
        """Read the claim reviews, each with the auditor's `verdict`."""
        return self._parquet("claim_reviews")

    def expected_headcounts(self) -> DataFrame:
        """Read the expected headcount per EIN. The EIN is stored in `company_name`."""
        return self._parquet_or_csv("expected_headcounts", {"expected": "bigint"})

    def carrier_aliases(self) -> DataFrame:
        """Read the mapping from each known `spelling` to its canonical `carrier` name."""
        return self._parquet_or_csv("carrier_aliases", {})

    def company_lookup(self) -> DataFrame:
        """Read the mapping from email `domain` to `company_ein`."""
        path = self._side_input("company_lookup", self._options.lookup_path)
        if path.endswith(".parquet"):
            return read_parquet(
                self._spark, [path], AUXILIARY_SCHEMAS["company_lookup"]
            )
        return read_json_lookup(self._spark, path).toDF("domain", "company_ein")

    def enrichment_template(self) -> DataFrame:
        """Read the single row whose `sample_response` is the fallback for uncached domains."""
        path = self._side_input("enrichment_template", self._options.template_path)
        if path.endswith(".parquet"):
            return read_parquet(
                self._spark, [path], AUXILIARY_SCHEMAS["enrichment_template"]
            )
        return read_json_document(
            self._spark, path, AUXILIARY_SCHEMAS["enrichment_template"]
        )

    def enrichment_cache(self) -> DataFrame:
        """Read the `response` per `domain` used to seed a new cache; empty if missing."""
        return self._parquet_or_empty("enrichment_cache")

    def load_marks(self) -> DataFrame:
        """Read the high-water marks used to initialize new state; empty if missing."""
        return self._parquet_or_empty("load_marks")

    def provider_replies(self) -> DataFrame:
        """Read the enrichment service's recorded `replies` for each `domain`, in call order."""
        return self._parquet("provider_replies")

    def landing_folder(self) -> str | None:
        """Return the upload landing folder, or None if it is missing or uploads are in Parquet."""
        return self._path("feed_files") if self._only_as("feed_files", "") else None

    def uploads(self, *feed_names: str) -> DataFrame:
        """Read unparsed files for the given feeds, from a table or from `feed_files/<feed>/`."""
        folder = self.landing_folder()
        uploads_df = (
            read_uploads(self._spark, folder) if folder else self._parquet("feed_files")
        )
        return uploads_df.filter(col("feed").isin(*feed_names))
