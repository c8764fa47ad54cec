"""Load uploads into typed tables and quarantine invalid records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode, struct, when

from benefold.feeds import CLAIMS, EMPLOYEES, PLANS, Feed
from benefold.functions.dates import parse_day
from benefold.functions.documents import json_string_members
from benefold.functions.money import AMOUNT_TYPE
from benefold.functions.text import MISSING_TOKENS
from benefold.plans.uploads.records import (
    field,
    parse_file_records,
    has_column,
    parse_id,
    filter_ragged_records,
)
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize


def _text_and_date_columns(
    feed: Feed, missing_tokens: tuple[str, ...] = ("",)
) -> list[Column]:
    columns = []
    for name in (
        name for name, data_type in feed.types.items() if data_type == "string"
    ):
        text = field(name, missing_tokens)
        columns.append(
            (parse_day(text) if name in feed.date_columns else text).alias(name)
        )
    return columns


def parse_employee_records(records: DataFrame) -> DataFrame:
    """Parse non-ragged employee records into typed columns.

    `row_id` is the `person_id`, or the record number if the file has no such column.
    """
    row_id = when(has_column("person_id"), parse_id(field("person_id"))).otherwise(
        col("record_no")
    )
    return records.filter(~col("is_ragged")).select(
        "file_id",
        "record_no",
        row_id.alias("row_id"),
        *_text_and_date_columns(EMPLOYEES, MISSING_TOKENS),
    )


def parse_plan_records(records: DataFrame) -> DataFrame:
    """Parse non-ragged plan records into typed columns."""
    return records.filter(~col("is_ragged")).select(
        "file_id", "record_no", *_text_and_date_columns(PLANS)
    )


def _parse_amount(text: Column) -> Column:
    return when(
        text.rlike(r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"), text.try_cast(AMOUNT_TYPE)
    )


def parse_claim_records(records: DataFrame) -> DataFrame:
    """Parse each record into a typed claim, or set `problem` to its first validation error.

    Empty fields are valid.
    """
    raw_columns = {name: col(f"{name}_text") for name in CLAIMS.columns}
    parsed_columns = raw_columns | {
        "claim_id": parse_id(raw_columns["claim_id"]),
        "service_date": parse_day(raw_columns["service_date"]),
        "amount": _parse_amount(raw_columns["amount"]),
    }

    def is_malformed(name: str) -> Column:
        return raw_columns[name].isNotNull() & col(name).isNull()

    error_code = (
        when(~reduce(and_, map(has_column, CLAIMS.columns)), "missing_column")
        .when(col("is_ragged"), "field_count")
        .when(is_malformed("claim_id"), "bad_id")
        .when(is_malformed("service_date"), "bad_date")
        .when(is_malformed("amount"), "bad_amount")
    )
    is_valid = col("problem").isNull()
    return (
        records.withColumns({f"{name}_text": field(name) for name in CLAIMS.columns})
        .withColumns(parsed_columns)
        .withColumn("problem", error_code)
        .select(
            "file_id",
            "record_no",
            *(when(is_valid, col(name)).alias(name) for name in CLAIMS.columns),
            "problem",
            when(~is_valid, col("fields")).alias("fields"),
        )
    )


def upsert_lookup(lookup: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert uploaded JSON mappings into the lookup, keeping the latest entry for each domain."""
    members = posexplode(json_string_members(col("content"))).alias(
        "position", "member"
    )
    entry = struct("landed_at", "file_id", "position", "member.value")
    updates = (
        files.select("landed_at", "file_id", members)
        .groupBy(col("member.key").alias("domain"))
        .agg(F.max(entry).alias("latest"))
    )
    return lookup.join(updates, "domain", "full").select(
        "domain",
        coalesce("latest.value", "company_ein").alias("company_ein"),
        "latest.file_id",
    )


def load_employee_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish uploaded employees, matching columns by name and quarantining ragged records."""
    files = Inputs(spark, data_dir).uploads(EMPLOYEES.name)
    records = materialize(
        parse_file_records(files, EMPLOYEES.columns), "employee-records"
    )
    outputs = Outputs(spark, output_dir)
    outputs.parquet("quarantined_employee_records", filter_ragged_records(records))
    return outputs.parquet("uploaded_employees", parse_employee_records(records))


def load_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid uploaded claims and quarantine invalid ones with an error code."""
    records = parse_file_records(
        Inputs(spark, data_dir).uploads(CLAIMS.name), CLAIMS.columns
    )
    claims = materialize(parse_claim_records(records), "claim-records")
    is_valid = col("problem").isNull()
    outputs = Outputs(spark, output_dir)
    outputs.parquet(
        "quarantined_claim_records", claims.filter(~is_valid).drop(*CLAIMS.columns)
    )
    outputs.parquet(
        "uploaded_claims", claims.filter(is_valid).drop("problem", "fields")
    )
    return claims.drop("fields")


def load_lookup_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the domain lookup with uploaded entries upserted, and quarantine malformed files."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = inputs.uploads("lookup")
    malformed_files = files.filter(json_string_members(col("content")).isNull())
    outputs.parquet("quarantined_lookup_files", malformed_files)
    return outputs.parquet(
        "company_lookup", upsert_lookup(inputs.company_lookup(), files)
    )
