"""Standardize carrier names and count employer transitions between carriers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    sequence,
    struct,
    transform,
)

from benefold.feeds import PLANS
from benefold.functions.text import squeeze
from benefold.operators.intervals import filter_valid_intervals
from benefold.operators.neighbours import find_adjacent_pairs
from benefold.operators.skew import lookup_join
from benefold.plans.coverage.periods import MIN_LAPSE_DAYS
from benefold.plans.coverage.terms import COVERAGE_KEYS
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs

MAX_EDIT_DISTANCE = 2


def _normalized_carrier_name() -> Column:
    """Lowercase the carrier name and collapse whitespace, returning null if the result is empty."""
    return nullif(lower(squeeze(col("carrier_name"))), lit(""))


def with_standard_carrier(plans: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `carrier`: the standard name if `listed` in `aliases`, otherwise the normalized name."""
    normalized = plans.withColumn("spelling", _normalized_carrier_name())
    return lookup_join(normalized, aliases, ["spelling"], has_copies=True).select(
        *plans.columns,
        coalesce("carrier", "spelling").alias("carrier"),
        col("carrier").isNotNull().alias("listed"),
    )


def _explode_deletion_variants(names: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into one row per `variant` formed by deleting up to two characters."""

    def generate_deletions(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))

    variants = array(name_col)
    for _ in range(MAX_EDIT_DISTANCE):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return names.withColumn("variant", explode(variants))


def suggest_aliases(plans: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each unmatched spelling with its row count and closest alias within two edits, if any.

    Strings within two edits share a deletion variant, so an equi-join finds every such pair.
    """
    unmatched = (
        plans.groupBy(_normalized_carrier_name().alias("spelling"))
        .agg(count("*").alias("n_rows"))
        .dropna()
        .join(aliases, "spelling", "left_anti")
    )
    max_alias_length = aliases.agg(F.max(length("spelling"))).scalar()
    candidates = unmatched.filter(
        length("spelling") <= max_alias_length + MAX_EDIT_DISTANCE
    )
    known_aliases = aliases.select(col("spelling").alias("listed_spelling"), "carrier")
    edit_distance = (
        levenshtein("spelling", "listed_spelling").cast("bigint").alias("edits")
    )
    best_matches = (
        _explode_deletion_variants(candidates, "spelling")
        .join(_explode_deletion_variants(known_aliases, "listed_spelling"), "variant")
        .filter(edit_distance <= MAX_EDIT_DISTANCE)
        .groupBy("spelling")
        .agg(
            F.min(struct(edit_distance, "listed_spelling", "carrier")).alias("nearest")
        )
    )
    return unmatched.join(best_matches, "spelling", "left").select(
        "spelling", "n_rows", "nearest.*"
    )


def count_carrier_transitions(plans: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count transitions between consecutive plan terms by previous and next carrier."""
    terms = with_standard_carrier(
        filter_valid_intervals(cast_feed(plans, PLANS)), aliases
    )
    transitions = find_adjacent_pairs(
        terms.dropna(subset=[*COVERAGE_KEYS, "carrier"]), COVERAGE_KEYS, "carrier"
    )
    return transitions.groupBy(
        col("previous_label").alias("previous_carrier"),
        col("next_label").alias("next_carrier"),
    ).agg(
        count("*").alias("n_handovers"),
        count_distinct("company_ein").alias("n_companies"),
        count_if(col("days_between") >= MIN_LAPSE_DAYS).alias("n_lapses"),
    )


def normalize_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each plan's carrier name so that spelling variants aggregate together."""
    inputs = Inputs(spark, data_dir)
    plans = inputs.plans().select(
        *COVERAGE_KEYS, "start_date", "end_date", "carrier_name"
    )
    return with_standard_carrier(plans, inputs.carrier_aliases())


def carrier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between carriers and how many involved a coverage lapse."""
    inputs = Inputs(spark, data_dir)
    return count_carrier_transitions(inputs.plans(), inputs.carrier_aliases())


def carrier_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List carrier spellings missing from the alias table, with suggested matches."""
    inputs = Inputs(spark, data_dir)
    return suggest_aliases(inputs.plans(), inputs.carrier_aliases())
