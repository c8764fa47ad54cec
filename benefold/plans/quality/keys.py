"""Join key checks for employer IDs (EINs): orphan keys, hot keys and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    format_string,
    inline,
    least,
    lit,
    raise_error,
)

from benefold.functions.eins import reformat_ein
from benefold.functions.money import safe_divide
from benefold.operators.joins import stack, stack_named
from benefold.sources.inputs import Inputs

# Midpoint between the share of a feed that must be reported (1%) and one that must not (0.5%).
HOT_KEY_MIN_SHARE = 0.0075
# This many counters keep the frequent-items sketch's error below 0.1% of the row count.
MAX_TRACKED_EINS = 5_000


def find_unknown_eins(
    feeds: Mapping[str, DataFrame], known_eins: DataFrame
) -> DataFrame:
    """Count rows per feed and unknown EIN, suggesting a known EIN if reformatting yields one."""
    known_eins = known_eins.select("company_ein").dropna().distinct()
    repair_lookup = known_eins.select(col("company_ein").alias("repaired_ein"))
    # Fall back to the unknown EIN itself, which cannot match, to avoid skew from null join keys.
    join_key = coalesce(reformat_ein(col("company_ein")), "company_ein")
    return (
        stack_named(feeds, "feed", ["company_ein"])
        .groupBy("feed", "company_ein")
        .agg(count("*").alias("n_rows"))
        .join(known_eins, "company_ein", "left_anti")
        .join(repair_lookup, join_key == col("repaired_ein"), "left")
        .select("feed", "company_ein", "n_rows", "repaired_ein")
    )


def matched_rows(wide: bool) -> Column:
    """Return `left_rows * right_rows` as a decimal if `wide`, else a bigint (fails on overflow)."""
    product = col("left_rows").cast("decimal(18,0)") * col("right_rows").cast(
        "decimal(18,0)"
    )
    if wide:
        return product.cast("decimal(38,0)")
    error_msg = format_string(
        "matches of %s exceed a bigint; ask for wide_counts", "company_ein"
    )
    return coalesce(product.try_cast("bigint"), raise_error(error_msg))


def compute_join_fanout(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame], wide: bool = False
) -> DataFrame:
    """Compute the output row count per EIN of joining `left_df` to each table in `right_dfs`.

    Multiplies the per-key counts of both sides without running the row-level join. The `pair`
    column holds the table's key in `right_dfs`.
    """
    has_ein = col("company_ein").isNotNull()
    left_counts = (
        left_df.filter(has_ein)
        .groupBy("company_ein")
        .agg(count("*").alias("left_rows"))
    )
    pair_counts = (
        stack_named(right_dfs, "pair", ["company_ein"])
        .filter(has_ein)
        .groupBy("pair", "company_ein")
        .agg(count("*").alias("right_rows"))
        .join(left_counts, "company_ein")
    )
    match_count = matched_rows(wide=True)
    # Small enough to broadcast: at most one row per table in `right_dfs`.
    totals = broadcast(
        pair_counts.groupBy("pair").agg(F.sum(match_count).alias("pair_total"))
    )
    return pair_counts.join(totals, "pair").select(
        "pair",
        "company_ein",
        "left_rows",
        "right_rows",
        matched_rows(wide).alias("matched_rows"),
        safe_divide(match_count, col("pair_total")).alias("share"),
        (least("left_rows", "right_rows") > 1).alias("many_to_many"),
    )


def find_hot_eins(df: DataFrame) -> DataFrame:
    """Find the EINs that account for about 1% or more of the rows, using a fixed-size sketch."""
    top_eins = call_function(
        "approx_top_k",
        col("company_ein"),
        lit(round(2 / HOT_KEY_MIN_SHARE)),
        lit(MAX_TRACKED_EINS),
    )
    return (
        df.filter(col("company_ein").isNotNull())
        .agg(top_eins.alias("heaviest"), count("*").alias("feed_rows"))
        .select(inline("heaviest").alias("company_ein", "approx_rows"), "feed_rows")
        .filter(col("approx_rows") >= col("feed_rows") * HOT_KEY_MIN_SHARE)
    )


def orphan_eins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the EINs missing from the reference data, with a suggested correction if available."""
    inputs = Inputs(spark, data_dir)
    expected = inputs.expected_headcounts().withColumnRenamed(
        "company_name", "company_ein"
    )
    return find_unknown_eins(inputs.feeds(), stack([inputs.company_lookup(), expected]))


def join_fanout_profile(
    spark: SparkSession, data_dir: str, *, wide_counts: bool = False
) -> DataFrame:
    """Profile the fan-out of joining claims to other tables on EIN, without running the joins."""
    inputs = Inputs(spark, data_dir)
    right_dfs = {
        "claims_plans": inputs.plans(),
        "claims_employees": inputs.employees(),
        "claims_lookup": inputs.company_lookup(),
    }
    return compute_join_fanout(inputs.claims(), right_dfs, wide_counts)


def approx_hot_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot EINs in each feed that could cause join skew, using approximate counts."""
    hot_eins = {
        name: find_hot_eins(df) for name, df in Inputs(spark, data_dir).feeds().items()
    }
    return stack_named(hot_eins, "feed", ["company_ein", "approx_rows", "feed_rows"])
