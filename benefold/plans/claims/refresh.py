"""Backfills and incremental refreshes of cost tables for late-arriving and corrected claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from benefold.functions.dates import month_start
from benefold.functions.money import TOTAL_TYPE, as_total, total
from benefold.operators.rolling import daily_window, aggregate_daily, trailing_sum
from benefold.plans.claims.costs import DAY_KEYS, WINDOW_DAYS, daily_costs
from benefold.plans.claims.layout import cluster_by_month
from benefold.plans.claims.staging import (
    VERSION_ORDER,
    get_current_claims,
    get_dated_claims,
)
from benefold.plans.claims.versions import TIMESTAMPED_CLAIM_SCHEMA
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize
from benefold.sources.stored import KeyedTable

_DAILY_TABLE = "daily_costs"
ROLLING_SCHEMA = (
    "company_ein string, service_date date, n_claims bigint, "
    "day_cost decimal(28,2), cost_90d decimal(28,2)"
)


def _aggregate_daily_totals(claims: DataFrame) -> DataFrame:
    daily = daily_costs(get_dated_claims(claims))
    return daily.select(
        *DAY_KEYS, "n_claims", as_total(col("day_cost")).alias("day_cost")
    )


def _rolling_cost() -> Column:
    return as_total(
        trailing_sum(
            "day_cost", daily_window(["company_ein"], "service_date"), WINDOW_DAYS
        )
    )


def compute_current_daily_costs(claims: DataFrame) -> DataFrame:
    """Return the claim count and cost per employer and day, using each claim's latest version."""
    return _aggregate_daily_totals(get_current_claims(claims))


def _month_starts(start: date, end: date) -> list[date]:
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def store_daily_costs(claims: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish the full daily cost table, partitioned by service month."""
    daily = cluster_by_month(compute_current_daily_costs(claims))
    return outputs.parquet(_DAILY_TABLE, daily, partition_by=["service_month"])


def rebuild_months(
    claims: DataFrame, outputs: Outputs, start: date, end: date
) -> DataFrame:
    """Overwrite the month partitions from `start` to `end` inclusive, and return the full table.

    Latest versions are selected before filtering, since a correction may move a claim out of range.
    """
    months = _month_starts(start, end)
    daily = compute_current_daily_costs(claims).filter(
        month_start(col("service_date")).isin(months)
    )
    return outputs.replace_partitions(
        _DAILY_TABLE, cluster_by_month(daily), "service_month", months
    )


def rebooked_days(costs: KeyedTable, replacements: DataFrame, before: int) -> DataFrame:
    """Recompute all daily rows for employers in the `new` or `old` versions of `replacements`.

    New versions are added and old versions are retracted. A day with no remaining claims gets a
    null `cost_90d`; `old_cost` holds the previous value.
    """
    additions = replacements.select("new.*", lit(1).alias("sign"))
    retractions = replacements.dropna(subset="old").select(
        "old.*", lit(-1).alias("sign")
    )
    changes = additions.union(retractions)
    deltas = get_dated_claims(changes).select(
        *DAY_KEYS,
        col("sign").alias("n_claims"),
        (col("amount") * col("sign")).alias("day_cost"),
        lit(None).cast(TOTAL_TYPE).alias("old_cost"),
        lit(1).alias("n_bookings"),
    )
    stored = costs.read_keys_of(deltas.select("company_ein"), before)
    baseline = stored.withColumnRenamed("cost_90d", "old_cost").withColumn(
        "n_bookings", lit(0)
    )
    agg_fns = {
        "n_claims": F.sum,
        "day_cost": total,
        "old_cost": F.max,
        "n_bookings": F.sum,
    }
    metrics = {name: (agg_fn, col(name)) for name, agg_fn in agg_fns.items()}
    daily = aggregate_daily(
        deltas, ["company_ein"], "service_date", metrics, changes, [baseline]
    )
    return daily.withColumn("cost_90d", when(col("n_claims") > 0, _rolling_cost()))


def _has_changed() -> Column:
    return (col("n_bookings") > 0) | (col("cost_90d") != col("old_cost"))


def store_changed_days(costs: KeyedTable, daily: DataFrame, batch_id: int) -> None:
    """Upsert changed rows from `rebooked_days` as batch `batch_id`; delete days with no claims."""
    changed_days = daily.filter(_has_changed())
    has_claims = col("n_claims") > 0
    empty_days = changed_days.filter(~has_claims)
    costs.upsert(
        changed_days.filter(has_claims), batch_id, clear=empty_days, rebalance=False
    )


class RollingCostStore:
    """Rolling 90-day costs, maintained incrementally from batches of claims.

    Each new claim version is added to its service date, and the superseded version is retracted
    from its own. Only affected employers are recomputed, and only changed rows are written.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        outputs = Outputs(spark, output_dir)
        self._costs = KeyedTable(
            spark, outputs.path("rolling_costs"), ROLLING_SCHEMA, DAY_KEYS
        )
        self._booked = KeyedTable(
            spark, outputs.path("booked_claims"), TIMESTAMPED_CLAIM_SCHEMA, ["claim_id"]
        )

    def read(self) -> DataFrame:
        return self._costs.read()

    def create(self, history: DataFrame) -> "RollingCostStore":
        """Build the table from `history` if it does not already exist."""
        if not self._costs.exists():
            claims = self._booked.upsert(get_current_claims(history), 0)
            self._costs.upsert(
                _aggregate_daily_totals(claims).withColumn("cost_90d", _rolling_cost())
            )
        return self

    def _replacements(self, batch_df: DataFrame) -> DataFrame:
        version = struct(*VERSION_ORDER)
        stored_claims = self._booked.read_keys_of(
            batch_df, before=self._costs.next_number()
        )
        return (
            get_current_claims(batch_df)
            .select("claim_id", version.alias("new"))
            .join(
                stored_claims.select("claim_id", version.alias("old")),
                "claim_id",
                "left",
            )
            .filter(col("old").isNull() | (col("new") > col("old")))
        )

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Apply a batch and return the days whose rolling cost was inserted, updated or deleted.

        The costs are written last, and that write commits the batch. If a run fails before then,
        the next run supersedes its partial output.
        """
        batch_id = self._costs.next_number()
        replacements = materialize(self._replacements(batch_df), "replacements")
        recomputed_days = rebooked_days(self._costs, replacements, before=batch_id)
        changed_days = materialize(
            recomputed_days.filter(_has_changed()), "changed-days"
        )
        self._booked.upsert(
            replacements.select("claim_id", "new.*"), batch_id, rebalance=False
        )
        store_changed_days(self._costs, changed_days, batch_id)
        return changed_days.filter(~col("cost_90d").eqNullSafe(col("old_cost"))).select(
            *DAY_KEYS, "old_cost", col("cost_90d").alias("new_cost")
        )


def backfill_claim_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_month: date = date(2024, 7, 1),
    last_month: date = date(2024, 9, 1),
) -> DataFrame:
    """Backfill only the given months of the daily cost table with corrected claims."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    claims = inputs.claims()
    if not outputs.has_table(_DAILY_TABLE):
        store_daily_costs(claims, outputs)
    corrected = claims.unionByName(inputs.claim_updates())
    return rebuild_months(corrected, outputs, first_month, last_month).drop(
        "service_month"
    )


def refresh_rolling_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the next batch to the stored rolling costs and return the days that changed."""
    inputs = Inputs(spark, data_dir)
    return (
        RollingCostStore(spark, output_dir)
        .create(inputs.claims())
        .apply(inputs.claim_updates())
    )
