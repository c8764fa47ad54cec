"""Incremental claims load: validate a delivery, upsert it, refresh rolling costs and reconcile."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from benefold.functions.money import total
from benefold.operators.joins import stack
from benefold.operators.validation import ValidationResult
from benefold.plans.claims.costs import DAY_KEYS
from benefold.plans.claims.refresh import (
    ROLLING_SCHEMA,
    rebooked_days,
    store_changed_days,
)
from benefold.plans.claims.staging import VERSION_ORDER, claim_rules, get_current_claims
from benefold.plans.claims.versions import TIMESTAMPED_CLAIM_SCHEMA
from benefold.sources.deliveries import fingerprint
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import to_struct_type
from benefold.sources.scratch import materialize
from benefold.sources.stored import AppendTable, KeyedTable

logger = logging.getLogger(__name__)

_COUNTS = ("n_delivered", "n_rejected", "n_accepted", "n_applied", "n_replaced")
_COSTS = ("cost_added", "cost_removed", "closing_cost", "cost_90d")
_RECONCILIATION_SCHEMA = (
    "delivery bigint, company_ein string, n_rejected bigint, n_ignored bigint, n_applied bigint, "
    + "".join(f"{name} decimal(28,2), " for name in _COSTS)
    + "n_stored bigint, fingerprint string"
)
_REJECTED_SCHEMA = (
    f"delivery bigint, {TIMESTAMPED_CLAIM_SCHEMA}, "
    "errors array<struct<field: string, error_reason: string, action: string>>"
)


class ReconciliationError(RuntimeError):
    """Raised when an employer's row counts or costs do not reconcile. Nothing is published."""


def _build_reconciliation(
    delivery: DataFrame,
    validation: ValidationResult,
    applied_df: DataFrame,
    days: DataFrame,
    previous_df: DataFrame,
) -> DataFrame:
    """Aggregate counts and costs per employer. Closing balances use `days`, else `previous_df`."""

    def select_metrics(
        df: DataFrame, count_name: str, cost_name: str | None = None
    ) -> DataFrame:
        cost_cols = [col("amount").alias(cost_name)] if cost_name else []
        return df.select("company_ein", lit(1).alias(count_name), *cost_cols)

    def get_closing_balance(name: str) -> Column:
        return coalesce(F.max(name), F.max(f"last.{name}"), lit(0)).alias(name)

    date_with_claims = when(col("n_claims") > 0, col("service_date"))
    recomputed_df = days.groupBy("company_ein").agg(
        F.sum("n_claims").alias("n_stored"),
        total("day_cost").alias("closing_cost"),
        zeroifnull(max_by("cost_90d", date_with_claims)).alias("cost_90d"),
    )
    metric_dfs = [
        select_metrics(delivery, "n_delivered"),
        select_metrics(validation.rejected(), "n_rejected"),
        select_metrics(validation.accepted(), "n_accepted"),
        select_metrics(applied_df.select("new.*"), "n_applied", "cost_added"),
        select_metrics(
            applied_df.dropna(subset="old").select("old.*"),
            "n_replaced",
            "cost_removed",
        ),
        previous_df.select(
            "company_ein", struct("n_stored", "closing_cost", "cost_90d").alias("last")
        ),
        recomputed_df,
    ]
    return (
        stack(metric_dfs)
        .groupBy("company_ein")
        .agg(
            *(count(name).alias(name) for name in _COUNTS),
            *(total(name).alias(name) for name in ("cost_added", "cost_removed")),
            *map(get_closing_balance, ("n_stored", "closing_cost", "cost_90d")),
            zeroifnull(F.max("last.n_stored")).alias("n_opening"),
            total("last.closing_cost").alias("opening_cost"),
        )
        .withColumn("n_ignored", col("n_accepted") - col("n_applied"))
    )


def _check_reconciliation(recon_df: DataFrame) -> None:
    mismatch = recon_df.filter(
        "n_delivered != n_rejected + n_ignored + n_applied OR n_ignored < 0"
        " OR n_stored != n_opening + n_applied - n_replaced"
        " OR closing_cost != opening_cost + cost_added - cost_removed"
    ).first()
    if mismatch:
        raise ReconciliationError(f"the delivery does not balance: {mismatch.asDict()}")


class ClaimLedger:
    """Store for current claims, rolling costs, rejected rows and per-delivery reconciliations.

    Deliveries are numbered from 1. The reconciliation is written last and commits the delivery.
    All tables are read as of the latest commit, so an interrupted run is invisible to readers and
    can be retried.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        path = Outputs(spark, state_dir).path
        self._claims = KeyedTable(
            spark, path("valid_claims"), TIMESTAMPED_CLAIM_SCHEMA, ["claim_id"]
        )
        self._costs = KeyedTable(
            spark, path("valid_claim_costs"), ROLLING_SCHEMA, DAY_KEYS
        )
        self._rejected = AppendTable(spark, path("rejected_claims"), _REJECTED_SCHEMA)
        self._accounts = AppendTable(
            spark, path("claim_accounts"), _RECONCILIATION_SCHEMA
        )

    def _next_number(self) -> int:
        return max(self._accounts.next_number(), 1)

    def claims(self) -> DataFrame:
        return self._claims.read(before=self._next_number())

    def rolling_costs(self) -> DataFrame:
        return self._costs.read(before=self._next_number())

    def rejected(self) -> DataFrame:
        """Return the rows that failed a hard validation rule, with `delivery` and `errors`."""
        return self._rejected.read(before=self._next_number())

    def accounts(self) -> DataFrame:
        """Return the reconciled row counts and cost changes per delivery and employer."""
        return self._accounts.read().drop("n_stored", "fingerprint")

    def _applied(self, accepted_df: DataFrame, number: int) -> DataFrame:
        """Return inserts and strictly newer updates, with each claim's `new` and `old` versions."""
        version = struct(*VERSION_ORDER)
        stored_df = self._claims.read_keys_of(accepted_df, before=number)
        return (
            get_current_claims(accepted_df)
            .select("claim_id", version.alias("new"))
            .join(
                stored_df.select("claim_id", version.alias("old")), "claim_id", "left"
            )
            .filter(
                col("old").isNull() | (col("new.updated_at") > col("old.updated_at"))
            )
        )

    def apply(self, delivery: DataFrame) -> bool:
        """Apply a delivery and return True, or False if an identical one was already applied."""
        delivery = delivery.select(to_struct_type(TIMESTAMPED_CLAIM_SCHEMA).names)
        delivery_fingerprint = lit(fingerprint(delivery))
        if (
            not self._accounts.read()
            .filter(col("fingerprint") == delivery_fingerprint)
            .isEmpty()
        ):
            logger.info("claims: this delivery has been applied before")
            return False

        number = self._next_number()
        validation = ValidationResult(delivery, claim_rules())
        applied_df = materialize(
            self._applied(validation.accepted(), number), "applied-claims"
        )
        days = materialize(
            rebooked_days(self._costs, applied_df, before=number), "rebooked-days"
        )
        previous_df = self._accounts.read(number - 1).filter(col("n_stored") > 0)
        recon_df = materialize(
            _build_reconciliation(delivery, validation, applied_df, days, previous_df),
            "account",
        )
        _check_reconciliation(recon_df)

        audit_cols = {"delivery": lit(number), "fingerprint": delivery_fingerprint}
        self._rejected.append(validation.rejected().withColumns(audit_cols), number)
        self._claims.upsert(
            applied_df.select("claim_id", "new.*"), number, rebalance=False
        )
        store_changed_days(self._costs, days, number)
        self._accounts.append(recon_df.withColumns(audit_cols), number)
        logger.info("claims: applied delivery %d", number)
        return True


def run_incremental_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert incoming claims, refresh the rolling costs, and reconcile row counts and amounts.

    `delivery` names a single table in the input directory to load. By default, `claims_raw` is
    loaded, followed by `claim_updates`. Reapplying a delivery is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    ledger = ClaimLedger(spark, state_dir or outputs.path("state"))
    for table in [delivery] if delivery else ["claims_raw", "claim_updates"]:
        ledger.apply(inputs.claim_delivery(table))
    return outputs.parquet("claim_accounts", ledger.accounts())
