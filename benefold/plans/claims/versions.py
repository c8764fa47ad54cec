"""Upsert batches into the current claims table and roll them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from benefold.feeds import CLAIMS
from benefold.plans.claims.staging import VERSION_ORDER, get_current_claims
from benefold.sources.deliveries import Quarantine
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize
from benefold.sources.stored import KeyedTable

TIMESTAMPED_CLAIM_SCHEMA = f"{CLAIMS.schema}, updated_at timestamp_ntz"


class ClaimStore:
    """Store the latest version of each claim and quarantine rows without a claim ID."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        outputs = Outputs(spark, output_dir)
        self._claims = KeyedTable(
            spark, outputs.path("claims"), TIMESTAMPED_CLAIM_SCHEMA, ["claim_id"]
        )
        self.quarantine = Quarantine(
            spark, outputs.path("claims_without_id"), TIMESTAMPED_CLAIM_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._claims.read()

    def _admit(self, batch: DataFrame) -> DataFrame:
        """Quarantine rows without an ID and return the latest version of each remaining claim."""
        self.quarantine.add(batch.filter(col("claim_id").isNull()))
        return get_current_claims(batch)

    def create(self, history: DataFrame) -> "ClaimStore":
        """Initialize the table from `history` if it does not already exist."""
        if not self._claims.exists():
            self._claims.upsert(self._admit(history))
        return self

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert claims that are new or strictly newer and return their IDs with the `outcome`.

        Only those rows are written, and the write is atomic.
        """
        existing = self._claims.read_keys_of(batch)
        stored_timestamps = existing.select(
            "claim_id", col("updated_at").alias("stored_at")
        )
        is_new = col("stored_at").isNull()
        changes = materialize(
            self._admit(batch)
            .join(stored_timestamps, "claim_id", "left")
            .filter(is_new | (col("updated_at") > col("stored_at")))
            .withColumn("outcome", when(is_new, "inserted").otherwise("updated")),
            "claim-changes",
        )
        self._claims.upsert(changes, rebalance=False)
        return changes.select("claim_id", "outcome")

    def roll_back(self, history: DataFrame, cutoff: datetime) -> DataFrame:
        """Roll back `history` rows updated at or after `cutoff` and return the affected claims.

        Each claim is `restored` to its latest version before the cutoff, or `removed` if it has none.
        """
        is_rolled_back = col("updated_at") >= lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        is_restored = col("earlier").isNotNull()
        value_cols = [name for name in self.read().columns if name != "claim_id"]
        affected = materialize(
            history.filter(col("claim_id").isNotNull())
            .groupBy("claim_id")
            .agg(
                count_if(is_rolled_back).alias("n_undone"),
                F.max(when(~is_rolled_back, struct(*VERSION_ORDER))).alias("earlier"),
            )
            .filter(col("n_undone") > 0)
            .select(
                "claim_id",
                when(is_restored, "restored").otherwise("removed").alias("outcome"),
                "n_undone",
                *(f"earlier.{name}" for name in value_cols),
            ),
            "rollback",
        )
        self._claims.upsert(
            affected.filter(col("outcome") == "restored"), clear=affected
        )
        return affected


def merge_claim_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the next batch into the claims table and return each claim with its merge outcome."""
    inputs = Inputs(spark, data_dir)
    store = ClaimStore(spark, output_dir).create(inputs.claims())
    outcomes = store.merge(inputs.claim_updates())
    return store.read().join(outcomes, "claim_id", "left").fillna({"outcome": "kept"})


def rollback_claim_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 8, 6),
) -> DataFrame:
    """Roll back all claim updates at or after `cutoff` to recover from a bad batch."""
    history = Inputs(spark, data_dir).claims()
    return ClaimStore(spark, output_dir).create(history).roll_back(history, cutoff)
