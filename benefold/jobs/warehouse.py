"""Build the staging, company, fact and mart tables, and rebuild those downstream of a change."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from benefold.feeds import CLAIMS, PLANS
from benefold.operators.joins import stack
from benefold.plans.claims.costs import rolling_costs
from benefold.plans.companies.dimension import build_company_attributes
from benefold.plans.coverage.periods import lapses
from benefold.plans.employees.headcounts import monthly_roster
from benefold.plans.employees.staging import staged_employees
from benefold.plans.staging import staged
from benefold.sources.filesystem import escape_glob
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "model string, rebuilt boolean, n_rows bigint, n_companies bigint"


class Model(NamedTuple):
    """A table definition: its upstream models, passed to `build` in order, and its unique keys."""

    needs: tuple[str, ...]
    build: Callable[..., DataFrame]
    keys: tuple[tuple[str, ...], ...] = ()


class BuildFailed(RuntimeError):
    """Raised when models fail. They and their downstream models keep their previous versions."""

    def __init__(self, failures: dict[str, Exception], skipped: Sequence[str]):
        super().__init__(
            f"failed: {', '.join(failures)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failures, self.skipped = failures, skipped


def warehouse_models(
    inputs: Inputs, with_updates: bool, first_month: date, last_month: date
) -> dict[str, Model]:
    """Return the models in dependency order. Company keys derive from the EIN and are stable."""

    def read_claims() -> DataFrame:
        return (
            stack([inputs.claims(), inputs.claim_updates()])
            if with_updates
            else inputs.claims()
        )

    def build_companies(*feeds: DataFrame) -> DataFrame:
        lookups = (
            inputs.company_lookup(),
            inputs.enrichment_cache(),
            inputs.enrichment_template(),
        )
        return build_company_attributes(feeds, *lookups)

    return {
        "stg_employees": Model(
            (),
            lambda: staged_employees(inputs.employees(ordered=True)),
            (("row_pos",),),
        ),
        "stg_plans": Model((), lambda: staged(inputs.plans(), PLANS)),
        "stg_claims": Model((), lambda: staged(read_claims(), CLAIMS)),
        "int_company_enriched": Model(
            ("stg_employees", "stg_plans", "stg_claims"),
            build_companies,
            (("company_ein",), ("company_key",)),
        ),
        "fct_employee_roster": Model(
            ("stg_employees",),
            lambda employees: monthly_roster(employees, first_month, last_month),
            (("company_ein", "month_end"),),
        ),
        "fct_claims_rolling_90d": Model(
            ("stg_claims",),
            partial(rolling_costs, is_staged=True),
            (("company_ein", "service_date"),),
        ),
        "mart_plan_coverage_gaps": Model(
            ("stg_plans",), lapses, (("company_ein", "plan_type", "gap_start"),)
        ),
    }


def _check_unique_keys(model: Model, table: DataFrame) -> None:
    for key in model.keys:
        if duplicate := table.groupBy(*key).count().filter(col("count") > 1).first():
            raise ValueError(f"key is not unique: {duplicate.asDict()}")


class Warehouse:
    """A directory with one published table per model in `models`."""

    def __init__(
        self, spark: SparkSession, warehouse_dir: str | None, models: dict[str, Model]
    ):
        self._spark, self._models = spark, models
        self._outputs = Outputs(spark, warehouse_dir)

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(
            escape_glob(self._outputs.path(f"{name}.parquet"))
        )

    def _publish(self, name: str, model: Model) -> None:
        table = model.build(*map(self.read, model.needs))
        self._outputs.parquet(name, table, audit=partial(_check_unique_keys, model))

    def build(self, selected: Sequence[str] = ()) -> DataFrame:
        """Rebuild the `selected` models (default: all), any missing ones, and everything downstream.

        Returns each model's `rebuilt` flag and the row and company counts of its published table.
        """
        if unknown := set(selected) - self._models.keys():
            raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
        to_rebuild = set(selected or self._models)
        failures = {}
        skipped = []
        outcomes = []
        for name, model in self._models.items():
            if any(
                upstream in failures or upstream in skipped for upstream in model.needs
            ):
                logger.warning("%s: skipped", name)
                skipped.append(name)
                continue
            if to_rebuild.intersection(model.needs) or not self._outputs.has_table(
                name
            ):
                to_rebuild.add(name)
            try:
                if name in to_rebuild:
                    self._publish(name, model)
            except Exception as error:
                logger.error("%s: failed: %s", name, error)
                failures[name] = error
                continue
            counts = (
                self.read(name).agg(count("*"), count_distinct("company_ein")).first()
            )
            logger.info(
                "%s: %s, %d rows",
                name,
                "rebuilt" if name in to_rebuild else "kept",
                counts[0],
            )
            outcomes.append((name, name in to_rebuild, *counts))
        if failures:
            raise BuildFailed(failures, skipped) from next(iter(failures.values()))
        return literal_table(self._spark, outcomes, _OUTCOME_SCHEMA)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    models: Sequence[str] = (),
    with_updates: bool = False,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Rebuild and validate the selected tables (default: all) and their downstream tables."""
    definitions = warehouse_models(
        Inputs(spark, data_dir), with_updates, first_month, last_month
    )
    return Warehouse(spark, warehouse_dir, definitions).build(models)


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all warehouse tables, then ingest the claim updates and rebuild the affected tables."""
    common_args = spark, data_dir, Outputs(spark, warehouse_dir).folder
    runs = (
        refresh_warehouse(*common_args),
        refresh_warehouse(*common_args, models=["stg_claims"], with_updates=True),
    )
    return stack(
        run_df.select(lit(run_no).cast("bigint").alias("run_no"), "*")
        for run_no, run_df in enumerate(runs, start=1)
    )
