"""Data quality assertions run against the models after every build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstar.contract import RETAIL, Dataset
from tillstar.functions.keys import is_real_member
from tillstar.functions.times import timestamp_literal
from tillstar.operators import checks
from tillstar.operators.checks import (
    Check,
    TableCheck,
    control_totals,
    not_null,
    reconcile,
    unique,
    unique_id,
)
from tillstar.plans.models.catalog import Models
from tillstar.plans.quality import ledger, suites
from tillstar.plans.quality.suites import Declared
from tillstar.session import map_concurrently
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.tables import Lake

_SILVER_NAMES = {"format": "store_format"}
_OUTCOME_SCHEMA = (
    f"model_name string, kind string, column_name string, {suites.OUTCOME_SCHEMA}"
)


def reconciliations(models: Models) -> dict[str, DataFrame]:
    """Reconcile control totals at each step from silver to the store mart. Each side is computed from its own model."""
    sales = models["fact_sales_transaction"]
    amount_column = "net_sales_amount"
    return {
        "reconcile_sales": reconcile(
            control_totals(models["silver_transactions"], amount_column),
            control_totals(sales, amount_column),
        ),
        "reconcile_loyalty_events": reconcile(
            control_totals(models["silver_loyalty_events"]),
            control_totals(models["fact_loyalty_event"]),
        ),
        "reconcile_store_mart": reconcile(
            control_totals(sales.filter(is_real_member("store_key")), amount_column),
            control_totals(
                models["store_daily_performance"],
                "net_sales",
                count="total_transactions",
            ),
        ),
    }


def declared_assertions(models: Models) -> dict[str, list[Check]]:
    """Return the assertions for each model. Bronze and silver assertions are derived from the data contract."""
    reconciliation_checks = {
        name: _reconciliation_check(df) for name, df in reconciliations(models).items()
    }
    is_customer = is_real_member("customer_key")
    return {
        **{
            dataset.table("bronze"): _contract_checks(models, dataset, "bronze")
            for dataset in RETAIL
        },
        **{
            dataset.table("silver"): _contract_checks(models, dataset, "silver")
            for dataset in RETAIL
        },
        "dim_customer_scd": [
            *_primary_key_checks("customer_key"),
            not_null("customer_id", where=is_customer),
            not_null("valid_from"),
            not_null("valid_to"),
            checks.with_row_filter(
                checks.no_overlap(["customer_id"], "valid_from", "valid_to"),
                is_customer,
            ),
            checks.with_row_filter(
                checks.one_current(["customer_id"], col("is_current")), is_customer
            ),
        ],
        "dim_store": [*_primary_key_checks("store_key"), unique("store_id")],
        "dim_reward": _primary_key_checks("reward_key"),
        "dim_date": [
            *_primary_key_checks("date_key"),
            *_primary_key_checks("full_date"),
        ],
        "dim_time": [
            *_primary_key_checks("time_key"),
            *_primary_key_checks("minute_of_day"),
        ],
        "fact_sales_transaction": [
            not_null("transaction_id"),
            unique_id("transaction_id"),
            *map(not_null, ("transaction_date_key", "store_key", "customer_key")),
            reconciliation_checks["reconcile_sales"],
        ],
        "fact_loyalty_event": [
            not_null("event_id"),
            unique_id("event_id"),
            *map(not_null, ("event_date_key", "customer_key", "reward_key")),
            reconciliation_checks["reconcile_loyalty_events"],
        ],
        "store_daily_performance": [
            checks.unique_combination("performance_date", "store_id"),
            reconciliation_checks["reconcile_store_mart"],
        ],
        "customer_loyalty_activity": _primary_key_checks("customer_key"),
        "reward_redemption_daily": [
            checks.unique_combination("redemption_date", "store_id", "reward_id")
        ],
    }


def run_assertions(models: Models, lake: Lake, invocation_id: str) -> DataFrame:
    """Evaluate every assertion, append the outcomes to the check ledger, log failures and return all outcomes.

    A model's assertions run as a single query and share its ``execution_time``. Failures neither abort the run nor
    drop rows. An assertion that cannot run gets the status ``error``.
    """
    checks_by_model = declared_assertions(models)

    def evaluate_model(model: str) -> list[tuple]:
        checks_by_name = {
            ".".join(filter(None, (model, check.kind, check.column))): check
            for check in checks_by_model[model]
        }
        results = suites.evaluate(
            {name: Declared(model, check) for name, check in checks_by_name.items()},
            models.__getitem__,
        )
        return [
            (
                model,
                checks_by_name[result.test_name].kind,
                checks_by_name[result.test_name].column,
                *result,
            )
            for result in results
        ]

    rows = [
        row
        for results in map_concurrently(models.spark, evaluate_model, checks_by_model)
        for row in results
    ]
    run_metadata = {
        "invocation_id": lit(invocation_id),
        "run_started_at": timestamp_literal(models.settings.now),
    }
    outcomes = create_literal_df(models.spark, rows, _OUTCOME_SCHEMA).withColumns(
        run_metadata
    )
    ledger.record(lake, ledger.BUILD_SUITE, outcomes)
    return outcomes


def _primary_key_checks(column: str) -> list[Check]:
    return [not_null(column), unique(column)]


def _reconciliation_check(comparison: DataFrame) -> Check:
    return TableCheck(
        "reconcile",
        None,
        "pair(s) of totals that differ",
        lambda *_: comparison.filter(~col("passed")),
    )


def _contract_checks(models: Models, dataset: Dataset, layer: str) -> list[Check]:
    dataset_checks = [
        not_null(dataset.key),
        unique_id(dataset.key) if dataset.time_field else unique(dataset.key),
    ]
    for field in dataset.fields:
        column = (
            _SILVER_NAMES.get(field.name, field.name)
            if layer == "silver"
            else field.name
        )
        if field.allowed:
            dataset_checks.append(checks.accepted_values(column, field.allowed))
        if field.parent:
            dataset_checks.append(
                checks.relationships(
                    column, models.parent_keys(dataset, layer)[field.parent]
                )
            )
        if field.parent and not field.nullable and layer == "silver":
            dataset_checks.append(not_null(column))
        if field.required_if and layer == "bronze":
            dataset_checks.append(checks.required_if(column, *field.required_if))
    return dataset_checks
