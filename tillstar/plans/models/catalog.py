"""Registry of the platform's models and their dependencies."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.contract import CUSTOMERS, EVENTS, RETAIL, STORES, TRANSACTIONS, Dataset
from tillstar.functions.times import timestamp_literal
from tillstar.operators.layout import DEFAULT_LAYOUT, Layout, by_month
from tillstar.operators.validation import get_valid_rows
from tillstar.plans.ingest.staged import Staging
from tillstar.plans.models import (
    bronze,
    customer_history,
    dimensions,
    facts,
    marts,
    silver,
)
from tillstar.session import map_concurrently
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake, Table

#: The build log table. Each build commits one row to it together with its models.
FINISHED_BUILDS = "finished_builds"

#: The schemas that models are published to. Each is a directory in the lake.
_BRONZE = "01_BRONZE"
_SILVER = "00_SILVER"
_SNAPSHOTS = "01_SNAPSHOTS"
_GOLD = "02_GOLD"
_MARKETING = "03_MART_MARKETING"
_OPERATIONS = "04_MART_OPERATIONS"


@dataclass(frozen=True)
class Model:
    schema_name: str
    define: Callable[["Models", Settings], DataFrame]
    #: ``table`` is rebuilt, ``incremental`` and ``snapshot`` are merged into, and ``view`` is derived from other models.
    #: Views are also persisted, so that they can be read without this library or a metastore.
    materialization: str = "table"
    key: tuple[str, ...] = ()
    layout: Layout = DEFAULT_LAYOUT
    #: The upstream model and row-level transform used to sync a large model incrementally instead of rewriting it.
    follows: tuple[str, Callable[[DataFrame, Settings], DataFrame]] | None = None
    #: The dataset whose staged rows are used to estimate the size and month count of a model partitioned by month.
    sized_like: Dataset | None = None


def _bronze_model(dataset: Dataset, materialization: str = "table") -> Model:
    return Model(
        _BRONZE,
        lambda m, _: bronze.validate_and_deduplicate(
            m[dataset.table("staging")], dataset, m.parent_keys(dataset)
        ),
        materialization,
        key=(dataset.key,),
        layout=by_month(dataset.time_field) if dataset.time_field else DEFAULT_LAYOUT,
        sized_like=dataset if dataset.time_field else None,
    )


def _silver_model(
    dataset: Dataset, transform: Callable[[DataFrame, Settings], DataFrame]
) -> Model:
    source = dataset.table("bronze")
    model = Model(_SILVER, lambda m, s: transform(m[source], s), "view")
    if not dataset.time_field:
        return model
    layout = replace(by_month(dataset.time_field, regroup=False), stamp="loaded_at")
    return replace(
        model, key=(dataset.key,), layout=layout, follows=(source, transform)
    )


def _resolve_dimension_keys(models: "Models", dataset: Dataset) -> DataFrame:
    silver_df = models[dataset.table("silver")]
    staged_df = models[dataset.table("staging")]
    is_materialized = models.is_stored(dataset.table("bronze"))
    return facts.with_dimension_keys(
        silver_df,
        dataset,
        models["dim_store"],
        models["dim_customer_scd"],
        staged_df,
        is_materialized,
    )


MODELS: dict[str, Model] = {
    "bronze_stores": _bronze_model(STORES),
    "bronze_customers": _bronze_model(CUSTOMERS),
    "bronze_transactions": _bronze_model(TRANSACTIONS, "incremental"),
    "bronze_loyalty_events": _bronze_model(EVENTS),
    "silver_stores": _silver_model(
        STORES, lambda df, s: silver.build_stores(df, s.now)
    ),
    "silver_customers": _silver_model(
        CUSTOMERS, lambda df, s: silver.build_customers(df, s.now)
    ),
    "silver_transactions": _silver_model(
        TRANSACTIONS, lambda df, s: silver.build_transactions(df, s.time_zone, s.now)
    ),
    "silver_loyalty_events": _silver_model(
        EVENTS, lambda df, s: silver.loyalty_events(df, s.time_zone, s.now)
    ),
    "customer_snapshot": Model(
        _SNAPSHOTS, lambda m, _: m.history_changes(None), "snapshot"
    ),
    "dim_customer_scd": Model(
        _GOLD, lambda m, _: dimensions.build_dim_customer(m["customer_snapshot"])
    ),
    "dim_store": Model(_GOLD, lambda m, _: dimensions.store(m["silver_stores"])),
    "dim_reward": Model(_GOLD, lambda m, _: dimensions.build_dim_reward(m.spark)),
    "dim_date": Model(_GOLD, lambda m, s: dimensions.calendar(m.spark, *s.calendar)),
    "dim_time": Model(_GOLD, lambda m, _: dimensions.build_dim_time(m.spark)),
    "fact_sales_transaction": Model(
        _GOLD,
        lambda m, s: facts.build_sales_fact(
            _resolve_dimension_keys(m, TRANSACTIONS), s.calendar, s.time_zone
        ),
        layout=by_month("transaction_date_key"),
        sized_like=TRANSACTIONS,
    ),
    "fact_loyalty_event": Model(
        _GOLD,
        lambda m, s: facts.loyalty_events(
            _resolve_dimension_keys(m, EVENTS), s.calendar
        ),
        layout=by_month("event_date_key"),
        sized_like=EVENTS,
    ),
    "store_daily_performance": Model(
        _OPERATIONS,
        lambda m, _: marts.store_daily_performance(
            m["fact_sales_transaction"],
            m["fact_loyalty_event"],
            m["dim_date"],
            m["dim_store"],
        ),
        "view",
    ),
    "customer_loyalty_activity": Model(
        _MARKETING,
        lambda m, s: marts.customer_loyalty_activity(
            m["dim_customer_scd"],
            m["silver_transactions"],
            m["silver_loyalty_events"],
            s.as_of,
        ),
        "view",
    ),
    "reward_redemption_daily": Model(
        _MARKETING,
        lambda m, s: marts.reward_redemption_daily(
            m["silver_loyalty_events"], m["dim_store"], s.calendar
        ),
        "view",
    ),
}

BRONZE = tuple(dataset.table("bronze") for dataset in RETAIL)
SILVER = tuple(dataset.table("silver") for dataset in RETAIL)

#: In dependency order. Models within a step are built concurrently. Silver is only a projection, so it blocks nothing.
BUILD_STEPS = (
    ("bronze_stores",),
    (
        "customer_snapshot",
        "bronze_customers",
        "silver_stores",
        "dim_store",
        "dim_reward",
        "dim_date",
        "dim_time",
    ),
    (
        "bronze_transactions",
        "bronze_loyalty_events",
        "silver_customers",
        "dim_customer_scd",
    ),
    (
        "fact_sales_transaction",
        "fact_loyalty_event",
        "silver_transactions",
        "silver_loyalty_events",
    ),
    ("store_daily_performance", "customer_loyalty_activity", "reward_redemption_daily"),
)


class Models:
    """Provides staging tables and models by name, e.g. ``models["bronze_stores"]``.

    A model is a lazy query plan over staging until it is materialized. After that, the model and its downstream
    models read the materialized data.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_staged: Callable[[str], DataFrame],
        settings: Settings = DEFAULTS,
        read_recent: Callable[[str, datetime], DataFrame] | None = None,
    ):
        """``read_recent`` reads a staging table cheaply by skipping rows ingested at or before a given time."""
        self.spark = spark
        self.settings = settings
        self._read_recent = read_recent or (lambda name, _: self[name])
        # List each staging table's files once, on first use, so that all models read a consistent snapshot.
        self._read_staged = cache(read_staged)
        self._stored: dict[str, Callable[[], DataFrame]] = {}
        self._plans: dict[str, DataFrame] = {}

    @classmethod
    def from_staging(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Models":
        """Create models over the staging tables in ``data_dir`` plus all data ingested into the lake."""
        staging = Staging(spark, data_dir, settings)
        return cls(spark, staging.read, settings, staging.read)

    @classmethod
    def for_reporting(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Models":
        """Return the models published in the lake, or derive them from staging if no build has finished."""
        models = cls.from_staging(spark, data_dir, settings)
        lake = Lake(spark, settings.lake_dir) if settings.lake_dir else None
        return (
            models.use_published(lake)
            if lake and lake.table(FINISHED_BUILDS).exists()
            else models
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._read_staged(name)
        if name in self._stored:
            return self._stored[name]()
        plans = self._plans
        if name not in plans:
            plans[name] = MODELS[name].define(self, self.settings)
        return plans[name]

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def layer(self, layer: str) -> dict[Dataset, DataFrame]:
        """Return the ``staging``, ``bronze`` or ``silver`` table of each dataset."""
        return {dataset: self[dataset.table(layer)] for dataset in RETAIL}

    def parent_keys(
        self, dataset: Dataset, layer: str = "bronze"
    ) -> dict[str, DataFrame]:
        """Return the keys of each parent dataset. Validating against bronze cascades rejections to child rows."""

        def get_keys(parent: Dataset) -> DataFrame:
            if layer == "bronze" and parent.table(layer) not in self._stored:
                return self.accepted_keys(parent).distinct()
            return self[parent.table(layer)].select(parent.key)

        return {
            field.parent: get_keys(RETAIL[field.parent])
            for field in dataset.foreign_keys
        }

    def accepted_keys(self, dataset: Dataset) -> DataFrame:
        """Return a bronze table's keys, possibly with duplicates. Any valid row suffices, so deduplication is skipped."""
        name = dataset.table("bronze")
        if name in self._stored:
            return self[name].select(dataset.key)
        return get_valid_rows(
            self[dataset.table("staging")], dataset, self.parent_keys(dataset)
        ).select(dataset.key)

    def landed_before(self, cutoff: datetime) -> "Models":
        """Return the models derived only from rows ingested before ``cutoff``."""
        is_before_cutoff = col("ingested_at") < timestamp_literal(cutoff)
        return Models(
            self.spark,
            lambda name: self[name].filter(is_before_cutoff),
            self.settings,
            lambda name, after: self._read_recent(name, after).filter(is_before_cutoff),
        )

    def use(self, name: str, materialized_df: DataFrame) -> DataFrame:
        self._stored[name] = lambda: materialized_df
        self._plans = {}
        return materialized_df

    def use_published(self, lake: Lake) -> "Models":
        """Read every model from the lake. Tables are opened lazily."""
        self._stored = {
            name: cache(get_model_table(lake, name).read) for name in MODELS
        }
        return self

    def publish(self, lake: Lake, name: str) -> DataFrame:
        """Overwrite a model's table with a full refresh."""
        table = get_model_table(lake, name, self.settings.now)
        if dataset := MODELS[name].sized_like:
            table = table.suited_to(
                self[dataset.table("staging")], by_month(dataset.time_field)
            )
        return self.use(name, table.replace(self[name]).read())

    def merge_transactions(
        self, lake: Lake, lookback: timedelta = timedelta(0)
    ) -> bronze.MergeResult:
        """Merge newly ingested transactions into the bronze table."""
        target = get_model_table(lake, "bronze_transactions")
        recent_df = self._read_recent(
            "staging_transactions", bronze.get_merge_cursor(target) - lookback
        )
        merge_result = bronze.merge_new_rows(
            target, recent_df, TRANSACTIONS, self.parent_keys(TRANSACTIONS), lookback
        )
        self.use("bronze_transactions", target.read())
        return merge_result

    def catch_up(
        self, lake: Lake, name: str, merge_result: bronze.MergeResult | None = None
    ) -> DataFrame:
        """Incrementally sync a model with its upstream table, without rewriting unchanged data.

        If the model was in sync before the upstream merge, the rows in ``merge_result`` are upserted. Otherwise the
        tables are compared month by month. In both cases, every row ends up with this run's timestamp.
        """
        (source, transform), settings = MODELS[name].follows, self.settings
        with lake.all_or_nothing() as txn:
            table = get_model_table(txn, name, settings.now)
            if (
                merge_result
                and table.note("source")
                == f"{merge_result.version_before} {settings.time_zone}"
            ):
                table.upsert(transform(merge_result.rows, settings))
            else:
                table.follow(
                    get_model_table(txn, source), lambda df: transform(df, settings)
                )
            table.set_note(
                "source",
                f"{merge_result.version} {settings.time_zone}" if merge_result else "",
            )
        return self.use(name, table.within(lake).read())

    def history_changes(self, history: DataFrame | None) -> DataFrame:
        staged_dfs = self["staging_stores"], self["staging_customers"]
        return customer_history.daily_changes(
            history, *staged_dfs, self.settings.snapshot_time
        )

    def update_history(self, lake: Lake) -> DataFrame:
        """Merge any missing daily snapshots into the stored customer history."""
        table = get_model_table(lake, "customer_snapshot")
        history = customer_history.update_stored_history(
            table, self.history_changes, self.settings.now
        )
        return self.use("customer_snapshot", history)

    def pinned_columns(self, name: str, *columns: str) -> DataFrame:
        """Return the selected columns of a model, materialized for reports that scan them twice."""
        df = self[name].select(*columns)
        return df if name in self._stored else materialize(df)

    def pin(self, *names: str) -> "Models":
        """Materialize the given models in dependency order, for jobs that reuse them or need consistent reads."""
        for step in BUILD_STEPS:
            pending = [
                name for name in step if name in names and name not in self._stored
            ]
            map_concurrently(
                self.spark,
                lambda name: self.use(name, materialize(self[name])),
                pending,
            )
        return self

    def pin_all(self) -> "Models":
        """Materialize all models without publishing them. Silver is skipped because it is cheap to derive."""
        return self.pin(*(name for name in MODELS if name not in SILVER))


def get_model_table(lake: Lake, name: str, written_at: datetime | None = None) -> Table:
    model = MODELS[name]
    return replace(
        lake.table(f"{model.schema_name}/{name}", model.key, model.layout),
        written_at=written_at,
    )
