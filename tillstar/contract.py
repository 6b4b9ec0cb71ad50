"""Data contract defining the schema and constraints of each source dataset.

This is the single source of truth for CSV type casting, staging schemas, validation, data quality checks and masking.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

#: Ingestion metadata columns added to every staged row.
LANDING_SCHEMA = "batch_id string, file_row_number bigint, ingested_at timestamp"
#: Ordering columns for deduplicating staged rows. The row that sorts highest is the latest.
LANDING_ORDER = ("ingested_at", "batch_id", "file_row_number")

_SQL_TYPES = {
    "integer": "bigint",
    "decimal": "decimal({precision},{scale})",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    #: Accepted values (case- and whitespace-sensitive). Empty means unrestricted.
    allowed: tuple[str, ...] = ()
    #: The referenced dataset, if this field is a foreign key.
    parent: str | None = None
    #: ``(field, value)``: makes this nullable field required when the given field equals the given value.
    required_if: tuple[str, str] | None = None
    #: PII category of the field, if any.
    pii_kind: str | None = None
    precision: int = 38
    scale: int = 0

    def __post_init__(self) -> None:
        if self.type not in _SQL_TYPES:
            raise ValueError(
                f"Field {self.name} has type {self.type!r}; expected one of {', '.join(_SQL_TYPES)}"
            )

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES[self.type].format(precision=self.precision, scale=self.scale)


@dataclass(frozen=True)
class Dataset:
    #: Name of the source file.
    name: str
    #: Base table name, without the layer prefix.
    entity: str
    key: str
    fields: tuple[Field, ...]
    #: Event-time field, for event datasets.
    time_field: str | None = None

    def __post_init__(self) -> None:
        if self.key not in self.columns:
            raise ValueError(f"Dataset {self.name} has no field for its key {self.key}")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def personal_fields(self) -> list[Field]:
        return [field for field in self.fields if field.pii_kind]

    @property
    def staging_schema(self) -> str:
        return ", ".join(
            [
                *(f"{field.name} {field.sql_type}" for field in self.fields),
                LANDING_SCHEMA,
            ]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def table(self, layer: str) -> str:
        """Return the dataset's table name in the ``staging``, ``bronze`` or ``silver`` layer."""
        return f"{layer}_{self.entity}"


@dataclass(frozen=True)
class Contract:
    id: str
    version: int
    #: Datasets in dependency order, with parents before their children.
    datasets: tuple[Dataset, ...]
    #: Freshness threshold: a dataset is stale if its latest published row was ingested longer ago than this.
    max_age: timedelta = timedelta(minutes=60)

    def __post_init__(self) -> None:
        declared = set()
        for dataset in self.datasets:
            for field in dataset.foreign_keys:
                if field.parent not in declared:
                    raise ValueError(
                        f"{dataset.name}.{field.name} needs {field.parent} to be declared before it"
                    )
            declared.add(dataset.name)

    def __iter__(self) -> Iterator[Dataset]:
        return iter(self.datasets)

    def __getitem__(self, name: str) -> Dataset:
        return {dataset.name: dataset for dataset in self.datasets}[name]


STORES = Dataset(
    name="stores",
    entity="stores",
    key="store_id",
    fields=(
        Field("store_id", "integer"),
        Field("store_name", "string", max_length=200),
        Field("region", "string", max_length=100),
        Field("format", "string", allowed=("High street", "Drive-thru", "Travel")),
        Field("opened_date", "date"),
    ),
)

CUSTOMERS = Dataset(
    name="loyalty_customers",
    entity="customers",
    key="customer_id",
    fields=(
        Field("customer_id", "integer", pii_kind="identifier"),
        Field("signup_date", "date"),
        Field("tier", "string", allowed=("Bronze", "Silver", "Gold")),
        Field("home_store_id", "integer", nullable=True, parent="stores"),
    ),
)

TRANSACTIONS = Dataset(
    name="transactions",
    entity="transactions",
    key="transaction_id",
    time_field="transaction_ts",
    fields=(
        Field("transaction_id", "integer"),
        Field("store_id", "integer", parent="stores"),
        Field("transaction_ts", "timestamp"),
        Field(
            "customer_id",
            "integer",
            nullable=True,
            parent="loyalty_customers",
            pii_kind="identifier",
        ),
        Field("basket_total", "decimal", precision=8, scale=2),
        Field("item_count", "integer"),
        Field("payment_type", "string", allowed=("Card", "App", "Cash")),
    ),
)

EVENTS = Dataset(
    name="loyalty_events",
    entity="loyalty_events",
    key="event_id",
    time_field="event_ts",
    fields=(
        Field("event_id", "integer"),
        Field(
            "customer_id", "integer", parent="loyalty_customers", pii_kind="identifier"
        ),
        Field("event_ts", "timestamp"),
        Field(
            "event_type", "string", allowed=("signup", "earn", "redeem", "tier_change")
        ),
        Field(
            "reward_id", "integer", nullable=True, required_if=("event_type", "redeem")
        ),
        Field("store_id", "integer", nullable=True, parent="stores"),
    ),
)

RETAIL = Contract(
    "retail_loyalty_contract", 7, (STORES, CUSTOMERS, TRANSACTIONS, EVENTS)
)
