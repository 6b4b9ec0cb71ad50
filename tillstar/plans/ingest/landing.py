"""Atomic loading of deliveries into the append-only staging tables.

Rows are committed together with their manifests, so an interrupted load exposes no partial data and is safe to
retry.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from enum import Enum
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    lit,
    map_from_arrays,
    min_by,
    regexp_replace,
    struct,
    when,
)

from tillstar.contract import RETAIL, Contract, Dataset
from tillstar.functions.numbers import sum_or_zero
from tillstar.functions.times import timestamp_literal
from tillstar.operators.joins import drill_across
from tillstar.operators.layout import by_string_value
from tillstar.session import map_concurrently
from tillstar.sources.extracts import DELIVERY_KEY, RecordParser
from tillstar.sources.scratch import materialize, scratch_folder, scratch_scope
from tillstar.sources.tables import Lake, Table

log = logging.getLogger(__name__)

LANDED = "LANDED"
FAILED = "FAILED"
ALREADY_LANDED = "ALREADY_LANDED_TODAY"

MANIFEST_SCHEMA = """
    batch_id string, contract_id string, contract_version bigint, source_system string, captured_at timestamp,
    datasets map<string,struct<row_count:bigint>>"""

_BATCH_LAYOUT = by_string_value("batch", "batch_id", then="file_row_number")
_MAX_LOGGED_FAILURES = 20


class DeduplicationScope(Enum):
    """The key used to deduplicate deliveries."""

    #: Each delivery is loaded at most once, but a redelivery of the same batch is loaded again.
    PER_DELIVERY = ("batch_id", "received_at")
    #: Only the first valid delivery of a batch is loaded.
    PER_BATCH = ("batch_id",)


class StagingArea:
    """A lake's staging tables, with their manifests and delivery reports.

    Each staging table is partitioned by batch, e.g. ``batch=feed_20261022``.
    """

    def __init__(self, lake: Lake, time_zone: str, contract: Contract = RETAIL):
        self.lake = lake
        self.contract = contract
        self.parser = RecordParser(contract, time_zone)
        self.manifests = lake.table("landing_manifests", schema=MANIFEST_SCHEMA)
        self.reports = lake.table("landing_reports")

    def table(self, dataset: Dataset) -> Table:
        return self.lake.table(
            dataset.table("staging"),
            layout=_BATCH_LAYOUT,
            schema=dataset.staging_schema,
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the staging tables, keyed by name."""
        return {
            dataset.table("staging"): self.table(dataset).read()
            for dataset in self.contract
        }

    def read_batches(self, dataset: Dataset, batches: DataFrame) -> DataFrame:
        """Read a dataset's rows whose ``batch_id`` is in ``batches``. Other partitions are pruned before listing."""
        df = self.table(dataset).read(_BATCH_LAYOUT.partitions_of(batches))
        return df.join(batches, "batch_id", "left_semi").select(*df.columns)

    def landed_after(self, dataset: Dataset, cutoff: datetime) -> DataFrame:
        """Read a dataset's rows ingested after ``cutoff``, using the manifests to skip older batches."""
        batches = self.manifests.read().filter(
            col("captured_at") > timestamp_literal(cutoff)
        )
        return self.read_batches(dataset, batches).filter(
            col("ingested_at") > timestamp_literal(cutoff)
        )

    def land(self, records: DataFrame, once: DeduplicationScope | None) -> DataFrame:
        """Load all deliveries in ``records`` that have no invalid values, in a single pass.

        Returns a report with one row per delivery: its ``status``, its ``bad_records`` count, the first ``problem``
        and the number of rows written to staging (``<dataset>_rows``).
        """
        spark = self.lake.spark
        # The report must outlive the scratch scope, which cleans up the parsed records.
        report_path = f"{scratch_folder(spark)}/report"
        with scratch_scope(), self.lake.all_or_nothing() as transaction:
            parsed = materialize(self.parser.parse(records))
            delivery_statuses = self._judge(records, parsed, once)
            delivery_statuses.write.parquet(report_path)
            report = spark.read.schema(delivery_statuses.schema).parquet(report_path)
            failed_count, *row_counts = report.agg(
                count_if(col("status") == FAILED),
                *(sum_or_zero(_rows(dataset)) for dataset in self.contract),
            ).first()

            landed = report.filter(col("status") == LANDED)
            manifests = build_manifests(
                landed.withColumnRenamed("received_at", "captured_at"), self.contract
            )
            accepted = parsed.join(landed, DELIVERY_KEY, "left_semi")
            appends = [(self.reports, report), (self.manifests, manifests)] + [
                (self.table(dataset), self.parser.rows_of(accepted, dataset))
                for dataset, count in zip(self.contract, row_counts, strict=True)
                if count
            ]
            map_concurrently(
                spark,
                call,
                [
                    partial(table.within(transaction).append, df)
                    for table, df in appends
                ],
            )
        if failed_count:
            self._log_failures(report, failed_count)
        return report

    def _judge(
        self, records: DataFrame, parsed: DataFrame, once: DeduplicationScope | None
    ) -> DataFrame:
        """Compute each delivery's load status, row counts and first validation error."""
        counts = {
            _rows(dataset): count_if(col("dataset") == dataset.name)
            for dataset in self.contract
        }
        row_counts = parsed.groupBy(*DELIVERY_KEY).agg(
            F.count("bad_texts").alias("bad_records"),
            *(count.alias(name) for name, count in counts.items()),
        )
        location_cols = ["dataset", "line_number", "column_name"]
        error_message = format_string(
            "%s line %d: %s cannot be '%s'", *location_cols, "raw_value"
        )
        first_error = min_by(error_message, struct(*location_cols))
        errors = (
            self.parser.bad_values(parsed)
            .groupBy(*DELIVERY_KEY)
            .agg(first_error.alias("problem"))
        )
        summary = drill_across(
            [records.select(*DELIVERY_KEY).distinct(), row_counts, errors], DELIVERY_KEY
        ).fillna(0)

        status = (
            when(col("_has_landed"), ALREADY_LANDED)
            .when(col("bad_records") > 0, FAILED)
            .otherwise(LANDED)
        )
        staged_counts = [
            when(status == LANDED, col(name)).otherwise(0).alias(name)
            for name in counts
        ]
        return self._with_precedent(summary, once.value if once else ()).select(
            *DELIVERY_KEY,
            status.alias("status"),
            *staged_counts,
            "bad_records",
            "problem",
        )

    def _with_precedent(self, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_has_landed``, true if a previous run or an earlier delivery in this run loaded the same ``keys``."""
        if not keys:
            return summary.withColumn("_has_landed", lit(False))
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy("received_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        landed_in_run = count_if(col("bad_records") == 0).over(prior_window) > 0
        existing_keys = (
            self.manifests.read()
            .withColumnRenamed("captured_at", "received_at")
            .groupBy(*keys)
            .count()
        )
        return summary.join(existing_keys, list(keys), "left").withColumn(
            "_has_landed", landed_in_run | col("count").isNotNull()
        )

    def _log_failures(self, report: DataFrame, failed_count: int) -> None:
        log.warning(
            "%d deliveries were aborted; all are listed in %s",
            failed_count,
            self.reports.path,
        )
        for failure in report.filter(col("status") == FAILED).take(
            _MAX_LOGGED_FAILURES
        ):
            log.warning("Aborted %s: %s", failure.batch_id, failure.problem)


def build_manifests(batches: DataFrame, contract: Contract = RETAIL) -> DataFrame:
    """Build manifests from ``batch_id`` (``<source>_<serial>``), ``captured_at`` and ``<dataset>_rows``."""
    batch_id = col("batch_id")
    dataset_names = [dataset.name for dataset in contract]
    row_counts = [
        struct(col(_rows(dataset)).alias("row_count")) for dataset in contract
    ]
    return batches.select(
        batch_id,
        lit(contract.id).alias("contract_id"),
        lit(contract.version).cast("bigint").alias("contract_version"),
        when(batch_id.contains("_"), regexp_replace(batch_id, r"_[^_]*\z", "")).alias(
            "source_system"
        ),
        "captured_at",
        map_from_arrays(lit(dataset_names), array(*row_counts)).alias("datasets"),
    )


def _rows(dataset: Dataset) -> str:
    return f"{dataset.name}_rows"
