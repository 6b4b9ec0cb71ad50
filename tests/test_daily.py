"""End-to-end tests for the daily pipeline runs."""

import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import at, rows_of, run_sql
from tillstar.plans.models.catalog import MODELS, Models
from tillstar.plans.monitoring.layers import watermark_ledger
from tillstar.plans.quality.assertions import run_assertions
from tillstar.plans.quality.jobs import build_assertions
from tillstar.specs import SqlSpecs


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return sample_root / "sf0.001"


def collect_model_rows(models: Models) -> dict[str, list]:
    return {name: rows_of(models[name]) for name in (*MODELS, "staging_transactions")}


def test_only_mart_reconciliation_can_fail_on_valid_build(spark, data_dir):
    results = rows_of(build_assertions(spark, data_dir))
    assert len({result[:3] for result in results}) == 74
    assert Counter(kind for _, kind, *_ in results) == {
        "not_null": 29,
        "unique": 19,
        "relationships": 10,
        "accepted_values": 8,
        "reconcile": 3,
        "unique_combination": 2,
        "required_if": 1,
        "no_overlap": 1,
        "one_current": 1,
    }
    passed_by_check = dict(
        rows_of(
            run_sql(SqlSpecs()["reconcile_layers"], data_dir), "check_name", "passed"
        )
    )
    expected = (
        []
        if passed_by_check["reconcile_store_mart"]
        else [("store_daily_performance", "reconcile", None, "fail", 1)]
    )
    assert [result for result in results if result[3] != "pass"] == expected
