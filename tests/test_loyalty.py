from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import at, rows_of, run_sql
from tests.rows import make_customer, make_loyalty_event, make_transaction, store
from tillstar.functions.times import timestamp_literal
from tillstar.plans.loyalty import engagement, jobs
from tillstar.plans.loyalty.lapse import lapse_scores
from tillstar.plans.loyalty.metric_model import loyalty_metrics
from tillstar.plans.models.catalog import Models
from tillstar.sources.scratch import materialize
from tillstar.specs import SqlSpecs

CUTOFF = at("2026-09-21")


def test_engagement_period_boundaries_and_null_rates(models_of):
    models = models_of(
        stores=[store(1), store(2, region="South"), store(3)],
        events=[
            make_loyalty_event(1, "signup", "2026-05-29 12:00", store_id=None),
            make_loyalty_event(2, "earn", "2026-05-01 12:00:01"),
            make_loyalty_event(3, "earn", "2026-05-01 12:00"),
            make_loyalty_event(4, "redeem", "2026-05-01 12:00"),
            make_loyalty_event(5, "redeem", "2026-04-03 12:00"),
            make_loyalty_event(6, "redeem", store_id=2),
            make_loyalty_event(7, "signup", store_id=2),
        ],
    )
    stores_df = models["bronze_stores"]
    events_df = models["bronze_loyalty_events"]
    store_engagement_df = engagement.store_engagement(stores_df, events_df)
    assert rows_of(
        store_engagement_df, "store_id", "rr", "rr_recent", "rr_prior", "rr_delta"
    ) == [
        (1, 1, 0, 1, -1),
        (2, 0, 0, 0, 0),
        (3, None, None, None, None),
    ]
    assert rows_of(engagement.region_engagement(stores_df, events_df)) == [
        ("South", 1, 0)
    ]


def test_metrics_are_selected_and_filtered_by_name(models_of):
    model = loyalty_metrics(
        models_of(
            stores=[store(1), store(2, region="South")],
            customers=[make_customer(1, tier="Gold", home_store_id=2)],
            transactions=[
                make_transaction(1, customer_id=1),
                make_transaction(2, basket_total=Decimal(7)),
                make_transaction(3, store_id=2),
            ],
            events=[
                make_loyalty_event(1),
                make_loyalty_event(2),
                make_loyalty_event(3),
            ],
        )
    )
    assert rows_of(model.query(["event_count", "total_sales"], ["region"])) == [
        ("North", 3, 12),
        ("South", None, 5),
    ]
    assert rows_of(model.query(["avg_basket"], where={"tier": None})) == [(6,)]
    assert rows_of(
        model.query(["transaction_count"], ["region"], {"tier": ["Gold", "Silver"]})
    ) == [("North", 1)]
    assert rows_of(
        model.query(
            ["items_sold"], where={"region": lambda region: region.startswith("S")}
        )
    ) == [(1,)]
    with pytest.raises(
        ValueError, match="event_count cannot be split or filtered by tier"
    ):
        model.query(["total_sales", "event_count"], ["tier"])
    with pytest.raises(ValueError, match="Choose metrics from"):
        model.query(["profit"])


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, sample_root):
    approx = rows_of(jobs.approx_loyalty_reach(spark, sample_root / "sf0.1"))
    exact = rows_of(run_sql(SqlSpecs()["exact_loyalty_reach"], sample_root / "sf0.1"))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    assert all(
        abs(approx_row[-1] - exact_row[-1]) <= max(1, 0.05 * exact_row[-1])
        for approx_row, exact_row in zip(approx, exact, strict=True)
    )


def compute_roc_auc(scores, lapsed) -> float:
    positive_scores = np.asarray(scores)[lapsed, None]
    negative_scores = np.asarray(scores)[~lapsed]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lapse_scores_outperform_recency_baseline_on_holdout_month(
    spark, sample_root, scale
):
    ground_truth = run_sql(
        f"""SELECT customer_id, -epoch(max(transaction_ts) FILTER (transaction_ts < '{CUTOFF}')) AS recency,
            NOT bool_or(transaction_ts >= '{CUTOFF}' AND transaction_ts < '{CUTOFF + timedelta(30)}') AS lapsed
        FROM ({SqlSpecs()["bronze_transactions"]})
        WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING recency IS NOT NULL""",
        sample_root / scale,
    ).sort_by("customer_id")
    scores = (
        jobs.customer_lapse_scores(spark, sample_root / scale)
        .toArrow()
        .sort_by("customer_id")
    )
    assert rows_of(scores, "customer_id", "lapsed") == rows_of(
        ground_truth, "customer_id", "lapsed"
    )

    probability = scores["lapse_probability"].to_numpy()
    lapsed = scores["lapsed"].to_numpy()
    assert compute_roc_auc(probability, lapsed) > compute_roc_auc(
        ground_truth["recency"], lapsed
    )
    assert probability.mean() == pytest.approx(lapsed.mean(), abs=0.07)


def test_post_cutoff_transactions_do_not_leak_into_lapse_probability(
    spark, sample_root
):
    transactions_df = materialize(
        Models.from_staging(spark, sample_root / "sf0.001")["bronze_transactions"]
    )
    pre_cutoff_df = transactions_df.filter(
        col("transaction_ts") < timestamp_literal(CUTOFF)
    ).repartition(3)
    columns = ("customer_id", "lapse_probability")
    assert rows_of(lapse_scores(pre_cutoff_df, CUTOFF), *columns) == rows_of(
        lapse_scores(transactions_df, CUTOFF), *columns
    )


def test_lapse_probability_defaults_to_half_without_training_data(models_of):
    transactions_df = models_of(
        transactions=[
            make_transaction(1, "2026-09-20", customer_id=1),
            make_transaction(2),
        ]
    )["bronze_transactions"]
    assert rows_of(lapse_scores(transactions_df, CUTOFF)) == [(1, 0.5, True)]
