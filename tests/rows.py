"""Factories for valid staging rows, with fields that tests can override. All values are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import count

from tests.helpers import at

_row_numbers = count(1)


def _with_landing_metadata(landed: str, values: dict) -> dict:
    return {
        "batch_id": "feed_1",
        "file_row_number": next(_row_numbers),
        "ingested_at": at(landed),
        **values,
    }


def store(store_id, landed="2026-03-01 06:00", **overrides) -> dict:
    defaults = {
        "store_name": f"Store {store_id}",
        "region": "North",
        "format": "Travel",
        "opened_date": date(2020, 1, 1),
    }
    return _with_landing_metadata(
        landed, {"store_id": store_id, **defaults, **overrides}
    )


def make_customer(customer_id, landed="2026-03-01 06:00", **overrides) -> dict:
    return _with_landing_metadata(
        landed,
        {
            "customer_id": customer_id,
            "signup_date": date(2026, 1, 1),
            "tier": "Bronze",
            **overrides,
        },
    )


def make_transaction(
    transaction_id, when="2026-03-10 12:00", landed="2026-03-11 06:00", **overrides
) -> dict:
    defaults = {
        "store_id": 1,
        "basket_total": Decimal("5.00"),
        "item_count": 1,
        "payment_type": "Card",
    }
    return _with_landing_metadata(
        landed,
        {
            "transaction_id": transaction_id,
            "transaction_ts": at(when),
            **defaults,
            **overrides,
        },
    )


def make_loyalty_event(
    event_id,
    kind="earn",
    when="2026-03-10 12:00",
    landed="2026-03-11 06:00",
    **overrides,
) -> dict:
    defaults = {
        "customer_id": 1,
        "event_ts": at(when),
        "event_type": kind,
        "store_id": 1,
    }
    return _with_landing_metadata(
        landed,
        {
            "event_id": event_id,
            "reward_id": 7 if kind == "redeem" else None,
            **defaults,
            **overrides,
        },
    )
