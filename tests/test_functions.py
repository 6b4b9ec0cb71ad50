from datetime import date, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, to_timestamp

from tests.helpers import at, rows_of
from tillstar.contract import Contract, Dataset, Field
from tillstar.functions import keys, labels, numbers, text, times
from tillstar.settings import DEFAULTS, Rate, Settings


@pytest.fixture
def value_of(spark):
    return lambda column: rows_of(spark.range(1).select(column))[0][0]


def iso_timestamp_literal(iso: str):
    return times.timestamp_literal(at(iso))


@pytest.mark.parametrize(
    ("utc", "day", "minute"),
    [
        ("2026-06-14 23:30", date(2026, 6, 15), 30),
        ("2026-01-14 23:30", date(2026, 1, 14), 23 * 60 + 30),
        ("2026-10-25 00:30", date(2026, 10, 25), 90),
        ("2026-10-25 01:30", date(2026, 10, 25), 90),
        ("1960-01-01 23:59:59.999999", date(1960, 1, 1), 1439),
    ],
)
def test_local_date_and_minute(value_of, utc, day, minute):
    assert (
        value_of(times.local_date(iso_timestamp_literal(utc), "Europe/London")) == day
    )
    assert (
        value_of(times.local_minute_of_day(iso_timestamp_literal(utc), "Europe/London"))
        == minute
    )


def test_truncated_time_diff_counts_boundaries_crossed(value_of):
    minute = timedelta(minutes=1)
    assert (
        value_of(
            times.truncated_time_diff(
                iso_timestamp_literal("2026-01-01 10:00:59"),
                iso_timestamp_literal("2026-01-01 10:01"),
                minute,
            )
        )
        == 1
    )
    assert (
        value_of(
            times.truncated_time_diff(
                iso_timestamp_literal("2026-01-01 10:00"),
                iso_timestamp_literal("2026-01-01 10:00:59"),
                minute,
            )
        )
        == 0
    )


def test_next_daily_run_includes_exact_scheduled_time(value_of):
    assert value_of(
        times.next_daily_run(iso_timestamp_literal("2026-03-01 07:00"), time(7))
    ) == at("2026-03-01 07:00")
    assert value_of(
        times.next_daily_run(
            iso_timestamp_literal("2026-03-01 07:00:00.000001"), time(7)
        )
    ) == at("2026-03-02 07:00")


def test_format_timestamp_round_trips(value_of):
    formatted = times.format_timestamp(
        iso_timestamp_literal("2026-10-22 06:04:05.000120")
    )
    assert value_of(formatted) == "20261022T060405.000120Z"
    assert value_of(to_timestamp(formatted, times.TIMESTAMP_FORMAT)) == at(
        "2026-10-22 06:04:05.000120"
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("7.995", "10", "80.0"),
        ("7.994999", "10", "79.9"),
        ("-7.995", "10", "-80.0"),
        ("7994999.999999", "1e7", "79.9"),
    ],
)
def test_percent_rounds_once_and_half_up(value_of, part, whole, expected):
    percentage = numbers.percent(
        lit(part).cast(numbers.CREDITS_TYPE), lit(whole).cast("decimal(20,2)"), 1
    )
    assert value_of(percentage) == Decimal(expected)


def test_division_by_zero(value_of):
    one = lit(1)
    zero = lit(0)
    null = lit(None).cast("int")
    assert value_of(numbers.ratio_or_null(one, zero)) is None
    assert value_of(numbers.percent(one, zero, 1)) is None
    assert value_of(numbers.ratio_or_zero(one, zero)) == 0
    assert value_of(numbers.ratio_or_zero(one, null)) is None


def test_surrogate_keys_avoid_concatenation_collisions(value_of):
    key_pairs = [
        ("1", "23"),
        ("12", "3"),
        (None, "123"),
        ("123", None),
        ("", "123"),
        ("-", "123"),
    ]
    assert len(
        {value_of(keys.surrogate_key(*map(lit, pair))) for pair in key_pairs}
    ) == len(key_pairs)


def test_strip_removes_unicode_whitespace_only(value_of):
    padded = "\N{NO-BREAK SPACE}\t a b\N{ZERO WIDTH SPACE}\n\N{IDEOGRAPHIC SPACE}"
    assert value_of(text.strip(lit(padded))) == "a b\N{ZERO WIDTH SPACE}"


def test_label_by_threshold_uses_highest_threshold_reached(value_of):
    bands = [
        value_of(
            labels.label_by_threshold(lit(value), {50: "warn", 100: "crit"}, "good")
        )
        for value in (49, 50, 99, 100)
    ]
    assert bands == ["good", "warn", "warn", "crit"]


def test_credit_rate_uses_latest_compute_rate():
    assert DEFAULTS.credit_rate == Decimal("2.85")
    assert (
        Settings(
            DEFAULTS.now, rates=(Rate(date(2026, 1, 1), "storage", Decimal(21)),)
        ).credit_rate
        == 0
    )


def test_invalid_contract_raises_value_error():
    with pytest.raises(ValueError, match="has type 'float'"):
        Field("price", "float")
    with pytest.raises(ValueError, match="no field for its key"):
        Dataset("things", "things", "id", (Field("name", "string"),))
    with pytest.raises(ValueError, match="declared before"):
        Contract(
            "c",
            1,
            (
                Dataset(
                    "things", "things", "id", (Field("id", "integer", parent="owners"),)
                ),
            ),
        )
