"""Data quality checks. Each check finds violations and passes when there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    substring,
    xxhash64,
)

from tillstar.functions.labels import translate
from tillstar.functions.numbers import MONEY_TYPE, sum_or_zero
from tillstar.operators.counting import count_distinct_integers
from tillstar.operators.intervals import overlapping_pairs
from tillstar.operators.joins import drill_across, union_all
from tillstar.operators.layout import is_broadcastable
from tillstar.operators.lookups import find_hot_keys

MAX_MESSAGE_CHARS = 500

#: Approximate maximum number of distinct values per task when searching for duplicates.
_VALUES_PER_TASK = 500_000


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated on each row independently. All row checks on a table share one scan."""

    kind: str
    column: str | None
    #: Description of the violation, phrased to follow the failure count in a message.
    problem: str
    fails: Column

    def violations(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return rows.filter(self.fails)


@dataclass(frozen=True)
class TableCheck:
    """A check that compares rows with each other or with another table."""

    kind: str
    column: str | None
    problem: str
    find: Callable[[DataFrame, list[str]], DataFrame]
    #: Column holding the failure count of each violation row. If unset, each row counts as one failure.
    weight: str | None = None

    def violations(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the violations in ``rows``, evaluated within each ``by`` group if given."""
        return self.find(rows, list(by))


Check = RowCheck | TableCheck


def not_null(column: str, where: Column | None = None) -> RowCheck:
    is_violation = (
        col(column).isNull() if where is None else col(column).isNull() & where
    )
    return RowCheck("not_null", column, f"row(s) without {column}", is_violation)


def required_if(column: str, when: str, equals: str) -> RowCheck:
    is_violation = col(column).isNull() & (col(when) == equals)
    return RowCheck(
        "required_if",
        None,
        f"row(s) with {when} {equals} but without {column}",
        is_violation,
    )


def unique(column: str) -> TableCheck:
    """Build a check that reports duplicate values, each with ``n_records``. Nulls are ignored."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return _find_duplicates(
            rows.filter(col(column).isNotNull()), [*by, column], "n_records"
        )

    return TableCheck(
        "unique", column, f"repeated value(s) of {column}", find_violations
    )


def unique_id(column: str) -> TableCheck:
    """Build a ``unique`` check optimized for a large table's integer ID, where duplicates are not expected.

    A bitmap distinct count verifies uniqueness without shuffling individual IDs. The full duplicate search only runs
    if that verification fails.
    """
    check = unique(column)

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        counts = count_distinct_integers(
            rows, column, by, F.count(column).alias("all_values")
        )
        has_duplicates = counts.filter("all_values > distinct_values").count() > 0
        return check.find(rows if has_duplicates else rows.limit(0), by)

    return replace(check, find=find_violations)


def unique_combination(*columns: str) -> TableCheck:
    """Build a check that reports duplicate combinations, each with ``n_records``. Nulls compare as equal."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return _find_duplicates(rows, [*by, *columns], "n_records")

    return TableCheck(
        "unique_combination",
        None,
        f"repeated combination(s) of {', '.join(columns)}",
        find_violations,
    )


def accepted_values(column: str, allowed: Sequence[str]) -> TableCheck:
    """Build a check that reports values not in ``allowed``, each with ``n_records``. Nulls are ignored."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return _count_by(
            rows.filter(~col(column).isin(*allowed)), [*by, column], "n_records"
        )

    return TableCheck(
        "accepted_values",
        column,
        f"value(s) of {column} other than {', '.join(allowed)}",
        find_violations,
    )


def relationships(
    column: str, parent_keys: DataFrame, count_column: str | None = None
) -> TableCheck:
    """Build a referential integrity check that reports values missing from the single-column ``parent_keys``.

    Each orphaned row counts as a failure. For pre-aggregated input, ``count_column`` names the row count column.
    """
    record_count = (F.sum(count_column) if count_column else F.count("*")).alias(
        "n_records"
    )

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        # Aggregate first so a hot key reaches the join as one row. Referencing the count in the join condition stops
        # Spark from pushing the join below the aggregation.
        key_counts = (
            rows.filter(col(column).isNotNull()).groupBy(*by, column).agg(record_count)
        )
        return key_counts.join(
            parent_keys.toDF("_key"),
            (col(column) == col("_key")) & (key_counts.n_records > 0),
            "left_anti",
        )

    return TableCheck(
        "relationships",
        column,
        f"row(s) with an unknown {column}",
        find_violations,
        "n_records",
    )


def no_overlap(keys: Sequence[str], start: str, end: str) -> TableCheck:
    """Build a check that reports keys whose versions overlap in time. Adjacent versions pass."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return overlapping_pairs(rows, [*by, *keys], start, end)

    return TableCheck(
        "no_overlap",
        None,
        "ordered pair(s) of overlapping versions",
        find_violations,
        "overlapping_pairs",
    )


def one_current(keys: Sequence[str], is_current: Column) -> TableCheck:
    """Build a check that reports keys with multiple current versions. Deleted keys have none, and pass."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return _find_duplicates(
            rows.filter(is_current), [*by, *keys], "current_row_count"
        )

    return TableCheck(
        "one_current", None, "key(s) with several current versions", find_violations
    )


def with_row_filter(check: TableCheck, condition: Column) -> TableCheck:
    """Restrict ``check`` to the rows matching ``condition``."""

    def find_violations(rows: DataFrame, by: list[str]) -> DataFrame:
        return check.find(rows.filter(condition), by)

    return replace(check, find=find_violations)


def control_totals(
    rows: DataFrame, amount: str | None = None, count: str | None = None
) -> DataFrame:
    """Return one row of totals for ``reconcile``: the row count (or sum of ``count``) and the sum of ``amount``."""
    return rows.agg(
        (sum_or_zero(count) if count else F.count("*")).alias("count"),
        (
            sum_or_zero(amount, MONEY_TYPE) if amount else lit(None).cast(MONEY_TYPE)
        ).alias("amount"),
    )


def reconcile(
    left: DataFrame, right: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare two ``control_totals``. They pass if the counts are equal and the amounts are within ``tolerance``."""
    totals = drill_across(
        [
            left.toDF("left_count", "left_amount"),
            right.toDF("right_count", "right_amount"),
        ]
    )
    amounts_match = coalesce(
        F.abs(totals.left_amount - totals.right_amount) <= tolerance, lit(True)
    )
    passed = (totals.left_count == totals.right_count) & amounts_match
    return totals.select(
        "left_count",
        "right_count",
        "left_amount",
        "right_amount",
        passed.alias("passed"),
    )


def run_checks(
    rows: DataFrame, checks: Mapping[str, Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the named checks on ``rows`` and return one result per check and ``by`` group.

    Columns: ``by``, ``test_name``, ``status`` (``pass`` or ``fail``), ``failures`` and ``message``.
    """
    # Include table checks in the shared scan with a count of 0, so groups without violations still get a result row.
    failure_aggregates = [
        struct(
            lit(name).alias("test_name"),
            count_if(check.fails if isinstance(check, RowCheck) else lit(False)).alias(
                "failures"
            ),
        )
        for name, check in checks.items()
    ]
    counts = [
        rows.groupBy(*by)
        .agg(array(*failure_aggregates).alias("_counts"))
        .select(*by, inline("_counts"))
    ]
    for name, check in checks.items():
        if isinstance(check, TableCheck):
            weight = col(check.weight) if check.weight else lit(1)
            violations = check.violations(rows, by)
            counts.append(
                violations.select(
                    *by, lit(name).alias("test_name"), weight.alias("failures")
                )
            )

    results = (
        union_all(counts)
        .groupBy(*by, "test_name")
        .agg(F.sum("failures").alias("failures"))
    )
    description = translate(
        results.test_name, {name: check.problem for name, check in checks.items()}
    )
    return results.select(
        *by,
        "test_name",
        F.when(results.failures == 0, "pass").otherwise("fail").alias("status"),
        "failures",
        substring(concat_ws(" ", "failures", description), 1, MAX_MESSAGE_CHARS).alias(
            "message"
        ),
    )


def _count_by(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count("*").alias(name))


def _find_duplicates(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Return the duplicate combinations of ``columns``, with their counts in the column ``name``.

    Most values are expected to be unique, so a task's aggregation memory grows with its row count. Large tables are
    therefore repartitioned based on row count rather than compressed size. Hot keys would cause skew, so they skip the
    repartition and are aggregated map-side.
    """
    keys_df = rows.select(*columns)
    num_partitions = (
        1 if is_broadcastable(keys_df) else ceil(keys_df.count() / _VALUES_PER_TASK)
    )
    if num_partitions <= 1:
        return _count_by(keys_df, columns, name).filter(col(name) > 1)
    key_hash = xxhash64(*columns)
    is_hot_key = key_hash.isin(
        find_hot_keys(keys_df.select(key_hash.alias("hash")), "hash")
    )
    repartitioned = keys_df.filter(~is_hot_key).repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *columns
    )
    return union_all(
        _count_by(df, columns, name)
        for df in (repartitioned, keys_df.filter(is_hot_key))
    ).filter(col(name) > 1)
