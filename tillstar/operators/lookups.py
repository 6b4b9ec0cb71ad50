"""Skew-resistant joins from fact tables to their parent tables.

None of them forces a broadcast: Spark broadcasts the parent if it is small enough, and shuffles otherwise. To balance
the shuffle, the join key includes a salt column, ``_route``. For a regular key, this is just its hash. Rows with a
null key (e.g. walk-in sales) or a hot key (e.g. a house card) are spread across many salt buckets, and the hot key's
parent row is replicated to each. Adaptive query execution handles any remaining skew.

``row_id`` is any column that varies among rows with the same key. Hot keys are detected by sampling the input. If it
is expensive to compute, pass ``sample_from``: a plain table with a similar key distribution.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillstar.operators.joins import union_all
from tillstar.operators.layout import is_broadcastable
from tillstar.sources.scratch import materialize

_SALT_BUCKETS = 8192
_SALT_BUCKETS_PER_DAY = 64
_ALL_SALTS_SQL = f"sequence(0L, {_SALT_BUCKETS - 1})"

_SAMPLE_FRACTION = 0.01
#: A key is hot if it makes up at least 1% of the sample and has enough sampled rows to rule out noise.
_MAX_HOT_KEYS, _MIN_SAMPLED_ROWS = 100, 20
#: Salt buckets per side of a many-to-many join. A hot key is spread across this number squared.
_SALT_GRID_SIZE = 16

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


def hot_keys(rows: DataFrame, key: str, parent: DataFrame) -> list:
    """Return the keys that would skew a shuffle join of ``rows`` and ``parent``. Broadcast joins skip sampling."""
    if is_broadcastable(rows) or is_broadcastable(parent):
        return []
    return find_hot_keys(rows, key)


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that make up at least 1% of a sample of ``rows``."""
    cached = _hot_key_cache.setdefault(rows, {})
    if key not in cached:
        counts_df = (
            rows.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
        )
        top_counts = counts_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
        threshold = max(
            max((count for _, count in top_counts), default=0) / _MAX_HOT_KEYS,
            _MIN_SAMPLED_ROWS,
        )
        cached[key] = sorted(
            value
            for value, count in top_counts
            if value is not None and count >= threshold
        )
    return cached[key]


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join on a ``key`` that may be skewed on either side.

    Hot keys are salted in two dimensions: each side is hashed to its own salt and replicated across the other's.
    """
    skewed_keys = [*hot_keys(left, key, right), *hot_keys(right, key, left)]
    if not skewed_keys:
        return left.join(right, key)
    num_salts = (
        when(F.col(key).isin(skewed_keys), _SALT_GRID_SIZE).otherwise(1).cast("bigint")
    )

    def add_salts(
        df: DataFrame, row_id: str, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return df.select(
            "*",
            pmod(xxhash64(row_id), num_salts).alias(hashed_col),
            all_salts.alias(exploded_col),
        )

    left = add_salts(left, left_id, "_row", "_column")
    right = add_salts(right, right_id, "_column", "_row")
    return left.join(right, [key, "_row", "_column"]).drop("_row", "_column")


def find_broadcastable_orphan_keys(
    rows: DataFrame, key: str, parent_keys: DataFrame, nullable: bool = False
) -> DataFrame | None:
    """Return the ``key`` values missing from ``parent_keys`` if broadcasting them avoids shuffling ``rows``, else None.

    A parent exceeds the broadcast threshold long before its orphan keys do. Only distinct keys are shuffled here.
    """
    if is_broadcastable(rows) or is_broadcastable(
        _build_accepted_keys(parent_keys, rows.schema[key], [], nullable)
    ):
        return None
    distinct_keys_df = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    orphans_df = materialize(
        distinct_keys_df.join(parent_keys.toDF(key), key, "left_anti")
    )
    return orphans_df if is_broadcastable(orphans_df) else None


def enforce_foreign_key(
    rows: DataFrame,
    key: str,
    parent_keys: DataFrame,
    row_id: str,
    nullable: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows whose ``key`` is in the single-column DataFrame ``parent_keys``, or is null if ``nullable``."""
    skewed_keys = hot_keys(sample_from or rows, key, parent_keys)
    accepted_keys_df = _build_accepted_keys(
        parent_keys, rows.schema[key], skewed_keys, nullable
    )
    keys_match = expr(f"`{key}` {'<=>' if nullable else '='} _key")
    return rows.join(
        accepted_keys_df,
        keys_match & _salted_join_condition(key, row_id, skewed_keys),
        "left_semi",
    )


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    row_id: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``parent``, which must be unique on ``key``, to add its other columns. Unmatched rows get nulls."""
    skewed_keys = hot_keys(sample_from or rows, key, parent)
    salted_df = _replicate_hot_keys(parent, rows.schema[key], skewed_keys)
    return rows.join(
        salted_df,
        expr(f"`{key}` = _key") & _salted_join_condition(key, row_id, skewed_keys),
        "left",
    ).drop("_key", "_route")


def point_in_time_lookup(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    row_id: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join the ``history`` version where ``valid_from <= timestamp_col < valid_to`` (open-ended if null).

    Hot keys get a few salt buckets per day, and each version is replicated only to the buckets of the days it covers.
    Each row is therefore compared with a few versions rather than the key's full history.
    """
    skewed_keys = hot_keys(sample_from or rows, key, history)
    row_offset, start_offset, end_offset = (
        f"(unix_seconds(`{col}`) div 86400 * {_SALT_BUCKETS_PER_DAY})"
        for col in (timestamp_col, "valid_from", "valid_to")
    )
    salt = f"{row_offset} + pmod(xxhash64(`{row_id}`), {_SALT_BUCKETS_PER_DAY})"
    last_salt = f"least({end_offset} + {_SALT_BUCKETS_PER_DAY}, {start_offset} + {_SALT_BUCKETS}) - 1"
    covered_salts = f"sequence({start_offset}, greatest({start_offset}, {last_salt}))"

    versions_df = _replicate_hot_keys(
        history, rows.schema[key], skewed_keys, covered_salts
    )
    is_effective = expr(
        f"`{key}` = _key AND valid_from <= `{timestamp_col}` AND (valid_to IS NULL OR `{timestamp_col}` < valid_to)"
    )
    return rows.join(
        versions_df,
        is_effective & _salted_join_condition(key, row_id, skewed_keys, salt),
        "left",
    ).drop("_key", "_route")


def _build_accepted_keys(
    parent_keys: DataFrame, key: StructField, skewed_keys: list, nullable: bool
) -> DataFrame:
    accepted_keys_df = _replicate_hot_keys(parent_keys.toDF(key.name), key, skewed_keys)
    if not nullable:
        return accepted_keys_df
    return union_all(
        [
            accepted_keys_df,
            parent_keys.sparkSession.range(_SALT_BUCKETS, numPartitions=1).toDF(
                "_route"
            ),
        ]
    )


def _replicate_hot_keys(
    parent: DataFrame,
    key: StructField,
    skewed_keys: list,
    salts_sql: str = _ALL_SALTS_SQL,
) -> DataFrame:
    # Equal values of different types hash differently, so the join would silently miss matches.
    if parent.schema[key.name].dataType != key.dataType:
        raise TypeError(
            f"{key.name} must be {key.dataType.simpleString()} in its parent too"
        )
    keyed_df = parent.withColumnRenamed(key.name, "_key").filter("_key IS NOT NULL")
    keyed_df = keyed_df.selectExpr("*", "xxhash64(_key) AS _route")
    if not skewed_keys:
        return keyed_df
    buckets = expr(f"transform({salts_sql}, salt -> pmod(salt, {_SALT_BUCKETS}))")
    return keyed_df.withColumn(
        "_route",
        explode(
            when(F.col("_key").isin(skewed_keys), buckets).otherwise(array("_route"))
        ),
    )


def _salted_join_condition(
    key: str, row_id: str, skewed_keys: list, salt: str | None = None
) -> Column:
    row_hash = f"xxhash64(`{row_id}`)"
    bucket = expr(
        f"if(`{key}` IS NULL, pmod({row_hash}, {_SALT_BUCKETS}), xxhash64(`{key}`))"
    )
    if skewed_keys:
        bucket = when(
            F.col(key).isin(skewed_keys),
            expr(f"pmod({salt or row_hash}, {_SALT_BUCKETS})"),
        ).otherwise(bucket)
    return bucket == F.col("_route")
