"""Deduplication and top-N operators. Each reduces its input before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique within a key."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``position``.

    Spark first applies the per-key limit within each input partition, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
