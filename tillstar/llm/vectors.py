"""Prepare vector tables for similarity search: one finite vector per id, all with the same dimensions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, forall, lit, size

from tillstar.sources.scratch import materialize


@dataclass(frozen=True)
class VectorTable:
    """Materialized (vec_id, vector) ``rows`` with their row count and vector dimensions."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, rows: DataFrame, dimensions: int | None = None) -> "VectorTable":
        """Build a cleaned, deduplicated table from (vec_id, vector) rows.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the
        vector that sorts first. Vectors are zero-padded to the maximum length, which preserves inner products.
        Query vectors are padded or truncated to the ``dimensions`` of the table being searched.
        """
        valid_rows = (
            rows.select(col("vec_id").cast("bigint"), "vector")
            .dropna()
            .filter(is_finite("vector"))
        )
        deduplicated = materialize(
            valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        count, min_length, max_length = deduplicated.agg(
            F.count("*"), F.min(size("vector")), F.max(size("vector"))
        ).first()
        dimensions = dimensions or max_length or 1
        if not min_length == max_length == dimensions:
            zero = lit(0).cast(deduplicated.schema["vector"].dataType.elementType)
            padded = concat("vector", array_repeat(zero, dimensions))
            deduplicated = deduplicated.withColumn(
                "vector", F.slice(padded, 1, dimensions)
            )
        return cls(deduplicated, count, dimensions)


def is_finite(vector_col: str) -> Column:
    return forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(vectors), -1)
    )
