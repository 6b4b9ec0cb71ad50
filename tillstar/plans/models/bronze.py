"""Bronze layer: the latest row per key that satisfies the data contract."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from tillstar.contract import Dataset
from tillstar.functions.times import from_epoch_micros, timestamp_literal
from tillstar.operators.validation import get_latest_valid_rows
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table

_INITIAL_CURSOR = datetime(1900, 1, 1, tzinfo=UTC)


class MergeResult(NamedTuple):
    """The result of a merge, used for logging and for updating downstream tables."""

    #: The staged rows after the cursor, and the validated, deduplicated subset that was merged.
    taken: DataFrame
    rows: DataFrame
    inserted: int
    updated: int
    watermark: datetime | None
    #: The target's version IDs before and after the merge. Data that was not written by a merge has no version.
    version_before: str | None
    version: str


def validate_and_deduplicate(
    staged_df: DataFrame, dataset: Dataset, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    return get_latest_valid_rows(staged_df, dataset, parent_keys).select(
        *dataset.columns, "batch_id", "ingested_at"
    )


def get_merge_cursor(target: Table) -> datetime:
    """Return the target's latest ingestion time from its bookmark. The table is scanned only after a rebuild."""
    if not target.exists():
        return _INITIAL_CURSOR
    return target.bookmark() or _get_row_count_and_cursor(target.read())[1]


def merge_new_rows(
    target: Table,
    staged_df: DataFrame,
    dataset: Dataset,
    parent_keys: Mapping[str, DataFrame],
    lookback: timedelta = timedelta(0),
) -> MergeResult:
    """Validate and upsert the rows ingested after the target's latest row.

    The cursor tracks ingestion time, so late-arriving events are never missed. A row that arrived before its parent
    is not retried once the cursor has passed it, unless it falls within ``lookback``. Rows in the lookback window
    that are already in the target are not rewritten.
    """
    cursor = get_merge_cursor(target)
    version_before = target.note("version")
    incoming_df = staged_df.filter(
        col("ingested_at") > timestamp_literal(cursor - lookback)
    )
    upsert_df = validate_and_deduplicate(incoming_df, dataset, parent_keys)
    updated_count = 0
    with target.lake.all_or_nothing() as txn:
        txn_target = target.within(txn)
        if target.exists():
            upsert_df = materialize(upsert_df)
            if lookback:
                # Only rows ingested at or before the cursor can already be in the target.
                is_new = col("ingested_at") > timestamp_literal(cursor)
                lookback_df = materialize(upsert_df.filter(~is_new))
                upsert_df = upsert_df.filter(is_new).union(
                    materialize(lookback_df.subtract(txn_target.matching(lookback_df)))
                )
            updated_count = txn_target.suited_to(upsert_df).merge(upsert_df)
        else:
            upsert_df = txn_target.suited_to(incoming_df).replace(upsert_df).read()
        row_count, max_ingested_at = _get_row_count_and_cursor(upsert_df)
        cursor, version = max(cursor, max_ingested_at), (
            uuid4().hex if row_count or not version_before else version_before
        )
        if version != version_before:
            txn_target.set_bookmark(cursor)
            txn_target.set_note("version", version)
    watermark = cursor if cursor > _INITIAL_CURSOR else None
    return MergeResult(
        incoming_df,
        upsert_df,
        row_count - updated_count,
        updated_count,
        watermark,
        version_before,
        version,
    )


def _get_row_count_and_cursor(df: DataFrame) -> tuple[int, datetime]:
    row_count, max_ingested_micros = df.agg(
        count("*"), unix_micros(F.max("ingested_at"))
    ).first()
    return row_count, from_epoch_micros(max_ingested_micros) or _INITIAL_CURSOR
