"""An exactly-once streaming sink for lake tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.sources.filesystem import read_text, write_text
from tillstar.sources.publishing import recover_interrupted_publications
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import Lake, Table

_BATCHES_PER_COMPACTION = 64


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, Lake], object],
    interval: str | None = None,
    output_mode: str = "append",
    compacted: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``write_batch(batch_df, txn)`` for each micro-batch, resuming from the checkpoint ``name`` in the lake.

    A micro-batch's writes are committed atomically with its batch ID, so replays after a restart are idempotent.
    With a trigger ``interval`` such as ``"1 minute"`` the stream keeps running; without one it stops after processing
    all available data. Each micro-batch adds small files, so the tables in ``compacted`` are compacted periodically.
    """
    checkpoint = f"stream_checkpoints/{name}"
    batch_id_path = f"{checkpoint}/last_published"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        recover_interrupted_publications(lake.spark, lake.path)
        if lake.holds(batch_id_path) and read_text(
            lake.spark, f"{lake.path}/{batch_id_path}"
        ) == str(batch_id):
            # The batch is already committed, but must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), lake.all_or_nothing() as txn:
            write_batch(batch_df, txn)
            write_text(lake.spark, txn.publication.draft(batch_id_path), str(batch_id))
            txn.publication.replace(batch_id_path)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            for table in compacted:
                table.compact()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{lake.path}/{checkpoint}").start()
