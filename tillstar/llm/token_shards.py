"""Store token ids as Arrow files that a training loop can memory-map.

A folder contains shards in document order. Each shard is an Arrow IPC file: a stream of record batches and a footer
with their offsets. Each row is one sequence, with ``ids`` and ``mask`` as fixed-size lists. All batches except the
last have the same row count, which allows zero-copy random access to any sequence.
Documents are packed across sequences; only a shard's last sequence is padded, and its mask is false for the padding.

Each shard has a sidecar file listing its documents. The ``manifest`` table lists the committed shards, so orphaned
files from failed tasks are never read.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, spark_partition_id, xxhash64

from tillstar.llm import files
from tillstar.llm.tasks import lengths_to_offsets, ship_package
from tillstar.llm.tokenizing import ID_TYPE, Encoder
from tillstar.operators.running import with_running_totals
from tillstar.sources.filesystem import qualify_path

_MANIFEST_SCHEMA = "shard bigint, file string, tokens bigint"
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_IDS_PER_BATCH = 2**20
_SHARDS_PER_BLOCK = 4096


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
) -> None:
    """Tokenize (doc_id, text) rows, append ``end_id`` to each, and write them to a new ``folder`` in doc_id order.

    Ids are stored as uint16 if the vocabulary fits, and uint32 otherwise. A null or empty text yields only ``end_id``,
    and a long one spans sequences. Every row is written: null doc_ids sort first, and rows with the same doc_id are
    ordered by a hash of their text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encoder = Encoder(spark, tokenizer_path, end_id)
    id_type = pa.uint16() if encoder.largest_id < 2**16 else pa.uint32()
    schema = pa.schema(
        {
            "ids": pa.list_(id_type, sequence_length),
            "mask": pa.list_(pa.bool_(), sequence_length),
        }
    )

    # The two tie-breakers let the rows of a skewed doc_id spread over several shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_shard, folder=folder, encoder=encoder, schema=schema
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its number, ``path``, ``tokens`` and global token offset ``start``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    block = floor(col("shard") / _SHARDS_PER_BLOCK)
    return with_running_totals(
        manifest, [], "shard", {"stop": col("tokens")}, block
    ).select(
        "shard",
        concat(lit(f"{qualify_path(spark, folder)}/"), "file").alias("path"),
        "tokens",
        (col("stop") - col("tokens")).alias("start"),
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's documents: doc_id, global offset ``start``, n_tokens, and ``ids`` as little-endian uint32."""
    ship_package(spark)
    shards = list_shards(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return shards.mapInArrow(
        _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences of one shard. Does not require Spark."""

    def __init__(self, path: str):
        self._file = pa.ipc.open_file(files.open_seekable(path))
        self.sequence_length = self._file.schema.field("ids").type.list_size
        self._rows_per_batch = _rows_per_batch(self.sequence_length)

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return (
            last_batch_index * self._rows_per_batch
            + self._file.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and mask as zero-copy views of the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._rows_per_batch)
        ids, mask = self._file.get_batch(batch_index).columns
        return (
            ids[row_index].values.to_numpy(zero_copy_only=True),
            mask[row_index].values,
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids at positions ``[start, stop)``, which may span sequences."""
        ids_per_batch = self._rows_per_batch * self.sequence_length
        chunks = [
            self._file.get_batch(offset // ids_per_batch)["ids"]
            .flatten()
            .to_numpy()[max(start - offset, 0) : stop - offset]
            for offset in range(start - start % ids_per_batch, stop, ids_per_batch)
        ]
        return np.concatenate(chunks)


def _rows_per_batch(sequence_length: int) -> int:
    return max(1, _IDS_PER_BATCH // sequence_length)


def _documents_path(shard_path: str) -> str:
    return f"{shard_path.removesuffix('.arrow')}.documents"


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    first_batch = next((batch for batch in batches if batch.num_rows), None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    token_count = 0
    file_name = f"shard-{shard_id:06d}-{uuid4().hex}.arrow"
    with (
        files.create(f"{folder}/{file_name}") as shard_file,
        files.create(_documents_path(f"{folder}/{file_name}")) as documents_file,
        pa.ipc.new_file(shard_file, schema) as shard_writer,
        pa.ipc.new_stream(documents_file, _DOCUMENTS_SCHEMA) as documents_writer,
    ):

        def encode_and_index_documents() -> Iterator[np.ndarray]:
            for doc_ids, ids, offsets in encoder.encode(chain([first_batch], batches)):
                documents_writer.write(
                    pa.record_batch([doc_ids, np.diff(offsets)], _DOCUMENTS_SCHEMA)
                )
                yield ids

        sequence_length = schema.field("ids").type.list_size
        for ids in _rechunk_arrays(
            _rows_per_batch(sequence_length) * sequence_length,
            encode_and_index_documents(),
        ):
            shard_writer.write(_to_sequence_batch(ids, schema))
            token_count += len(ids)
    yield pa.record_batch(
        {"shard": [shard_id], "file": [file_name], "tokens": [token_count]}
    )


def _rechunk_arrays(
    chunk_size: int, arrays: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    buffer = np.empty(0, ID_TYPE)
    for array in arrays:
        buffer = np.concatenate([buffer, array])
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if len(buffer):
        yield buffer


def _to_sequence_batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    list_type = schema.field("ids").type
    padded = np.pad(ids, (0, -len(ids) % list_type.list_size))
    columns = pa.array(padded, list_type.value_type), pa.array(
        np.arange(len(padded)) < len(ids)
    )
    return pa.record_batch(
        [
            pa.FixedSizeListArray.from_arrays(values, list_type.list_size)
            for values in columns
        ],
        schema,
    )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(shard_info["path"])
        position = 0
        for documents in pa.ipc.open_stream(
            files.open_seekable(_documents_path(shard_info["path"]))
        ):
            offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
            ids = shard.ids_between(position, position + offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "start": shard_info["start"] + position + offsets[:-1],
                    "n_tokens": documents["n_tokens"],
                    "ids": pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(ids, offsets[1:-1])
                        ],
                        pa.binary(),
                    ),
                }
            )
            position += offsets[-1]
