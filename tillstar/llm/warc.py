"""Web archives (WARC 1.1, one gzip member per record): a deduplicating writer and a splittable reader."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    isnull,
    lit,
    lower,
    map_from_arrays,
    md5,
    nullif,
    position,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from tillstar.llm import files
from tillstar.llm.tasks import ship_package
from tillstar.llm.warc_members import read_records_in_range
from tillstar.operators.lookups import lookup
from tillstar.sources.filesystem import qualify_path
from tillstar.sources.scratch import materialize

_ARCHIVES_SCHEMA = "path string, length bigint"
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 2**20
#: The standard WARC profile URI for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new ``folder`` and return each archive's path and length.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id is written as a
    response record, and its duplicates as revisit records that reference it and omit the payload. The ``manifest``
    table in the folder lists the committed archives, excluding any left behind by failed tasks.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in a url is escaped. Every
    row produces a record, so rows that tie for the smallest page_id are all responses. A null page_id sorts last.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = qualify_path(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )

    original_page = F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url"))
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_page.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup(
        captures,
        materialize(duplicate_digests.drop("copies")),
        "digest",
        row_id="page_id",
    )
    write_partition = partial(_write_archive, folder=folder, level=compression_level)
    joined.select(_build_record(captured_at)).mapInArrow(
        write_partition, _ARCHIVES_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_ARCHIVES_SCHEMA).parquet(f"{folder}/manifest")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the path and length of each archive matching ``pattern``, without reading its content."""
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(pattern)
    )
    return archives.select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 32 * 2**20) -> DataFrame:
    """Read the records of ``archives`` (path, length), splitting large files into byte ranges for parallelism.

    Returns path, ``offset`` in the file, ``record_type``, ``fields`` (the WARC header, keyed by lowercase name),
    ``http_header`` (null unless the block is an HTTP message) and ``payload`` (the rest of the block).

    The result does not depend on ``split_bytes``, and a record may span multiple splits. Duplicate paths are read once,
    and empty or null archives produce no rows. A corrupt archive fails the job, reporting its path and the offset.
    """
    spark = archives.sparkSession
    ship_package(spark)
    split_starts = sequence(lit(0).cast("bigint"), col("length") - 1, lit(split_bytes))
    unique_archives = (
        archives.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    splits = unique_archives.select("path", explode(split_starts).alias("start"))
    records = splits.repartition(max(1, splits.count())).mapInArrow(
        partial(_read_ranges, split_bytes=split_bytes),
        "path string, offset bigint, header string, block binary",
    )

    is_http = col("header").rlike(r"(?im)^content-type:\s*application/http")
    separator_position = position(lit("\r\n\r\n"), decode("block", "ISO-8859-1"))
    http_bytes = when(is_http, nullif(separator_position, lit(0)) + 3).alias(
        "http_bytes"
    )
    return records.select(
        "path",
        "offset",
        "block",
        _parse_header_fields(col("header")).alias("fields"),
        http_bytes,
    ).select(
        "path",
        "offset",
        col("fields")["warc-type"].alias("record_type"),
        "fields",
        decode(substring("block", 1, "http_bytes"), "ISO-8859-1").alias("http_header"),
        substring("block", zeroifnull("http_bytes") + 1, F.length("block")).alias(
            "payload"
        ),
    )


def _parse_header_fields(header: Column) -> Column:
    """Parse a header into a map, joining folded lines and keeping the first value of any duplicate field."""
    unfolded = regexp_replace(header, r"\r\n[ \t]+", " ")
    field_pattern = lit(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
    names = regexp_extract_all(lower(unfolded), field_pattern, 1)
    values = regexp_extract_all(unfolded, field_pattern, 2)

    def build_map(fields: Column) -> Column:
        distinct_names = array_distinct(fields["names"])
        first_values = transform(
            distinct_names,
            lambda name: fields["values"][array_position(fields["names"], name) - 1],
        )
        return map_from_arrays(distinct_names, first_values)

    # Bind both lists to a lambda variable via a single-element array, so each is extracted once rather than per field.
    return transform(
        array(struct(names.alias("names"), values.alias("values"))), build_map
    )[0]


def _build_record(captured_at: datetime) -> Column:
    original = col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(col("page_id"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "Refers-To-Page-ID": original["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return concat(_format_header("WARC/1.1", fields), block, lit(b"\r\n\r\n")).alias(
        "record"
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format the header lines and the terminating blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _target_uri(url: Column) -> Column:
    return regexp_replace(coalesce(url, lit("about:blank")), r"[\x00-\x20]", "%20")


def _record_id(page_id: Column, url: Column) -> Column:
    """Derive a UUID from the content, so revisits can reference their response and task retries are deterministic."""
    hex_digest = md5(concat_ws(" ", page_id, _target_uri(url), "digest"))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz"
    with files.create(path) as archive:
        length = sum(
            archive.write(gzip.compress(record, level, mtime=0))
            for record in chain([first_record], records)
        )
    yield pa.record_batch({"path": [path], "length": [length]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in read_records_in_range(
            split["path"], split["start"], split["start"] + split_bytes
        ):
            rows.append({"path": split["path"], **record._asdict()})
            buffered_bytes += len(record.header) + len(record.block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
