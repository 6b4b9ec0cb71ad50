"""Read CSV extracts and parse them into typed rows.

The intermediate format is *records*: one row per CSV record, including the header, with the columns ``batch_id``,
``received_at``, ``dataset``, ``line_number`` and ``line_text``. The ``extract_lines`` input table already has this
schema. No step needs a whole file in a single task, so one large file loads as fast as many small ones.
"""

import re
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    current_timestamp,
    expr,
    first,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_to_timestamp,
    try_url_decode,
    when,
)

from tillstar.contract import Contract, Dataset, Field
from tillstar.functions.csv_values import (
    is_single_record,
    split_record,
    toggles_quoting,
    typed,
)
from tillstar.functions.labels import translate
from tillstar.functions.times import TIMESTAMP_FORMAT, timestamp_literal
from tillstar.operators.joins import union_all
from tillstar.operators.running import with_running_totals
from tillstar.sources.filesystem import escape_glob, visible_names
from tillstar.sources.inputs import FILE_STREAM_OPTIONS, has_input, read_input
from tillstar.sources.scratch import materialize

DELIVERY_KEY = ["batch_id", "received_at"]
FILE_KEY = [*DELIVERY_KEY, "dataset"]

#: Files are numbered and parsed in blocks of at most ``2 ** BLOCK_BITS`` records.
BLOCK_BITS = 15

_TEXT_OPTIONS = {"lineSep": "\n", "pathGlobFilter": "*.csv"}


def read_records(
    spark: SparkSession, folder: str, batch_id: str, received_at: datetime
) -> DataFrame:
    """Read records from the ``extract_lines`` table in ``folder`` if it exists, otherwise from the folder's CSV files.

    The files are named ``<dataset>.csv`` and are treated as a single delivery of ``batch_id``.
    """
    if has_input(spark, folder, "extract_lines"):
        return read_input(spark, folder, "extract_lines")
    lines = spark.read.options(**_TEXT_OPTIONS).text(list_delivery_paths(spark, folder))
    dataset = regexp_replace(_file_name(), r"\.csv\z", "")
    return assemble_records(
        _add_file_metadata(
            lines, lit(batch_id), timestamp_literal(received_at), dataset
        )
    )


def list_delivery_paths(spark: SparkSession, folder: str) -> list[str]:
    """List CSV paths explicitly so that Spark does not scan subfolders. Fall back to ``folder`` if there are none."""
    names = [
        name for name in visible_names(spark, str(folder)) if name.endswith(".csv")
    ]
    return [escape_glob(f"{folder}/{name}") for name in names] or [str(folder)]


def stream_lines(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Stream the lines of each new ``<batch_id>.csv`` in a dataset's folder. Pass each micro-batch to ``assemble_records``.

    ``received_at`` defaults to the time the file's micro-batch first started, so an incremental build cannot already
    have advanced past it. To set it explicitly, use a file name like ``feed_20261022@20261022T061452.000000Z.csv``,
    which also allows a batch to be redelivered. File names are percent-decoded.
    """
    lines = spark.readStream.options(**_TEXT_OPTIONS, **FILE_STREAM_OPTIONS).text(
        str(folder)
    )
    stem, timestamp = (
        regexp_extract(_file_name(), r"(?s)\A(.*?)(?:@([\dT.]+Z))?\.csv\z", group)
        for group in (1, 2)
    )
    received_at = coalesce(
        try_to_timestamp(timestamp, lit(TIMESTAMP_FORMAT)), current_timestamp()
    )
    return _add_file_metadata(
        lines, _percent_decode(stem), received_at, lit(dataset.name)
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble physical lines into CSV records, merging lines split by a line break inside a quoted field.

    A line ends inside quotes if the running count of lines that toggle quoting is odd. Lines that do not form a
    well-formed record are left unmerged, so an unbalanced quote cannot corrupt subsequent rows.
    """
    indexed = lines.withColumns(
        {
            "_serial": monotonically_increasing_id(),
            "_toggles": toggles_quoting(col("line_text")).cast("int"),
        }
    )
    increments = {"line_number": lit(1), "_toggled": col("_toggles")}
    numbered = materialize(
        with_running_totals(
            indexed, FILE_KEY, "_serial", increments, block=col("split_start")
        ).selectExpr(
            *FILE_KEY,
            "line_number",
            "line_text",
            "(_toggled - _toggles) % 2 = 1 AS _starts_quoted",
            "_toggled % 2 = 1 AS _ends_quoted",
            "if(_toggles = 1 OR _toggled % 2 = 1, ceil(_toggled / 2), NULL) AS _span",
        )
    )
    records = numbered.filter("_span IS NULL")
    fragments = numbered.filter("_span IS NOT NULL")
    if not fragments.isEmpty():
        records = union_all([records, materialize(_merge_multiline_spans(fragments))])
    text = col("line_text")
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return records.select(
        *FILE_KEY, "line_number", without_trailing_cr.alias("line_text")
    )


class RecordParser:
    """Parse and cast the records of all datasets in a contract in one pass, using each file's own header.

    Datasets share typed columns called *slots*: every dataset's first integer field maps to one slot, its second
    to another, and so on. This keeps the generated code small enough for the JVM to compile.
    """

    def __init__(self, contract: Contract, time_zone: str):
        self.zone = time_zone
        #: Slot-to-field mapping for each dataset.
        self._layouts = {
            dataset.name: _map_slots_to_fields(dataset) for dataset in contract
        }
        self._slots = {
            slot: field
            for layout in self._layouts.values()
            for slot, field in layout.items()
        }

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse non-header records for ``rows_of`` and ``bad_values``, ignoring datasets not in the contract."""
        slots = self._slots
        field_exprs = [
            f"get(_fields, _positions[{index}]) AS {slot}_field"
            for index, slot in enumerate(slots)
        ]
        bad_values_sql = ", ".join(
            f"if({slot} IS NULL, {slot}_text, NULL)" for slot in slots
        )
        # Use a separate projection for each step so that no field is split, extracted or cast twice.
        return (
            self._bind_headers(records)
            .withColumn("_fields", split_record(col("line_text")))
            .selectExpr("*", *field_exprs)
            .selectExpr(
                "*", *(f"nullif({slot}_field, '') AS {slot}_text" for slot in slots)
            )
            .withColumns(
                {
                    slot: typed(col(f"{slot}_text"), field, self.zone)
                    for slot, field in slots.items()
                }
            )
            .withColumn(
                "bad_texts",
                expr(
                    f"if(coalesce({bad_values_sql}) IS NULL, NULL, array({bad_values_sql}))"
                ),
            )
            .selectExpr(
                *FILE_KEY, "line_number", "file_row_number", "bad_texts", *slots
            )
        )

    def rows_of(self, parsed: DataFrame, dataset: Dataset) -> DataFrame:
        """Return a dataset's parsed records in its staging table schema."""
        field_exprs = [
            f"{slot} AS `{field.name}`"
            for slot, field in self._layouts[dataset.name].items()
        ]
        metadata_exprs = ["batch_id", "file_row_number", "received_at AS ingested_at"]
        return parsed.filter(col("dataset") == dataset.name).selectExpr(
            *field_exprs, *metadata_exprs
        )

    def bad_values(self, parsed: DataFrame) -> DataFrame:
        """Return the file key, ``line_number``, ``column_name`` and ``raw_value`` of each value that failed to cast."""
        # Do not filter first: predicate pushdown would inline the parsing into the filter and evaluate it twice.
        exploded = inline(arrays_zip(self._slot_names(), "bad_texts")).alias(
            "column_name", "raw_value"
        )
        return parsed.select(*FILE_KEY, "line_number", exploded).filter(
            "raw_value IS NOT NULL"
        )

    def _slot_names(self) -> Column:
        """Return an array of each slot's field name in the row's dataset, with null for unused slots."""
        names_by_dataset = {
            dataset: lit(
                [layout[slot].name if slot in layout else None for slot in self._slots]
            )
            for dataset, layout in self._layouts.items()
        }
        return translate(col("dataset"), names_by_dataset)

    def _bind_headers(self, records: DataFrame) -> DataFrame:
        """Return non-header records with ``file_row_number`` and each slot's header index in ``_positions``."""
        lines = records.filter(
            col("dataset").isin(*self._layouts) & (col("line_text") != "")
        )
        lines = lines.withColumn("_block", shiftright("line_number", BLOCK_BITS))
        block_key = [*FILE_KEY, "_block"]

        file_window = Window.partitionBy(*FILE_KEY).orderBy("_block")
        blocks = (
            lines.groupBy(*block_key)
            .agg(
                count("*").alias("_lines"),
                F.min(struct("line_number", "line_text")).alias("_first"),
            )
            .withColumns(
                {
                    "_first": first("_first").over(file_window),
                    "_through": F.sum("_lines").over(file_window),
                }
            )
            .withColumns(
                {
                    "_names": self._slot_names(),
                    "_header": split_record(col("_first.line_text")),
                }
            )
            .withColumn("_positions", transform("_names", _last_header_position))
            .selectExpr(
                *block_key,
                "_positions",
                "_first.line_number AS _header_line",
                "_through - _lines AS _before",
            )
        )
        block_row_number = row_number().over(
            Window.partitionBy(*block_key).orderBy("line_number")
        )
        return (
            lines.join(blocks, block_key)
            .withColumn("file_row_number", col("_before") + block_row_number - 1)
            .filter("line_number > _header_line")
        )


def _merge_multiline_spans(pieces: DataFrame) -> DataFrame:
    """Merge each span that forms a valid record. Validation is per line, so invalid spans are never collected."""
    span_key = [*FILE_KEY, "_span"]
    opening_quote = when(col("_starts_quoted"), '"\n')
    closing_quote = when(col("_ends_quoted"), '\n"')
    is_valid_fragment = is_single_record(
        concat_ws("", opening_quote, "line_text", closing_quote)
    )
    is_record = bool_and(is_valid_fragment) & ~bool_and("_ends_quoted")
    valid_spans = (
        pieces.groupBy(*span_key)
        .agg(is_record.alias("_is_record"))
        .filter("_is_record")
    )
    sorted_lines = sort_array(collect_list(struct("line_number", "line_text")))[
        "line_text"
    ]
    merged = (
        pieces.join(valid_spans, span_key, "left_semi")
        .groupBy(*span_key)
        .agg(
            F.min("line_number").alias("line_number"),
            array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    return union_all([merged, pieces.join(valid_spans, span_key, "left_anti")])


def _last_header_position(name: Column) -> Column:
    position_from_end = array_position(reverse("_header"), name)
    return when(position_from_end > 0, size("_header") - position_from_end).cast("int")


def _map_slots_to_fields(dataset: Dataset) -> dict[str, Field]:
    type_counts = Counter()
    slots = {}
    for field in dataset.fields:
        type_name = re.sub(r"\W", "_", field.sql_type)
        type_counts[type_name] += 1
        slots[f"_{type_name}_{type_counts[type_name]}"] = field
    return slots


def _add_file_metadata(
    lines: DataFrame, batch_id: Column, received_at: Column, dataset: Column
) -> DataFrame:
    return lines.select(
        batch_id.alias("batch_id"),
        received_at.alias("received_at"),
        dataset.alias("dataset"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _file_name() -> Column:
    """Return the decoded input file name, which Spark reports URI-encoded."""
    return _percent_decode(col("_metadata.file_name"))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
