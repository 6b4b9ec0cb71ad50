"""Helpers for building small test tables and comparing results against SQL queries."""

import math
import os
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.sources import publishing
from tillstar.sources.inputs import SCHEMAS
from tillstar.sources.tables import Table


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def write_input_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows of a result as sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    rows = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def run_sql(statement: str, data_dir: str | Path, **overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = (
                conn.from_arrow(overrides[path.stem])
                if path.stem in overrides
                else conn.read_parquet(str(path))
            )
            source.create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order. Floats use a small tolerance."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{left} differs from {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(rows_of(actual), rows_of(expected), strict=True):
        assert left == right or all(
            map(_agree, left, right)
        ), f"{left} differs from {right}"


@contextmanager
def stop_before_writing(table_name: str):
    """Inject a failure just before the named table is written, and assert that the enclosed job raises it."""
    original_write = Table._write

    def write_or_fail(table: Table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped by the test")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


@contextmanager
def after_each_move(look):
    """Call ``look`` after each rename. It can raise ``ConnectionError`` to abort the job; the error is suppressed."""
    original_move = publishing.move_once

    def move_with_callback(*args) -> None:
        original_move(*args)
        look()

    with pytest.MonkeyPatch.context() as patch, suppress(ConnectionError):
        patch.setattr(publishing, "move_once", move_with_callback)
        yield


def list_parquet_files(folder: str | Path) -> dict[str, Path]:
    """Return the Parquet files under a directory, keyed by partition and file name."""
    return {
        "/".join(file.parts[-2:]): file
        for file in Path(folder).rglob("*.parquet")
        if file.is_file()
    }


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def unreadable(files):
    """Temporarily corrupt files, preserving their size and modification time so that only reading them fails."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def write(scrambled: bool) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(bytes(len(content)) if scrambled else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    write(scrambled=True)
    try:
        yield
    finally:
        write(scrambled=False)


def _agree(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(value):
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)
