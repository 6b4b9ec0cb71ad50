"""Tests for compaction, which must reduce the file count without changing rows or affecting the daily merge."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import at, list_parquet_files, create_dataframe, rows_of
from tests.rows import store
from tillstar.cli import main
from tillstar.operators.layout import DEFAULT_LAYOUT, by_id_range, by_range


@pytest.mark.parametrize(
    "layout",
    [DEFAULT_LAYOUT, by_range("id"), by_id_range("id")],
    ids=["plain", "ranges", "folders"],
)
def test_compacts_small_files_into_one_regardless_of_read_parallelism(
    spark, spark_conf, many_partitions, lake, layout
):
    spark_conf({"spark.sql.files.maxPartitionBytes": "4m"})
    table = lake.table("t", layout=layout)
    for row_id in range(3):
        table.append(create_dataframe(spark, [(row_id,)], "id bigint").coalesce(1))

    assert len(list_parquet_files(table.compact(min_files=4).path)) == 3
    (compacted_file,) = list_parquet_files(table.compact(min_files=3).path)
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
    assert list(list_parquet_files(table.compact(min_files=2).path)) == [compacted_file]


def test_compact_command_accepts_empty_lake_and_requires_lake_option(
    spark, lake, capsys
):
    assert main(["compact", "--lake", lake.path]) == 0
    assert "files_before" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["compact"])
    assert "needs a lake" in capsys.readouterr().err
