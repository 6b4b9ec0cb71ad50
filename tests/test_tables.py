import random
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count_distinct, lit, md5, raise_error, upper

from tests.helpers import (
    after_each_move,
    at,
    list_parquet_files,
    create_dataframe,
    count_parquet_rows,
    rows_of,
    unreadable,
)
from tillstar.functions.times import timestamp_literal
from tillstar.operators import layout
from tillstar.operators.layout import by_hash, by_id_range, by_month, by_string_value
from tillstar.sources import publishing
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import Lake

SCHEMA = "id int, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, SCHEMA)


@pytest.fixture
def dated(spark):
    """Return a factory that builds a DataFrame from an ``{id: month}`` mapping, dating each row in its month."""
    return lambda month_by_id: create_dataframe(
        spark,
        [(key, date(2026, month, 5)) for key, month in month_by_id.items()],
        "id int, day date",
    )


def make_range_df(spark, start: int, stop: int, name: str = "old"):
    return spark.range(start, stop, numPartitions=1).withColumn("name", lit(name))


def measure_write_changes(write_fn, table) -> tuple[int, int]:
    """Run ``write_fn`` and return the number of files removed from the table and the number of rows written."""
    files_before = list_parquet_files(table.path)
    write_fn()
    files_after = list_parquet_files(table.path)
    return len(files_before.keys() - files_after.keys()), count_parquet_rows(
        files_after[name] for name in files_after.keys() - files_before.keys()
    )


def read_as_plain_parquet(spark, path: str, *columns: str) -> list | None:
    try:
        return rows_of(spark.read.parquet(path), *columns)
    except AnalysisException as error:
        assert error.getCondition() == "PATH_NOT_FOUND"
        return None


def test_table_is_readable_as_plain_parquet_after_upserts_and_appends(
    spark, lake, rows
):
    table = lake.table("t", key=["id"]).upsert(rows((1, "a"), (2, "b")))
    table.upsert(rows((2, "z"), (3, "c"))).upsert(rows((2, None))).append(
        rows((4, "d"))
    )
    assert (
        rows_of(spark.read.parquet(table.path))
        == rows_of(table.read())
        == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    )


def test_upsert_rewrites_only_files_with_matched_keys(lake, dated):
    table = lake.table("t", ["id"], by_month("day")).upsert(dated({}))
    assert Lake(lake.spark, lake.path).table(
        "t", layout=by_month("day")
    ).read().columns == ["id", "day"]
    table.upsert(dated({1: 1, 2: 2, 3: 3}))
    assert measure_write_changes(
        lambda: table.upsert(dated({2: 3, 4: 4})).upsert(dated({})), table
    ) == (1, 2)
    assert rows_of(table.read()) == rows_of(dated({1: 1, 2: 3, 3: 3, 4: 4}))
    assert rows_of(table.read([202603]), "id") == [(2,), (3,)]
    assert rows_of(table.read([202602])) == rows_of(table.read([202612])) == []


def test_inserts_rewrite_no_files_and_single_update_rewrites_one(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 1000)
    table = lake.table("t", ["id"], by_id_range("id")).replace(
        make_range_df(spark, 0, 10_000)
    )
    assert measure_write_changes(
        lambda: table.upsert(make_range_df(spark, 10_000, 10_600)), table
    ) == (0, 600)
    assert count_parquet_rows(list_parquet_files(f"{lake.path}/_work").values()) == 0
    assert measure_write_changes(
        lambda: table.upsert(make_range_df(spark, 4321, 4322, "new")), table
    ) == (1, 1000)
    assert count_parquet_rows(list_parquet_files(f"{lake.path}/_work").values()) == 1000
    assert table.merge(make_range_df(spark, 10_590, 10_610, "new")) == 10
    assert rows_of(table.read().groupBy("name").agg(count_distinct("id"))) == [
        ("new", 21),
        ("old", 10_589),
    ]


def test_string_key_lookup_uses_bucket_pruning_and_bloom_filter(spark, lake):
    def make_string_key_df(start: int, stop: int, name: str):
        return make_range_df(spark, start, stop, name).withColumn(
            "id", md5(col("id").cast("string"))
        )

    table = (
        lake.table("t", ["id"], by_hash("id", 4))
        .replace(make_string_key_df(0, 2000, "old"))
        .upsert(make_string_key_df(2000, 4000, "old"))
    )
    update_df = make_string_key_df(7, 8, "new")
    ((key, _),), (bucket,) = rows_of(update_df), table.layout.partitions_of(update_df)
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{table.path}/bucket={bucket}/p*', 'id', '{key}')"
    assert sorted(duckdb.sql(probe_sql).fetchall()) == [(False,), (True,)]
    with unreadable(
        file
        for name, file in list_parquet_files(table.path).items()
        if f"={bucket}/" not in name
    ):
        assert table.merge(update_df) == 1
    assert rows_of(table.read().groupBy("name").count()) == [("new", 1), ("old", 3999)]
    assert (
        max(file.stat().st_size for file in list_parquet_files(table.path).values())
        < 40_000
    )


def test_random_upserts_and_compactions_match_reference_dict(spark, lake, dated):
    rng, expected = random.Random(1), {}
    for step in range(6):
        table = Lake(spark, lake.path).table("t", ["id"], by_month("day"))
        expected |= (
            changes := {rng.randrange(40): rng.randint(1, 2) for _ in range(6)}
        )
        table.upsert(dated(changes))
        if step % 3 == 2:
            file_count = len(list_parquet_files(table.path))
            assert len(list_parquet_files(table.compact(min_files=2).path)) < file_count
    assert rows_of(spark.read.parquet(table.path), "id", "day") == rows_of(
        dated(expected)
    )


def test_appends_are_partitioned_and_reads_prune_other_partitions(lake, rows):
    unpartitioned_table = lake.table("t").replace(rows((0, "007")))
    table = lake.table(
        unpartitioned_table.name,
        layout=by_string_value("part", "name", then="id"),
        schema=SCHEMA,
    )
    edge_cases = [(1, "a"), (2, ""), (3, None), (4, "é/../" + "x" * 300), (5, "A")]
    table.append(rows(*edge_cases))
    assert measure_write_changes(
        lambda: table.append(rows((6, "a"), (7, "b"))), table
    ) == (0, 2)
    assert rows_of(table.read()) == [(0, "007"), *edge_cases, (6, "a"), (7, "b")]
    assert rows_of(partition_df := table.read(["a"])) == [(1, "a"), (6, "a")]
    assert {Path(file).parent.name for file in partition_df.inputFiles()} == {"part=a"}
    assert rows_of(
        table.read(table.layout.partitions_of(rows(*edge_cases[1:], (0, "007"))))
    ) == [(0, "007"), *edge_cases[1:]]


def test_follow_rewrites_only_changed_partitions_and_updates_all_load_timestamps(
    spark, lake, dated
):
    source = lake.table("source", layout=by_month("day"))
    timestamped_layout = replace(by_month("day"), stamp="loaded_at")
    steps = [
        ({}, (0, 0)),
        ({1: 1, 2: 2, 3: 3}, (1, 3)),
        ({1: 1, 2: 2, 3: 3}, (0, 0)),
        ({1: 1, 4: 2, 5: 5}, (2, 2)),
        ({}, (3, 0)),
    ]
    for day, (month_by_id, expected_changes) in enumerate(steps, 1):
        now = at(f"2026-10-0{day} 07:00:00.00000{day % 2}")
        table = replace(
            lake.table("follower", layout=timestamped_layout), written_at=now
        )
        source.replace(dated(month_by_id))

        def add_loaded_at(df):
            return df.withColumn("loaded_at", timestamp_literal(now))

        assert (
            measure_write_changes(lambda: table.follow(source, add_loaded_at), table)
            == expected_changes
        )
        parquet_df = spark.read.parquet(table.path).select(
            "id", "day", col("loaded_at").cast("timestamp")
        )
        assert (
            rows_of(parquet_df)
            == rows_of(table.read())
            == rows_of(add_loaded_at(dated(month_by_id)))
        )


def test_external_reader_never_sees_mixed_table_versions(spark, lake, dated):
    def get_tables(lake_view: Lake, now: str) -> list:
        timestamped_table = lake_view.table(
            "stamped", ["id"], replace(by_month("day"), stamp="loaded_at")
        )
        return [
            lake_view.table("merged", ["id"], by_month("day")),
            replace(timestamped_table, written_at=at(now)),
        ]

    old = {1: 1, 2: 1, 3: 2, 4: 3}
    new = {1: 1, 2: 2, 3: 2, 4: 1, 5: 4}
    for table in [*get_tables(lake, "2026-10-01"), lake.table("replaced")]:
        table.replace(dated(old))
    valid_states = [rows_of(dated(old)), rows_of(dated(new)), None]
    observations = []

    def record_table_states() -> None:
        paths = (f"{lake.path}/{name}" for name in ("merged", "stamped", "replaced"))
        observations.append(
            {
                valid_states.index(read_as_plain_parquet(spark, path, "id", "day"))
                for path in paths
            }
        )

    with after_each_move(record_table_states), lake.all_or_nothing() as txn:
        for table in get_tables(txn, "2026-10-02"):
            table.upsert(dated({2: 2, 4: 1, 5: 4})).set_bookmark(at("2026-10-02"))
        txn.table("replaced").replace(dated(new))
    assert (observations[0], observations[-1]) == ({0}, {1}) and not any(
        {0, 1} <= states for states in observations
    )


def test_upsert_interrupted_after_any_move_recovers_without_exposing_partial_data(
    spark, lake, dated
):
    table = lake.table("t", ["id"], by_month("day")).replace(
        dated(before := {1: 1, 2: 1, 3: 1})
    )
    for move_limit in count(1):
        after, moves = before | {2: move_limit % 11 + 2}, []

        def fail_at_move_limit() -> None:
            moves.append(None)
            if len(moves) == move_limit:
                raise ConnectionError

        with after_each_move(fail_at_move_limit), lake.all_or_nothing() as txn:
            table.within(txn).upsert(dated({2: after[2]})).set_note(
                "step", str(move_limit)
            )
        valid_states = rows_of(dated(before)), rows_of(dated(after)), None
        assert read_as_plain_parquet(spark, table.path, "id", "day") in valid_states
        reopened_table = table.within(Lake(spark, lake.path))
        assert (rows_of(reopened_table.read()), reopened_table.note("step")) == (
            rows_of(dated(before := after)),
            str(move_limit),
        )
        if len(moves) < move_limit:
            break
    assert move_limit > 7


def test_table_missing_after_interrupted_publish_is_not_read_as_empty(lake, rows):
    table = lake.table("t", schema=SCHEMA).replace(rows((1, "old")))

    def fail_if_path_missing() -> None:
        if not Path(table.path).exists():
            raise ConnectionError

    with after_each_move(fail_if_path_missing):
        table.replace(rows((1, "new")))
    assert not Path(table.path).exists()
    assert rows_of(table.read()) == [(1, "new")]


def test_opening_lake_tolerates_concurrently_completed_publication(
    spark, lake, rows, monkeypatch
):
    lake.table("t").replace(rows((1, "a")))
    monkeypatch.setattr(publishing, "visible_names", lambda *_: ["listed_but_gone"])
    assert rows_of(Lake(spark, lake.path).table("t").read()) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(lake, rows):
    table = lake.table("t").replace(rows((1, "a")))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            table.read().withColumn("name", raise_error("lost executor").cast("string"))
        )
    assert rows_of(table.read()) == [(1, "a")]
    assert rows_of(table.replace(rows((2, "b"))).read()) == [(2, "b")]


def test_self_overwrite_succeeds_and_retains_previous_version(spark, lake, rows):
    table = lake.table("t").replace(rows((1, "a")))
    table.replace(table.read().withColumn("name", upper("name")))
    (previous_path,) = Path(lake.path).glob("_work/*/old/t")
    assert (rows_of(spark.read.parquet(str(previous_path))), rows_of(table.read())) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_multi_table_transaction_is_isolated_until_commit(lake, rows, dated):
    def read_ids(lake_view: Lake) -> list:
        return [
            rows_of(lake_view.table("log").read(), "id"),
            rows_of(lake_view.table("t", layout=by_month("day")).read(), "id"),
        ]

    def write_tables(lake_view: Lake, row_id: int) -> None:
        lake_view.table("log").append(rows((row_id, "a")))
        lake_view.table("t", ["id"], by_month("day")).upsert(dated({row_id: row_id}))

    write_tables(lake, 1)
    with pytest.raises(ConnectionError), lake.all_or_nothing() as aborted_txn:
        write_tables(aborted_txn, 2)
        raise ConnectionError
    with lake.all_or_nothing() as txn:
        write_tables(txn, 3)
        assert (read_ids(lake), read_ids(txn)) == ([[(1,)]] * 2, [[(1,), (3,)]] * 2)
    assert read_ids(lake) == [[(1,), (3,)]] * 2


@pytest.mark.parametrize("moves_made", range(6))
def test_publish_is_atomic_when_interrupted_between_moves(lake, rows, moves_made):
    lake.publish_together("pair", {"a": rows((1, "old")), "b": rows((1, "old"))})
    remaining_moves = iter(range(moves_made))
    original_move_once = publishing.move_once

    def move_or_fail(*args) -> None:
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move_once(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(publishing, "move_once", move_or_fail)
        lake.publish_together("pair", {"a": rows((1, "new")), "b": rows((1, "new"))})
    reopened_lake = Lake(lake.spark, lake.path)
    assert [rows_of(reopened_lake.table(f"pair/{name}").read()) for name in "ab"] == [
        [(1, "new" if moves_made else "old")]
    ] * 2


def test_bookmark_persists_until_table_is_replaced(lake, rows):
    table = lake.table("t").replace(rows((1, "a")))
    for day in ("2026-03-01", "2026-03-02"):
        table.set_bookmark(at(day))
    assert table.append(rows((2, "b"))).bookmark() == at("2026-03-02")
    assert table.replace(rows((3, "c"))).bookmark() is None


def test_missing_table_reads_as_empty_only_with_declared_schema(lake):
    assert lake.table("t", schema=SCHEMA).read().dtypes == [
        ("id", "int"),
        ("name", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        lake.table("t").read()


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows((1, "a")).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_scratch_scope_cleans_up_only_its_own_directories(rows):
    outer_df = materialize(rows((1, "a")))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert rows_of(outer_df) == rows_of(materialize(outer_df)) == [(1, "a")]
