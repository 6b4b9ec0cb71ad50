import time
from zipfile import ZipFile

from tillstar.llm import tasks
from tillstar.session import map_concurrently


def test_concurrent_ship_package_calls_register_once_and_block_until_done(
    spark, monkeypatch
):
    registered_paths = []

    def slow_add_py_file(path: str) -> None:
        time.sleep(0.5)
        registered_paths.append(path)

    def ship_and_count_registrations(_) -> int:
        tasks.ship_package(spark)
        return len(registered_paths)

    monkeypatch.setattr(tasks, "_shipped_to", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", slow_add_py_file)
    assert map_concurrently(spark, ship_and_count_registrations, range(4)) == [
        1,
        1,
        1,
        1,
    ]
    with ZipFile(registered_paths[0].removeprefix("file:")) as archive:
        assert "tillstar/llm/tasks.py" in archive.namelist()
