"""Publish staged files by renaming them into place.

An overwrite would delete the old rows before the new ones are durable. New files are therefore staged under ``_work``
and moved into place only when all are complete. The files they replace are also moved to ``_work`` and retained.

Readers must never see a partial commit, so any folder that needs more than one rename is moved to a hidden location,
modified there, and moved back. At any point, even after a writer failure, a table is in its old state, in its new
state, or missing. A missing table causes an error rather than an incorrect result.
"""

import json
from collections import defaultdict
from collections.abc import Iterable
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillstar.sources.filesystem import (
    make_folder,
    move_once,
    path_exists,
    read_text,
    visible_names,
    write_text,
)

Move = tuple[str, str]

_WORK, _MOVING = "_work", "_moving"
_publish_lock = Lock()


class Publication:
    """A set of changes under ``root`` that are committed atomically. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._id = uuid4().hex
        self._withdrawn: list[str] = []
        self._replaced: list[str] = []
        #: Renames per folder. A ``None`` source is the staged entry; a ``None`` target archives the entry in ``_work``.
        self._patches: dict[str, list[tuple[str | None, str | None]]] = defaultdict(
            list
        )

    def draft(self, path: str) -> str:
        """Return the staging location for data that will be published at ``path``."""
        return f"{self._root}/{self._aside('new', path)}"

    def withdraw(self, path: str) -> None:
        if path_exists(self._spark, f"{self._root}/{path}"):
            self._withdrawn.append(path)

    def replace(self, path: str) -> None:
        """Schedule the file or folder at ``path`` to be replaced by its staged version."""
        self.withdraw(path)
        self._replaced.append(path)

    def patch(
        self,
        folder: str,
        withdrawn: Iterable[str] = (),
        renamed: Iterable[Move] = (),
        added: Iterable[str] = (),
    ) -> None:
        """Schedule removals, renames and additions in a folder, in that order. Added entries must be staged."""
        self._patches[folder] += [
            *((name, None) for name in withdrawn),
            *renamed,
            *((None, name) for name in added),
        ]

    def put_text(self, folder: str, name: str, text: str) -> None:
        """Stage a small text file for a folder that already exists or is created by this publication."""
        write_text(self._spark, self.draft(f"{folder}/{name}"), text)
        if folder not in self._replaced:
            file_exists = path_exists(self._spark, f"{self._root}/{folder}/{name}")
            self.patch(folder, withdrawn=[name] if file_exists else [], added=[name])

    def publish(self) -> None:
        """Commit the changes. Multiple moves are logged first so ``recover_interrupted_publications`` can resume."""
        hiding, changing = self._plan()
        with _publish_lock:
            if len(hiding + changing) <= 1:
                _move_all(self._spark, self._root, hiding + changing)
                return
            manifest_path = f"{_WORK}/{self._id}/to_move"
            write_text(
                self._spark,
                f"{self._root}/{manifest_path}",
                json.dumps([hiding, changing]),
            )
            _move_all(
                self._spark, self._root, [(manifest_path, f"{_MOVING}/{self._id}")]
            )
            _commit_moves(self._spark, self._root, self._id, hiding, changing)

    def _plan(self) -> tuple[list[Move], list[Move]]:
        """Return the moves that hide paths and the moves that follow. No path is restored until all are hidden."""
        hiding = [(path, self._aside("old", path)) for path in self._withdrawn]
        changing = []
        publishing = [(self._aside("new", path), path) for path in self._replaced]
        for folder, renames in self._patches.items():
            working_folder = folder
            if len(renames) > 1:
                working_folder = self._aside("hidden", folder)
                hiding.append((folder, working_folder))
                publishing.append((working_folder, folder))
            for old, new in renames:
                source = (
                    f"{working_folder}/{old}"
                    if old
                    else self._aside("new", f"{folder}/{new}")
                )
                changing.append(
                    (
                        source,
                        (
                            f"{working_folder}/{new}"
                            if new
                            else self._aside("old", f"{folder}/{old}")
                        ),
                    )
                )
        return hiding, changing + publishing

    def _aside(self, state: str, path: str) -> str:
        return f"{_WORK}/{self._id}/{state}/{path}"


def recover_interrupted_publications(spark: SparkSession, root: str) -> None:
    with _publish_lock:
        for name in visible_names(spark, f"{root}/{_MOVING}"):
            try:
                moves = json.loads(read_text(spark, f"{root}/{_MOVING}/{name}"))
            except Py4JJavaError:
                # A writer in another process may have just finished this commit and moved its manifest.
                if path_exists(spark, f"{root}/{_MOVING}/{name}"):
                    raise
            else:
                _commit_moves(spark, root, name, *moves)


def _commit_moves(
    spark: SparkSession, root: str, name: str, hiding: list[Move], changing: list[Move]
) -> None:
    # Only the hiding moves are not idempotent, because their source paths reappear. A marker prevents replaying them.
    hidden_marker = f"{root}/{_WORK}/{name}/all_hidden"
    for move in hiding:
        if not path_exists(spark, hidden_marker):
            _move_all(spark, root, [move])
    make_folder(spark, hidden_marker)
    _move_all(spark, root, [*changing, (f"{_MOVING}/{name}", f"{_WORK}/{name}/moved")])


def _move_all(spark: SparkSession, root: str, moves: list[Move]) -> None:
    for source, target in moves:
        move_once(spark, f"{root}/{source}", f"{root}/{target}")
